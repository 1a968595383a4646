"""Tests for money and date expressions, checked against exact arithmetic in Python."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stashlens.functions import dates, money, rules
from stashlens.sources.literals import from_rows
from tests.odd_tables import LARGEST, SMALLEST
from tests.support import at, rows_of

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return -magnitude if value < 0 else magnitude


@few_examples
@given(st.lists(st.none() | st.integers(SMALLEST, LARGEST)))
@example([LARGEST] * 50)
@example([SMALLEST] * 50)
def test_exact_sum(spark, amounts):
    df = from_rows(spark, [(amount,) for amount in amounts], "amount bigint")
    assert rows_of(df.agg(money.exact_sum(F.col("amount")))) == [
        (sum(filter(None, amounts)),)
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-3, 10**12)), min_size=20
    )
)
@example([(1, 200), (-1, 200), (5, 0), (5, -1), (499_999_999, 10**11)])
def test_safe_divide_rounds_once(spark, pairs):
    df = from_rows(
        spark, [(Decimal(a), b) for a, b in pairs], "a decimal(32,0), b bigint"
    )
    quotients = rows_of(df.select(money.safe_divide(F.col("a"), F.col("b"), 2)))
    expected = [
        round_half_away_from_zero(Fraction(a, b), 2) if b > 0 else 0 for a, b in pairs
    ]
    assert [Fraction(quotient) for (quotient,) in quotients] == expected


def test_annualised_profit_rounding_at_half_cent_boundaries(spark):
    cases = [
        (125 * months * odd_factor + offset, months)
        for months, odd_factor, offset in product(
            [1, 7, 24, 661, 24289], [1, 3, 10**15 + 1], [-1, 0, 1]
        )
    ]
    schema = "minor decimal(32,0), months bigint"
    df = from_rows(spark, [(Decimal(minor), months) for minor, months in cases], schema)
    profits = rows_of(
        df.select(money.annualised_profit(F.col("minor"), F.col("months")))
    )
    expected = [
        round_half_away_from_zero(Fraction(12 * a, 100_000 * b), 2) for a, b in cases
    ]
    assert [Fraction(profit) for (profit,) in profits] == expected


def test_to_major_units_supports_power_of_ten_scales(spark):
    converted_df = spark.range(1).select(
        *(money.to_major_units(F.lit(1234), n) for n in (1, 1000))
    )
    assert rows_of(converted_df) == [(Decimal("1234.00"), Decimal("1.234"))]
    with pytest.raises(ValueError, match="power of ten"):
        money.to_major_units(F.lit(1), 240)


def test_complete_months_around_month_ends(spark):
    def count_months(start: datetime, end: datetime) -> int:
        if end < start:
            return -count_months(end, start)
        months = (end.year - start.year) * 12 + end.month - start.month
        return months - ((end.day, end.time()) < (start.day, start.time()))

    timestamps = [
        at(month_start) + timedelta(days=days, microseconds=micros)
        for month_start in (
            "2023-02-01",
            "2023-03-01",
            "2024-01-01",
            "2024-03-01",
            "2024-12-01",
        )
        for days in range(-4, 2)
        for micros in (0, 1, 36_000_000_000)
    ]
    pairs = list(product(timestamps, repeat=2))
    df = from_rows(spark, pairs, "start timestamp_ntz, end timestamp_ntz")
    months_df = df.select(dates.complete_months(F.col("start"), F.col("end")))
    assert rows_of(months_df) == [(count_months(*pair),) for pair in pairs]


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1, 1, 1), date(1582, 10, 10), date(2024, 12, 31), date(9999, 12, 31)]
    df = from_rows(spark, [(day,) for day in days], "day date")
    result = df.select(dates.month_from_index(dates.month_index("day")))
    assert rows_of(result) == [(day.replace(day=1),) for day in days]


def test_month_starts_across_year_boundary():
    expected = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]
    assert dates.month_starts(date(2025, 2, 14), 3) == expected


def test_unknown_labels_sort_last(spark):
    labels_df = from_rows(
        spark, [("other",), (rules.LOW,), (None,), (rules.HIGH,)], "label string"
    )
    ranks_df = labels_df.select(rules.label_sort_key(F.col("label"), rules.TIERS))
    assert rows_of(ranks_df) == [(3,), (2,), (3,), (0,)]
