"""Tests for the four main reports: worked examples, parameters, invariants and query plans."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stashlens.reports import (
    customer_lifetime_value,
    high_value_customers,
    inactive_plans,
    transaction_frequency,
)
from stashlens.sources.tables import LEDGER, SNAPSHOT, read_tables
from tests.example import RUN_DATE, TABLES
from tests.support import make_dataframe, rows_of


@pytest.fixture(scope="module")
def tables(spark):
    return [make_dataframe(spark, table, TABLES[table]) for table in SNAPSHOT]


def update_where(df, condition, **updates):
    """Set columns to the given SQL expressions in rows that match a SQL condition."""
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in updates.items()
        }
    )


def build_all_reports(customers, plans, txns):
    return [
        high_value_customers(customers, plans, txns),
        transaction_frequency(customers, txns),
        inactive_plans(plans, txns, RUN_DATE),
        customer_lifetime_value(customers, txns, RUN_DATE),
    ]


class TestHighValueCustomers:
    def test_worked_example(self, tables):
        assert rows_of(high_value_customers(*tables)) == [
            (1, "Ada Obi", 1, 1, Decimal("1530.00")),
            (2, "Bola Eze", 2, 1, Decimal("1000.00")),
            (3, None, 1, 1, Decimal("250.00")),
        ]

    def test_single_plan_with_both_product_types_qualifies(self, tables):
        customers, plans, txns = tables
        report = high_value_customers(customers, plans, txns.filter("txn_id != 't14'"))
        assert (2, "Bola Eze", 1, 1, Decimal(900)) in rows_of(report)

    def test_deposits_are_attributed_to_payer(self, tables):
        customers, plans, txns = tables
        txns = update_where(txns, "txn_id IN ('t15', 't16')", owner_id="1")
        report = high_value_customers(customers, plans, txns).select(
            "owner_id", "total_deposits"
        )
        assert rows_of(report) == [(1, Decimal(1780)), (2, Decimal(1000))]

    def test_minimum_plan_counts(self, tables):
        assert [
            row[0] for row in rows_of(high_value_customers(*tables, min_savings=2))
        ] == [2]
        with_savers = high_value_customers(*tables, min_investments=0)
        assert [row[0] for row in rows_of(with_savers)] == [1, 2, 3, 4]

    def test_supports_string_keys(self, tables):
        def with_string_keys(df):
            key_columns = [name for name in df.columns if name.endswith("_id")]
            return df.withColumns(
                {name: F.concat(F.lit("k"), name) for name in key_columns}
            )

        report = high_value_customers(*map(with_string_keys, tables))
        assert [row[0] for row in rows_of(report)] == ["k1", "k2", "k3"]


class TestTransactionFrequency:
    def test_worked_example_rounds_half_up(self, tables):
        customers, _, txns = tables
        assert rows_of(transaction_frequency(customers, txns)) == [
            ("High Frequency", 1, Decimal("10.0")),
            ("Medium Frequency", 1, Decimal("3.0")),
            ("Low Frequency", 4, Decimal("1.3")),
        ]

    def test_custom_thresholds_reassign_customers_and_omit_empty_tiers(self, tables):
        customers, _, txns = tables
        assert rows_of(transaction_frequency(customers, txns, high=10.5, medium=2)) == [
            ("Medium Frequency", 4, Decimal("4.3")),
            ("Low Frequency", 2, Decimal("0.5")),
        ]

    def test_customers_without_transactions_are_low_frequency(self, tables):
        customers, _, txns = tables
        assert rows_of(transaction_frequency(customers, txns.limit(0))) == [
            ("Low Frequency", 6, 0)
        ]


class TestInactivePlans:
    def test_worked_example(self, tables):
        assert rows_of(inactive_plans(*tables[1:], RUN_DATE)) == [
            (50, 5, "Savings", None, 1155),
            (10, 1, "Savings", date(2024, 2, 29), 366),
            (55, 5, "Investment", None, 366),
        ]

    def test_uses_last_inflow_even_if_it_predates_plan_creation(self, tables):
        _, plans, txns = tables
        plans = update_where(
            plans, "plan_id = 10", created_at="TIMESTAMP_NTZ '2025-01-01'"
        )
        assert rows_of(inactive_plans(plans, txns, RUN_DATE))[1][::4] == (10, 366)

    def test_future_inflow_clears_alert(self, tables):
        _, plans, txns = tables
        txns = update_where(txns, "txn_id = 't01'", txn_at="TIMESTAMP_NTZ '2026-01-01'")
        assert [row[0] for row in rows_of(inactive_plans(plans, txns, RUN_DATE))] == [
            50,
            55,
        ]

    def test_idle_days_threshold(self, tables):
        report = inactive_plans(*tables[1:], RUN_DATE, idle_days=364)
        assert [row[0] for row in rows_of(report)] == [50, 10, 55, 11, 54]

    def test_run_date_defaults_to_today(self, spark, tables):
        today = spark.sql("SELECT current_date()").first()[0]
        assert rows_of(inactive_plans(*tables[1:])) == rows_of(
            inactive_plans(*tables[1:], today)
        )


class TestLifetimeValue:
    def test_worked_example_rounds_half_cent_up(self, tables):
        customers, _, txns = tables
        assert rows_of(customer_lifetime_value(customers, txns, RUN_DATE)) == [
            (3, None, 1, 2, Decimal("3.00")),
            (2, "Bola Eze", 11, 10, Decimal("1.09")),
            (1, "Ada Obi", 24, 3, Decimal("0.77")),
            (4, "Dayo Musa", 0, 1, 0),
            (5, "Efe Ali", 38, 0, 0),
            (6, "Femi Ojo", -2, 2, 0),
        ]

    def test_value_is_zero_when_joined_at_is_null(self, tables):
        customers, _, txns = tables
        customers = update_where(customers, "customer_id = 1", joined_at="NULL")
        report = customer_lifetime_value(customers, txns, RUN_DATE)
        assert (1, "Ada Obi", None, 3, 0) in rows_of(report)

    def test_margin_and_horizon(self, tables):
        customers, _, txns = tables
        report = customer_lifetime_value(
            customers, txns, RUN_DATE, Decimal("0.025"), 36
        )
        expected = [Decimal("225.00"), Decimal("81.82"), Decimal("57.38")]
        assert [row[-1] for row in rows_of(report)[:3]] == expected


def test_non_inflow_rows_affect_only_frequency_report(spark, odd_dir):
    customers, plans, txns = read_tables(spark, odd_dir, *SNAPSHOT)
    full = map(rows_of, build_all_reports(customers, plans, txns))
    inflows_only = map(
        rows_of, build_all_reports(customers, plans, txns.filter("amount_minor > 0"))
    )
    assert [a == b for a, b in zip(full, inflows_only, strict=True)] == [
        True,
        False,
        True,
        True,
    ]


def test_reports_are_independent_of_partitioning(spark, odd_dir):
    tables = read_tables(spark, odd_dir, *SNAPSHOT)
    repartitioned = [df.repartition(5) for df in tables]
    assert list(map(rows_of, build_all_reports(*tables))) == list(
        map(rows_of, build_all_reports(*repartitioned))
    )


def test_later_run_date_never_clears_alerts(spark, odd_dir):
    _, plans, txns = read_tables(spark, odd_dir, *SNAPSHOT)
    current_alerts, later_alerts = (
        {
            row[0]
            for row in rows_of(inactive_plans(plans, txns, RUN_DATE + timedelta(days)))
        }
        for days in (0, 200)
    )
    assert current_alerts < later_alerts


def test_reports_prune_columns_push_down_filters_and_avoid_costly_operators(
    spark, odd_dir, capsys
):
    for report in build_all_reports(*read_tables(spark, odd_dir, *SNAPSHOT)):
        report.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Cartesian|NestedLoop|Expand|Window", plan)
        scans = re.findall(
            rf"{LEDGER.name}\.parquet\]\n(.*?ReadSchema: [^\n]*)", plan, re.DOTALL
        )
        assert scans
        for scan in scans:
            assert "txn_id" not in scan
            assert ("amount_minor" in scan) == ("GreaterThan(amount_minor,0)" in scan)
