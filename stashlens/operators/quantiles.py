"""Exact quantiles for groups of any size. Spark's built-ins buffer a group in one task's memory."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.operators.ordered import OrderedGroups, group_sum, running_sum
from stashlens.workspace import materialize


def cumulative_distribution(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct non-null value.

    ``rows_at`` is the value's frequency, ``rows_through`` its cumulative frequency, and
    ``group_rows`` the number of non-null values in the group.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    counts = materialize(
        non_null.groupBy(*by, value_col).agg(F.count("*").alias("rows_at"))
    )
    frequency = F.col("rows_at")
    return (
        OrderedGroups.of(counts, by, [value_col])
        .with_columns(
            rows_through=running_sum(frequency), group_rows=group_sum(frequency)
        )
        .rows()
    )


def quantile(value: Column, q: Fraction) -> Column:
    """Aggregate a ``cumulative_distribution`` to the smallest value whose CDF is at least ``q``."""
    meets_threshold = (
        F.col("rows_through") * q.denominator >= F.col("group_rows") * q.numerator
    )
    return F.min(F.when(meets_threshold, value))
