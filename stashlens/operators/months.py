"""Count distinct calendar months per group with bitmaps, to avoid shuffling one row per month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.functions.dates import month_index


def aggregate_with_active_months(
    txns: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column],
    months: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with additive aggregates and exact active-month counts.

    ``totals`` maps output columns to additive aggregates, such as counts or sums. ``months`` maps
    output columns to predicates; each yields the number of distinct calendar months with a
    matching row. Undated rows count as one additional month.

    Months are encoded as bits in 64-bit bitmaps, so years of history reduce to one or two rows per
    group before the first shuffle.
    """
    month = F.col("_month")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.zeroifnull(month).bitwiseAND(63)
    )
    bitmaps = (
        txns.withColumn("_month", month_index("txn_at"))
        .groupBy(*by, F.shiftright(month, 6))
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            *(
                F.bit_or(F.when(predicate, mask)).alias(name)
                for name, predicate in months.items()
            ),
        )
    )
    return bitmaps.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(F.zeroifnull(F.sum(F.bit_count(name))).alias(name) for name in months),
    )
