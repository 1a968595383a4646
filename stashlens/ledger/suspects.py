"""Detection of duplicate and outlier deposits that inflate totals and lifetime value."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import interval_literal
from stashlens.functions.money import to_major_units
from stashlens.operators.ordered import OrderedGroups, lead, lag, running_max
from stashlens.operators.quantiles import cumulative_distribution, quantile
from stashlens.operators.skew import find_hot_keys_from_counts, salted_lookup_join
from stashlens.sources.tables import LEDGER
from stashlens.workspace import materialize

DUPLICATE_WINDOW_SECONDS = 120
MIN_INFLOWS = 8
OUTLIER_FACTOR = Decimal(10)


def double_posting_review(
    txns: DataFrame, within_seconds: int = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return inflows at most ``within_seconds`` after another with the same plan, owner and amount.

    Consecutive duplicates form a chain, which may span more than ``within_seconds``. Each duplicate
    references the first transaction in its chain.
    """
    match_keys = ["plan_id", "owner_id", "amount_minor"]
    inflows = txns.filter(
        rules.is_inflow() & rules.all_not_null("plan_id", "owner_id", "txn_at")
    )
    txn_at = F.col("txn_at")
    max_gap = interval_literal(timedelta(seconds=within_seconds))
    is_duplicate = rules.all_not_null("previous_at") & (
        txn_at <= F.col("previous_at") + max_gap
    )
    next_is_duplicate = F.col("next_at") <= txn_at + max_gap
    # Counting an unfiltered Parquet table is cheap because it reads no column data.
    chained_inflows = materialize(
        OrderedGroups.of(inflows, match_keys, ["txn_at", "txn_id"], about=txns.count())
        .with_columns(previous_at=lag(txn_at), next_at=lead(txn_at))
        .rows()
        .filter(is_duplicate | next_is_duplicate)
    )
    return (
        OrderedGroups.of(chained_inflows, match_keys, ["txn_at", "txn_id"])
        .with_columns(
            chain_start=running_max(F.when(~is_duplicate, F.struct("txn_at", "txn_id")))
        )
        .rows()
        .filter(is_duplicate)
        .select(
            "txn_id",
            F.col("chain_start.txn_id").alias("original_txn_id"),
            "plan_id",
            "owner_id",
            to_major_units(F.col("amount_minor")).alias("amount"),
        )
    )


def unusual_deposits(
    txns: DataFrame, min_inflows: int = MIN_INFLOWS, factor: Decimal = OUTLIER_FACTOR
) -> DataFrame:
    """Return inflows above ``factor`` times their owner's exact lower median.

    Owners with fewer than ``min_inflows`` inflows are skipped. The first pass counts each owner's
    amounts to compute medians and detect hot keys. The second compares each inflow to its median.
    """
    amount = F.col("amount_minor")
    median = F.col("usual_minor")
    threshold = median * F.lit(Decimal(str(factor)))
    inflows = txns.filter(rules.is_inflow() & rules.all_not_null("owner_id"))
    inflows = inflows.select("txn_id", "owner_id", "amount_minor")
    medians = materialize(
        cumulative_distribution(inflows, ["owner_id"], "amount_minor")
        .filter(F.col("group_rows") >= min_inflows)
        .groupBy("owner_id", "group_rows")
        .agg(
            quantile(amount, Fraction(1, 2)).alias("usual_minor"),
            F.max(amount).alias("largest"),
        )
        .filter(F.col("largest") > threshold)
    )
    hot_keys = find_hot_keys_from_counts(medians, "owner_id", "group_rows")
    return (
        salted_lookup_join(inflows, medians, "owner_id", "inner", hot_keys)
        .filter(amount > threshold)
        .select(
            "txn_id",
            "owner_id",
            to_major_units(amount).alias("amount"),
            to_major_units(median).alias("usual_amount"),
        )
    )


def run_double_posting_review(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = DUPLICATE_WINDOW_SECONDS,
) -> DataFrame:
    """List suspected duplicate deposits posted under a different transaction ID."""
    return double_posting_review(LEDGER.read(spark, data_dir), within_seconds)


def run_unusual_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    min_inflows: int = MIN_INFLOWS,
    factor: Decimal = OUTLIER_FACTOR,
) -> DataFrame:
    """List outlier deposits that far exceed their owner's median deposit."""
    return unusual_deposits(LEDGER.read(spark, data_dir), min_inflows, factor)
