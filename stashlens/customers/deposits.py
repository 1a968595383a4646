"""Deposit aggregates per owner. Deposits are attributed to the payer, not the plan's owner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.defaults import MINOR_PER_MAJOR
from stashlens.functions import rules
from stashlens.functions.dates import month_start
from stashlens.functions.money import (
    get_decimal_scale,
    exact_sum,
    ledger_sum,
    to_major_units,
)
from stashlens.sources.tables import CUSTOMERS, LEDGER, key_by_owner_id, read_tables


def inflow_totals(txns: DataFrame) -> DataFrame:
    """Aggregate inflows by owner into ``inflow_count`` and their exact sum, ``deposits_minor``."""
    return (
        txns.filter(rules.is_inflow())
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("inflow_count"),
            ledger_sum(txns, F.col("amount_minor")).alias("deposits_minor"),
        )
    )


def inflow_stats(txns: DataFrame, minor_per_major: int = MINOR_PER_MAJOR) -> DataFrame:
    """Return each owner's inflow count, total and mean in major units. Null owners form one row."""
    scale = get_decimal_scale(txns, "amount_minor")
    total = to_major_units(F.col("deposits_minor"), minor_per_major, scale)
    return inflow_totals(txns).select(
        "owner_id",
        "inflow_count",
        total.alias("total_deposits"),
        (total.cast("double") / F.col("inflow_count")).alias("avg_inflow"),
    )


def deposit_totals(
    txns: DataFrame, minor_per_major: int = MINOR_PER_MAJOR
) -> DataFrame:
    """Return each owner's inflow total in major units, including inflows to unknown plans."""
    return inflow_stats(txns, minor_per_major).select("owner_id", "total_deposits")


def top_depositors_monthly(
    customers: DataFrame, txns: DataFrame, places: int = 10
) -> DataFrame:
    """Return each month's top ``places`` depositors and their share of all customers' deposits."""
    owners = key_by_owner_id(customers).select(
        "owner_id", rules.full_name().alias("name")
    )
    monthly_deposits = (
        txns.filter(rules.is_inflow() & rules.all_not_null("txn_at"))
        .groupBy(month_start("txn_at").alias("txn_month"), "owner_id")
        .agg(exact_sum(F.col("amount_minor")).alias("deposits_minor"))
        .join(owners, "owner_id", "left_semi")
    )
    # Spark pushes the rank limit below the shuffle, so no single task receives a whole month.
    rank_window = Window.partitionBy("txn_month").orderBy(
        F.desc("deposits_minor"), "owner_id"
    )
    top_depositors = monthly_deposits.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    totals = monthly_deposits.groupBy("txn_month").agg(
        F.sum("deposits_minor").alias("month_minor")
    )
    # Safe to broadcast: there are at most `places` rows per calendar month.
    return owners.join(
        F.broadcast(top_depositors.join(totals, "txn_month")), "owner_id"
    ).select(
        "txn_month",
        "place",
        "owner_id",
        "name",
        to_major_units(F.col("deposits_minor")).alias("deposits"),
        (F.col("deposits_minor").cast("double") / F.col("month_minor")).alias(
            "month_share"
        ),
    )


def run_inflow_stats(
    spark: SparkSession, data_dir: str, *, minor_per_major: int = MINOR_PER_MAJOR
) -> DataFrame:
    """Compute the count, total and mean of each owner's deposits."""
    return inflow_stats(LEDGER.read(spark, data_dir), minor_per_major)


def run_deposit_totals(
    spark: SparkSession, data_dir: str, *, minor_per_major: int = MINOR_PER_MAJOR
) -> DataFrame:
    """Compute each owner's lifetime deposit total."""
    return deposit_totals(LEDGER.read(spark, data_dir), minor_per_major)


def run_top_depositors_monthly(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each month's top depositors to measure deposit concentration."""
    return top_depositors_monthly(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), places
    )
