"""Customer transaction frequency.

A rate is the number of transactions per active month (a month with at least one transaction). All
transactions count regardless of amount, and an owner's undated transactions form one extra month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import HIGH_RATE, MEDIUM_RATE
from stashlens.functions import rules
from stashlens.functions.money import safe_divide, ledger_sum
from stashlens.operators.months import aggregate_with_active_months
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    key_by_owner_id,
    read_as_stored,
    read_tables,
)


def per_month(count: str = "txn_count", months: str = "active_months") -> Column:
    """Return ``count`` divided by ``months`` to six decimal places; 0 if either is null or zero."""
    return safe_divide(F.col(count), F.col(months), places=6).cast("decimal(25,6)")


def default_frequency_tier(
    count: str = "txn_count", months: str = "active_months"
) -> Column:
    """Return the frequency tier under the default thresholds, for reports that omit the rate."""
    return rules.frequency_tier(F.when(F.col(months) > 0, F.col(count) / F.col(months)))


def owner_activity(txns: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per owner. Spark prunes any unused columns."""
    return aggregate_with_active_months(
        txns,
        ["owner_id"],
        totals={
            "txn_count": F.count("*"),
            "inflow_count": F.count_if(rules.is_inflow()),
            "deposits_minor": ledger_sum(txns, rules.inflow_amount()),
        },
        months={"active_months": F.lit(True), "inflow_months": rules.is_inflow()},
    )


def monthly_activity(txns: DataFrame) -> DataFrame:
    """Count transactions per owner and calendar month. Undated ones have a null year and month."""
    return txns.groupBy(
        "owner_id",
        F.year("txn_at").alias("tx_year"),
        F.month("txn_at").alias("tx_month"),
    ).agg(F.count("*").alias("txn_count"))


def monthly_rate(txns: DataFrame) -> DataFrame:
    """Return the active month count and rate per ledger owner, including unknown customers."""
    return owner_activity(txns).select(
        "owner_id", "active_months", per_month().alias("rate")
    )


def frequency_segments(
    customers: DataFrame,
    txns: DataFrame,
    high: float = HIGH_RATE,
    medium: float = MEDIUM_RATE,
) -> DataFrame:
    """Return each customer's rate and tier. Customers with no transactions have a rate of 0."""
    return (
        key_by_owner_id(customers)
        .join(monthly_rate(txns), "owner_id", "left")
        .select(
            "owner_id",
            F.zeroifnull("active_months").alias("active_months"),
            F.zeroifnull("rate").alias("rate"),
            rules.frequency_tier(F.col("rate"), high, medium).alias(
                "frequency_category"
            ),
        )
    )


def transaction_frequency(
    customers: DataFrame,
    txns: DataFrame,
    high: float = HIGH_RATE,
    medium: float = MEDIUM_RATE,
) -> DataFrame:
    """Return the customer count and unweighted mean rate per tier, highest tier first."""
    mean_rate = safe_divide(F.sum("rate"), F.count("*"), places=1).cast("decimal(20,1)")
    return (
        frequency_segments(customers, txns, high, medium)
        .groupBy("frequency_category")
        .agg(
            F.count("*").alias("customer_count"),
            mean_rate.alias("avg_transactions_per_month"),
        )
        # At most three rows remain, so sort them in a single partition to avoid another shuffle.
        .coalesce(1)
        .orderBy(rules.label_sort_key(F.col("frequency_category"), rules.TIERS))
    )


def run_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's transactions by month."""
    return monthly_activity(LEDGER.read(spark, data_dir))


def run_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's mean number of transactions per active month."""
    return monthly_rate(LEDGER.read(spark, data_dir))


def run_frequency_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    high: float = HIGH_RATE,
    medium: float = MEDIUM_RATE
) -> DataFrame:
    """Assign each customer a frequency tier for targeting."""
    return frequency_segments(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), high, medium
    )


def run_transaction_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    high: float = HIGH_RATE,
    medium: float = MEDIUM_RATE
) -> DataFrame:
    """Report the size and mean monthly rate of the high, medium and low frequency tiers."""
    return transaction_frequency(
        *read_as_stored(spark, data_dir, CUSTOMERS, LEDGER), high, medium
    )
