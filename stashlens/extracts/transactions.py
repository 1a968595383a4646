"""Transaction-level extracts and aggregates by time period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import MINOR_PER_MAJOR
from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between, start_of_day
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.sources.tables import LEDGER


def _direction() -> Column:
    return (
        F.when(rules.is_inflow(), "deposit")
        .when(rules.is_withdrawal(), "withdrawal")
        .when(F.col("amount_minor") == 0, "failed")
        .otherwise("unknown")
        .alias("direction")
    )


def _total_deposits() -> Column:
    return to_major_units(exact_sum(rules.inflow_amount())).alias("deposits")


def run_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger in its declared schema, for export to another format."""
    return LEDGER.read(spark, data_dir)


def run_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-facing transaction lines, with calendar dates and amounts in major units."""
    return LEDGER.read(spark, data_dir).select(
        "txn_id",
        F.col("owner_id").alias("customer_id"),
        F.to_date("txn_at").alias("txn_date"),
        to_major_units(F.col("amount_minor")).alias("amount"),
    )


def run_inflow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that the reports count as deposits."""
    return LEDGER.read(spark, data_dir).filter(rules.is_inflow())


def run_undated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with an amount but a null timestamp, which fall in no reporting period."""
    return LEDGER.read(spark, data_dir).filter(
        F.isnull("txn_at") & rules.all_not_null("amount_minor")
    )


def run_withdrawal_amounts(
    spark: SparkSession, data_dir: str, *, minor_per_major: int = MINOR_PER_MAJOR
) -> DataFrame:
    """List withdrawals as positive amounts in major units."""
    amount = -to_major_units(F.col("amount_minor"), minor_per_major)
    withdrawals = LEDGER.read(spark, data_dir).filter(rules.is_withdrawal())
    return withdrawals.select("txn_id", "plan_id", amount.alias("amount"))


def run_transaction_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction as deposit, withdrawal, failed or unknown."""
    return LEDGER.read(spark, data_dir).select("txn_id", _direction())


def run_settled_amounts(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each transaction's amount if it is dated before the run date, otherwise 0."""
    settled = F.when(
        F.col("txn_at") < start_of_day(run_date), F.col("amount_minor")
    ).otherwise(0)
    return LEDGER.read(spark, data_dir).select(
        "txn_id", to_major_units(settled).alias("settled")
    )


def run_plan_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (plan, payer) pairs among deposits."""
    return run_inflow_rows(spark, data_dir).select("plan_id", "owner_id").distinct()


def run_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per calendar month and direction."""
    month_cols = [
        F.year("txn_at").alias("tx_year"),
        F.month("txn_at").alias("tx_month"),
    ]
    txns = LEDGER.read(spark, data_dir)
    return txns.groupBy(*month_cols, _direction()).agg(F.count("*").alias("txn_count"))


def run_daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deposits by day."""
    day = F.to_date("txn_at").alias("txn_date")
    return run_inflow_rows(spark, data_dir).groupBy(day).agg(_total_deposits())


def run_deposit_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum deposits by month of year, across all years."""
    by_month = run_inflow_rows(spark, data_dir).groupBy(
        F.month("txn_at").alias("tx_month")
    )
    return by_month.agg(F.count("*").alias("inflow_count"), _total_deposits())


def run_ledger_freshness(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report the ledger's lag in days and the number of rows dated on or after the run date."""
    is_past = F.col("txn_at") < start_of_day(run_date)
    latest_txn_at = F.max(F.when(is_past, F.col("txn_at")))
    return LEDGER.read(spark, data_dir).agg(
        as_of_date(run_date).alias("run_date"),
        days_between(as_of_date(run_date), latest_txn_at).alias("days_behind"),
        F.count_if(~is_past).alias("post_dated_count"),
    )
