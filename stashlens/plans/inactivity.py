"""Inactivity metrics for active plans, based on days since the last inflow."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import IDLE_DAYS
from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between
from stashlens.functions.money import to_major_units
from stashlens.plans.funding import with_activity
from stashlens.sources.tables import LEDGER, PLANS, read_as_stored, read_tables

# Inclusive upper bound on idle days for each aging band. Longer gaps are "long_inactive".
AGING_BANDS = {"current": 90, "slowing": 335, "due": 365, "inactive": 730}


def idle_since() -> Column:
    """Return a plan's last inflow time (even if before creation), or else its creation time."""
    return F.coalesce("last_inflow_at", "created_at")


def days_idle(run_date: date | None) -> Column:
    """Return the signed number of calendar days from ``idle_since`` to the run date."""
    return days_between(as_of_date(run_date), idle_since())


def last_inflow(txns: DataFrame) -> DataFrame:
    """Return each funded plan's latest inflow time, or null if no inflow has a timestamp."""
    inflows = txns.filter(rules.is_inflow() & rules.all_not_null("plan_id"))
    return inflows.groupBy("plan_id").agg(F.max("txn_at").alias("last_inflow_at"))


def active_plans(plans: DataFrame) -> DataFrame:
    """Return open savings and investment plans with their product type."""
    return plans.filter(rules.is_active()).select(
        "plan_id", "owner_id", rules.plan_type().alias("type"), "created_at"
    )


def plan_inactivity(
    plans: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return each active plan's latest inflow time and idle days (null if it has no dates)."""
    return (
        active_plans(plans)
        .join(last_inflow(txns), "plan_id", "left")
        .withColumn("inactivity_days", days_idle(run_date))
        .drop("created_at")
    )


def inactive_plans(
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return active plans idle for more than ``idle_days``, longest idle first."""
    return (
        plan_inactivity(plans, txns, run_date)
        .filter(F.col("inactivity_days") > idle_days)
        .select(
            "plan_id",
            "owner_id",
            "type",
            F.to_date("last_inflow_at").alias("last_transaction_date"),
            "inactivity_days",
        )
        .orderBy(F.desc("inactivity_days"), "plan_id")
    )


def inactivity_aging(
    plans: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Aggregate plan count, owner count and total balance by product and aging band."""
    inactivity_days = days_idle(run_date)
    band = F.when(inactivity_days.isNull(), "undated")
    for band_name, max_days in AGING_BANDS.items():
        band = band.when(inactivity_days <= max_days, band_name)
    return (
        with_activity(active_plans(plans), txns)
        .groupBy("type", band.otherwise("long_inactive").alias("band"))
        .agg(
            F.count("*").alias("plan_count"),
            F.count_distinct("owner_id").alias("owner_count"),
            to_major_units(F.zeroifnull(F.sum("balance_minor"))).alias("balance"),
        )
    )


def run_last_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest inflow time for each funded plan."""
    return last_inflow(LEDGER.read(spark, data_dir))


def run_active_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plans monitored by the inactivity alert."""
    return active_plans(PLANS.read(spark, data_dir))


def run_plan_inactivity(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report idle days for every active plan, for evaluating other inactivity thresholds."""
    return plan_inactivity(*read_tables(spark, data_dir, PLANS, LEDGER), run_date)


def run_inactive_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Report the active plans that have stopped receiving deposits, longest idle first."""
    return inactive_plans(
        *read_as_stored(spark, data_dir, PLANS, LEDGER), run_date, idle_days
    )


def run_inactivity_aging(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report how much of the portfolio is slowing, near the alert threshold or long inactive."""
    return inactivity_aging(*read_tables(spark, data_dir, PLANS, LEDGER), run_date)
