"""Customer profile table that combines the metrics from the four main reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.frequency import owner_activity, default_frequency_tier
from stashlens.customers.holdings import funded_plan_counts
from stashlens.customers.value import estimated_clv
from stashlens.defaults import IDLE_DAYS
from stashlens.functions import rules
from stashlens.functions.money import to_major_units
from stashlens.plans.funding import with_activity
from stashlens.plans.inactivity import days_idle
from stashlens.sources.published import replace_table
from stashlens.sources.tables import SNAPSHOT, key_by_customer_id, read_tables
from stashlens.workspace import job_folder


def customer_profile(
    customers: DataFrame,
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Compute holdings, idle plans, deposits, tier and CLV per customer in two ledger scans."""
    is_inactive = rules.is_active() & (days_idle(run_date) > idle_days)
    holdings = (
        with_activity(plans, txns.filter(rules.is_inflow()))
        .groupBy("owner_id")
        .agg(*funded_plan_counts(), F.count_if(is_inactive).alias("inactive_count"))
    )
    count_cols = ("savings_count", "investment_count", "inactive_count")
    return (
        customers.join(key_by_customer_id(holdings), "customer_id", "left")
        .join(key_by_customer_id(owner_activity(txns)), "customer_id", "left")
        .select(
            "customer_id",
            *(F.zeroifnull(name).alias(name) for name in count_cols),
            to_major_units(F.zeroifnull("deposits_minor")).alias("total_deposits"),
            default_frequency_tier().alias("frequency_category"),
            estimated_clv(run_date),
        )
    )


def run_customer_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Publish the customer profile so that downstream teams do not need to query the ledger."""
    profile = customer_profile(
        *read_tables(spark, data_dir, *SNAPSHOT), run_date, idle_days
    )
    return replace_table(profile, job_folder(spark, output_dir, "customer_profile"))
