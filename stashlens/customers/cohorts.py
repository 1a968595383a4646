"""Cohort analysis of customers by sign-up month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.customers.holdings import funded_plan_counts
from stashlens.functions import rules
from stashlens.functions.dates import (
    last_month_index,
    days_between,
    start_of_day,
    month_index,
    month_start,
)
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.plans.funding import with_activity
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    SNAPSHOT,
    key_by_owner_id,
    read_tables,
)


def onboarding_funnel(
    customers: DataFrame, plans: DataFrame, txns: DataFrame
) -> DataFrame:
    """Count customers per cohort who opened a plan, funded one and funded both plan types.

    Also reports the median number of days from sign-up to first inflow.
    """
    funnel_progress = (
        with_activity(plans, txns.filter(rules.is_inflow()))
        .groupBy("owner_id")
        .agg(
            *funded_plan_counts(),
            F.bool_or("is_funded").alias("has_funded"),
            F.min("first_inflow_at").alias("first_inflow_at"),
        )
    )
    is_multi_product = (F.col("savings_count") > 0) & (F.col("investment_count") > 0)
    return (
        key_by_owner_id(customers)
        .join(funnel_progress, "owner_id", "left")
        .groupBy(month_start("joined_at").alias("join_month"))
        .agg(
            F.count("*").alias("joined"),
            F.count("has_funded").alias("opened"),
            F.count_if("has_funded").alias("funded"),
            F.count_if(is_multi_product).alias("multi_product"),
            # The exact median keeps one counter per distinct value. The values are whole days,
            # so memory use is bounded by the date range.
            F.median(days_between("first_inflow_at", "joined_at")).alias(
                "median_wait_days"
            ),
        )
    )


def cohort_retention(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute retention and deposits by cohort and months since sign-up, inactive ones included."""
    members = customers.filter(F.col("joined_at") < start_of_day(run_date)).select(
        F.col("customer_id").alias("owner_id"),
        month_start("joined_at").alias("join_month"),
    )
    # Deposits made before the sign-up month have a negative offset, so the final join drops them.
    activity = (
        txns.filter(rules.is_inflow_before(run_date))
        .groupBy("owner_id", month_index("txn_at").alias("month"))
        .agg(exact_sum(F.col("amount_minor")).alias("deposits_minor"))
        .join(members, "owner_id")
        .groupBy(
            "join_month",
            (F.col("month") - month_index("join_month")).alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active"),
            F.sum("deposits_minor").alias("deposits_minor"),
        )
    )
    offsets = F.sequence(
        F.lit(0), last_month_index(run_date) - month_index("join_month")
    )
    cohort_months = (
        members.groupBy("join_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month_offset", F.explode(offsets))
    )
    active_count = F.zeroifnull("active")
    deposits = F.zeroifnull("deposits_minor")
    cumulative_window = Window.partitionBy("join_month").orderBy("month_offset")
    return cohort_months.join(activity, ["join_month", "month_offset"], "left").select(
        "join_month",
        "month_offset",
        "cohort_size",
        active_count.alias("active_customers"),
        (active_count / F.col("cohort_size")).alias("retention"),
        to_major_units(deposits).alias("deposits"),
        to_major_units(F.sum(deposits).over(cumulative_window)).alias(
            "cumulative_deposits"
        ),
    )


def run_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel drop-off for each monthly cohort, from sign-up to funding both products."""
    return onboarding_funnel(*read_tables(spark, data_dir, *SNAPSHOT))


def run_cohort_retention(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report depositor retention over time for each monthly sign-up cohort."""
    return cohort_retention(*read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date)
