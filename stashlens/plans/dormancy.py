"""Dormancy analysis based on gaps between inflows over a plan's full history.

Windows run over daily aggregates, so even the busiest plan's partition has only thousands of rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.defaults import IDLE_DAYS
from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.sources.tables import LEDGER, PLANS, read_tables


def inflow_gaps(txns: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return one row per plan and inflow date, with the gap to the next inflow or the run date."""
    plan_window = Window.partitionBy("plan_id").orderBy("last_inflow_date")
    next_inflow_date = F.lead("last_inflow_date").over(plan_window)
    gap_end = F.coalesce(next_inflow_date, as_of_date(run_date))
    return (
        txns.filter(rules.is_inflow_before(run_date) & rules.all_not_null("plan_id"))
        .groupBy("plan_id", F.to_date("txn_at").alias("last_inflow_date"))
        .agg(exact_sum(F.col("amount_minor")).alias("deposits_minor"))
        .select(
            "plan_id",
            "last_inflow_date",
            days_between(gap_end, "last_inflow_date").alias("idle_days"),
            next_inflow_date.alias("revived_on"),
            to_major_units(F.lead("deposits_minor").over(plan_window)).alias(
                "revival_deposits"
            ),
        )
    )


def dormancy_spells(
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return gaps longer than ``idle_days`` for known plans. ``revived_on`` is null if ongoing."""
    dormant_periods = inflow_gaps(txns, run_date).filter(F.col("idle_days") > idle_days)
    return dormant_periods.join(plans, "plan_id", "left_semi")


def plan_survival_curve(
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Compute each product's Kaplan-Meier curve of days from first inflow to first inactivity.

    A plan that has not gone inactive by the run date is censored on that date.
    """
    lapse_date = F.when(
        F.col("idle_days") > idle_days, F.date_add("last_inflow_date", idle_days + 1)
    )
    lifetimes = (
        inflow_gaps(txns, run_date)
        .groupBy("plan_id")
        .agg(
            F.min("last_inflow_date").alias("began_on"),
            F.min(lapse_date).alias("lapsed_on"),
        )
    )
    duration = days_between(F.coalesce("lapsed_on", as_of_date(run_date)), "began_on")
    counts_by_duration = (
        plans.filter(rules.is_savings() | rules.is_investment())
        .join(lifetimes, "plan_id")
        .groupBy(rules.plan_type().alias("type"), duration.alias("duration_days"))
        .agg(F.count("*").alias("ended"), F.count("lapsed_on").alias("lapsed"))
    )
    type_window = Window.partitionBy("type")
    at_risk = F.sum("ended").over(type_window.orderBy(F.desc("duration_days")))
    survival_rate = 1 - F.col("lapsed") / F.col("at_risk")
    return counts_by_duration.withColumn("at_risk", at_risk).select(
        "type",
        "duration_days",
        "at_risk",
        "lapsed",
        (F.col("ended") - F.col("lapsed")).alias("censored"),
        F.product(survival_rate)
        .over(type_window.orderBy("duration_days"))
        .alias("survival"),
    )


def run_dormancy_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """List every dormant period, with any deposits that reactivated the plan."""
    return dormancy_spells(
        *read_tables(spark, data_dir, PLANS, LEDGER), run_date, idle_days
    )


def run_plan_survival_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Estimate how long a funded plan of each product keeps receiving deposits."""
    return plan_survival_curve(
        *read_tables(spark, data_dir, PLANS, LEDGER), run_date, idle_days
    )
