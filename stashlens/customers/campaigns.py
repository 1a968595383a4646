"""Customer lists and scores for marketing."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import IDLE_DAYS
from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between
from stashlens.functions.money import MONEY, exact_sum, to_major_units
from stashlens.operators.quantiles import cumulative_distribution, quantile
from stashlens.plans.funding import with_activity
from stashlens.plans.inactivity import active_plans, days_idle
from stashlens.sources.delimited import read_delimited, write_delimited
from stashlens.sources.published import publish
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    SNAPSHOT,
    key_by_customer_id,
    read_tables,
)
from stashlens.workspace import job_folder, materialize

SCORE_LEVELS = 5


def dormant_customers(
    customers: DataFrame,
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return customers whose active plans are all idle, sorted by remaining balance descending.

    A plan with neither an inflow date nor a creation date cannot be classified as idle, so its
    owner is excluded.
    """
    inactivity_days = days_idle(run_date)
    dormant_owners = (
        with_activity(active_plans(plans), txns)
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("plan_count"),
            F.count_if(inactivity_days > idle_days).alias("idle_count"),
            F.min(inactivity_days).alias("inactivity_days"),
            to_major_units(F.zeroifnull(F.sum("balance_minor"))).alias("idle_balance"),
        )
        .filter(F.col("idle_count") == F.col("plan_count"))
    )
    return _sort_by_balance_desc(
        customers.join(key_by_customer_id(dormant_owners), "customer_id").select(
            "customer_id",
            rules.full_name().alias("name"),
            "plan_count",
            "inactivity_days",
            "idle_balance",
        )
    )


def _sort_by_balance_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("idle_balance"), "customer_id")


def rfm_segments(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Score depositors from 1 (worst quintile) to 5 on recency, frequency and monetary value.

    A score is 1 plus the number of exact quintile thresholds that the customer exceeds, so ties
    get the same score and the customer rows never need to be sorted.
    """
    depositors = materialize(
        key_by_customer_id(txns.filter(rules.is_inflow_before(run_date)))
        .groupBy("customer_id")
        .agg(
            days_between(as_of_date(run_date), F.max("txn_at")).alias("recency_days"),
            F.count("*").alias("inflow_count"),
            to_major_units(exact_sum(F.col("amount_minor"))).alias("total_deposits"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("inflow_count"),
        "m_score": F.col("total_deposits"),
    }
    thresholds = _compute_score_thresholds(depositors, metrics)
    return depositors.withColumns(
        {
            score: sum(
                ((metric > t).cast("int") for t in thresholds.get(score, [])), F.lit(1)
            )
            for score, metric in metrics.items()
        }
    )


def _compute_score_thresholds(
    depositors: DataFrame, metrics: dict[str, Column]
) -> dict[str, list]:
    """Return the quantile thresholds per score, or an empty dict if there are no depositors."""
    unpivoted = depositors.select(
        *(metric.cast(MONEY).alias(score) for score, metric in metrics.items())
    ).unpivot([], list(metrics), "score", "merit")
    probabilities = (Fraction(level, SCORE_LEVELS) for level in range(1, SCORE_LEVELS))
    thresholds = F.array(
        *(quantile(F.col("merit"), probability) for probability in probabilities)
    )
    return dict(
        cumulative_distribution(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(thresholds)
        .collect()
    )


def run_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Export dormant customers to CSV for win-back campaigns and return the reloaded export."""
    dormant_df = dormant_customers(
        *read_tables(spark, data_dir, *SNAPSHOT), run_date, idle_days
    )
    export_dir = job_folder(spark, output_dir, "dormant_customers")
    publish(spark, export_dir, lambda path: write_delimited(dormant_df, path))
    return _sort_by_balance_desc(read_delimited(spark, export_dir, dormant_df.schema))


def run_rfm_segments(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Score each depositor on recency, frequency and monetary value (RFM)."""
    return rfm_segments(*read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date)
