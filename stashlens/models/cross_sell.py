"""Predict the probability that a savings-only customer funds an investment plan within a year."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between, start_of_day
from stashlens.models import backtest
from stashlens.models.backtest import YEAR, BacktestResult
from stashlens.models.store import StoredModel
from stashlens.sources.tables import SNAPSHOT, key_by_customer_id, read_tables
from stashlens.workspace import job_folder


def build_cross_sell_examples(
    customers: DataFrame, plans: DataFrame, txns: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and labels for customers who had funded only savings plans at the cutoff.

    Inflows are attributed to the plan's owner. Features use only plans created before the cutoff.
    """
    eligible_plans = key_by_customer_id(
        plans.filter(rules.is_savings() | rules.is_investment())
    )
    created_before_cutoff = F.col("created_at") < start_of_day(cutoff)
    paid_before = F.col("inflows") > 0
    paid_after = F.col("paid_after")
    savers = (
        txns.filter(rules.is_inflow_before(cutoff + YEAR))
        .groupBy("plan_id")
        .agg(
            *backtest.history_aggregates(cutoff),
            F.bool_or(backtest.in_year_from(cutoff)).alias("paid_after"),
        )
        .join(eligible_plans, "plan_id")
        .groupBy("customer_id")
        .agg(
            *backtest.merge_history_aggregates(counts=created_before_cutoff),
            F.bool_or(paid_before & rules.is_savings()).alias("saved"),
            F.bool_or(paid_before & rules.is_investment()).alias("invested"),
            F.bool_or(paid_after & rules.is_investment()).alias("converted"),
        )
        .filter(F.col("saved") & ~F.col("invested"))
    )
    plan_age = days_between(as_of_date(cutoff), "created_at")
    holdings = (
        eligible_plans.filter(created_before_cutoff)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("plans"),
            F.min(plan_age).alias("newest_plan_days"),
            F.min(F.when(rules.is_investment(), plan_age)).alias(
                "newest_investment_days"
            ),
        )
    )
    examples = savers.join(holdings, "customer_id", "left").join(
        customers, "customer_id", "left_semi"
    )
    features = _features()
    return backtest.with_features(examples, features).select(
        "customer_id", *features, "converted"
    )


def _features() -> dict[str, Column]:
    return {
        **backtest.history_features(),
        "log_plans": F.log1p("plans"),
        "log_newest_plan": F.log("newest_plan_days"),
        "fresh_investment_plan": F.exp(-F.col("newest_investment_days") / 30),
    }


def cross_sell_propensity(
    customers: DataFrame, plans: DataFrame, txns: DataFrame, cutoff: date
) -> BacktestResult:
    """Fit a logistic regression on pre-cutoff history and predict each saver's ``propensity``."""
    known_plans = plans.filter(
        ~(F.col("created_at") >= start_of_day(cutoff)).eqNullSafe(True)
    )

    def build_examples(as_of: date) -> DataFrame:
        # Prevent leakage: training labels must also exclude plans created on or after the cutoff.
        return build_cross_sell_examples(
            customers, plans if as_of == cutoff else known_plans, txns, as_of
        )

    return backtest.backtest_classifier(
        build_examples,
        cutoff,
        list(_features()),
        outcome="converted",
        score="propensity",
    )


def run_cross_sell_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Train and save the cross-sell model; return its scores for the year before the run date."""
    cutoff = (run_date or date.today()) - YEAR
    result = cross_sell_propensity(*read_tables(spark, data_dir, *SNAPSHOT), cutoff)
    stored_model = StoredModel(
        spark, job_folder(spark, output_dir, "cross_sell_propensity")
    )
    stored_model.save(result.model, result.measures)
    return result.scores
