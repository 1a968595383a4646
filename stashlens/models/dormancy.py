"""Predict the risk that a recently funded plan receives no inflows in the next year."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import start_of_day
from stashlens.functions.money import MONEY, to_major_units
from stashlens.models import backtest
from stashlens.models.backtest import YEAR, BacktestResult
from stashlens.models.store import StoredModel
from stashlens.plans.funding import with_activity
from stashlens.plans.inactivity import active_plans
from stashlens.sources.tables import LEDGER, PLANS, read_tables
from stashlens.workspace import job_folder, materialize


def dormancy_examples(plans: DataFrame, txns: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for plans funded in the year before the cutoff.

    Archived, deleted and status flags are ignored: they are stored as of today, not the cutoff.
    """
    went_dormant = F.count_if(backtest.in_year_from(cutoff)) == 0
    examples = (
        txns.filter(rules.is_inflow_before(cutoff + YEAR))
        .groupBy("plan_id")
        .agg(*backtest.history_aggregates(cutoff), went_dormant.alias("went_dormant"))
        .filter(F.col("days_since_last") <= YEAR.days)
        .join(plans.filter(rules.is_savings() | rules.is_investment()), "plan_id")
    )
    features = _features()
    return backtest.with_features(examples, features).select(
        "plan_id", *features, "went_dormant"
    )


def _features() -> dict[str, Column]:
    return {**backtest.history_features(), "invests": rules.is_investment()}


def dormancy_risk_model(
    plans: DataFrame, txns: DataFrame, cutoff: date
) -> BacktestResult:
    """Fit a logistic regression on pre-cutoff history and predict each plan's ``risk``."""
    build_examples = partial(dormancy_examples, plans, txns)
    return backtest.backtest_classifier(
        build_examples, cutoff, list(_features()), outcome="went_dormant", score="risk"
    )


def build_dormancy_watchlist(
    plans: DataFrame,
    txns: DataFrame,
    run_date: date,
    model: PipelineModel | None = None,
) -> DataFrame:
    """Rank active, recently funded plans by expected dormant balance, in descending order.

    If no model is given, one is fitted on the year ending at the run date.
    """
    if model is None:
        training = materialize(dormancy_examples(plans, txns, run_date - YEAR))
        model = backtest.fit_classifier(
            training, list(_features()), "went_dormant", "risk"
        )
    past_txns = txns.filter(F.col("txn_at") < start_of_day(run_date))
    risk_scores = model.transform(dormancy_examples(plans, past_txns, run_date)).select(
        "plan_id", "risk"
    )
    balance = to_major_units(F.col("balance_minor"))
    balance_at_risk = F.col("risk") * F.greatest(balance, F.lit(0))
    return (
        with_activity(active_plans(plans), past_txns)
        .join(risk_scores, "plan_id")
        .withColumns(
            {"balance": balance, "balance_at_risk": balance_at_risk.cast(MONEY)}
        )
        .select("plan_id", "owner_id", "type", "risk", "balance", "balance_at_risk")
        .orderBy(F.desc("balance_at_risk"), "plan_id")
    )


def run_dormancy_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Train and save the dormancy model; return its scores for the year before the run date."""
    cutoff = (run_date or date.today()) - YEAR
    result = dormancy_risk_model(*read_tables(spark, data_dir, PLANS, LEDGER), cutoff)
    stored_model = StoredModel(
        spark, job_folder(spark, output_dir, "dormancy_risk_model")
    )
    stored_model.save(result.model, result.measures)
    return result.scores


def run_dormancy_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """List at-risk plans for outreach, up to a year before the inactivity alert would flag them."""
    model = StoredModel(spark, model_dir).load() if model_dir else None
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    return build_dormancy_watchlist(plans, txns, run_date or date.today(), model)
