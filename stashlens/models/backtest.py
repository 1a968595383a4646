"""Shared feature engineering, training and evaluation for the year-ahead models.

A backtest has two cutoffs, a year apart. The model is trained on features as of the earlier cutoff
and outcomes from the year between the two. It then scores examples using features as of the later
cutoff, and the following year is held out for evaluation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.functions.dates import as_of_date, days_between
from stashlens.models.store import Metrics
from stashlens.session import run_concurrently
from stashlens.sources.literals import from_rows
from stashlens.workspace import materialize

YEAR = timedelta(days=365)
LOOKBACK_DAYS = (30, 90, 180, 365)


@dataclass(frozen=True)
class BacktestResult:
    """A fitted model, its scores at the cutoff with actual outcomes, and its evaluation metrics."""

    model: PipelineModel
    scores: DataFrame
    measures: Metrics


def days_before(cutoff: date) -> Column:
    """Return a transaction's age in days: 1 the day before the cutoff, 0 or less from then on."""
    return days_between(as_of_date(cutoff), "txn_at")


def in_year_from(cutoff: date) -> Column:
    return days_before(cutoff).between(1 - YEAR.days, 0)


def history_aggregates(cutoff: date) -> list[Column]:
    """Return aggregate expressions that include only inflows before the cutoff."""
    age = F.when(days_before(cutoff) > 0, days_before(cutoff))
    return [
        F.min(age).alias("days_since_last"),
        F.max(age).alias("days_since_first"),
        F.count(age).alias("inflows"),
        *(F.count_if(age <= days).alias(f"inflows_{days}") for days in LOOKBACK_DAYS),
        F.sum(F.when(age.isNotNull(), F.log("amount_minor"))).alias("log_amounts"),
    ]


def merge_history_aggregates(counts: Column) -> list[Column]:
    """Roll up the ``history_aggregates`` columns over rows matching the predicate ``counts``."""
    sum_cols = [
        "inflows",
        *(f"inflows_{days}" for days in LOOKBACK_DAYS),
        "log_amounts",
    ]
    agg_funcs = {
        "days_since_last": F.min,
        "days_since_first": F.max,
        **dict.fromkeys(sum_cols, F.sum),
    }
    return [
        agg_func(F.when(counts, F.col(name))).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def history_features() -> dict[str, Column]:
    """Derive features from ``history_aggregates``, using log scales because of their long tails."""
    avg_gap_days = (F.col("days_since_first") - F.col("days_since_last") + 30) / (
        F.col("inflows") + 1
    )
    missed_deposits = F.col("days_since_last") / avg_gap_days
    return {
        "log_recency": F.log("days_since_last"),
        "years_idle": F.least(F.col("days_since_last") / YEAR.days, F.lit(1.0)),
        "log_age": F.log("days_since_first"),
        "log_inflows": F.log1p("inflows"),
        **{f"log_inflows_{days}": F.log1p(f"inflows_{days}") for days in LOOKBACK_DAYS},
        "log_missed_deposits": F.log1p(missed_deposits),
        "on_schedule": F.exp(-missed_deposits / 3),
        "log_size": F.try_divide("log_amounts", "inflows"),
    }


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the features as double columns, filling nulls from missing history with 0."""
    return df.withColumns(
        {name: F.zeroifnull(value.cast("double")) for name, value in features.items()}
    )


def build_train_test_sets(
    build_examples: Callable[[date], DataFrame], cutoff: date
) -> list[DataFrame]:
    """Materialize the training and test sets so that fitting does not rescan the ledger."""
    training = build_examples(cutoff - YEAR)
    test = build_examples(cutoff)
    return run_concurrently(test.sparkSession, materialize, [training, test])


def build_regression(
    family: str, label_col: str, prediction_col: str, weight: str = "weight"
) -> Estimator:
    """Build a lightly regularised GLM, which converges in a few iterations."""
    return GeneralizedLinearRegression(
        family=family,
        labelCol=label_col,
        predictionCol=prediction_col,
        weightCol=weight,
        regParam=1e-3,
        tol=1e-4,
    )


def fit(
    training: DataFrame, features: Sequence[str], *stages: Estimator
) -> PipelineModel:
    """Assemble the features and fit the stages. All ``training`` columns are cast to double.

    Uninformative pseudo-observations with a total weight of 1 act as a prior. They keep the fit
    defined when the training set is empty, has only one outcome or has a constant feature.
    """
    examples = training.select(
        *(F.col(name).cast("double") for name in training.columns)
    )
    examples = examples.withColumn("weight", F.lit(1.0))
    prior_rows = [
        [*(feature if name in features else outcome for name in training.columns), 0.25]
        for feature, outcome in product((0.0, 1.0), repeat=2)
    ]
    examples = examples.union(
        from_rows(training.sparkSession, prior_rows, examples.schema)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, *stages]).fit(examples)


def fit_classifier(
    training: DataFrame, features: Sequence[str], outcome: str, score: str
) -> PipelineModel:
    """Fit a logistic regression that outputs a boolean outcome's probability as ``score``."""
    labelled = training.select(*features, F.col(outcome).alias("label"))
    return fit(labelled, features, build_regression("binomial", "label", score))


def backtest_classifier(
    build_examples: Callable[[date], DataFrame],
    cutoff: date,
    features: Sequence[str],
    outcome: str,
    score: str,
) -> BacktestResult:
    """Train a binary classifier and evaluate it against a recency-only baseline."""
    training, test = build_train_test_sets(build_examples, cutoff)
    model = fit_classifier(training, features, outcome, score)
    scored = model.transform(test).withColumn("label", F.col(outcome).cast("double"))
    summary = scored.agg(
        F.count("*").alias("examples"),
        F.avg("label").alias("outcome_rate"),
        F.avg((F.col(score) - F.col("label")) ** 2).alias("mean_squared_error"),
        F.var_pop("label").alias("best_constant_error"),
    )
    metrics = summary.first().asDict()
    if metrics["best_constant_error"]:
        recency_auc = _area_under_roc(scored, "log_recency")
        metrics["area_under_roc"] = _area_under_roc(scored, score)
        metrics["recency_area_under_roc"] = max(recency_auc, 1 - recency_auc)
    return BacktestResult(
        model, scored.select(test.columns[0], score, outcome), metrics
    )


def _area_under_roc(scored: DataFrame, score: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score).evaluate(scored)
