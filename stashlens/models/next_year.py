"""Predict each customer's deposits over the next year.

Many customers deposit nothing, so this is a two-part (hurdle) model: the probability of any
deposit, and the log amount given a deposit. Their product is the expected ln(1 + deposits).
"""

from datetime import date
from functools import partial

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between, start_of_day
from stashlens.functions.money import MONEY, exact_sum, to_major_units
from stashlens.models import backtest
from stashlens.models.backtest import YEAR, BacktestResult
from stashlens.models.store import StoredModel
from stashlens.sources.tables import CUSTOMERS, LEDGER, key_by_customer_id, read_tables
from stashlens.workspace import job_folder

# The upper bound only prevents overflow on extreme extrapolations.
_PREDICTION_SQL = (
    "SELECT *, expm1(chance * least(greatest(log_amount, 0), 80)) AS predicted_deposits "
    "FROM __THIS__"
)


def next_year_examples(
    customers: DataFrame, txns: DataFrame, cutoff: date
) -> DataFrame:
    """Build model features and labels for customers who joined before the cutoff."""

    def sum_annual_deposits(start: date) -> Column:
        amount_in_year = F.when(backtest.in_year_from(start), F.col("amount_minor"))
        return to_major_units(exact_sum(amount_in_year))

    periods = {"previous_deposits": cutoff - YEAR, "actual_deposits": cutoff}
    totals = (sum_annual_deposits(start).alias(name) for name, start in periods.items())
    deposits = (
        key_by_customer_id(txns.filter(rules.is_inflow_before(cutoff + YEAR)))
        .groupBy("customer_id")
        .agg(*backtest.history_aggregates(cutoff), *totals)
    )
    examples = (
        customers.filter(F.col("joined_at") < start_of_day(cutoff))
        .join(deposits, "customer_id", "left")
        .withColumns({name: F.zeroifnull(name).cast(MONEY) for name in periods})
        .withColumn("tenure_days", days_between(as_of_date(cutoff), "joined_at"))
    )
    features = _features()
    return backtest.with_features(examples, features).select(
        "customer_id", *features, *periods
    )


def _features() -> dict[str, Column]:
    return {
        **backtest.history_features(),
        "log_tenure": F.log("tenure_days"),
        "log_previous": F.log1p("previous_deposits"),
        "has_deposited": rules.all_not_null("days_since_last"),
        "yet_to_start": F.when(
            F.isnull("days_since_last"), F.exp(-F.col("tenure_days") / 180)
        ),
    }


def next_year_value_model(
    customers: DataFrame, txns: DataFrame, cutoff: date
) -> BacktestResult:
    """Fit the two-part model on history before the cutoff and backtest it on the following year."""
    build_examples = partial(next_year_examples, customers, txns)
    training, test = backtest.build_train_test_sets(build_examples, cutoff)
    features = list(_features())
    label = F.log1p("actual_deposits")
    model = backtest.fit(
        training.select(
            *features, label.alias("log_actual"), (label > 0).alias("deposited")
        ),
        features,
        backtest.build_regression("binomial", "deposited", "chance"),
        backtest.build_regression(
            "gaussian", "log_actual", "log_amount", weight="deposited"
        ),
        SQLTransformer(statement=_PREDICTION_SQL),
    )
    scores = model.transform(test).select(
        "customer_id", "previous_deposits", "predicted_deposits", "actual_deposits"
    )

    def compute_rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - label) ** 2))

    metrics = scores.agg(
        F.count("*").alias("examples"),
        compute_rmsle("predicted_deposits").alias("log_error"),
        compute_rmsle("previous_deposits").alias("repeat_last_year_error"),
        F.stddev_pop(label).alias("best_constant_error"),
    )
    return BacktestResult(model, scores, metrics.first().asDict())


def run_next_year_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Train and save the deposit model; return predictions for the year ending at the run date."""
    customers, txns = read_tables(spark, data_dir, CUSTOMERS, LEDGER)
    cutoff = (run_date or date.today()) - YEAR
    result = next_year_value_model(customers, txns, cutoff)
    stored_model = StoredModel(
        spark, job_folder(spark, output_dir, "next_year_value_model")
    )
    stored_model.save(result.model, result.measures)
    return result.scores
