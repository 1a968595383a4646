"""Probabilistic customer lifetime value that accounts for unobserved churn."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import MARGIN, MONTHLY_DISCOUNT
from stashlens.functions import rules
from stashlens.functions.dates import start_of_day, month_index
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.models.dropout import PATTERN_COLUMNS, DropoutModel, fit_dropout_model
from stashlens.models.store import save_parameters
from stashlens.operators.skew import salted_lookup_join
from stashlens.sources.tables import CUSTOMERS, LEDGER, key_by_customer_id, read_tables
from stashlens.workspace import job_folder, materialize

LIFETIME_MONTHS = 120


def summarize_deposit_history(
    customers: DataFrame, txns: DataFrame, run_date: date | None
) -> DataFrame:
    """Summarize each depositing customer's monthly activity and amounts over their full history.

    Deposits that are undated or predate the customer's signup are assigned to the signup month.
    The current month only counts as observed for customers who have already deposited in it.
    """

    def centered_product_sum(x: Column, y: Column) -> Column:
        return F.covar_pop(x, y) * F.count("*")

    month = F.col("month")
    log_amount = F.log("amount")
    cutoff = start_of_day(run_date)
    signup_month = F.when(F.col("joined_at") < cutoff, month_index("joined_at"))
    last_observed = F.greatest(month_index(cutoff) - 1, F.max("month"))
    inflows = txns.filter(
        rules.is_inflow() & (F.isnull("txn_at") | (F.col("txn_at") < cutoff))
    )
    return (
        key_by_customer_id(inflows)
        .groupBy("customer_id", month_index("txn_at").alias("month"))
        .agg(exact_sum(F.col("amount_minor")).alias("minor"))
        .join(customers, "customer_id")
        .groupBy("customer_id", F.greatest(month, signup_month).alias("month"))
        .agg(to_major_units(F.sum("minor")).cast("double").alias("amount"))
        .filter(rules.all_not_null("month"))
        .groupBy("customer_id")
        .agg(
            (last_observed - F.min("month")).alias("observed"),
            (F.count("*") - 1).cast("int").alias("repeats"),
            (F.max("month") - F.min("month")).alias("last_repeat"),
            F.log(F.avg("amount")).alias("log_mean"),
            (month_index(cutoff) - F.avg("month")).alias("mean_age"),
            centered_product_sum(log_amount, log_amount).alias("log_scatter"),
            centered_product_sum(month, month).alias("month_scatter"),
            centered_product_sum(month, log_amount).alias("joint_scatter"),
        )
    )


@dataclass(frozen=True)
class AmountModel:
    """A log-normal model of the amount deposited in an active month, as of the run date.

    On the log scale, ``typical`` is the population mean, ``within`` and ``between`` are the within-
    and between-customer variances, and ``drift`` is the monthly trend. Each customer's mean is
    trend-adjusted to the run date and shrunk towards the population mean, with less shrinkage for
    more active months. The trend is not extrapolated past the run date.
    """

    typical: float
    within: float
    between: float
    drift: float

    @classmethod
    def fit(cls, history: DataFrame) -> "AmountModel":
        def collect_stats(*aggregates: Column) -> list[float]:
            return [value or 0.0 for value in history.agg(*aggregates).first()]

        within_var, drift = collect_stats(
            F.try_divide(F.sum("log_scatter"), F.sum("repeats")),
            F.try_divide(F.sum("joint_scatter"), F.sum("month_scatter")),
        )
        estimate, variance = _estimate_customer_log_amount(within_var, drift)
        mean, between_var = collect_stats(
            F.avg(estimate), F.var_pop(estimate) - F.avg(variance)
        )
        return cls(mean, within_var, max(between_var, 1e-6), drift)

    def expected_amount(self) -> Column:
        estimate, variance = _estimate_customer_log_amount(self.within, self.drift)
        weight = self.between / (self.between + variance)
        return F.exp(
            weight * estimate + (1 - weight) * self.typical + weight * variance / 2
        )


def _estimate_customer_log_amount(
    within_var: float, drift: float
) -> tuple[Column, Column]:
    """Return the unpooled estimate of a customer's log expected amount and its sampling variance.

    The log of a small-sample mean is biased low by about half that variance, which is added back.
    """
    variance = within_var / (F.col("repeats") + 1)
    return F.col("log_mean") + drift * F.col("mean_age") + variance / 2, variance


@dataclass(frozen=True)
class LifetimeModel:
    """Combines a model of deposit frequency and churn with a model of deposit amounts."""

    dropout: DropoutModel
    amounts: AmountModel

    @classmethod
    def fit(cls, history: DataFrame) -> "LifetimeModel":
        patterns = materialize(
            history.groupBy(*PATTERN_COLUMNS).agg(F.count("*").alias("customers"))
        )
        max_observed = patterns.agg(F.max("observed")).first()[0] or 0
        return cls(
            fit_dropout_model(patterns, max_observed + 1), AmountModel.fit(history)
        )

    def value(
        self,
        customers: DataFrame,
        history: DataFrame,
        margin: Decimal = MARGIN,
        discount: float = MONTHLY_DISCOUNT,
        horizon_months: int = LIFETIME_MONTHS,
    ) -> DataFrame:
        """Estimate each customer's survival probability, future activity and discounted profit.

        Customers missing from ``history`` have not started saving and get 0 for every metric.
        Estimates for new depositors rely on the fitted population distribution.
        """
        amount = self.amounts.expected_amount()
        discounted_months = self.dropout.future_deposit_months(horizon_months, discount)
        metrics = {
            "active_months": F.col("repeats") + 1,
            "still_saving": F.col("still_saving"),
            "expected_active_months_next_year": self.dropout.future_deposit_months(
                12, discount=1
            ),
            "expected_monthly_deposits": amount,
            "expected_discounted_profit": float(margin) * amount * discounted_months,
        }
        posterior = self.dropout.posterior(history.select(*PATTERN_COLUMNS).distinct())
        scores = salted_lookup_join(
            history, posterior, PATTERN_COLUMNS[0], and_on=PATTERN_COLUMNS[1:]
        ).withColumns(metrics)
        return customers.join(scores, "customer_id", "left").select(
            "customer_id", *(F.zeroifnull(name).alias(name) for name in metrics)
        )


def run_probabilistic_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    discount: float = MONTHLY_DISCOUNT,
    horizon_months: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Estimate each customer's probability of still saving and their expected future profit."""
    customers, txns = read_tables(spark, data_dir, CUSTOMERS, LEDGER)
    history = materialize(summarize_deposit_history(customers, txns, run_date))
    model = LifetimeModel.fit(history)
    save_parameters(
        spark, job_folder(spark, output_dir, "probabilistic_lifetime_value"), model
    )
    return model.value(customers, history, margin, discount, horizon_months)
