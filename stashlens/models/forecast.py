"""Forecast monthly deposit counts per product.

The daily deposit rate is modelled with an optional damped trend, fitted to the full history by
iteratively reweighted least squares. Recent months get the most weight. Months before the product
ramped up get almost none, as do outliers such as a month with a bulk posting. Each product uses the
half-life and damping factor that best predicted its last months before the cutoff.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import month_start, shift_month
from stashlens.plans.funding import with_plan_type
from stashlens.sources.literals import from_rows
from stashlens.sources.tables import LEDGER, PLANS, read_tables

HORIZON_MONTHS = 6
# Ties in validation error go to the first candidate. A damping factor of 0 means no trend.
DAMPING_FACTORS = (0.0, 0.7, 0.9, 0.99)
HALF_LIVES = (3, 6, 12)

_REWEIGHTING_ITERATIONS = 8


def count_monthly_inflows(plans: DataFrame, txns: DataFrame, end: date) -> DataFrame:
    """Count inflows before ``end`` per product and month, omitting months with none."""
    inflows = txns.filter(rules.is_inflow_before(end))
    plan_months = inflows.groupBy(
        "plan_id", month_start("txn_at").alias("txn_month")
    ).count()
    # Aggregating to one row per plan and month removes the skew, so there are no hot keys.
    return (
        with_plan_type(plan_months, plans, hot={})
        .groupBy("type", "txn_month")
        .agg(F.sum("count").alias("actual_count"))
    )


def forecast_monthly_inflows(
    plans: DataFrame, txns: DataFrame, cutoff: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual counts for ``horizon`` months from the cutoff (a month start)."""
    end = shift_month(cutoff, horizon)
    # Safe to collect: there is at most one row per month for each of the three products.
    monthly_counts = count_monthly_inflows(plans, txns, end).collect()
    rows = []
    for plan_type in sorted(
        {plan_type for plan_type, month, _ in monthly_counts if month < cutoff}
    ):
        counts_by_month = {
            month: count
            for row_type, month, count in monthly_counts
            if row_type == plan_type
        }
        boundaries = np.arange(
            np.datetime64(min(counts_by_month), "M"), np.datetime64(end, "M") + 1
        )
        months, days_in_month = boundaries[:-1].tolist(), np.diff(
            boundaries.astype("datetime64[D]")
        ).astype(float)
        counts = np.array([counts_by_month.get(month, 0) for month in months])
        forecast = _tune_and_forecast(counts[:-horizon], days_in_month).tolist()
        actual = counts[-horizon:].tolist()
        rows += zip(
            [plan_type] * horizon, months[-horizon:], forecast, actual, strict=True
        )
    schema = "type string, txn_month date, forecast_count double, actual_count bigint"
    return from_rows(txns.sparkSession, rows, schema)


def _tune_and_forecast(counts: np.ndarray, days_in_month: np.ndarray) -> np.ndarray:
    """Forecast with the hyperparameters that best predict the last months of ``counts``."""
    train_size = max(2 * len(counts) - len(days_in_month), 1)

    def validation_error(params: tuple[float, int]) -> float:
        forecast = _forecast(counts[:train_size], days_in_month[: len(counts)], *params)
        return round(np.abs(forecast - counts[train_size:]).sum())

    return _forecast(
        counts,
        days_in_month,
        *min(product(DAMPING_FACTORS, HALF_LIVES), key=validation_error),
    )


def _forecast(
    counts: np.ndarray, days_in_month: np.ndarray, damping: float, half_life: int
) -> np.ndarray:
    """Forecast counts for the months in ``days_in_month`` beyond the end of ``counts``."""
    month_offset = np.arange(1 - len(counts), 1)
    daily_rate = counts / days_in_month[: len(counts)]
    base_weights = 2.0 ** (month_offset / half_life) * _ramp_up_weights(counts)
    level = _weighted_median(daily_rate, base_weights)
    slope = 0.0
    for _ in range(_REWEIGHTING_ITERATIONS):
        abs_residuals = np.abs(daily_rate - level - slope * month_offset)
        poisson_noise = np.sqrt(max(level, 1e-9) / days_in_month.mean())
        residual_scale = max(
            _weighted_median(abs_residuals, base_weights), poisson_noise
        )
        weights = base_weights / (1 + (abs_residuals / (4 * residual_scale)) ** 2)
        mean_offset = np.average(month_offset, weights=weights)
        mean_rate = np.average(daily_rate, weights=weights)
        # Adding 1 shrinks the slope towards zero when it is based on only a month or two.
        variance = np.average((month_offset - mean_offset) ** 2, weights=weights) + 1
        slope = (
            np.average((month_offset - mean_offset) * daily_rate, weights=weights)
            / variance
            if damping
            else 0.0
        )
        level = mean_rate - slope * mean_offset
    forecast_days = days_in_month[len(counts) :]
    growth = slope * np.cumsum(damping ** np.arange(1, len(forecast_days) + 1))
    return np.round(np.maximum(level + growth, 0) * forecast_days, 6)


def _ramp_up_weights(counts: np.ndarray) -> np.ndarray:
    """Return weights near 0 while cumulative deposits are far below a typical month's, then 1.

    The first month with significant volume may be partial, so it is downweighted unless it is the
    only one.
    """
    typical_count = _weighted_median(counts, counts)
    return (
        np.minimum((np.cumsum(counts) - 0.8 * counts) / (0.5 * typical_count), 1.0) ** 4
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def run_monthly_inflow_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Backtest the deposit count forecast, holding out the most recent complete months."""
    cutoff = shift_month(run_date or date.today(), -horizon_months)
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    return forecast_monthly_inflows(plans, txns, cutoff, horizon_months)
