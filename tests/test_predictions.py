"""Tests for the year-ahead models and the forecast: labels, holdout accuracy and data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stashlens.functions.dates import month_starts, shift_month
from stashlens.models import cross_sell, dormancy, forecast, next_year
from stashlens.models.store import StoredModel
from stashlens.plans.inactivity import run_active_plans
from stashlens.sources.tables import LEDGER, PLANS, SNAPSHOT, read_tables
from tests.support import (
    at,
    make_dataframe,
    in_any_order,
    bind_sample_dates,
    rows_of,
    sample_dir,
    run_reference_sql,
)

CUTOFF = date(2024, 3, 1)
INFLOWS_SQL = """
    WITH inflows AS (
        SELECT *, DATE '2024-03-01' - txn_at::DATE AS age FROM ledger_txns WHERE amount_minor > 0
    )
"""


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.1")


def to_column_arrays(rows) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*in_any_order(rows), strict=True)]


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def test_dormancy_risk_beats_constant_and_recency_baselines(spark, data_dir, tmp_path):
    sql = """
        SELECT plan_id, min(age) FILTER (age > 0) AS idle,
               count(*) FILTER (age BETWEEN -364 AND 0) = 0
        FROM inflows JOIN account_plans USING (plan_id)
        WHERE 1 IN (is_savings, is_investment) GROUP BY plan_id HAVING idle <= 365
    """
    expected_ids, idle_days, went_dormant = to_column_arrays(
        run_reference_sql(INFLOWS_SQL + sql, data_dir)
    )
    job = bind_sample_dates(dormancy.run_dormancy_risk_model)
    scores = job(spark, data_dir, output_dir=str(tmp_path))
    ids, risk, labels = to_column_arrays(scores)
    assert np.array_equal(ids, expected_ids) and np.array_equal(labels, went_dormant)
    assert np.mean((risk - labels) ** 2) < 0.8 * labels.var()
    assert area_under_roc(risk, labels) > area_under_roc(idle_days, labels)

    stored = StoredModel(spark, f"{tmp_path}/dormancy_risk_model")
    reported_auc = stored.measures()["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(risk, labels), abs=1e-3)
    examples = dormancy.dormancy_examples(
        *read_tables(spark, data_dir, PLANS, LEDGER), CUTOFF
    )
    _, rescored = to_column_arrays(
        stored.load().transform(examples).select("plan_id", "risk")
    )
    assert rescored == pytest.approx(risk)


def test_watchlist_scores_match_stored_model(spark, odd_dir, tmp_path):
    job = bind_sample_dates(dormancy.run_dormancy_risk_model)
    holdout_scores = job(spark, odd_dir, output_dir=str(tmp_path))
    active_scores = holdout_scores.join(
        run_active_plans(spark, odd_dir), "plan_id", "left_semi"
    )
    expected = dict(rows_of(active_scores.select("plan_id", "risk")))
    for model_dir in (None, f"{tmp_path}/dormancy_risk_model"):
        watchlist = dormancy.run_dormancy_watchlist(
            spark, odd_dir, run_date=CUTOFF, model_dir=model_dir
        )
        ids, _, _, risks, balances, at_risk = zip(*rows_of(watchlist), strict=True)
        assert dict(zip(ids, risks, strict=True)) == pytest.approx(expected)
        assert list(at_risk) == sorted(at_risk, reverse=True)
        expected_at_risk = np.array(balances, dtype=float).clip(0) * risks
        assert np.array(at_risk, dtype=float) == pytest.approx(
            expected_at_risk, rel=1e-9, abs=0.01
        )


def test_cross_sell_propensity_beats_recency_baseline(spark, data_dir):
    sql = """
        SELECT customer_id, min(age) FILTER (age > 0),
               count(*) FILTER (is_investment = 1 AND age BETWEEN -364 AND 0) > 0
        FROM inflows
        JOIN account_plans p USING (plan_id) JOIN account_holders ON customer_id = p.owner_id
        GROUP BY customer_id
        HAVING count(*) FILTER (age > 0 AND is_savings = 1) > 0
            AND count(*) FILTER (age > 0 AND is_investment = 1) = 0
    """
    expected_ids, idle_days, converted = to_column_arrays(
        run_reference_sql(INFLOWS_SQL + sql, data_dir)
    )
    job = bind_sample_dates(cross_sell.run_cross_sell_propensity)
    ids, propensity, labels = to_column_arrays(job(spark, data_dir))
    assert np.array_equal(ids, expected_ids) and np.array_equal(labels, converted)
    assert area_under_roc(propensity, labels) > area_under_roc(-idle_days, labels)


def test_next_year_model_beats_prior_year_and_constant_baselines(
    spark, data_dir, tmp_path
):
    sql = """
        SELECT customer_id,
               sum(if(age BETWEEN 1 AND 365, amount_minor, 0))::DECIMAL(36, 0) * 0.01,
               sum(if(age BETWEEN -364 AND 0, amount_minor, 0))::DECIMAL(36, 0) * 0.01
        FROM account_holders LEFT JOIN inflows ON owner_id = customer_id
        WHERE joined_at < '2024-03-01' GROUP BY customer_id
    """
    job = bind_sample_dates(next_year.run_next_year_value_model)
    scores = job(spark, data_dir, output_dir=str(tmp_path))
    expected = run_reference_sql(INFLOWS_SQL + sql, data_dir)
    assert in_any_order(scores.drop("predicted_deposits")) == in_any_order(expected)
    previous, predicted, actual = np.log1p(
        np.array(to_column_arrays(scores)[1:], dtype=float)
    )
    msle = np.mean((predicted - actual) ** 2)
    assert msle < 0.8 * min(np.mean((previous - actual) ** 2), actual.var())

    stored = StoredModel(spark, f"{tmp_path}/next_year_value_model")
    assert stored.measures()["log_error"] == pytest.approx(np.sqrt(msle))
    customers, _, txns = read_tables(spark, data_dir, *SNAPSHOT)
    rescored = stored.load().transform(
        next_year.next_year_examples(customers, txns, CUTOFF)
    )
    assert np.log1p(
        to_column_arrays(rescored.select(*scores.columns))[2]
    ) == pytest.approx(predicted)


@pytest.mark.parametrize(
    ("fit", "score", "limit"),
    [
        (lambda c, p, t: dormancy.dormancy_risk_model(p, t, CUTOFF).scores, "risk", 1),
        (
            lambda c, p, t: cross_sell.cross_sell_propensity(c, p, t, CUTOFF).scores,
            "propensity",
            1,
        ),
        (
            lambda c, p, t: next_year.next_year_value_model(c, t, CUTOFF).scores,
            "predicted_deposits",
            np.inf,
        ),
        (
            lambda c, p, t: forecast.forecast_monthly_inflows(p, t, CUTOFF),
            "forecast_count",
            np.inf,
        ),
    ],
)
def test_data_on_or_after_cutoff_does_not_leak_into_scores(
    spark, odd_dir, fit, score, limit
):
    def compute_scores(*tables):
        result = fit(*tables)
        return to_column_arrays(result)[result.columns.index(score)]

    customers, plans, txns = read_tables(spark, odd_dir, *SNAPSHOT)
    masked = plans.withColumns(
        dict.fromkeys(["is_archived", "is_deleted", "status_id"], F.lit(1))
    )
    scores = compute_scores(customers, plans, txns)
    pre_cutoff_scores = compute_scores(
        customers, masked, txns.filter("txn_at < '2024-03-01'")
    )
    assert scores == pytest.approx(pre_cutoff_scores, rel=1e-6)
    assert ((scores >= 0) & (scores < limit)).all()


def test_plans_created_on_or_after_cutoff_do_not_leak_into_propensity(spark, odd_dir):
    customers, plans, txns = read_tables(spark, odd_dir, *SNAPSHOT)

    def score_customers(plans):
        scores = cross_sell.cross_sell_propensity(customers, plans, txns, CUTOFF).scores
        return dict(rows_of(scores.select("customer_id", "propensity")))

    full = score_customers(plans)
    pre_cutoff = score_customers(
        plans.filter("created_at IS NULL OR created_at < '2024-03-01'")
    )
    common_ids = sorted(full.keys() & pre_cutoff.keys())
    assert common_ids
    assert [full[key] for key in common_ids] == pytest.approx(
        [pre_cutoff[k] for k in common_ids]
    )


def test_model_predicts_even_odds_without_training_data(spark):
    plans = make_dataframe(spark, PLANS, [(1, 1, 1, 0)])
    txns = make_dataframe(spark, LEDGER, [("a", 1, 1, 100, "2024-02-01")])
    scores = dormancy.dormancy_risk_model(plans, txns, CUTOFF).scores
    ((plan_id, risk, went_dormant),) = rows_of(scores)
    assert (plan_id, risk, went_dormant) == (1, pytest.approx(0.5), True)


@pytest.mark.parametrize(
    "job",
    [
        cross_sell.run_cross_sell_propensity,
        dormancy.run_dormancy_risk_model,
        forecast.run_monthly_inflow_forecast,
        next_year.run_next_year_value_model,
    ],
)
def test_empty_tables_produce_no_scores(spark, empty_dir, job):
    assert bind_sample_dates(job)(spark, empty_dir).isEmpty()


def test_forecast_is_accurate_on_holdout_months(spark, data_dir):
    sql = """
        SELECT if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')),
               date_trunc('month', txn_at)::DATE, count(*)
        FROM inflows LEFT JOIN account_plans USING (plan_id)
        WHERE txn_at >= '2024-09-01' AND txn_at < '2025-03-01' GROUP BY ALL
    """
    result = bind_sample_dates(forecast.run_monthly_inflow_forecast)(spark, data_dir)
    expected = run_reference_sql(INFLOWS_SQL + sql, data_dir)
    assert in_any_order(result.drop("forecast_count")) == in_any_order(expected)
    _, _, predicted, actual = to_column_arrays(result)
    assert np.abs(predicted - actual).sum() < 0.1 * actual.sum()


def test_forecast_scales_with_month_length_and_ignores_outlier_dates(spark):
    plans = make_dataframe(spark, PLANS, [(1, 1, 1, 0), (2, 1, 0, 1)])
    daily = [
        (str(day), 1, 1, 100, at("2024-02-29") - timedelta(day)) for day in range(1500)
    ]
    txns = make_dataframe(spark, LEDGER, [*daily, ("stray", 2, 1, 100, "1970-01-01")])
    months = month_starts(date(2024, 5, 1), 3)
    assert in_any_order(
        forecast.forecast_monthly_inflows(plans, txns, CUTOFF, horizon=3)
    ) == [
        *(("Investment", month, 0, 0) for month in months),
        *(
            ("Savings", month, pytest.approx(days), 0)
            for month, days in zip(months, (31, 30, 31))
        ),
    ]


def test_forecast_is_robust_to_single_bulk_posting(spark):
    daily = [
        (str(day), 1, 1, 100, at("2024-02-29") - timedelta(day)) for day in range(1500)
    ]
    bulk = [(f"bulk{i}", 1, 1, 100, "2023-06-01") for i in range(750)]
    plans = make_dataframe(spark, PLANS, [])
    txns = make_dataframe(spark, LEDGER, daily + bulk)
    _, _, predicted, _ = to_column_arrays(
        forecast.forecast_monthly_inflows(plans, txns, CUTOFF, 3)
    )
    assert predicted == pytest.approx([31, 30, 31], rel=0.05)


@pytest.mark.parametrize("strays", [0, 1])
@pytest.mark.parametrize("months", [1, 2, 8, 12])
def test_forecast_is_flat_for_short_constant_series(spark, months, strays):
    start = shift_month(CUTOFF, -months)
    days = (shift_month(CUTOFF, 6) - start).days
    txn_at = F.date_add(F.lit(start), (F.col("id") % days).cast("int")).cast(
        "timestamp_ntz"
    )
    flat = spark.range(150 * days).select(
        F.col("id").cast("string"), *[F.lit(1)] * 3, txn_at
    )
    txns = make_dataframe(
        spark, LEDGER, [("stray", 1, 1, 100, "1970-01-01")] * strays
    ).union(flat)
    result = forecast.forecast_monthly_inflows(
        make_dataframe(spark, PLANS, []), txns, CUTOFF
    )
    _, _, predicted, actual = to_column_arrays(result)
    assert np.abs(predicted - actual).sum() < 0.02 * actual.sum()
