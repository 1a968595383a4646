"""Tests for saver clustering, the tier Markov chain and the dropout model."""

import json
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from stashlens.functions.dates import month_starts
from stashlens.models import clusters, lifetime, tier_chain
from stashlens.models.store import StoredModel
from stashlens.sources.tables import CUSTOMERS, LEDGER, read_tables
from tests.example import RUN_DATE
from tests.support import (
    at,
    make_dataframe,
    in_any_order,
    bind_sample_dates,
    rows_of,
    sample_dir,
    run_reference_sql,
    write_tables,
)


def test_clusters_are_compact_and_saved_model_reproduces_them(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    features_sql = """
        SELECT owner_id, count(*) / count(DISTINCT date_trunc('month', txn_at)),
               avg(amount_minor) / 100, DATE '2025-03-01' - max(txn_at)::DATE
        FROM ledger_txns SEMI JOIN account_holders ON customer_id = owner_id
        WHERE amount_minor > 0 AND txn_at < '2025-03-01' GROUP BY owner_id
    """
    result = bind_sample_dates(clusters.run_saver_clusters)(
        spark, data_dir, output_dir=str(tmp_path)
    )
    actual = np.array(in_any_order(result))
    expected = np.array(in_any_order(run_reference_sql(features_sql, data_dir)))
    assert actual[:, :4] == pytest.approx(expected, rel=1e-12)

    points, segments = np.log(actual[:, 1:4]), actual[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_cluster == segments) > 0.98
    assert np.sum((points - centroids[segments]) ** 2) < 0.4 * np.sum(points**2)

    features_df = clusters.build_saver_features(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), RUN_DATE
    )
    predictions_df = (
        StoredModel(spark, f"{tmp_path}/saver_clusters").load().transform(features_df)
    )
    assert in_any_order(predictions_df.select(*result.columns)) == in_any_order(result)


@pytest.mark.parametrize("savers", [0, 1, 3])
def test_identical_savers_share_a_cluster(spark, tmp_path, savers):
    txns = [(str(owner), 1, owner, 100, "2025-01-01") for owner in range(savers)]
    data_dir = write_tables(tmp_path, {CUSTOMERS: [(0,), (1,), (2,)], LEDGER: txns})
    segments_df = bind_sample_dates(clusters.run_saver_clusters)(
        spark, data_dir
    ).select("segment")
    assert rows_of(segments_df) == [(0,)] * savers


def test_tier_lifetime_values_match_value_iteration(spark, odd_dir):
    amounts_by_owner = defaultdict(lambda: defaultdict(list))
    for _, _, owner, amount, txn_at in rows_of(LEDGER.read(spark, odd_dir)):
        if owner is not None and txn_at and txn_at < at("2025-03-01"):
            amounts_by_owner[owner][txn_at.year * 12 + txn_at.month].append(
                max(amount or 0, 0)
            )

    def get_state(month_amounts):
        thresholds = {
            "High Frequency": 10,
            "Medium Frequency": 3,
            "Low Frequency": 1,
            "No Activity": 0,
        }
        return next(
            state
            for state, min_txns in thresholds.items()
            if len(month_amounts) >= min_txns
        )

    profits = defaultdict(list)
    transitions = defaultdict(Counter)
    for months in amounts_by_owner.values():
        history = [months.get(month, []) for month in range(min(months), 2025 * 12 + 3)]
        for month in history:
            profits[get_state(month)].append(sum(month) / 100_000)
        for month, next_month in pairwise(history):
            transitions[get_state(month)][get_state(next_month)] += 1
    mean_profit = {state: np.mean(values) for state, values in profits.items()}
    clv = dict(mean_profit)
    for _ in range(4000):
        clv = {
            state: mean_profit[state]
            + 0.99
            * sum(count * clv[next_state] for next_state, count in counts.items())
            / counts.total()
            for state, counts in transitions.items()
        }
    result = tier_chain.run_tier_chain_lifetime_value(spark, odd_dir, run_date=RUN_DATE)
    assert in_any_order(result) == [
        (
            state,
            len(profits[state]),
            pytest.approx(mean_profit[state]),
            pytest.approx(clv[state]),
        )
        for state in sorted(mean_profit)
    ]


def test_tier_seen_only_in_last_month_is_absorbing_state(spark):
    txns_df = make_dataframe(spark, LEDGER, [("a", 1, 1, 100_000, "2025-02-10")])
    clv_df = tier_chain.tier_chain_lifetime_value(txns_df, RUN_DATE, discount=0.5)
    assert rows_of(clv_df) == [("Low Frequency", 1, 1.0, 2.0)]
    assert tier_chain.tier_chain_lifetime_value(txns_df.limit(0), RUN_DATE).isEmpty()


def test_lifetime_value_predicts_holdout_year_on_synthetic_data(spark, tmp_path):
    rng = random.Random(0)
    months = month_starts(date(2026, 2, 1), 48)
    txns, is_active, holdout_deposits = [], [], []
    for owner in range(3000):
        p_deposit, p_dropout = rng.betavariate(3, 2), rng.betavariate(1.5, 25)
        base_amount, first_month = rng.lognormvariate(10, 0.7), rng.randrange(30)
        last_month = first_month
        while last_month < 47 and rng.random() > p_dropout:
            last_month += 1
        deposits = {
            month: round(base_amount * rng.lognormvariate(0, 0.3))
            for month in range(first_month, last_month + 1)
            if month == first_month or rng.random() < p_deposit
        }
        txns += [
            (f"{owner}-{m}", 1, owner, amount, str(months[m]))
            for m, amount in deposits.items()
        ]
        is_active.append(last_month >= 35)
        holdout_deposits.append(
            [amount for month, amount in deposits.items() if month > 35]
        )

    data_dir = write_tables(
        tmp_path, {CUSTOMERS: [(n,) for n in range(3001)], LEDGER: txns}
    )
    clv_df = bind_sample_dates(lifetime.run_probabilistic_lifetime_value)(
        spark, data_dir, output_dir=data_dir, discount=1.0, horizon_months=12
    )
    (params_file,) = tmp_path.rglob("parameters.json")
    fitted_params = json.loads(params_file.read_text())["dropout"]["deposit"]
    assert (fitted_params["a"], fitted_params["b"]) == pytest.approx((3, 2), rel=0.15)

    *savers, non_saver = in_any_order(clv_df)
    _, _, p_active, active_months, _, profit = np.array(savers).T
    true_profit = np.array([sum(amounts) for amounts in holdout_deposits]) / 100_000
    assert non_saver == (3000, 0, 0, 0, 0, 0)
    assert p_active.mean() == pytest.approx(np.mean(is_active), abs=0.02)
    assert np.mean((p_active - is_active) ** 2) < 0.25 * np.var(is_active)
    assert active_months.sum() == pytest.approx(
        sum(map(len, holdout_deposits)), rel=0.05
    )
    assert profit.sum() == pytest.approx(true_profit.sum(), rel=0.08)
    assert np.corrcoef(profit, true_profit)[0, 1] > 0.8


def test_lifetime_value_is_finite_on_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    rows = rows_of(
        bind_sample_dates(lifetime.run_probabilistic_lifetime_value)(spark, odd_dir)
    )
    assert len(rows) == CUSTOMERS.read(spark, odd_dir).count()
    for _, _, p_active, active_months, amount, profit in rows:
        assert 0 <= p_active <= 1 and 0 <= active_months <= 12
        assert 0 <= amount < np.inf and 0 <= profit < np.inf
    assert bind_sample_dates(lifetime.run_probabilistic_lifetime_value)(
        spark, empty_dir
    ).isEmpty()


def test_lifetime_value_includes_old_and_current_month_deposits(spark, tmp_path):
    customers = [
        (1, "", "", "2025-02-01"),
        (2, "", "", "2000-01-01"),
        (3, "", "", "2025-01-15"),
    ]
    txns = [("new", 1, 1, 100, "2025-02-10"), ("stray", 1, 3, 100, "1970-01-01")]
    txns += [(str(year), 1, 2, 100, f"{year}-01-01") for year in range(2000, 2005)]
    data_dir = write_tables(tmp_path, {CUSTOMERS: customers, LEDGER: txns})
    clv_df = lifetime.run_probabilistic_lifetime_value(
        spark, data_dir, run_date=date(2025, 2, 28)
    )
    new, lapsed, misdated = in_any_order(clv_df)
    assert new[1:3] == (1, 1.0) and new[-1] > 0
    assert lapsed[1] == 5 and lapsed[2] < 0.1
    assert misdated[1:3] == (1, 1.0)
