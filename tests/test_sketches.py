"""Sketch estimates match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from stashlens.ledger import sketches
from stashlens.sources.tables import LEDGER, PLANS
from tests.support import (
    at,
    in_any_order,
    rows_of,
    sample_dir,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """High-cardinality data: more owners and amounts in one year than any sketch stores exactly."""
    rng = random.Random(0)
    plan_count = 150_000
    start = at("2024-01-01")
    plans = [
        (plan, plan, rng.randrange(2), rng.randrange(2)) for plan in range(plan_count)
    ]
    payers = [0] * 60_000 + [1] * 1_200 + [2] * 500 + list(range(3, 170_000))
    rng.shuffle(payers)
    txns = [
        (
            str(n),
            n % plan_count,
            payer,
            rng.randrange(1, 10**9),
            start + timedelta(n % 90),
        )
        for n, payer in enumerate(payers)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), {PLANS: plans, LEDGER: txns}
    )


@pytest.fixture(params=["sample", "odd_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    is_sample = request.param == "sample"
    return sample_dir("sf0.01") if is_sample else request.getfixturevalue(request.param)


def zip_with_exact_results(estimates, sql, data_dir):
    return zip(
        in_any_order(estimates),
        in_any_order(run_reference_sql(sql, data_dir)),
        strict=True,
    )


def test_active_savers(spark, data_dir, tmp_path):
    sql = """
        WITH paid AS (
            SELECT date_trunc('month', txn_at)::DATE AS m, owner_id, count(*) AS n FROM ledger_txns
            WHERE amount_minor > 0 AND owner_id IS NOT NULL AND txn_at IS NOT NULL GROUP BY ALL
        )
        SELECT m, sum(n), count(*), (
            SELECT count(DISTINCT owner_id) FROM paid b
            WHERE date_diff('month', b.m, a.m) BETWEEN 0 AND 11
        )
        FROM paid a GROUP BY m
    """
    estimates = sketches.run_approx_active_savers(
        spark, data_dir, output_dir=str(tmp_path)
    )
    for actual, expected in zip_with_exact_results(estimates, sql, data_dir):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)
    stored = spark.read.parquet(f"{tmp_path}/approx_active_savers")
    assert all(len(sketch) < 33_000 for (sketch,) in rows_of(stored.select("owners")))


def test_deposit_quantiles(spark, data_dir):
    sql = """
        SELECT if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')),
               year(txn_at), list(amount_minor ORDER BY amount_minor)
        FROM ledger_txns LEFT JOIN account_plans USING (plan_id)
        WHERE amount_minor > 0 GROUP BY ALL
    """
    estimates = sketches.run_approx_deposit_quantiles(spark, data_dir)
    for actual, (*group, amounts) in zip_with_exact_results(estimates, sql, data_dir):
        assert actual[:3] == (*group, len(amounts))
        for probability, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            rank_lo = bisect_left(amounts, value * 100)
            rank_hi = bisect_right(amounts, value * 100)
            assert rank_lo < rank_hi
            assert rank_lo - 1 <= (probability + 0.002) * len(amounts)
            assert rank_hi + 1 >= (probability - 0.002) * len(amounts)


def test_heavy_owners(spark, data_dir):
    sql = """
        SELECT year(txn_at) AS y, owner_id, count(*), sum(count(*)) OVER (PARTITION BY y)::BIGINT
        FROM ledger_txns WHERE owner_id IS NOT NULL AND txn_at IS NOT NULL GROUP BY y, owner_id
    """
    actual = {
        row[:2]: row[2:]
        for row in rows_of(sketches.run_approx_heavy_owners(spark, data_dir))
    }
    for year, owner, count, year_total in rows_of(run_reference_sql(sql, data_dir)):
        if (year, owner) in actual:
            assert count >= 0.0025 * year_total
            expected_count = pytest.approx(count, abs=0.0025 * year_total)
            assert actual.pop((year, owner)) == (expected_count, year_total)
        else:
            assert count < 0.005 * year_total
    assert not actual


def test_product_overlap(spark, data_dir):
    sql = """
        SELECT y, count(*) FILTER (s), count(*) FILTER (i), count(*) FILTER (s AND i), count(*)
        FROM (
            SELECT year(txn_at) AS y, bool_or(is_savings = 1) AS s, bool_or(is_investment = 1) AS i
            FROM ledger_txns JOIN account_plans p USING (plan_id)
            WHERE amount_minor > 0 AND txn_at IS NOT NULL AND p.owner_id IS NOT NULL
            GROUP BY y, p.owner_id
        )
        WHERE s OR i GROUP BY y
    """
    estimates = sketches.run_approx_product_overlap(spark, data_dir)
    for actual, expected in zip_with_exact_results(estimates, sql, data_dir):
        assert actual[0] == expected[0]
        assert actual[1:] == pytest.approx(expected[1:], abs=max(2, 0.03 * expected[4]))
        assert 0 <= actual[3] == min(actual[1:])
