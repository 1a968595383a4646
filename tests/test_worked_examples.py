"""Hand-computed test cases that catch bugs shared by a job and its reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from stashlens.jobs import discover_all_jobs
from stashlens.sources.tables import CUSTOMERS, LEDGER, PLAN_CHANGES, PLANS, TXN_CHANGES
from tests.example import TABLES
from tests.plans import executed_plans, find_scans
from tests.support import ALL_TABLES, at, in_any_order, bind_sample_dates, write_tables

JOBS = discover_all_jobs()


@pytest.fixture
def result(spark, tmp_path):
    def run_job(name, tables, **options):
        data_dir = write_tables(tmp_path, dict.fromkeys(ALL_TABLES, ()) | tables)
        return in_any_order(bind_sample_dates(JOBS[name])(spark, data_dir, **options))

    return run_job


def ledger(*rows):
    """Build ledger data from (plan, owner, amount, timestamp) rows, generating transaction IDs."""
    return {LEDGER: [(f"t{index:05d}", *row) for index, row in enumerate(rows)]}


def test_pass_through_counts_only_funds_withdrawn_within_seven_days(result):
    txns_by_plan = {
        1: [
            (-10000, "2020-01-01"),
            (10000, "2024-01-01"),
        ],  # Withdrawal predates the deposit
        2: [(10000, "2024-01-01"), (-4000, "2024-01-08")],  # On the seven-day boundary
        3: [
            (10000, "2024-01-01"),
            (-4000, "2024-01-08 00:00:00.000001"),
        ],  # Just past the boundary
        4: [
            (5000, "2023-01-01"),
            (10000, "2024-01-01"),
            (-8000, "2024-01-02"),
        ],  # FIFO matching
        5: [
            (-3000, "2023-01-01"),
            (10000, "2024-01-01"),
            (-9000, "2024-01-02"),
        ],  # Overdrawn
        6: [(-2000, "2024-01-01"), (10000, "2024-01-01")],  # Identical timestamps
    }
    txns = ledger(
        *((plan, 1, *txn) for plan, rows in txns_by_plan.items() for txn in rows)
    )
    expected = [(2, 100, 40), (4, 150, 30), (5, 100, 70), (6, 100, 20)]
    assert result("pass_through_deposits", txns) == expected


def test_average_balance_is_weighted_by_days_held(result):
    txns = ledger(
        (1, 1, 10000, "2020-01-01"), (1, 1, -5000, "2025-02-27 12:00"), (1, 1, 7, None)
    )
    assert result("plan_average_balances", txns, period_days=10) == [(1, 90, 50)]


def test_mean_deposit_preserves_precision_and_excludes_unknown_plans(result):
    large_amount = 2**62 + 1
    amounts = {1: [100, 50, 50, -9], 2: [large_amount], 9: [5], None: [5]}
    txns = ledger(
        *((plan, 1, amount) for plan, values in amounts.items() for amount in values)
    )
    means = result("mean_deposit_per_plan", {PLANS: [(1,), (2,), (3,)]} | txns)
    assert means == [(1, Decimal("0.666667")), (2, Decimal(large_amount) / 100)]


def test_product_mix_excludes_null_owners(result):
    plans = {PLANS: [(1, 7, 1, 0), (2, 7, 1, 1), (3, None, 1, 0), (4, None, 1, 0)]}
    txns = ledger(*((plan, 7, 100) for plan in range(1, 5)))
    assert result("product_mix", plans | txns) == [(2, 1, 1)]


def test_yearly_mean_rate_excludes_null_owners(result):
    dates = {1: ["01-01", "01-02", "02-01"], 2: ["05-01"], None: ["05-01"] * 9}
    txns = ledger(
        *((1, owner, 100, f"2024-{d}") for owner, days in dates.items() for d in days)
    )
    assert result("yearly_mean_rate", txns) == [(2024, 2, 1.25)]


def test_survival_curve_censors_active_plans(result):
    plans = {PLANS: [(plan, 1, 1) for plan in (1, 2, 3)]}
    dates = {1: ["2020-01-01"], 2: ["2024-01-01", "2024-12-31"], 3: ["2025-02-19"]}
    txns = ledger(
        *((plan, 1, 100, day) for plan, days in dates.items() for day in days)
    )
    assert result("plan_survival_curve", plans | txns) == [
        ("Savings", 10, 3, 0, 1, 1.0),
        ("Savings", 366, 2, 1, 0, pytest.approx(0.5)),
        ("Savings", 425, 1, 0, 1, pytest.approx(0.5)),
    ]


def test_rfm_scores_count_strictly_lower_ranked_customers(result):
    txns = ledger(
        (1, 1, 100, "2025-02-28"), (1, 1, 100, "2025-01-01"), (1, 2, 200, "2025-02-01")
    )
    scores = result("rfm_segments", {CUSTOMERS: [(1,), (2,), (3,)]} | txns)
    assert scores == [(1, 1, 2, 2, 3, 3, 1), (2, 28, 1, 2, 1, 1, 1)]


def test_cohort_retention_includes_inactive_months(result):
    customers = {CUSTOMERS: [(1, "", "", "2024-12-05"), (2, "", "", "2024-12-31")]}
    txns = ledger(
        (1, 1, 100, "2024-12-01"), (1, 1, 300, "2025-02-02"), (1, 2, 900, "2024-11-30")
    )
    assert [row[1:] for row in result("cohort_retention", customers | txns)] == [
        (0, 2, 1, 0.5, 1, 1),
        (1, 2, 0, 0.0, 0, 1),
        (2, 2, 1, 0.5, 3, 4),
    ]


def test_rolling_window_excludes_deposits_exactly_thirty_days_old(result):
    txns = ledger(
        (1, 1, 300, "2024-01-01"), (1, 1, 100, "2024-01-15"), (1, 1, 300, "2024-01-31")
    )
    assert result("peak_inflow_velocity", txns) == [(1, at("2024-01-15"), 2, 4)]


def test_noop_update_does_not_create_plan_version(result):
    changes = [
        (3, "delete", "2025-03-04", 1),
        (1, "update", "2025-03-02", 1, 7, 1, 0, 0, 0),
        *[(2, "update", "2025-03-03", 1, 7, 1, 0, 1, 0)] * 2,
    ]
    assert result(
        "plan_version_history", {PLANS: [(1, 7, 1, 0, 0, 0)], PLAN_CHANGES: changes}
    ) == [
        (1, 1, 7, 1, 0, 0, 0, None, at("2025-03-03")),
        (1, 2, 7, 1, 0, 1, 0, at("2025-03-03"), at("2025-03-04")),
    ]


def test_deposits_are_classified_by_point_in_time_plan_state(result):
    deposits = [(1, 1, "03-09"), (2, 1, "03-10"), (3, 1, "03-21"), (4, 9, "03-02")]
    archive_event = (1, "update", "2025-03-10", 1, 7, 1, 0, 1, 0)
    tables = {
        PLANS: [(1, 7, 1, 0, 0, 0)],
        PLAN_CHANGES: [archive_event, (2, "delete", "2025-03-20", 1)],
        TXN_CHANGES: [
            (n, "insert", f"2025-{day}", "t", plan, 7, 5) for n, plan, day in deposits
        ],
    }
    states = [(row[0], row[-1]) for row in result("inflows_to_closed_plans", tables)]
    assert states == [(2, "archived"), (3, "removed"), (4, "unknown")]


# Expected row count and a subset of rows for each extract of the shared example dataset.
EXPECTED_EXCERPTS = {
    "archive_states": (15, [(10, "live"), (31, "archived"), (53, "invalid")]),
    "customer_names": (6, [(1, "Ada Obi"), (3, None)]),
    "customer_transaction_counts": (6, [(2, "Bola Eze", 10), (5, "Efe Ali", 0)]),
    "customers_without_deposits": (1, [(5, "Efe Ali")]),
    "daily_deposits": (17, [(date(2024, 2, 29), 1000), (None, 20)]),
    "deposit_seasonality": (4, [(2, 4, 1320), (3, 2, 530)]),
    "depositing_customers": (5, [(6, "Femi Ojo")]),
    "depositor_overview": (4, [(1, "Ada Obi", 3, 1530)]),
    "deposits_per_tenure_month": (
        6,
        [(1, Decimal("63.75")), (2, Decimal("90.91")), (6, 0)],
    ),
    "largest_depositors": (5, [(1, 1530), (6, 20)]),
    "ledger_freshness": (1, [(date(2025, 3, 1), 8, 0)]),
    "monthly_volume": (9, [(2025, 2, "deposit", 3), (2025, 2, "unknown", 1)]),
    "owner_display_rates": (5, [(1, 1), (2, 10)]),
    "owner_last_seen": (5, [(4, at("2025-02-21")), (6, None)]),
    "owner_plan_usage": (5, [(1, 3, 1), (4, 1, 0)]),
    "owner_record_counts": (5, [(3, 3, 2, 3), (6, 2, 2, 0)]),
    "plan_age_days": (15, [(54, 365), (55, 366)]),
    "plan_age_months": (15, [(10, 24), (20, 11), (40, 0)]),
    "plan_annual_profit": (15, [(10, Decimal("0.50")), (30, Decimal("2.40")), (40, 0)]),
    "plan_failure_rates": (15, [(10, 0), (30, 50), (41, 100), (50, None)]),
    "plan_holders": (
        15,
        [(1, 12, "Unknown", "Ada Obi"), (2, 20, "Savings", "Bola Eze")],
    ),
    "plan_idle_starts": (15, [(21, at("2025-01-10")), (41, at("2025-02-15"))]),
    "plan_payers": (9, [(20, 2), (99, 6)]),
    "plan_totals": (10, [(10, 1, 995), (41, 0, 0)]),
    "plans_opened_daily": (7, [(date(2022, 1, 1), 4)]),
    "plans_per_product": (3, [("Savings", 8), ("Investment", 6), ("Unknown", 1)]),
    "settled_amounts": (21, [("t04", -5), ("t20", 0)]),
    "signups_per_year": (4, [(2025, 3)]),
    "transaction_directions": (
        21,
        [("t04", "withdrawal"), ("t17", "unknown"), ("t19", "failed")],
    ),
    "transaction_lines": (21, [("t01", 1, date(2024, 2, 29), 1000)]),
    "undated_payments": (2, [("t20", 99, 6, 1000, None)]),
    "withdrawal_amounts": (1, [("t04", 10, 5)]),
}


@pytest.mark.parametrize("name", EXPECTED_EXCERPTS)
def test_extracts_return_expected_rows_for_example_data(result, name):
    expected_count, expected_subset = EXPECTED_EXCERPTS[name]
    rows = result(name, TABLES)
    assert len(rows) == expected_count and set(expected_subset) <= set(rows)


def test_replay_ignores_changes_committed_on_or_after_run_date(result):
    changes = {
        TXN_CHANGES: [
            (2, "update", "2025-04-01", "t01", 10, 1, 300000, "2024-02-29"),
            (1, "update", "2025-03-31 23:59", "t01", 10, 1, 200000, "2024-02-29"),
        ],
        PLAN_CHANGES: [(1, "delete", "2025-04-15", 31)],
    }
    run_dates = [date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 1)]
    manifests = result("report_replay", TABLES | changes, run_dates=run_dates)
    totals = [row[2:] for row in manifests if row[1] == "high_value_customers"]
    assert totals == [(3, 2780), (3, 3780), (2, 4530)]


@pytest.mark.parametrize(
    "name", ["unusual_deposits", "double_posting_review", "ledger_validate_publish"]
)
def test_skewed_owner_key_requires_at_most_three_ledger_scans(spark, result, name):
    hot_key_rows = [(1, 1, 100, "2024-01-01")] * 2000 + [(1, 1, 5000, "2024-01-01")]
    txns = ledger(
        *hot_key_rows, *((owner, owner, 100, "2024-01-01") for owner in range(2, 4000))
    )
    with executed_plans(spark) as query_plans:
        rows = result(name, txns)
    assert len(rows) == (1999 if name == "double_posting_review" else 1)
    assert 1 <= len(find_scans(query_plans, LEDGER.name)) <= 3
