"""Tests that the net flow rollup counts distinct depositors per group without row explosion."""

from stashlens.ledger.flows import net_flow_rollup
from stashlens.sources.tables import LEDGER, PLANS
from tests.plans import get_operator_row_counts
from tests.support import make_dataframe, in_any_order


def rollup(spark, plans, txns):
    """Run the net flow rollup on (plan_id, owner_id, amount_minor, txn_at) transactions."""
    ledger = [(f"t{i}", *row) for i, row in enumerate(txns)]
    return net_flow_rollup(
        make_dataframe(spark, PLANS, plans), make_dataframe(spark, LEDGER, ledger)
    )


def test_rollup_avoids_row_explosion_for_monthly_savers(spark):
    owners = range(100)
    months = [
        f"{year}-{month:02d}-01" for year in (2023, 2024) for month in range(1, 13)
    ]
    txns = [(owner, owner, 100, month) for owner in owners for month in months]
    result = rollup(spark, [(owner, owner, 1, 0) for owner in owners], txns)
    assert max(get_operator_row_counts(result)) == len(txns)
    assert ("total", None, None, None, 2400, 2400, 0, 2400, 100) in in_any_order(result)


def test_counts_distinct_depositors_per_group(spark):
    plans = [(1, 7, 1, 0), (2, 7, 1, 1), (3, 7, 0, 1)]
    txns = [
        (1, 7, 100, "2023-12-31"),
        (1, 7, 100, "2024-01-01"),
        (2, 7, 100, "2024-01-02"),  # Same owner and month, different plan
        (2, 7, 100, "2024-12-01"),
        (1, 8, 100, "2024-12-01"),
        (1, 9, -300, "2024-02-01"),  # Month with no depositors
        (3, 7, 100, None),
        (3, 9, 0, None),
        (None, None, 100, "2024-01-01"),
        (4, 6, 100, "2024-03-01"),  # No matching plan
    ]
    assert in_any_order(rollup(spark, plans, txns)) == in_any_order(
        [
            ("month", "Savings", 2023, 12, 1, 1, 0, 1, 1),
            ("month", "Savings", 2024, 1, 2, 2, 0, 2, 1),
            ("month", "Savings", 2024, 2, 1, 0, 3, -3, 0),
            ("month", "Savings", 2024, 12, 2, 2, 0, 2, 2),
            ("month", "Investment", None, None, 2, 1, 0, 1, 1),
            ("month", "Unknown", 2024, 1, 1, 1, 0, 1, 0),
            ("month", "Unknown", 2024, 3, 1, 1, 0, 1, 1),
            ("year", "Savings", 2023, None, 1, 1, 0, 1, 1),
            ("year", "Savings", 2024, None, 5, 4, 3, 1, 2),
            ("year", "Investment", None, None, 2, 1, 0, 1, 1),
            ("year", "Unknown", 2024, None, 2, 2, 0, 2, 1),
            ("type", "Savings", None, None, 6, 5, 3, 2, 2),
            ("type", "Investment", None, None, 2, 1, 0, 1, 1),
            ("type", "Unknown", None, None, 2, 2, 0, 2, 1),
            ("total", None, None, None, 10, 8, 3, 5, 3),
        ]
    )
