"""Tests for ledger maintenance: CDC merges, monthly restatements, imports and quarantine."""

import os

import pytest

from stashlens.customers.value_history import owner_deposit_totals
from stashlens.ledger.imports import ImportedLedger, ImportStore, run_txn_import_load
from stashlens.ledger.merging import MergedLedger, MonthlyTotals, restated_months
from stashlens.ledger.validation import ValidatedLedger, validate_ledger
from stashlens.sources.tables import (
    IMPORT_LINES,
    LEDGER,
    SNAPSHOT,
    TXN_CHANGES,
    InvalidSourceError,
    read_tables,
)
from tests.example import RUN_DATE
from tests.support import Stopped, at, make_dataframe, in_any_order, write_tables

JANUARY = at("2024-01-10")
FEBRUARY = at("2024-02-10")
MARCH = at("2024-03-10")
SNAPSHOT_ROWS = [
    ("a", 1, 1, 100, JANUARY),
    ("b", 1, 1, 200, FEBRUARY),
    ("c", 2, 2, 300, MARCH),
]


@pytest.fixture
def snapshot(spark):
    return make_dataframe(spark, LEDGER, SNAPSHOT_ROWS)


@pytest.fixture
def changes(spark):
    def make_changes(*rows):
        return make_dataframe(
            spark, TXN_CHANGES, [(*row[:2], "2025-03-02", *row[2:]) for row in rows]
        )

    return make_changes


@pytest.fixture
def lines(spark):
    return lambda *texts: make_dataframe(
        spark, IMPORT_LINES, [(n, "f.csv", t) for n, t in enumerate(texts)]
    )


def test_stale_changes_do_not_overwrite_or_restore_rows(snapshot, changes, tmp_path):
    ledger = MergedLedger(snapshot, f"{tmp_path}/merged")
    ledger.apply(
        changes((5, "update", "a", 1, 1, 150), (6, "delete", "b"), (7, "delete", "new"))
    )
    ledger.apply(
        changes((1, "update", "a", 9), (2, "update", "b", 9), (3, "insert", "new", 9))
    )
    assert in_any_order(ledger.read()) == [("a", 1, 1, 150, None), SNAPSHOT_ROWS[2]]


def test_interrupted_merge_leaves_ledger_unchanged(
    snapshot, changes, tmp_path, stop_before_commit
):
    ledger = MergedLedger(snapshot, f"{tmp_path}/merged")
    for merged_count, txn_id in enumerate("ab"):
        batch_df = changes((merged_count, "delete", txn_id))
        stop_before_commit("/merged/")
        with pytest.raises(Stopped):
            ledger.apply(batch_df)
        assert in_any_order(ledger.read()) == SNAPSHOT_ROWS[merged_count:]
        ledger.apply(batch_df)
        assert in_any_order(ledger.read()) == SNAPSHOT_ROWS[merged_count + 1 :]


def test_deposit_totals_apply_owner_change_idempotently(snapshot, changes, tmp_path):
    totals = owner_deposit_totals(snapshot, f"{tmp_path}/totals")
    for _ in range(2):
        totals.apply(changes((1, "update", "c", 2, 3, 350, MARCH)))
    current_df = totals.read().select("owner_id", "inflow_count", "deposits_minor")
    assert in_any_order(current_df) == [(1, 2, 300), (2, 0, 0), (3, 1, 350)]


def test_rewrites_only_restated_month_partitions(snapshot, changes, tmp_path):
    totals = MonthlyTotals(snapshot, str(tmp_path), RUN_DATE)
    totals.apply(changes())
    existing_files = set(tmp_path.glob("figures/*/part-*"))
    redated_txn = ("a", 1, 1, 100, FEBRUARY)
    reassigned_txn = ("c", 7, 7, 300, MARCH)
    totals.apply(changes((1, "update", *redated_txn), (2, "update", *reassigned_txn)))
    written_partitions = {
        file.parent.name
        for file in set(tmp_path.glob("figures/*/part-*")) - existing_files
    }
    assert written_partitions == {"txn_month=2024-01-01", "txn_month=2024-02-01"}

    totals.apply(changes((3, "update", *SNAPSHOT_ROWS[0])))
    assert restated_months(totals.read()).isEmpty()


def test_load_quarantines_rejected_lines_with_reason(spark, lines, tmp_path):
    store = ImportStore(spark, f"{tmp_path}/lines")
    # The last two lines are intentionally malformed.
    store.load(
        lines(
            "txn_id,plan_id", " X , 01,,-5,2024-01-10\r", "y,1.5,,,", "z,,,,2023-02-29"
        )
    )
    assert in_any_order(store.loaded()) == [(1, "X", 1, None, -5, JANUARY)]
    assert in_any_order(store.quarantine()) == [
        (0, "f.csv", "txn_id,plan_id", "header"),
        (2, "f.csv", "y,1.5,,,", "bad_number"),
        (3, "f.csv", "z,,,,2023-02-29", "bad_time"),
    ]
    for _ in range(2):
        store.load(lines("too,few"))
    assert store.quarantine().count() == 4


def test_import_merge_is_insert_only_and_idempotent(
    spark, lines, tmp_path, stop_before_commit
):
    target = ImportedLedger(make_dataframe(spark, LEDGER, SNAPSHOT_ROWS), str(tmp_path))
    batch_df = lines(
        "a,1,1,100,2024-01-10", "b,1,1,999,2024-02-10", "A,1,1,1,", "A,1,1,2,"
    )
    stop_before_commit("/comparisons/")
    with pytest.raises(Stopped):
        target.merge(batch_df)

    for new_id_outcome in ("inserted", "unchanged"):
        assert in_any_order(target.merge(batch_df)) == [
            ("A", 3, 2, new_id_outcome),
            ("a", 0, 1, "unchanged"),
            ("b", 1, 1, "conflict"),
        ]
        assert in_any_order(target.ledger.read()) == [
            ("A", 1, 1, 2, None),
            *SNAPSHOT_ROWS,
        ]
        amounts_df = target.conflicts().select(
            "stored.amount_minor", "imported.amount_minor"
        )
        assert in_any_order(amounts_df) == [(200, 999)]

    target.merge(lines("c,,,,"))
    assert in_any_order(target.conflicts().select("txn_id")) == [("b",), ("c",)]


def test_validation_splits_ledger_without_modifying_rows(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir, *SNAPSHOT)
    ledger = ValidatedLedger(spark, f"{tmp_path}/ledger")
    ledger.publish(validate_ledger(*tables, RUN_DATE))
    accepted_df = ledger.accepted()
    quarantine_df = ledger.quarantine()
    combined_df = accepted_df.drop("txn_month").union(quarantine_df.drop("outcome"))
    assert in_any_order(combined_df) == in_any_order(tables[2])
    assert quarantine_df.filter("outcome = 'accepted'").isEmpty()
    expected_partitions = {
        f"txn_month={row[0]}" for row in in_any_order(accepted_df.select("txn_month"))
    }
    assert {
        path.name for path in tmp_path.glob("*/area=accepted/*")
    } == expected_partitions


def test_raw_lines_are_numbered_in_file_arrival_order(spark, tmp_path):
    files = {"z.csv": "a,1,1,1,\r\n\nb,,,,", "m.csv": "c,,,,\n"}
    for mtime, (name, text) in enumerate(files.items()):
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (mtime, mtime))
    outcomes_df = run_txn_import_load(spark, str(tmp_path), files=f"{tmp_path}/*.csv")
    assert [row[:3] for row in in_any_order(outcomes_df)] == [
        (1, "loaded", "a"),
        (2, "blank", None),
        (3, "loaded", "b"),
        (4, "loaded", "c"),
    ]


def test_read_pinned_rejects_rewritten_snapshot(spark, tmp_path):
    LEDGER.read_pinned(
        spark, write_tables(tmp_path, {LEDGER: SNAPSHOT_ROWS}), f"{tmp_path}/job"
    )
    with pytest.raises(InvalidSourceError, match="rewritten"):
        LEDGER.read_pinned(
            spark, write_tables(tmp_path, {LEDGER: []}), f"{tmp_path}/job"
        )
