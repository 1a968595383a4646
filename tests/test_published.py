"""Published tables are plain Parquet without duplicate rows, and state updates are atomic."""

import os
import re

import pytest
from pyspark.sql import functions as F

from stashlens.jobs import discover_all_jobs
from stashlens.ledger.totals import LedgerTotals
from stashlens.sources.literals import from_rows
from stashlens.sources.published import has_partition, replace_partitions, replace_table
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import LEDGER, TXN_CHANGES
from stashlens.sources.versions import VersionStore
from tests.plans import executed_plans, find_scans
from tests.support import Stopped, in_any_order, bind_sample_dates, read_parquet_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_rows(spark, rows, "key int, value string")


def test_replace_table_is_atomic_and_retains_old_data(
    tmp_path, pairs, stop_before_commit
):
    table = tmp_path / "table"
    replace_table(pairs((1, "old")), str(table))
    stop_before_commit("table")
    with pytest.raises(Stopped):
        replace_table(pairs((1, "lost")), str(table))
    assert read_parquet_rows(table) == [(1, "old")]

    assert in_any_order(replace_table(pairs((1, "new")), str(table))) == [(1, "new")]
    assert read_parquet_rows(table) == [(1, "new")]
    assert read_parquet_rows(tmp_path / "_replaced") == [(1, "old")]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, pairs):
    table = f"{tmp_path}/table"
    replace_partitions(pairs((1, "a"), (2, "a"), (3, "a")), table, "key", [1, 2, 3])
    replace_partitions(pairs((2, "b")), table, "key", [2, 3])
    assert in_any_order(spark.read.parquet(table)) == [("a", 1), ("b", 2)]
    assert [has_partition(spark, table, "key", key) for key in (3, 4)] == [True, False]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("customer_directory", ""),
        ("ledger_validate_publish", ""),
        ("daily_report_run", "customer_lifetime_value"),
    ],
)
def test_parquet_readers_see_no_duplicates_after_rerun(
    spark, odd_dir, tmp_path, job, table
):
    results = []
    for _ in range(2):
        bind_sample_dates(discover_all_jobs()[job])(
            spark, odd_dir, output_dir=str(tmp_path)
        )
        results.append(in_any_order(spark.read.parquet(f"{tmp_path}/{job}/{table}")))
    assert results[0] == results[1]
    assert len(read_parquet_rows(tmp_path / job / table)) == len(set(results[1])) > 0


def test_read_fails_before_first_commit(spark, tmp_path, pairs, stop_before_commit):
    store = VersionStore(spark, str(tmp_path))
    stop_before_commit("_current")
    with pytest.raises(Stopped):
        store.add(pairs((1, "a")).write.parquet)
    with pytest.raises(FileNotFoundError):
        store.current_folder()


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    committed = []

    def commit_concurrently(_folder):
        committed.append(VersionStore(spark, str(tmp_path)).add(lambda _: None))

    with pytest.raises(FileExistsError):
        VersionStore(spark, str(tmp_path)).add(commit_concurrently)
    assert [VersionStore(spark, str(tmp_path)).current_folder()] == committed


def test_writer_prunes_only_its_own_old_versions(spark, tmp_path):
    VersionStore(spark, str(tmp_path)).add(os.mkdir)
    store = VersionStore(spark, str(tmp_path))
    for _ in range(5):
        store.add(os.mkdir)
    assert sorted(int(folder.name[:10]) for folder in tmp_path.glob("0*")) == [
        1,
        4,
        5,
        6,
    ]


def test_upsert_updates_deletes_and_reinserts_rows(spark, tmp_path, pairs):
    state, expected = (
        StateStore(spark, f"{tmp_path}/it's here", rows=Start.empty(pairs(), "key")),
        {},
    )
    for batch in (
        {1: "a", 2: "a", 3: None},
        {1: None, 2: "b", 4: "b"},
        {1: "d", 9: None},
        {},
    ):
        state.upsert(
            rows=pairs(*batch.items()).withColumn("removes", F.isnull("value"))
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert in_any_order(state.read("rows")) == sorted(expected.items())
    assert not spark.catalog.listTables()


def test_batch_scans_stored_ledger_once_without_shuffling_it(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    totals = LedgerTotals(
        LEDGER.read(session, odd_dir), str(tmp_path), "plan_id", ["txn_count"]
    )
    with executed_plans(session) as plans:
        totals.apply(TXN_CHANGES.read(session, odd_dir))
    (scan,) = find_scans(plans, f"{tmp_path.name}/snapshot")
    assert "Bucketed: true" in scan
    (ledger_plan,) = (plan for plan in plans if scan in plan)
    (exchange,) = re.findall(r"\) Exchange\nInput.*", ledger_plan)
    assert "max#" in exchange, "only the aggregation of the changes may shuffle"
