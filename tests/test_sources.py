"""Tests for source schema conformance, delimited text I/O and the shared scratch directory."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from stashlens.sources.delimited import read_delimited, write_delimited
from stashlens.sources.literals import from_rows
from stashlens.sources.tables import LEDGER, PLANS, InvalidSourceError
from stashlens.workspace import materialize, shared_folder
from tests.support import at, in_any_order, rows_of


def test_conform_renames_columns_and_widens_types(spark):
    source_df = spark.sql(
        "SELECT 1 AS ID, 2 AS owner_id, true AS is_savings, false AS is_investment,"
        " 0Y AS is_archived, 0S AS is_deleted, DATE '2024-01-02' AS created_at, 'x' AS other"
    )
    plans = PLANS.conform(source_df, {"plan_id": "id"})
    assert plans.dtypes == list(PLANS.columns.items())
    assert rows_of(plans) == [(1, 2, 1, 0, 0, 0, at("2024-01-02"), None)]


def test_conform_reports_all_schema_errors(spark):
    source_df = spark.sql(
        "SELECT 'a' AS txn_id, 1 AS plan_id, 1.5D AS amount_minor, 'x' AS txn_at"
    )
    error_pattern = "owner_id is missing.*amount_minor is double.*txn_at is string, not"
    with pytest.raises(InvalidSourceError, match=error_pattern):
        LEDGER.conform(source_df)


def test_conform_preserves_string_ids_and_decimals_and_converts_timestamps_to_utc(
    spark,
):
    # This hour is ambiguous in the session time zone because it repeats when DST ends.
    source_df = spark.sql(
        "SELECT 'a' AS txn_id, '007' AS plan_id, 7BD AS owner_id, 0.25BD AS amount_minor,"
        " TIMESTAMP '2024-11-03 06:30:00.000001Z' AS txn_at"
    )
    expected = ("a", "007", 7, Decimal("0.25"), at("2024-11-03 06:30:00.000001"))
    assert rows_of(LEDGER.conform(source_df)) == [expected]


def test_delimited_text_round_trip(spark, tmp_path):
    # Edge cases for quoting, escaping and encoding.
    names = [
        None,
        " ",
        "  padded  ",
        "a,b",
        '"',
        '""',
        'say "hi",',
        "\\",
        '\\"',
        "x\\",
        "#first",
    ]
    names += ["a\nb", "a\rb", "a\r\nb", "\n", "\r", "\t", "Zoë", "Zoe\u0308", "😀"]
    names += ["\ufeffmark", "null", "a\x00b", "\u2028", "n" * 100_000]
    timestamp = at("2024-03-10 02:30:00.000001")
    rows = [(name, Decimal(i - 5) / 100, timestamp) for i, name in enumerate(names)]
    source_df = from_rows(
        spark, rows, "name string, amount decimal(38,2), time timestamp_ntz"
    )
    write_delimited(source_df, str(tmp_path / "list"))
    actual = read_delimited(spark, str(tmp_path / "list"), source_df.schema)
    assert in_any_order(actual) == in_any_order(rows)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_stub_session("yarn", {"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_shared_folder_is_reused_within_local_session():
    session = make_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)
