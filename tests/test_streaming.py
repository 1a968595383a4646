"""Tests for intermediate streaming output. Final results are checked against SQL elsewhere."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from queue import Queue

import pytest

from stashlens.session import preferring
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    PLAN_CHANGES,
    PLANS,
    TXN_CHANGES,
    InvalidSourceError,
)
from stashlens.streaming.alerts import run_stream_inactivity_alerts
from stashlens.streaming.feeds import (
    BATCH_BYTES,
    POLL_INTERVAL,
    drain,
    read_source_stream,
)
from stashlens.streaming.openings import run_stream_new_plan_funding
from stashlens.streaming.owners import (
    run_stream_clv_leaders,
    run_stream_multi_product_owners,
)
from tests.example import TABLES
from tests.support import (
    at,
    append_source_file,
    in_any_order,
    bind_sample_dates,
    rows_of,
    write_tables,
)


@pytest.fixture
def after_delivery(spark, tmp_path):
    """Return a helper that appends rows to a source table, resumes a job and returns its output."""

    def append_and_resume(job, table, *rows, **options):
        if rows:
            append_source_file(tmp_path, table, rows)
        job = bind_sample_dates(job)
        return in_any_order(
            job(spark, str(tmp_path), output_dir=f"{tmp_path}/output", **options)
        )

    return append_and_resume


def test_single_file_is_streamed_exactly_once_across_micro_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path, TABLES)
    output_dir = f"{tmp_path}/output"
    batches = []
    for _ in range(2):
        stream = read_source_stream(spark, data_dir, LEDGER, output_dir, batches=4)
        drain(stream, output_dir, lambda batch: batches.append(rows_of(batch)))
    assert len(batches) == 4
    streamed_rows = [row for batch in batches for row in batch]
    assert in_any_order(streamed_rows) == in_any_order(LEDGER.read(spark, data_dir))

    write_tables(tmp_path, {LEDGER: TABLES[LEDGER][1:]})
    with pytest.raises(InvalidSourceError, match="rewritten"):
        read_source_stream(spark, data_dir, LEDGER, output_dir)


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    counts, output_dir = [], f"{tmp_path}/output"
    for txn_id in "abcde":
        append_source_file(tmp_path, LEDGER, [(txn_id,)])
    two_file_limit = 5 * next(tmp_path.glob("*/*.parquet")).stat().st_size // 2
    with preferring(spark, {BATCH_BYTES: str(two_file_limit)}):
        stream = read_source_stream(spark, str(tmp_path), LEDGER, output_dir, batches=1)
    drain(stream, output_dir, lambda batch: counts.append(batch.count()))
    assert counts == [2, 2, 1]


def test_stream_with_poll_interval_keeps_ingesting_new_files(spark, tmp_path):
    counts, output_dir = Queue(), f"{tmp_path}/output"
    append_source_file(tmp_path, LEDGER, [("a",)])
    with preferring(spark, {POLL_INTERVAL: "1 second"}), ThreadPoolExecutor() as pool:
        stream = read_source_stream(spark, str(tmp_path), LEDGER, output_dir)
        future = pool.submit(
            drain, stream, output_dir, lambda batch: counts.put(batch.count())
        )
        try:
            assert counts.get(timeout=120) == 1
            append_source_file(tmp_path, LEDGER, [("b",), ("c",)])
            assert counts.get(timeout=120) == 2
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_alerts_are_raised_cleared_and_raised_again(after_delivery, tmp_path):
    write_tables(
        tmp_path, {PLANS: [(plan, 7, 1, 0, 0, 0, "2023-01-01") for plan in (1, 2)]}
    )
    run_job = partial(after_delivery, run_stream_inactivity_alerts, LEDGER)
    assert run_job(("far ahead", 2, 7, 100, "2030-01-01")) == [
        (1, 7, None, date(2024, 1, 2))
    ]
    assert run_job(("recent", 1, 7, 100, "2024-06-01")) == []
    assert run_job(run_date=date(2025, 6, 2)) == [
        (1, 7, at("2024-06-01"), date(2025, 6, 2))
    ]


def test_clv_leaders_count_deposits_made_while_outside_top_n(after_delivery, tmp_path):
    write_tables(
        tmp_path, {CUSTOMERS: [(1, "", "", "2025-02-01"), (2, "", "", "2025-01-01")]}
    )
    run_job = partial(after_delivery, run_stream_clv_leaders, LEDGER, places=1)
    assert run_job(("a", 1, 1, 100_000), ("b", 1, 2, 300_000)) == [(1, 2, 1, 18)]
    assert run_job(("c", 1, 1, 100_000)) == [(1, 1, 2, 24)]
    assert run_job(run_date=date(2025, 5, 1)) == [(1, 2, 1, 9)]


def test_first_product_state_persists_and_is_updated_by_late_data(
    after_delivery, tmp_path
):
    write_tables(tmp_path, {CUSTOMERS: [(7,)], PLANS: [(1, 7, 1, 0), (2, 7, 0, 1)]})
    run_job = partial(after_delivery, run_stream_multi_product_owners, LEDGER)
    january = at("2024-01-01")
    may = at("2024-05-01")
    june = at("2024-06-01")
    assert run_job(("a", 1, 99, 100, june)) == []
    assert run_job(("b", 2, 99, 100, may)) == [(7, june, may, june)]
    assert run_job(("c", 1, 99, 100, january)) == [(7, january, may, may)]


def test_deposit_is_buffered_until_its_plan_arrives(after_delivery, tmp_path):
    append_source_file(tmp_path, PLAN_CHANGES, [])
    run_job = partial(after_delivery, run_stream_new_plan_funding)
    opened_at = at("2025-03-05 12:00")
    week_later = at("2025-03-12 12:00")
    assert run_job(TXN_CHANGES, (1, "insert", week_later, "a", 5, 7, 100)) == []
    assert run_job(PLAN_CHANGES, (1, "insert", opened_at, 5)) == [
        (1, 5, opened_at, week_later, 1)
    ]
    txn_update = (2, "update", opened_at, "a", 5, 7, 100)
    assert run_job(TXN_CHANGES, txn_update) == [(1, 5, opened_at, opened_at, 1)]
