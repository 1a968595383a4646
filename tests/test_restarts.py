"""Stateful jobs produce the same result no matter how often they crash and restart.

The second batch of each feed arrives in a file that is a month older than the first.
"""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count

import pytest
from pyspark.errors import StreamingQueryException

from stashlens.jobs import discover_all_jobs, plain_sql
from stashlens.sources.files import Location
from stashlens.sources.tables import LEDGER, PLAN_CHANGES, TXN_CHANGES
from tests import odd_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    append_source_file,
    bind_sample_dates,
    write_tables,
)

JOBS = discover_all_jobs()

# The source tables that each job ingests incrementally.
FEEDS_BY_JOB = {
    "clv_incremental_refresh": [TXN_CHANGES],
    "ledger_change_merge": [TXN_CHANGES],
    "monthly_restatement": [TXN_CHANGES],
    "inactivity_alert_refresh": [TXN_CHANGES, PLAN_CHANGES],
    "plan_version_history": [PLAN_CHANGES],
    "stream_change_landing": [TXN_CHANGES],
    "stream_clv_leaders": [LEDGER],
    "stream_daily_inflows": [TXN_CHANGES],
    "stream_frequency_segments": [LEDGER],
    "stream_inactivity_alerts": [LEDGER],
    "stream_multi_product_owners": [LEDGER],
    "stream_new_plan_funding": [TXN_CHANGES, PLAN_CHANGES],
    "stream_plan_balances": [TXN_CHANGES],
}
# txn_import_merge is tested separately because a rerun reports its own rows as unchanged.
WRITER_JOBS = [
    name
    for name, job in JOBS.items()
    if plain_sql(job) and "output_dir" in inspect.signature(job).parameters
    if name != "txn_import_merge"
]


@pytest.fixture(scope="module")
def commits_left():
    """Track remaining commits per output directory and simulate a crash right after the last."""
    remaining = {}

    def inject_crash(commit):
        def commit_then_crash(location, argument):
            commit(location, argument)
            for folder in [
                folder for folder in list(remaining) if str(location).startswith(folder)
            ]:
                remaining[folder] -= 1
                if remaining[folder] == 0:
                    raise Stopped(folder)

        return commit_then_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", inject_crash(Location.create_text))
        patch.setattr(Location, "move_to", inject_crash(Location.move_to))
        yield remaining


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory, commits_left):
    """Run selected jobs concurrently with crashes; yield (result, data_dir) futures by job name."""

    def run_with_crashes(name, data_dir, output_dir):
        job = bind_sample_dates(JOBS[name])
        for max_commits in chain(range(1, 9), count(9, 8)):
            commits_left[output_dir] = max_commits
            try:
                return job(spark, data_dir, output_dir=output_dir).toArrow()
            except (Stopped, StreamingQueryException):
                if commits_left[output_dir] > 0:
                    raise

    def run_in_two_batches(name, work_dir):
        tables = odd_tables.build(seed=1)
        rng = random.Random(2)
        feeds = {table: tables.pop(table) for table in FEEDS_BY_JOB.get(name, [])}
        data_dir = write_tables(work_dir / "data", tables)
        for rows in feeds.values():
            rng.shuffle(rows)
        for batch in (0, 1):
            for table, rows in feeds.items():
                append_source_file(
                    work_dir / "data", table, rows[batch::2], days_old=30 * batch
                )
            result = run_with_crashes(name, data_dir, f"{work_dir}/output")
        return result, data_dir

    selected = (item for item in request.session.items if item.module is request.module)
    job_names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_in_two_batches, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_result_matches_reference_sql_after_crashes_and_restarts(outcomes, name):
    result, data_dir = outcomes[name].result()
    assert_matches_sql(result, JOBS[name], data_dir)
