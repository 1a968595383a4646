"""Tests that every job with reference SQL matches the result of running that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from stashlens.jobs import discover_all_jobs, plain_sql
from tests.support import assert_matches_sql, bind_sample_dates, sample_dir

JOBS = {name: job for name, job in discover_all_jobs().items() if plain_sql(job)}


@pytest.fixture(scope="module")
def data_dir(odd_dir, empty_dir):
    return lambda tables: {"odd": odd_dir, "empty": empty_dir}.get(
        tables
    ) or sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_job(name, tables):
        result = bind_sample_dates(JOBS[name])(spark, data_dir(tables))
        return result, result.toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, data_dir, capsys, name, tables):
    result, arrow_table = results[name, tables].result()
    assert_matches_sql(arrow_table, JOBS[name], data_dir(tables))
    assert (
        arrow_table.num_rows or tables != "odd"
    ), "the odd tables should give every job some work"
    result.explain()
    assert not re.search("Cartesian|NestedLoop|EvalPython", capsys.readouterr().out)
