"""Helpers for building small tables and comparing results."""

import inspect
import math
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stashlens.jobs import Job, plain_sql
from stashlens.sources.tables import (
    IMPORT_LINES,
    PLAN_CHANGES,
    SNAPSHOT,
    TXN_CHANGES,
    SourceTable,
)

ALL_TABLES = (*SNAPSHOT, TXN_CHANGES, PLAN_CHANGES, IMPORT_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def bind_sample_dates(job: Job) -> Job:
    """Bind the job's date parameters to the dates its reference SQL uses, instead of today."""
    snapshot_date = date(2025, 3, 1)
    post_cdc_date = date(2025, 6, 1)
    run_date_overrides = {
        "run_clv_incremental_refresh": post_cdc_date,
        "run_customer_tenure": date(2025, 2, 28),
        "run_inactivity_alert_refresh": post_cdc_date,
    }
    dates = {
        "run_date": run_date_overrides.get(job.__name__, snapshot_date),
        "run_dates": [date(2025, 4, 1), date(2025, 5, 1), post_cdc_date],
        "snapshot_date": snapshot_date,
    }
    job_params = inspect.signature(job).parameters
    return partial(
        job, **{name: value for name, value in dates.items() if name in job_params}
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table: SourceTable, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table in a source schema, parsing string timestamps and null-padding rows."""
    padded_rows = [[*row, *[None] * len(table.columns)] for row in rows]
    columns = {}
    for index, (name, data_type) in enumerate(table.columns.items()):
        values = [row[index] for row in padded_rows]
        if data_type == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, table: SourceTable, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[SourceTable, Iterable[Sequence]]
) -> str:
    """Write each source table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), table.path(str(data_dir)))
    return str(data_dir)


def append_source_file(
    data_dir: Path, table: SourceTable, rows: Iterable[Sequence], days_old: int = 0
) -> None:
    """Add a Parquet file to a table directory, optionally backdating its modification time."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):05d}.parquet"
    # Spark skips hidden files, so a running stream never sees a partially written file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{file_name}")
    os.utime(table_dir / f".{file_name}", (time.time() - days_old * 86_400,) * 2)
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(
                    str(files), hive_partitioning=False
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, job: Job, data_dir: str) -> None:
    """Assert a job's result matches its reference SQL, in order if the SQL ends in ORDER BY."""
    sql = plain_sql(job)
    table = result if isinstance(result, pa.Table) else result.toArrow()
    is_sorted = sql.splitlines()[-1].startswith("ORDER BY")
    assert_same_table(table, run_reference_sql(sql, data_dir), ordered=is_sorted)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_parquet_rows(directory: Path) -> list[tuple]:
    """Read the rows of all Parquet part files under a directory, in file path order."""
    files = sorted(directory.rglob("part-*.parquet"))
    return [row for file in files for row in rows_of(pq.ParquetFile(file).read())]


def in_any_order(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Sort rows for comparison, ignoring floats so that rounding error cannot affect the order."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = rows_of(rows)

    def sort_key(row: tuple) -> list:
        non_float_values = (value for value in row if not isinstance(value, float))
        return [(type(value).__name__, value) for value in non_float_values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, allowing for float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    collect_rows = rows_of if ordered else in_any_order
    for actual_row, expected_row in zip(
        collect_rows(actual), collect_rows(expected), strict=True
    ):
        assert all(map(_same_value, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
