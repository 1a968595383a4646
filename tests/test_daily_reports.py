"""Tests for the daily run: source validation, output ordering, crash recovery and reruns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stashlens.customers.value import run_customer_lifetime_value
from stashlens.reports.daily import REPORT_COLUMNS, DailyReports
from stashlens.sources.tables import CUSTOMERS, LEDGER, PLANS, InvalidSourceError
from tests.example import RUN_DATE, TABLES
from tests.support import (
    Stopped,
    make_arrow_table,
    in_any_order,
    rows_of,
    read_parquet_rows,
    write_tables,
)

WITHOUT_FIRST_CUSTOMER = {**TABLES, CUSTOMERS: TABLES[CUSTOMERS][1:]}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", TABLES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def daily(spark, output):
    return DailyReports(spark, str(output))


def list_part_files(directory: Path) -> set[str]:
    return {file.name for file in directory.rglob("part-*.parquet")}


@pytest.mark.parametrize(
    ("table", "damage", "complaint"),
    [
        (PLANS, lambda rows: rows.drop_columns("is_deleted"), "is_deleted is missing"),
        (
            LEDGER,
            lambda rows: rows.set_column(3, "amount_minor", rows[3].cast("double")),
            "double",
        ),
        (LEDGER, lambda rows: pa.concat_tables([rows, rows[:1]]), "'t01' is repeated"),
        (
            CUSTOMERS,
            lambda rows: make_arrow_table(CUSTOMERS, [(None,)]),
            "customer_id is null",
        ),
        (
            PLANS,
            lambda rows: rows.set_column(0, "plan_id", rows[0].cast("string")),
            "plan ids",
        ),
    ],
)
def test_rejects_invalid_sources_before_writing(
    daily, data_dir, output, table, damage, complaint
):
    pq.write_table(damage(make_arrow_table(table, TABLES[table])), table.path(data_dir))
    with pytest.raises(InvalidSourceError, match=complaint):
        daily.publish(data_dir, RUN_DATE)
    assert not output.exists()


def test_interrupted_run_is_unpublished_and_resumes(
    spark, daily, data_dir, output, stop_before_commit
):
    stop_before_commit("inactive_plans")
    with pytest.raises(Stopped):
        daily.publish(data_dir, RUN_DATE)
    with pytest.raises(FileNotFoundError):
        daily.report("high_value_customers", RUN_DATE)

    existing_files = list_part_files(output)
    DailyReports(spark, str(output)).publish(data_dir, RUN_DATE)
    is_reused = [
        list_part_files(output / name) <= existing_files for name in REPORT_COLUMNS
    ]
    assert is_reused == [True, True, False, True]
    assert [row[2] for row in in_any_order(daily.manifest(RUN_DATE))] == [6, 3, 3, 3]
    expected_rows = rows_of(
        run_customer_lifetime_value(spark, data_dir, run_date=RUN_DATE)
    )
    assert read_parquet_rows(output / "customer_lifetime_value") == expected_rows


def test_resumed_run_recomputes_if_sources_changed(daily, data_dir, stop_before_commit):
    stop_before_commit("transaction_frequency")
    with pytest.raises(Stopped):
        daily.publish(data_dir, RUN_DATE)
    daily.publish(write_tables(Path(data_dir), WITHOUT_FIRST_CUSTOMER), RUN_DATE)
    assert daily.report("high_value_customers", RUN_DATE).count() == 2


def test_rerun_atomically_overwrites_only_its_partition(
    daily, data_dir, stop_before_commit
):
    next_day = date(2025, 3, 2)

    def get_customer_counts() -> list[int]:
        run_dates = (RUN_DATE, next_day)
        return [
            daily.report("customer_lifetime_value", run_date).count()
            for run_date in run_dates
        ]

    daily.publish(data_dir, RUN_DATE)
    daily.publish(data_dir, next_day)
    write_tables(Path(data_dir), WITHOUT_FIRST_CUSTOMER)
    stop_before_commit("manifest")
    with pytest.raises(Stopped):
        daily.publish(data_dir, RUN_DATE)
    assert get_customer_counts() == [6, 6]

    daily.publish(data_dir, RUN_DATE)
    assert get_customer_counts() == [5, 6]
    assert daily.manifest(RUN_DATE).count() == daily.manifest(next_day).count() == 4


def test_resumes_after_crash_while_committing_reports(
    daily, data_dir, stop_before_commit
):
    stop_before_commit("inactive_plans/run_date=")
    with pytest.raises(Stopped):
        daily.publish(data_dir, RUN_DATE)
    with pytest.raises(FileNotFoundError):
        daily.manifest(RUN_DATE)
    daily.publish(data_dir, RUN_DATE)
    assert [daily.report(name, RUN_DATE).count() for name in REPORT_COLUMNS] == [
        3,
        3,
        3,
        6,
    ]


def test_preserves_string_ids_and_fractional_minor_units(spark, daily, tmp_path):
    tables = {
        CUSTOMERS: "('7', 'A', 'B', TIMESTAMP '2025-02-01 00:00:00Z', ''),"
        " ('07', '', '', NULL, '')",
        PLANS: "('p', '7', 1, 1, 0, 0, TIMESTAMP '2020-01-01 00:00:00Z', 0)",
        LEDGER: "('a', 'p', '7', 0.6667BD, TIMESTAMP '2024-02-29 01:00:00Z'),"
        " ('b', 'p', '7', 41BD, NULL)",
    }
    for table, rows in tables.items():
        spark.sql(f"VALUES {rows}").toDF(*table.columns).write.parquet(
            table.path(str(tmp_path))
        )
    daily.publish(str(tmp_path), RUN_DATE)
    assert in_any_order(daily.measures(RUN_DATE)) == [
        ("customer_lifetime_value", "07", 0),
        ("customer_lifetime_value", "7", Decimal("0.01")),
        ("high_value_customers", "7", Decimal("0.416667")),
        ("inactive_plans", "p", 366),
        ("transaction_frequency", "Low Frequency", 2),
    ]
