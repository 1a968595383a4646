"""Tests for the command-line interface."""

import inspect
import re
from datetime import date
from decimal import Decimal

import pytest

from stashlens.cli import build_parser, main
from stashlens.jobs import discover_all_jobs
from stashlens.sources.tables import CUSTOMERS
from tests.example import TABLES
from tests.support import read_parquet_rows, write_tables


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path / "data", TABLES)


def test_every_job_has_subcommand_and_docstring():
    parser = build_parser()
    for name, job in discover_all_jobs().items():
        assert parser.parse_args([name, "somewhere"]).job is job
        assert inspect.getdoc(job)


def test_no_job_defaults_to_a_fixed_date():
    for job in discover_all_jobs().values():
        defaults = (
            param.default for param in inspect.signature(job).parameters.values()
        )
        assert not any(isinstance(default, date) for default in defaults)


def test_run_date_defaults_to_today(data_dir, capsys):
    main(["daily_report_run", data_dir])
    assert str(date.today()) in capsys.readouterr().out


def test_passes_options_to_job_and_saves_rows_in_order(data_dir, tmp_path):
    options = [
        "--run-date",
        "2025-03-01",
        "--margin",
        "0.002",
        "--save",
        f"{tmp_path}/report",
    ]
    main(["customer_lifetime_value", data_dir, *options])
    values = [row[-1] for row in read_parquet_rows(tmp_path / "report")]
    assert values == [Decimal("6.00"), Decimal("2.18"), Decimal("1.53"), 0, 0, 0]


def test_saves_report_as_csv(data_dir, tmp_path):
    main(
        [
            "transaction_frequency",
            data_dir,
            "--save",
            f"{tmp_path}/report",
            "--format",
            "csv",
        ]
    )
    (file,) = (tmp_path / "report").glob("part-*.csv")
    assert file.read_text().splitlines()[1] == '"High Frequency","1","10.0"'


def test_prints_report_if_not_saved(data_dir, capsys):
    main(["high_value_customers", data_dir, "--min-savings", "2"])
    stdout = capsys.readouterr().out
    assert "Bola Eze" in stdout and "Ada Obi" not in stdout


def test_invalid_source_exits_with_error_message(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, {**TABLES, CUSTOMERS: [(1,), (1,)]})
    with pytest.raises(SystemExit, match="1"):
        main(["daily_report_run", data_dir])
    assert "customer_id 1 is repeated" in capsys.readouterr().err


def test_save_does_not_overwrite_existing_directory(data_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["customer_names", data_dir, "--save", data_dir])
    assert "already exists" in capsys.readouterr().err
