"""Tests for backfills and the alert register across multiple runs."""

from datetime import date

import pytest

from stashlens.customers.value_history import run_clv_backfill
from stashlens.plans.alerts import AlertRegister, run_inactivity_backfill
from stashlens.plans.inactivity import inactive_plans
from stashlens.sources.literals import from_rows
from stashlens.sources.tables import CUSTOMERS, LEDGER, PLANS, read_tables
from tests.example import TABLES
from tests.support import assert_matches_sql, in_any_order, write_tables

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)


def test_clv_backfill_rerun_overwrites_only_its_partition(spark, tmp_path):
    output_dir = f"{tmp_path}/output"
    all_customers_dir = write_tables(tmp_path / "all", TABLES)
    run_clv_backfill(
        spark, all_customers_dir, output_dir=output_dir, run_date=MARCH, months=3
    )
    one_customer_dir = write_tables(
        tmp_path / "one", {**TABLES, CUSTOMERS: TABLES[CUSTOMERS][:1]}
    )
    run_clv_backfill(
        spark,
        one_customer_dir,
        output_dir=output_dir,
        run_date=date(2025, 2, 1),
        months=1,
    )
    stored_df = spark.read.parquet(f"{output_dir}/clv_backfill")
    assert [
        count for _, count in in_any_order(stored_df.groupBy("run_date").count())
    ] == [3, 1, 5]


def test_inactivity_backfill_writes_only_missing_partitions(spark, odd_dir, tmp_path):
    run_inactivity_backfill(
        spark, odd_dir, output_dir=str(tmp_path), run_date=MARCH, months=10
    )
    trend_df = run_inactivity_backfill(
        spark, odd_dir, output_dir=str(tmp_path), run_date=MARCH
    )
    assert_matches_sql(trend_df, run_inactivity_backfill, odd_dir)
    assert len(list(tmp_path.rglob("run_date=*"))) == 24

    plans_df, txns_df = read_tables(spark, odd_dir, PLANS, LEDGER)
    expected_df = inactive_plans(
        plans_df.filter("created_at < '2024-03-01'"),
        txns_df.filter("txn_at < '2024-03-01'"),
        date(2024, 3, 1),
    )
    stored_df = spark.read.parquet(f"{tmp_path}/inactivity_backfill")
    partition_df = stored_df.filter("run_date = '2024-03-01'").drop("run_date")
    assert in_any_order(partition_df) == in_any_order(expected_df)


def test_alert_register_retains_resolved_alerts_and_handles_retry(spark, tmp_path):
    register = AlertRegister(spark, str(tmp_path))

    def record_alerts(run_date, *alerts):
        register.record(
            from_rows(spark, alerts, "plan_id bigint, inactivity_days int"), run_date
        )

    record_alerts(MARCH, (1, 400), (2, 400), (3, 400))
    record_alerts(APRIL, (1, 431))
    record_alerts(MAY, (1, 461), (9, 370))
    record_alerts(MAY, (1, 461), (3, 461), (4, 370))
    assert in_any_order(register.read()) == [
        (1, "continued", 431, 461, MAY),
        (2, "resolved", 400, None, APRIL),
        (3, "opened", None, 461, MAY),
        (4, "opened", None, 370, MAY),
    ]
    with pytest.raises(ValueError, match="later run"):
        record_alerts(APRIL)
