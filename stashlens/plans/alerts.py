"""Backfill inactivity alerts for past run dates and track their status in an alert register."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import IDLE_DAYS
from stashlens.functions import rules
from stashlens.functions.dates import (
    as_of_date,
    days_between,
    first_date_after,
    start_of_day,
    month_starts,
)
from stashlens.operators.changes import apply_changes, get_log_start_date
from stashlens.plans.inactivity import active_plans, idle_since, plan_inactivity
from stashlens.sources.bucketed import BucketedTable
from stashlens.sources.literals import from_rows
from stashlens.sources.published import (
    has_partition,
    read_with_schema_of,
    replace_partitions,
)
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import (
    LEDGER,
    PLAN_CHANGES,
    PLANS,
    TXN_CHANGES,
    read_tables,
)
from stashlens.workspace import job_folder

_ENTRY_SCHEMA = (
    "plan_id bigint, alert_status string, old_days int, new_days int, run_date date"
)
_RUN_SCHEMA = "run_date date, previous_run date"


def inactive_plans_on_dates(
    plans: DataFrame,
    txns: DataFrame,
    run_dates: Sequence[date],
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return the inactive plans as of each run date, using only plans and inflows dated before it.

    The ledger is scanned once for all dates. Flags have no history here, so their stored values
    apply to every date.
    """
    latest_by_date = (
        F.max(F.when(F.col("txn_at") < start_of_day(day), F.col("txn_at")))
        for day in run_dates
    )
    inflows = (
        txns.filter(rules.is_inflow_before(max(run_dates)))
        .groupBy("plan_id", first_date_after(F.col("txn_at"), run_dates))
        .agg(F.max("txn_at").alias("txn_at"))
        .groupBy("plan_id")
        .agg(F.array(*latest_by_date).alias("latest_by_date"))
    )
    return (
        active_plans(plans)
        .join(inflows, "plan_id", "left")
        .select(
            "*",
            F.posexplode(F.array(*map(as_of_date, run_dates))).alias("run", "run_date"),
        )
        .filter(F.to_date("created_at") < F.col("run_date"))
        .withColumn("last_inflow_at", F.get("latest_by_date", "run"))
        .select(
            "run_date",
            "plan_id",
            "owner_id",
            "type",
            F.to_date("last_inflow_at").alias("last_transaction_date"),
            days_between("run_date", idle_since()).alias("inactivity_days"),
        )
        .filter(F.col("inactivity_days") > idle_days)
    )


def inactivity_trend(
    plans: DataFrame, inactive: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Count active plans, and those in ``inactive_plans_on_dates``, per run date and product."""
    plan_counts = (
        active_plans(plans)
        .groupBy(
            "type", first_date_after(F.col("created_at"), run_dates).alias("first_seen")
        )
        .count()
        .withColumn("run_date", F.explode(F.array(*map(as_of_date, run_dates))))
        .filter(F.col("first_seen") <= F.col("run_date"))
        .groupBy("run_date", "type")
        .agg(F.sum("count").alias("plan_count"))
    )
    inactive_counts = inactive.groupBy("run_date", "type").agg(
        F.count("*").alias("inactive_count"),
        F.count_if(F.col("last_transaction_date").isNull()).alias("never_funded_count"),
    )
    return plan_counts.join(inactive_counts, ["run_date", "type"], "left").fillna(0)


class AlertRegister:
    """State table with the latest alert status of every plan that has ever triggered an alert."""

    def __init__(self, spark: SparkSession, path: str):
        register = Start(from_rows(spark, [], _ENTRY_SCHEMA), ["plan_id"])
        runs = Start(from_rows(spark, [], _RUN_SCHEMA), ["run_date"])
        self._state = StateStore(spark, path, register=register, runs=runs)

    def last_run_date(self) -> date | None:
        return self._state.read("runs").agg(F.max("run_date")).first()[0]

    def read(self) -> DataFrame:
        return self._state.read("register")

    def record(self, inactive: DataFrame, run_date: date) -> None:
        """Open, continue and resolve alerts to match the inactive plans of one run.

        Rerunning the latest run date overwrites that run's results instead of adding a new run.
        """
        last_run = self.last_run_date()
        if last_run and run_date < last_run:
            raise ValueError(f"The register already holds the later run of {last_run}.")
        alerts = inactive.select("plan_id", F.col("inactivity_days").alias("new_days"))
        if last_run:
            alerts = self._open_before(run_date).join(alerts, "plan_id", "full")
        else:
            alerts = alerts.withColumn("old_days", F.lit(None).cast("int"))
        no_prior_alert = F.col("old_days").isNull()
        no_current_alert = F.col("new_days").isNull()
        status = (
            F.when(no_prior_alert, "opened")
            .when(no_current_alert, "resolved")
            .otherwise("continued")
        )
        entries = alerts.select(
            "plan_id",
            status.alias("alert_status"),
            "old_days",
            "new_days",
            as_of_date(run_date).alias("run_date"),
            (no_prior_alert & no_current_alert).alias("removes"),
        )
        new_runs = [] if run_date == last_run else [(run_date, last_run)]
        self._state.upsert(
            register=entries,
            runs=from_rows(inactive.sparkSession, new_runs, _RUN_SCHEMA),
        )

    def _open_before(self, run_date: date) -> DataFrame:
        """Return alerts open before this run, plus entries written by an earlier attempt of it."""
        is_retry = F.col("run_date") == as_of_date(run_date)
        old_days = F.when(is_retry, F.col("old_days")).otherwise(F.col("new_days"))
        entries = self.read().filter(is_retry | rules.all_not_null("new_days"))
        return entries.select("plan_id", old_days.alias("old_days"))


def run_inactivity_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    months: int = 24,
) -> DataFrame:
    """Backfill missing alert partitions for the start of each recent month; return the trend."""
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    run_dates = month_starts(run_date or date.today(), months)
    path = job_folder(spark, output_dir, "inactivity_backfill")
    missing_dates = [
        day for day in run_dates if not has_partition(spark, path, "run_date", day)
    ]
    inactive = inactive_plans_on_dates(plans, txns, missing_dates or run_dates)
    if missing_dates:
        replace_partitions(inactive, path, "run_date", missing_dates)
    return inactivity_trend(plans, read_with_schema_of(inactive, path), run_dates)


def run_inactivity_alert_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_date: date | None = None,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Update the alert register from both change logs; return the entries written by this run."""
    run_date = run_date or date.today()
    job_dir = job_folder(spark, output_dir, "inactivity_alert_refresh")
    plans = PLANS.read(spark, data_dir)
    plan_changes, txn_changes = read_tables(spark, data_dir, PLAN_CHANGES, TXN_CHANGES)
    # The register persists across snapshots, so each gets its own bucketed copy for refresh joins.
    snapshot = LEDGER.read(spark, data_dir).filter(rules.is_inflow())
    bucketed_inflows = BucketedTable(
        spark, f"{job_dir}/inflows/{LEDGER.stamp(spark, data_dir)}"
    )
    txns = bucketed_inflows.create_once(snapshot, "txn_id")
    register = AlertRegister(spark, f"{job_dir}/state")

    def record_run(plans: DataFrame, txns: DataFrame, day: date) -> None:
        inactivity = plan_inactivity(plans, txns, day)
        register.record(inactivity.filter(F.col("inactivity_days") > idle_days), day)

    if register.last_run_date() is None:
        record_run(plans, snapshot, snapshot_date or get_log_start_date(txn_changes))
    current_plans = apply_changes(plans, plan_changes, "plan_id")
    record_run(current_plans, apply_changes(txns, txn_changes, "txn_id"), run_date)
    return (
        register.read()
        .filter(F.col("run_date") == as_of_date(run_date))
        .drop("run_date")
    )
