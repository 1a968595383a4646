"""Inactivity alerts, updated incrementally from a transaction stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import IDLE_DAYS
from stashlens.functions.dates import as_of_date
from stashlens.plans.inactivity import active_plans, idle_since, last_inflow
from stashlens.sources.bucketed import create_bucketed_copy
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import LEDGER, PLANS
from stashlens.streaming.feeds import DEFAULT_NUM_BATCHES, drain, read_source_stream
from stashlens.workspace import job_folder, materialize


def track_inactivity_alerts(
    plans: DataFrame,
    txns: DataFrame,
    folder: str,
    run_date: date,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Maintain and return a table with one open alert per idle plan.

    Inactivity is measured against the run date, not event time, so a future-dated row affects no
    other plan. Each run first raises all due alerts, including for plans absent from the stream.
    Each batch then raises, updates or clears the alerts of the plans that received an inflow.
    """
    monitored = create_bucketed_copy(active_plans(plans), "plan_id")
    last_inflows = last_inflow(txns)

    def build_alerts(plan_inflows: DataFrame) -> DataFrame:
        alert_date = F.date_add(F.to_date(idle_since()), idle_days + 1)
        is_open = (alert_date <= as_of_date(run_date)).eqNullSafe(True)
        alerts = plan_inflows.withColumns(
            {"alert_date": alert_date, "removes": ~is_open}
        )
        return alerts.select(
            "plan_id", "owner_id", "last_inflow_at", "alert_date", "removes"
        )

    def update_alerts(batch: DataFrame) -> None:
        updates = materialize(batch)
        state.upsert(
            last_inflows=updates,
            open_alerts=build_alerts(monitored.join(updates, "plan_id")),
        )

    state = StateStore(
        txns.sparkSession,
        f"{folder}/state",
        last_inflows=Start.empty(last_inflows, "plan_id"),
        open_alerts=Start.empty(
            build_alerts(monitored.join(last_inflows, "plan_id")).drop("removes"),
            "plan_id",
        ),
    )
    alert_updates = build_alerts(
        monitored.join(state.read("last_inflows"), "plan_id", "left")
    )
    stale_alerts = state.read("open_alerts").join(monitored, "plan_id", "left_anti")
    state.upsert(
        open_alerts=alert_updates.unionByName(
            stale_alerts.withColumn("removes", F.lit(True))
        )
    )
    drain(last_inflows, folder, update_alerts, "update")
    return state.read("open_alerts")


def run_stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    idle_days: int = IDLE_DAYS,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Raise an alert when a plan is idle for more than ``idle_days``, and clear it on a new inflow."""
    folder = job_folder(spark, output_dir, "stream_inactivity_alerts")
    txns = read_source_stream(spark, data_dir, LEDGER, folder, batches)
    plans = PLANS.read(spark, data_dir)
    return track_inactivity_alerts(
        plans, txns, folder, run_date or date.today(), idle_days
    )
