"""Streaming jobs over the ledger's change log: ingestion, daily inflows and live plan balances."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, interval_literal
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.ledger.totals import LedgerTotals
from stashlens.operators.changes import is_insert
from stashlens.plans.funding import with_plan_type
from stashlens.sources.bucketed import create_bucketed_copy
from stashlens.sources.published import append_rows, read_with_schema_of
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import LEDGER, PLANS, TXN_CHANGES
from stashlens.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    drain,
    drain_with_batch_id,
    read_source_stream,
)
from stashlens.workspace import job_folder, materialize

LATENESS_THRESHOLD = timedelta(hours=24)

_DAILY_KEY_COLUMNS = ["txn_date", "type"]
_DAILY_METRIC_COLUMNS = ["inflow_count", "deposits", "late_count", "late_deposits"]


def _with_commit_date(changes: DataFrame) -> DataFrame:
    commit_date = F.to_date("committed_at").alias("commit_date")
    return changes.select(
        "change_id", "change_kind", "committed_at", commit_date, *LEDGER.columns
    )


def _filter_new_changes(batch: DataFrame, path: str) -> DataFrame:
    """Deduplicate the batch against the table, so a replayed or partially written batch is safe.

    A duplicate may arrive arbitrarily late, so a state store would have to keep every ID forever.
    Duplicates share the original's commit date, though, so only those partitions need scanning.
    """
    dates = batch.agg(F.collect_set("commit_date")).first()[0]
    partition_filter = F.col("commit_date").isin([as_of_date(day) for day in dates])
    existing = read_with_schema_of(batch, path).filter(partition_filter)
    return batch.distinct().join(existing, "change_id", "left_anti")


def land_changes(changes: DataFrame, folder: str) -> DataFrame:
    """Append each change once to a table partitioned by commit date, and return that table."""
    stream = _with_commit_date(changes)
    path = f"{folder}/landed"
    drain(
        stream,
        folder,
        lambda batch: append_rows(
            _filter_new_changes(batch, path), path, ["commit_date"]
        ),
    )
    return read_with_schema_of(stream, path)


def daily_inflows(plans: DataFrame, deposits: DataFrame) -> DataFrame:
    """Aggregate deposits per day and product, with separate totals for those committed late."""
    amount = F.col("amount_minor")
    is_late = F.col("committed_at") > F.col("txn_at") + interval_literal(
        LATENESS_THRESHOLD
    )
    daily_plan_totals = deposits.groupBy(
        "plan_id", F.to_date("txn_at").alias("txn_date")
    ).agg(
        F.count("*").alias("inflow_count"),
        to_major_units(exact_sum(amount)).alias("deposits"),
        F.count_if(is_late).alias("late_count"),
        to_major_units(exact_sum(F.when(is_late, amount))).alias("late_deposits"),
    )
    # Pre-aggregating to one row per plan and day removes join key skew.
    return (
        with_plan_type(daily_plan_totals, plans, hot={})
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _DAILY_METRIC_COLUMNS))
    )


def track_daily_inflows(plans: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of ``daily_inflows`` over the inserts in a change stream."""
    inflows = _with_commit_date(changes).filter(
        is_insert() & rules.is_inflow() & rules.all_not_null("txn_at")
    )
    plans, deposits_path = create_bucketed_copy(plans, "plan_id"), f"{folder}/deposits"
    totals = daily_inflows(plans, inflows).withColumn(
        "last_batch", F.lit(0).cast("bigint")
    )
    state = StateStore(
        changes.sparkSession,
        f"{folder}/state",
        days=Start.empty(totals, *_DAILY_KEY_COLUMNS),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Totals are updated before deposits are appended. If the job fails between the two, the
        # stored batch ID prevents double counting when the batch is replayed.
        new_deposits = materialize(_filter_new_changes(batch, deposits_path))
        stored = state.read("days").select(
            *_DAILY_KEY_COLUMNS, F.struct("*").alias("stored")
        )
        sums = {
            name: F.col(name) + F.zeroifnull(f"stored.{name}")
            for name in _DAILY_METRIC_COLUMNS
        }
        state.upsert(
            days=daily_inflows(plans, new_deposits)
            .join(stored, _DAILY_KEY_COLUMNS, "left")
            .filter(~F.col("stored.last_batch").eqNullSafe(batch_id))
            .withColumns({**sums, "last_batch": F.lit(batch_id)})
        )
        append_rows(new_deposits, deposits_path, ["commit_date"])

    drain_with_batch_id(inflows, folder, process_batch)
    return state.read("days").drop("last_batch")


def track_plan_balances(
    snapshot: DataFrame, changes: DataFrame, folder: str
) -> DataFrame:
    """Maintain and return each plan's transaction count, deposits and balance from a change stream."""
    metrics = ["txn_count", "deposits_minor", "balance_minor"]
    balances = LedgerTotals(snapshot, folder, "plan_id", metrics)
    drain(changes, folder, balances.apply)
    return balances.read().select(
        "plan_id",
        "txn_count",
        to_major_units(F.col("deposits_minor")).alias("deposits"),
        to_major_units(F.col("balance_minor")).alias("balance"),
    )


def run_stream_change_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest the transaction change stream, writing each change exactly once."""
    folder = job_folder(spark, output_dir, "stream_change_landing")
    return land_changes(
        read_source_stream(spark, data_dir, TXN_CHANGES, folder, batches), folder
    )


def run_stream_daily_inflows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain daily deposit totals per product, including the amount committed late."""
    folder = job_folder(spark, output_dir, "stream_daily_inflows")
    changes = read_source_stream(spark, data_dir, TXN_CHANGES, folder, batches)
    return track_daily_inflows(PLANS.read(spark, data_dir), changes, folder)


def run_stream_plan_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain plan balances as transactions are inserted, updated, reassigned and deleted."""
    folder = job_folder(spark, output_dir, "stream_plan_balances")
    changes = read_source_stream(spark, data_dir, TXN_CHANGES, folder, batches)
    return track_plan_balances(
        LEDGER.read_pinned(spark, data_dir, folder), changes, folder
    )
