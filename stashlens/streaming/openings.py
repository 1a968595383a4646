"""Track first-week deposits into new plans from the plan and transaction change streams.

Either side may arrive first, with unbounded delay. Both are therefore appended to one events table,
partitioned by week, and each batch recomputes the openings in the affected weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import interval_literal, start_of_day
from stashlens.operators.changes import is_delete, is_insert
from stashlens.operators.ordered import OrderedGroups, running_min, running_sum
from stashlens.operators.skew import salted_lookup_join
from stashlens.sources.literals import from_rows
from stashlens.sources.published import append_rows, read_with_schema_of
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import PLAN_CHANGES, TXN_CHANGES
from stashlens.streaming.feeds import DEFAULT_NUM_BATCHES, drain, read_source_stream
from stashlens.workspace import job_folder, materialize

WEEK = timedelta(days=7)

_FUNDING_SCHEMA = (
    "change_id bigint, plan_id bigint, opened_at timestamp_ntz, first_funded_at timestamp_ntz, "
    "funding_count bigint"
)

# Tie-break order for events with the same timestamp in the reverse-chronological sweep.
_SPAN_BEGINS, _OPENING, _SPAN_ENDS = range(3)


def funding_events(plan_changes: DataFrame, txn_changes: DataFrame) -> DataFrame:
    """Union openings (with a ``change_id``) and deposits (with a ``txn_id``), and add ``week``."""
    openings = plan_changes.filter(is_insert()).select(
        "plan_id", "committed_at", "change_id"
    )
    deposits = txn_changes.filter(
        ~is_delete() & rules.is_inflow() & rules.all_not_null("plan_id")
    )
    week = F.floor(F.unix_date(F.to_date("committed_at")) / WEEK.days)
    return openings.unionByName(
        deposits.select("plan_id", "committed_at", "txn_id"), allowMissingColumns=True
    ).withColumn("week", week)


def first_week_funding(openings: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return each opening's first deposit time and distinct deposit count within a week (inclusive).

    A deposit counts toward the openings in a span of time before it. One reverse-chronological
    sweep per plan counts the spans that contain each opening, which avoids a range join.
    """

    def make_bound(event_time: Column, kind: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(kind).alias("kind"))

    bounds = F.array(
        make_bound(F.col("latest"), _SPAN_BEGINS),
        make_bound(F.col("earliest"), _SPAN_ENDS),
    )
    timeline = materialize(
        openings.select("plan_id", "change_id", F.col("committed_at").alias("at"))
        .distinct()
        .withColumn("kind", F.lit(_OPENING))
        .unionByName(
            _funded_spans(deposits).select("plan_id", "weight", F.inline(bounds)),
            allowMissingColumns=True,
        )
    ).withColumn("back_in_time", start_of_day(date(2000, 1, 1)) - F.col("at"))
    event_time = F.col("at")
    kind = F.col("kind")
    weight = F.zeroifnull("weight")
    return (
        OrderedGroups.of(timeline, ["plan_id"], ["back_in_time", "kind", "change_id"])
        .with_columns(
            funding_count=running_sum(
                F.when(kind == _SPAN_ENDS, -weight).otherwise(weight)
            ),
            next_deposit_at=running_min(F.when(kind == _SPAN_BEGINS, event_time)),
        )
        .rows()
        .filter(kind == _OPENING)
        .select(
            "change_id",
            "plan_id",
            event_time.alias("opened_at"),
            F.when(F.col("funding_count") > 0, F.col("next_deposit_at")).alias(
                "first_funded_at"
            ),
            "funding_count",
        )
    )


def _funded_spans(deposits: DataFrame) -> DataFrame:
    """Return inclusive spans of opening times, weighted by the number of transactions funding each.

    A transaction's changes within one week merge into one contiguous span. That span is trimmed so
    it does not overlap the previous week's, which prevents double counting. Every change also
    emits a zero-length, zero-weight span to record its timestamp.
    """
    commit_time = F.col("committed_at")
    txn_keys = ["plan_id", "txn_id"]
    previous_latest = F.lag("latest").over(
        Window.partitionBy(*txn_keys).orderBy("week")
    )
    earliest = F.greatest(
        "reach", previous_latest + interval_literal(timedelta.resolution)
    )
    spans = (
        deposits.groupBy(*txn_keys, "week")
        .agg(
            (F.min(commit_time) - interval_literal(WEEK)).alias("reach"),
            F.max(commit_time).alias("latest"),
        )
        .select(
            "plan_id", earliest.alias("earliest"), "latest", F.lit(1).alias("weight")
        )
    )
    return (
        spans.union(deposits.select("plan_id", commit_time, commit_time, F.lit(0)))
        .groupBy("plan_id", "earliest", "latest")
        .agg(F.sum("weight").alias("weight"))
    )


def track_new_plan_funding(
    plan_changes: DataFrame, txn_changes: DataFrame, folder: str
) -> DataFrame:
    """Maintain and return a table of ``first_week_funding`` over the two change streams.

    Duplicate events do not affect the result, so batch processing is idempotent.
    """
    spark = plan_changes.sparkSession
    events_path = f"{folder}/events"
    initial_state = Start(from_rows(spark, [], _FUNDING_SCHEMA), ["change_id"])
    state = StateStore(spark, f"{folder}/state", funding=initial_state)

    def process_batch(batch: DataFrame) -> None:
        append_rows(batch, events_path, ["week"])
        events = read_with_schema_of(batch, events_path)
        weeks = batch.agg(F.collect_set("week")).first()[0]

        def filter_by_week_offsets(*offsets: int) -> DataFrame:
            return events.filter(
                F.col("week").isin(
                    {week + offset for week in weeks for offset in offsets}
                )
            )

        openings = filter_by_week_offsets(-1, 0).filter(rules.all_not_null("change_id"))
        deposits = filter_by_week_offsets(-1, 0, 1).filter(rules.all_not_null("txn_id"))
        deposits = salted_lookup_join(
            deposits, openings.select("plan_id").distinct(), "plan_id", "inner"
        )
        state.upsert(funding=first_week_funding(openings, deposits))

    drain(funding_events(plan_changes, txn_changes), folder, process_batch)
    return state.read("funding")


def run_stream_new_plan_funding(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track whether, and how often, each newly opened plan is funded in its first week."""
    folder = job_folder(spark, output_dir, "stream_new_plan_funding")
    change_logs = (PLAN_CHANGES, TXN_CHANGES)
    streams = (
        read_source_stream(spark, data_dir, table, folder, batches)
        for table in change_logs
    )
    return track_new_plan_funding(*streams, folder)
