"""Point-in-time plan state, reconstructed from the snapshot and its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.money import to_major_units
from stashlens.operators.changes import is_delete, is_insert
from stashlens.operators.ordered import (
    OrderedGroups,
    lead,
    lag,
    running_max,
    running_sum,
)
from stashlens.sources.published import replace_table
from stashlens.sources.tables import PLAN_CHANGES, PLANS, TXN_CHANGES, read_tables
from stashlens.workspace import job_folder, materialize

TRACKED_COLUMNS = (
    "owner_id",
    "is_savings",
    "is_investment",
    "is_archived",
    "is_deleted",
)


def build_plan_change_events(plans: DataFrame, plan_changes: DataFrame) -> DataFrame:
    """Union the plan snapshot with its deduplicated changes. ``state`` is null for deletes.

    The snapshot row has a null ``change_id`` and ``committed_at``, and so sorts first.
    """
    state = F.struct(*TRACKED_COLUMNS)
    changes = (
        plan_changes.withColumn("removes", is_delete())
        .select("plan_id", "change_id", "committed_at", "removes", *TRACKED_COLUMNS)
        .distinct()
        .withColumn("state", F.when(~F.col("removes"), state))
        .drop("removes", *TRACKED_COLUMNS)
    )
    snapshot = plans.select("plan_id", state.alias("state"))
    return changes.unionByName(snapshot, allowMissingColumns=True)


def plan_version_history(plans: DataFrame, plan_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each plan's tracked columns."""
    state = F.col("state")
    plan_events = materialize(build_plan_change_events(plans, plan_changes))
    return (
        OrderedGroups.of(plan_events, ["plan_id"], ["change_id"])
        .with_columns(state_before=lag(state))
        .filter(~state.eqNullSafe(F.col("state_before")))
        .with_columns(
            version_no=running_sum(state.isNotNull().cast("int")),
            valid_to=lead(F.col("committed_at")),
        )
        .rows()
        .filter(state.isNotNull())
        .select(
            "plan_id",
            F.col("version_no").cast("int"),
            "state.*",
            F.col("committed_at").alias("valid_from"),
            "valid_to",
        )
    )


def inflows_to_closed_plans(
    plans: DataFrame, plan_changes: DataFrame, txn_changes: DataFrame
) -> DataFrame:
    """Return new deposits whose plan was unknown, removed, deleted or archived at commit time.

    Unioning plan events and deposits into one timeline per plan avoids a many-to-many join.
    """
    deposits = (
        txn_changes.filter(is_insert() & rules.is_inflow())
        .select("plan_id", "change_id", "committed_at", "txn_id", "amount_minor")
        .distinct()
    )
    plan_events = build_plan_change_events(plans, plan_changes)
    timeline = materialize(
        plan_events.unionByName(deposits, allowMissingColumns=True)
    ).withColumn("is_deposit", rules.all_not_null("txn_id"))
    plan_event = F.when(~F.col("is_deposit"), F.struct("change_id", "state"))
    latest_event = F.col("latest_step")
    plan_state = (
        F.when(latest_event.isNull(), "unknown")
        .when(latest_event["state"].isNull(), "removed")
        .when(~latest_event["state"]["is_deleted"].eqNullSafe(0), "deleted")
        .when(~latest_event["state"]["is_archived"].eqNullSafe(0), "archived")
    )
    return (
        OrderedGroups.of(
            timeline, ["plan_id"], ["committed_at", "is_deposit", "change_id"]
        )
        .with_columns(latest_step=running_max(plan_event))
        .rows()
        .filter(F.col("is_deposit") & plan_state.isNotNull())
        .select(
            "change_id",
            "txn_id",
            "plan_id",
            "committed_at",
            to_major_units(F.col("amount_minor")).alias("amount"),
            plan_state.alias("plan_state"),
        )
    )


def run_plan_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the plan version history, fully rebuilt to handle late-arriving changes."""
    history = plan_version_history(*read_tables(spark, data_dir, PLANS, PLAN_CHANGES))
    return replace_table(history, job_folder(spark, output_dir, "plan_version_history"))


def run_inflows_to_closed_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deposits made to plans that were closed or unknown at the time."""
    return inflows_to_closed_plans(
        *read_tables(spark, data_dir, PLANS, PLAN_CHANGES, TXN_CHANGES)
    )
