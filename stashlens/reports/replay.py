"""Point-in-time replay of the four reports for past dates, excluding later corrections."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions.dates import start_of_day
from stashlens.operators.changes import get_latest_changes
from stashlens.reports.daily import DailyReports, fingerprint_sources
from stashlens.sources.tables import PLAN_CHANGES, SNAPSHOT, TXN_CHANGES, read_tables
from stashlens.workspace import job_folder, materialize

_SOURCE_TABLES = (*SNAPSHOT, PLAN_CHANGES, TXN_CHANGES)


class ReplayedTable:
    """Reconstruct a table as of any date from a snapshot and its change log.

    The snapshot is joined to the log once to record when each row first changed, so it only needs
    to be filtered for each date.
    """

    def __init__(self, snapshot: DataFrame, changes: DataFrame, key: str):
        first_changes = changes.groupBy(key).agg(
            F.min("committed_at").alias("changed_at")
        )
        self._originals = materialize(snapshot.join(first_changes, key, "left"))
        self._changes = changes
        self._key = key
        self._columns = snapshot.columns

    def as_known_on(self, day: date) -> DataFrame:
        """Return the table with only the changes committed before the start of ``day`` applied."""
        is_unchanged = F.isnull("changed_at") | (
            F.col("changed_at") >= start_of_day(day)
        )
        committed = self._changes.filter(F.col("committed_at") < start_of_day(day))
        changed = get_latest_changes(committed, self._key, self._columns).filter(
            ~F.col("removes")
        )
        unchanged = self._originals.filter(is_unchanged).select(*self._columns)
        return unchanged.unionByName(materialize(changed.select(*self._columns)))


def run_report_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Publish the four reports from the data as of each run date and return their manifests."""
    run_dates = sorted(set(run_dates)) or [date.today()]
    daily = DailyReports(spark, job_folder(spark, output_dir, "report_replay"))
    fingerprint = fingerprint_sources(spark, data_dir, _SOURCE_TABLES)
    if pending_dates := [
        day for day in run_dates if not daily.is_current(day, fingerprint)
    ]:
        customers, plans, txns, plan_changes, txn_changes = read_tables(
            spark, data_dir, *_SOURCE_TABLES
        )
        plans = ReplayedTable(plans, plan_changes, "plan_id")
        txns = ReplayedTable(txns, txn_changes, "txn_id")
        for day in pending_dates:
            daily.publish_from(
                customers,
                plans.as_known_on(day),
                txns.as_known_on(day),
                day,
                fingerprint,
            )
    manifests = reduce(DataFrame.unionByName, map(daily.manifest, run_dates))
    return manifests.select("run_date", "report_name", "row_count", "control_total")
