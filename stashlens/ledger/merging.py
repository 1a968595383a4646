"""Jobs that merge the change log into the ledger and restate its published monthly totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions.dates import start_of_day, month_start
from stashlens.functions.money import to_major_units
from stashlens.ledger.totals import LedgerTotals, unapplied_changes
from stashlens.operators.changes import get_log_start_date
from stashlens.sources.published import read_with_schema_of, replace_partitions
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import LEDGER, TXN_CHANGES
from stashlens.workspace import job_folder


class MergedLedger:
    """A ledger maintained from change batches, which may arrive out of order.

    A second table tracks the latest ``change_id`` of every changed or deleted transaction, so a
    late-arriving older change cannot overwrite a newer row or restore a deleted one.
    """

    def __init__(self, snapshot: DataFrame, path: str):
        applied = snapshot.select(
            "txn_id", F.lit(None).cast("bigint").alias("change_id")
        )
        self._state = StateStore(
            snapshot.sparkSession,
            path,
            ledger=Start(snapshot, ["txn_id"]),
            applied=Start.empty(applied, "txn_id"),
        )

    def read(self) -> DataFrame:
        """Return the ledger as of the last committed batch, or the snapshot if there is none."""
        return self._state.read("ledger")

    def apply(self, changes: DataFrame) -> None:
        """Merge one batch of changes. Only the first batch shuffles the ledger, to bucket it."""
        pending_changes = unapplied_changes(changes, self._state.read("applied"))
        self._state.upsert(
            ledger=pending_changes, applied=pending_changes.drop("removes")
        )


class MonthlyTotals:
    """Transaction counts and deposit totals for published months, partitioned by month."""

    def __init__(self, snapshot: DataFrame, path: str, published_before: date):
        month = F.when(
            F.col("txn_at") < start_of_day(published_before), month_start("txn_at")
        )
        measures = ["txn_count", "deposits_minor"]
        self._path = f"{path}/figures"
        self._totals = LedgerTotals(
            snapshot, path, month.alias("txn_month"), measures, keep_opening=True
        )

    def read(self) -> DataFrame:
        return read_with_schema_of(self._totals.read(), self._path)

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes and overwrite the stale month partitions."""
        self._totals.apply(changes)
        current, stored = self._totals.read(), self.read()
        diff = current.exceptAll(stored).union(stored.exceptAll(current))
        if stale_months := diff.agg(F.collect_set("txn_month")).first()[0]:
            restated = current.join(diff, "txn_month", "left_semi")
            replace_partitions(restated, self._path, "txn_month", stale_months)


def restated_months(monthly_totals: DataFrame) -> DataFrame:
    """Return the ``MonthlyTotals`` rows that differ from their originally published values."""
    return monthly_totals.select(
        "txn_month",
        F.col("opening_txn_count").alias("old_count"),
        F.col("txn_count").alias("new_count"),
        to_major_units(F.col("opening_deposits_minor")).alias("old_deposits"),
        to_major_units(F.col("deposits_minor")).alias("new_deposits"),
    ).filter("old_count != new_count OR old_deposits != new_deposits")


def run_ledger_change_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored ledger, seeded from the snapshot on the first run."""
    job_dir = job_folder(spark, output_dir, "ledger_change_merge")
    ledger = MergedLedger(
        LEDGER.read_pinned(spark, data_dir, job_dir), f"{job_dir}/state"
    )
    ledger.apply(TXN_CHANGES.read(spark, data_dir))
    return ledger.read()


def run_monthly_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Restate the published months affected by the change log and return old and new totals."""
    job_dir = job_folder(spark, output_dir, "monthly_restatement")
    snapshot = LEDGER.read_pinned(spark, data_dir, job_dir)
    changes = TXN_CHANGES.read(spark, data_dir)
    monthly_totals = MonthlyTotals(
        snapshot, job_dir, snapshot_date or get_log_start_date(changes)
    )
    monthly_totals.apply(changes)
    return restated_months(monthly_totals.read())
