"""Incremental maintenance of totals from the ledger's change log.

The totals are committed atomically with the latest applied change for each transaction. Every
change is therefore counted exactly once, even if a job is interrupted or a batch is replayed.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.money import exact_sum
from stashlens.operators.changes import get_latest_changes
from stashlens.sources.bucketed import BucketedTable
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import LEDGER
from stashlens.workspace import materialize

# Additive measures, which support retracting a row's contribution.
_MEASURES = {
    "txn_count": lambda: F.count("*"),
    "inflow_count": lambda: F.count_if(rules.is_inflow()),
    "deposits_minor": lambda: exact_sum(rules.inflow_amount()),
    "balance_minor": lambda: exact_sum(F.col("amount_minor")),
}


def unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Join each transaction's latest change to ``applied``, dropping replayed or stale changes."""
    is_newer = F.isnull("applied_id") | (F.col("change_id") > F.col("applied_id"))
    applied = applied.withColumnRenamed("change_id", "applied_id")
    latest_changes = get_latest_changes(changes, "txn_id", LEDGER.values)
    return latest_changes.join(applied, "txn_id", "left").filter(is_newer)


class LedgerTotals:
    """Counts and sums per key, updated incrementally by retracting old rows and adding new ones.

    ``key`` is a ledger column or an aliased expression; rows with a null key are excluded. With
    ``keep_opening``, each measure's snapshot value is retained as ``opening_<measure>``.
    A key is deleted once all its measures, including any opening values, are 0.
    """

    def __init__(
        self,
        snapshot: DataFrame,
        path: str,
        key: Column | str,
        measures: Sequence[str],
        keep_opening: bool = False,
    ):
        spark = snapshot.sparkSession
        (self._key_name,) = snapshot.select(key).columns
        self._key = key
        self._measures = {name: _MEASURES[name]() for name in measures}
        self._opening = {
            f"opening_{name}": F.col(name) for name in measures if keep_opening
        }
        self._snapshot = BucketedTable(spark, f"{path}/snapshot").create_once(
            snapshot, "txn_id"
        )
        null_change_id = F.lit(None).cast("bigint").alias("change_id")
        self._state = StateStore(
            spark,
            f"{path}/state",
            totals=Start(self._opening_rows(snapshot), [self._key_name]),
            applied=Start.empty(
                snapshot.select("txn_id", null_change_id, _ledger_struct("after")),
                "txn_id",
            ),
        )
        if not self._state.exists():
            self._state.upsert()

    def read(self) -> DataFrame:
        return self._state.read("totals")

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch of the change log."""
        change_images = materialize(self._effects_of(changes))
        self._state.upsert(
            applied=change_images, totals=self._adjusted_rows(change_images)
        )

    def _effects_of(self, changes: DataFrame) -> DataFrame:
        """Return unapplied changes with ``before`` and ``after`` row images, null if absent."""
        before = F.when(F.isnull("applied_id"), F.col("original")).otherwise(
            F.col("after")
        )
        return (
            unapplied_changes(changes, self._state.read("applied"))
            .join(
                self._snapshot.select("txn_id", _ledger_struct("original")),
                "txn_id",
                "left",
            )
            .withColumns(
                {
                    "before": before,
                    "after": F.when(~F.col("removes"), _ledger_struct("after")),
                }
            )
            .select("txn_id", "change_id", "before", "after")
        )

    def _keyed(self, txns: DataFrame, *extra_cols: str) -> DataFrame:
        return txns.select(self._key, "amount_minor", *extra_cols).filter(
            rules.all_not_null(self._key_name)
        )

    def _totals(self, keyed_txns: DataFrame, *extra_keys: str) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in self._measures.items())
        return keyed_txns.groupBy(self._key_name, *extra_keys).agg(*agg_exprs)

    def _opening_rows(self, snapshot: DataFrame) -> DataFrame:
        totals = self._totals(self._keyed(snapshot))
        return totals.filter(~_all_zero(self._measures)).withColumns(self._opening)

    def _adjusted_rows(self, change_images: DataFrame) -> DataFrame:
        images_by_sign = F.create_map(
            F.lit(-1), F.col("before"), F.lit(1), F.col("after")
        )
        images = change_images.select(
            F.explode(images_by_sign).alias("sign", "row")
        ).filter(rules.all_not_null("row"))
        signed_txns = self._keyed(images.select("sign", "row.*"), "sign")
        delta_cols = {name: f"shift_{name}" for name in self._measures}
        return (
            self._totals(signed_txns, "sign")
            .groupBy(self._key_name)
            .agg(
                *(
                    F.sum(F.col(name) * F.col("sign")).alias(delta)
                    for name, delta in delta_cols.items()
                )
            )
            .filter(~_all_zero(delta_cols.values()))
            .join(self.read(), self._key_name, "left")
            .withColumns(
                {
                    name: F.zeroifnull(name) + F.col(delta)
                    for name, delta in delta_cols.items()
                }
            )
            .withColumns({name: F.zeroifnull(name) for name in self._opening})
            .withColumn("removes", _all_zero([*self._measures, *self._opening]))
        )


def _ledger_struct(name: str) -> Column:
    return F.struct(*LEDGER.values).alias(name)


def _all_zero(column_names: Iterable[str]) -> Column:
    return reduce(and_, (F.col(name) == 0 for name in column_names))
