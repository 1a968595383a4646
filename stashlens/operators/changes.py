"""Apply change data capture (CDC) logs that contain duplicate and out-of-order records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_insert() -> Column:
    return F.col("change_kind") == "insert"


def is_delete() -> Column:
    """Match delete records. All other change kinds are treated as upserts."""
    return F.col("change_kind") == "delete"


def get_latest_changes(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest change per key: ``change_id``, the ``removes`` flag and ``columns``.

    Rows sharing a ``change_id`` are duplicates, so each column can be aggregated independently.
    This keeps the aggregation hash-based, which aggregating a single struct would not.
    """
    exprs = {
        "removes": is_delete(),
        **{name: F.col(name) for name in columns if name != key},
    }
    return changes.groupBy(key).agg(
        F.max("change_id").alias("change_id"),
        *(F.max_by(expr, "change_id").alias(name) for name, expr in exprs.items()),
    )


def get_log_start_date(changes: DataFrame) -> date:
    """Return the log's first commit date (also its snapshot date), or today if it is empty."""
    return changes.agg(F.to_date(F.min("committed_at"))).first()[0] or date.today()


def upserted(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes``, which must have one row per key, into ``target``.

    If ``changes`` has a ``removes`` column, keys where it is true are deleted instead.
    """
    value_fields = [field for field in target.schema if field.name not in keys]
    payload = F.struct(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in value_fields)
    )
    delete_flag = F.col("removes") if "removes" in changes.columns else F.lit(False)
    new_row = F.col("_new")
    merged = {
        f.name: F.when(new_row.isNull(), F.col(f.name)).otherwise(new_row[f.name])
        for f in value_fields
    }
    return (
        target.join(
            changes.select(*keys, payload.alias("_new"), delete_flag.alias("_gone")),
            [*keys],
            "full",
        )
        .filter(~F.col("_gone").eqNullSafe(True))
        .withColumns(merged)
        .select(*target.columns)
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the snapshot with the latest change for each key applied."""
    latest = get_latest_changes(changes, key, snapshot.columns)
    upserts = latest.filter(~F.col("removes")).select(*snapshot.columns)
    return upserts.unionByName(snapshot.join(latest, key, "left_anti"))
