"""Publish results as plain directories that any reader can open, with each row stored once.

Output is written under a sibling ``_staging`` directory and moved into place when complete.
The previous version is archived under ``_replaced``, also outside the table's path.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stashlens.session import preferring
from stashlens.sources.files import Location

# Opening a file has a fixed cost, so even small writes benefit from multiple tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call ``write`` with a staging directory, then replace ``path`` with that directory."""
    staging_path = _unique_sibling_path(path, "_staging")
    write(staging_path)
    publish_staged(spark, staging_path, path)


def publish_staged(
    spark: SparkSession, staging_path: str, path: str, partition: str = ""
) -> None:
    """Replace the table at ``path``, or one of its partitions, with a staged directory."""
    unpublish(spark, path, partition)
    Location(spark, staging_path).move_to(f"{path}/{partition}")


def unpublish(spark: SparkSession, path: str, partition: str = "") -> None:
    """Move a table or partition, if it exists, to ``_replaced`` so readers no longer see it."""
    current = Location(spark, f"{path}/{partition}")
    if current.exists():
        current.move_to(f"{_unique_sibling_path(path, '_replaced')}/{partition}")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    publish(
        df.sparkSession,
        path,
        lambda staging_path: append_rows(df, staging_path, partition_by),
    )
    return read_with_schema_of(df, path)


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Iterable[object],
    *subpartition_by: str,
) -> None:
    """Overwrite the partitions for the given dates or integers; those with no rows become empty."""
    spark = df.sparkSession
    staging_path = _unique_sibling_path(path, "_staging")
    df.write.partitionBy(column, *subpartition_by).parquet(staging_path)
    for partition in (f"{column}={value}" for value in values):
        if not Location(spark, f"{staging_path}/{partition}").exists():
            # An empty Parquet file still lets readers infer the schema.
            df.drop(column).limit(0).write.parquet(
                f"{staging_path}/{partition}", None, [*subpartition_by]
            )
        publish_staged(spark, f"{staging_path}/{partition}", path, partition)


def has_partition(spark: SparkSession, path: str, column: str, value: object) -> bool:
    """Return whether a partition has been published, even if it is empty."""
    return Location(spark, f"{path}/{column}={value}").exists()


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table.

    Partitioned writes are rebalanced first, to avoid every task writing a small file to each
    partition. During that shuffle, Spark splits any partition that is too large for one task.
    """
    if not partition_by:
        df.write.parquet(path, "append")
        return
    with preferring(df.sparkSession, _SMALL_PARTITION_SETTINGS):
        df.hint("rebalance", *partition_by).write.parquet(
            path, "append", list(partition_by)
        )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema of ``df``, even if it has no data files yet."""
    Location(df.sparkSession, path).create_folder()
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _unique_sibling_path(path: str, sibling_dir: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent or '.'}/{sibling_dir}/{name}/{uuid.uuid4().hex}"
