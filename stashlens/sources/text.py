"""Read raw text files into a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.operators.ordered import OrderedGroups, running_sum
from stashlens.workspace import materialize


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at a path or glob, numbered from 1 with the oldest file first."""
    file_order = ["file_modification_time", "file_path", "file_block_start"]
    # Materialize first, because monotonically_increasing_id can change on recomputation.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *(f"_metadata.{name}" for name in (*file_order, "file_name")),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    return (
        OrderedGroups.of(lines, [], [*file_order, "place"])
        .with_columns(line_id=running_sum(F.lit(1)))
        .rows()
        .select("line_id", "file_name", "line_text")
    )
