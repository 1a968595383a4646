"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stashlens.sources.files import Location


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stashlens-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/stashlens/{prefix}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the folder for a job's tables and checkpoints, under ``output_dir`` or in scratch storage.

    A job rerun with the same ``output_dir`` resumes from its saved state.
    """
    return f"{output_dir}/{job_name}" if output_dir else scratch_folder(spark, job_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    also gives later steps column pruning and accurate size statistics for join planning.
    """
    return IterationCheckpointer().store(rows)


class IterationCheckpointer:
    """``materialize`` for iterative jobs, where each table is needed only to compute the next."""

    def __init__(self) -> None:
        self._previous: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a new scratch table, then delete the previous one written by this instance."""
        spark = rows.sparkSession
        path = scratch_folder(spark, "step")
        rows.write.parquet(path)
        if self._previous:
            self._previous.remove()
        self._previous = Location(spark, path)
        return spark.read.schema(rows.schema).parquet(path)
