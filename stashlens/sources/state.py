"""State tables that an incremental job persists between batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stashlens.operators.changes import upserted
from stashlens.session import run_concurrently
from stashlens.sources.bucketed import BucketedTable, default_buckets
from stashlens.sources.literals import from_rows
from stashlens.sources.versions import VersionStore


class Start(NamedTuple):
    """A state table's initial rows and its non-null key columns."""

    rows: DataFrame
    key: Sequence[str]

    @classmethod
    def empty(cls, template_df: DataFrame, *key: str) -> "Start":
        return cls(
            from_rows(template_df.sparkSession, [], template_df.schema.toNullable()),
            key,
        )


class StateStore:
    """Bucketed tables that are committed atomically, so a failure leaves all of them unchanged.

    Each batch is merged in with a bucketed join and the result is written as the next version.
    Existing rows are read once and never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str, **tables: Start):
        self._spark, self._tables = spark, tables
        self._versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return self._versions.exists()

    def read(self, name: str) -> DataFrame:
        return self._stored(name).read() if self.exists() else self._tables[name].rows

    def upsert(self, **changes: DataFrame) -> None:
        """Upsert the changes into each named table and commit the result as a new version."""

        def write_table(name: str, folder: str) -> None:
            df, key = self.read(name), self._tables[name].key
            if self.exists():
                num_buckets = self._stored(name).buckets()
            else:
                num_buckets = default_buckets(self._spark)
                df = df.repartition(num_buckets, *key)
            if name in changes:
                df = upserted(df, changes[name].repartition(num_buckets, *key), key)
            BucketedTable(self._spark, f"{folder}/{name}").create(df, key, num_buckets)

        self._versions.add(
            lambda folder: run_concurrently(
                self._spark, lambda name: write_table(name, folder), self._tables
            )
        )

    def _stored(self, name: str) -> BucketedTable:
        return BucketedTable(self._spark, f"{self._versions.current_folder()}/{name}")
