"""Bucketed Parquet tables, so that a join on the bucket key shuffles only the other side.

Spark gets bucketing metadata from its catalog. These tables are registered as external tables for
each read or write, using a definition stored with the data files, so no metastore is needed.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stashlens.sources.files import Location
from stashlens.sources.published import publish
from stashlens.workspace import scratch_folder


class BucketedTable:
    """A directory of bucket files that is also readable as a plain Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._definition = Location(spark, f"{path}/_buckets.json")

    def exists(self) -> bool:
        return self._definition.exists()

    def buckets(self) -> int:
        return json.loads(self._definition.read_text())["buckets"]

    def create(self, df: DataFrame, key: Sequence[str], num_buckets: int) -> None:
        """Write ``df`` without a shuffle. It must already be partitioned to match the buckets."""
        schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        with self._table_name() as name:
            df.write.bucketBy(num_buckets, *key).saveAsTable(
                name, "parquet", path=self._address()
            )
        self._definition.create_text(
            json.dumps(
                {"columns": schema_ddl, "key": list(key), "buckets": num_buckets}
            )
        )

    def create_once(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition and write ``df`` if the table does not exist, then read the table."""

        def write(path: str) -> None:
            staged = BucketedTable(self._spark, path)
            num_buckets = default_buckets(self._spark)
            staged.create(df.repartition(num_buckets, key), [key], num_buckets)

        if not self.exists():
            publish(self._spark, self._path, write)
        return self.read()

    def read(self) -> DataFrame:
        with self._in_catalog() as (name, _):
            return self._spark.table(name)

    def append(self, df: DataFrame) -> None:
        with self._in_catalog() as (name, definition):
            df.repartition(definition["buckets"], *definition["key"]).write.insertInto(
                name
            )

    def _address(self) -> str:
        return Location(self._spark, self._path).qualified()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        name = f"stashlens_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so this removes the catalog entry but keeps the data files.
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def _in_catalog(self) -> Iterator[tuple[str, dict]]:
        definition = json.loads(self._definition.read_text())
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({definition['columns']}) USING parquet"
                f" CLUSTERED BY ({', '.join(definition['key'])})"
                f" INTO {definition['buckets']} BUCKETS LOCATION {{address}}",
                address=self._address(),
            )
            yield name, definition


def default_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


def create_bucketed_copy(df: DataFrame, key: str) -> DataFrame:
    """Create a temporary bucketed copy of a table that every batch of this run joins to."""
    spark = df.sparkSession
    return BucketedTable(spark, f"{scratch_folder(spark, 'buckets')}/rows").create_once(
        df, key
    )
