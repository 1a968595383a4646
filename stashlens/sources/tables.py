"""Source table definitions, their declared schemas and validation of user-supplied tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from stashlens.functions.dates import interval_literal, start_of_day
from stashlens.session import run_concurrently
from stashlens.sources.files import Location

# For each declared type, the source types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "int": {"int", "smallint", "tinyint", "boolean"},
    "string": {"string", "bigint", "int"},
    "timestamp_ntz": {"timestamp_ntz", "date"},
}
# ID columns that may also be strings, mapped to the entity they identify.
_OPAQUE_IDS = {"customer_id": "customer", "owner_id": "customer", "plan_id": "plan"}


class InvalidSourceError(ValueError):
    """Raised when a source table fails validation."""


def _cast_losslessly(
    column: Column, source_type: DataType, name: str, target_type: str
) -> Column | None:
    """Losslessly convert the column to a type the reports support, or return None if impossible."""
    dtype = source_type.simpleString()
    is_decimal = isinstance(source_type, DecimalType)
    fits_64_bits = is_decimal and source_type.scale == 0 and source_type.precision <= 18
    if dtype in _COMPATIBLE_TYPES[target_type] or (
        target_type == "bigint" and fits_64_bits
    ):
        return column.cast(target_type)
    if (name in _OPAQUE_IDS and dtype == "string") or (
        name == "amount_minor" and is_decimal
    ):
        return column
    if (target_type, dtype) == ("timestamp_ntz", "timestamp"):
        return start_of_day(date(1970, 1, 1)) + interval_literal(
            timedelta.resolution
        ) * F.unix_micros(column)
    return None


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table stored as ``<data_dir>/<name>.parquet``, whose first column is the primary key.

    No report depends on the ``optional`` columns, so a source may omit them.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return list(self.columns)[1:]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .select(*self.columns)
        )

    def stamp(self, spark: SparkSession, data_dir: str) -> str:
        """Return a fingerprint that changes when the table is rewritten."""
        return Location(spark, self.path(data_dir)).stamp()

    def read_pinned(self, spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
        """Read a table that the state in ``folder`` depends on; raise if it changed since the first read."""
        stamp_file = Location(spark, f"{folder}/{self.name}.stamp")
        stamp = self.stamp(spark, data_dir)
        if not stamp_file.exists():
            stamp_file.create_text(stamp)
        elif stamp_file.read_text() != stamp:
            raise InvalidSourceError(
                f"{self.name}: rewritten since {folder} began; use a new folder"
            )
        return self.read(spark, data_dir)

    def conform(
        self, df: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Conform a DataFrame to the declared schema, or raise ``InvalidSourceError``.

        String IDs and decimal amounts keep their types, and zoned timestamps become UTC
        ``timestamp_ntz``. ``column_mapping`` maps declared names to those in ``df`` where they differ.
        """
        if df.dtypes == list(self.columns.items()) and not column_mapping:
            return df
        types = {field.name.lower(): field.dataType for field in df.schema}
        columns, errors = [], []
        for name, dtype in self.columns.items():
            source = (column_mapping or {}).get(name, name).lower()
            column = (
                _cast_losslessly(F.col(source), types[source], name, dtype)
                if source in types
                else None
            )
            if column is not None:
                columns.append(column.alias(name))
            elif source in types:
                errors.append(
                    f"column {source} is {types[source].simpleString()}, not {dtype}"
                )
            elif name in self.optional:
                columns.append(F.lit(None).cast(dtype).alias(name))
            else:
                errors.append(f"column {source} is missing")
        if errors:
            raise InvalidSourceError(f"{self.name}: {'; '.join(errors)}")
        return df.select(*columns)

    def check_key(self, df: DataFrame) -> None:
        """Raise on null or duplicate keys, which would cause join fan-out."""
        key = F.col(self.key)
        violation = (
            df.groupBy(key).count().filter(key.isNull() | (F.col("count") > 1)).first()
        )
        if violation is not None:
            reason = (
                "is null" if violation[0] is None else f"{violation[0]!r} is repeated"
            )
            raise InvalidSourceError(f"{self.name}: key {self.key} {reason}")


CUSTOMERS = SourceTable(
    "account_holders",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "joined_at": "timestamp_ntz",
        "full_name": "string",
    },
    optional=("full_name",),
)
PLANS = SourceTable(
    "account_plans",
    {
        "plan_id": "bigint",
        "owner_id": "bigint",
        "is_savings": "int",
        "is_investment": "int",
        "is_archived": "int",
        "is_deleted": "int",
        "created_at": "timestamp_ntz",
        "status_id": "int",
    },
    optional=("status_id",),
)
LEDGER = SourceTable(
    "ledger_txns",
    {
        "txn_id": "string",
        "plan_id": "bigint",
        "owner_id": "bigint",
        "amount_minor": "bigint",
        "txn_at": "timestamp_ntz",
    },
)

# A change log record has these columns followed by the full row image. Delivery is at-least-once.
_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "change_kind": "string",
    "committed_at": "timestamp_ntz",
}
TXN_CHANGES = SourceTable("txn_changes", {**_CHANGE_COLUMNS, **LEDGER.columns})
PLAN_CHANGES = SourceTable("plan_changes", {**_CHANGE_COLUMNS, **PLANS.columns})

IMPORT_LINES = SourceTable(
    "txn_import_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)

SNAPSHOT = (CUSTOMERS, PLANS, LEDGER)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: SourceTable
) -> list[DataFrame]:
    """Read the given source tables from ``data_dir``."""
    return [table.read(spark, data_dir) for table in tables]


def read_as_stored(
    spark: SparkSession, data_dir: str, *tables: SourceTable, check_keys: bool = False
) -> list[DataFrame]:
    """Read source tables with inferred schemas and ``conform`` them. Checking keys costs a shuffle."""

    def read_table(table: SourceTable) -> DataFrame:
        df = table.conform(spark.read.parquet(table.path(data_dir)))
        if check_keys:
            table.check_key(df)
        return df

    dfs = run_concurrently(spark, read_table, tables)
    id_types = {}
    for name, dtype in (column for df in dfs for column in df.dtypes):
        if (
            name in _OPAQUE_IDS
            and id_types.setdefault(_OPAQUE_IDS[name], dtype) != dtype
        ):
            raise InvalidSourceError(
                f"{_OPAQUE_IDS[name]} ids are text in one table but not in another"
            )
    return dfs


def key_by_owner_id(customers: DataFrame) -> DataFrame:
    """Rename ``customer_id`` to ``owner_id``, the join key used by plans and transactions."""
    return customers.withColumnRenamed("customer_id", "owner_id")


def key_by_customer_id(df: DataFrame) -> DataFrame:
    """Rename ``owner_id`` to ``customer_id``, the join key used by customers."""
    return df.withColumnRenamed("owner_id", "customer_id")
