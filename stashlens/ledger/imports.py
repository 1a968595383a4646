"""Ingestion of transaction batch files.

Each line is ``txn_id,plan_id,owner_id,amount_minor,txn_at`` without quoting. Spaces and carriage
returns around a field are trimmed, and empty fields are parsed as null.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.sources.bucketed import BucketedTable
from stashlens.sources.published import read_with_schema_of, replace_partitions
from stashlens.sources.tables import IMPORT_LINES, LEDGER
from stashlens.sources.text import read_text_lines
from stashlens.workspace import job_folder, materialize

LOADED = "loaded"
QUARANTINE = "quarantine"

# Casts are far more lenient than the file format, so validate fields with these patterns first.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATE_OR_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_NUMERIC_COLUMNS = ("plan_id", "owner_id", "amount_minor")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the five parsed ledger columns and a ``fault`` error code, null for valid lines."""
    raw_fields = F.col("text")

    def cast_field(name: str, pattern: str) -> Column:
        return F.when(
            raw_fields[name].rlike(pattern),
            raw_fields[name].try_cast(LEDGER.columns[name]),
        )

    def is_malformed(name: str) -> Column:
        return raw_fields[name].isNotNull() & F.isnull(name)

    fields = (
        F.nullif(F.btrim(F.get("fields", index), F.lit(" \r")), F.lit("")).alias(name)
        for index, name in enumerate(LEDGER.columns)
    )
    field_count = F.size("fields")
    parse_error = (
        F.when(
            F.isnull("line_text") | ((field_count == 1) & F.isnull("txn_id")), "blank"
        )
        .when(field_count != len(LEDGER.columns), "bad_shape")
        .when(F.isnull("txn_id"), "no_id")
        .when(reduce(or_, map(is_malformed, _NUMERIC_COLUMNS)), "bad_number")
        .when(is_malformed("txn_at"), "bad_time")
    )
    return (
        lines.withColumn("fields", F.split("line_text", ","))
        .withColumn("text", F.struct(*fields))
        .withColumn("txn_id", raw_fields["txn_id"])
        .withColumns(
            {name: cast_field(name, _INTEGER_PATTERN) for name in _NUMERIC_COLUMNS}
        )
        .withColumn("txn_at", cast_field("txn_at", _DATE_OR_TIMESTAMP_PATTERN))
        .withColumn("fault", parse_error)
        .drop("fields", "text")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each line with an ``outcome``, populating ledger columns only for loaded lines."""
    outcome = F.coalesce(
        F.when(F.col("txn_id") == "txn_id", "header"), "fault", F.lit(LOADED)
    )
    is_loaded = F.col("outcome") == LOADED
    return (
        parse_lines(lines)
        .withColumn("outcome", outcome)
        .withColumns({name: F.when(is_loaded, F.col(name)) for name in LEDGER.columns})
        .drop("fault")
    )


def _write_import(
    results: DataFrame, lines: DataFrame, table_path: str, subpartition_col: str
) -> DataFrame:
    """Write import results under an ``import_id`` derived from a content hash of the lines.

    Reruns are idempotent: they overwrite their own partition and leave other imports for review.
    """
    content_hash = F.bit_xor(F.xxhash64("line_id", "file_name", "line_text"))
    import_id = lines.agg(F.shiftrightunsigned(F.zeroifnull(content_hash), 1)).first()[
        0
    ]
    results = results.withColumn("import_id", F.lit(import_id).cast("bigint"))
    replace_partitions(results, table_path, "import_id", [import_id], subpartition_col)
    return read_with_schema_of(results, table_path).filter(
        F.col("import_id") == import_id
    )


class ImportStore:
    """Stores the loaded and quarantined rows of all imports, parsing each import once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def load(self, lines: DataFrame) -> DataFrame:
        """Write one import and return the outcome of each line."""
        is_loaded = F.col("outcome") == LOADED
        storage_cols = {
            "area": F.when(is_loaded, LOADED).otherwise(QUARANTINE),
            "line_text": F.when(~is_loaded, F.col("line_text")),
        }
        classified = classify_lines(lines).withColumns(storage_cols)
        stored = _write_import(classified, lines, self._path, "area")
        return stored.select("line_id", "outcome", *LEDGER.columns)

    def loaded(self) -> DataFrame:
        return self._area(LOADED).select("line_id", *LEDGER.columns)

    def quarantine(self) -> DataFrame:
        reason = F.col("outcome").alias("reason")
        return self._area(QUARANTINE).select(*IMPORT_LINES.columns, reason)

    def _area(self, area: str) -> DataFrame:
        schema = f"{IMPORT_LINES.schema}, {LEDGER.schema}, outcome string, area string"
        return (
            self._spark.read.schema(schema)
            .parquet(self._path)
            .filter(F.col("area") == area)
        )


def compare_with_ledger(lines: DataFrame, txns: DataFrame) -> DataFrame:
    """Compare the last valid line per ``txn_id`` (``imported``) to its ledger row (``stored``)."""
    # Materialize first, or Spark would inline the whole parser into every filter on its columns.
    parsed = materialize(parse_lines(lines).select("line_id", "fault", *LEDGER.columns))
    latest_values = (F.max_by(name, "line_id").alias(name) for name in LEDGER.values)
    imported = (
        parsed.filter(F.isnull("fault"))
        .groupBy("txn_id")
        .agg(
            F.max("line_id").alias("line_id"),
            F.count("*").alias("line_count"),
            F.struct(*latest_values).alias("imported"),
        )
    )
    stored = txns.select("txn_id", F.struct(*LEDGER.values).alias("stored"))
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == F.col("imported"), "unchanged")
        .otherwise("conflict")
    )
    return imported.join(stored, "txn_id", "left").withColumn("outcome", outcome)


class ImportedLedger:
    """An append-only ledger: imports insert new rows and never update existing ones."""

    def __init__(self, snapshot: DataFrame, path: str):
        self._spark = snapshot.sparkSession
        self._comparisons = f"{path}/comparisons"
        self.ledger = BucketedTable(self._spark, f"{path}/ledger")
        self.ledger.create_once(snapshot, "txn_id")

    def merge(self, lines: DataFrame) -> DataFrame:
        """Idempotently append transactions not yet in the ledger and return each ID's outcome."""
        comparison = compare_with_ledger(lines, self.ledger.read())
        comparison = _write_import(comparison, lines, self._comparisons, "outcome")
        inserts = comparison.filter(F.col("outcome") == "inserted")
        self.ledger.append(inserts.select("txn_id", "imported.*"))
        return comparison.select("txn_id", "line_id", "line_count", "outcome")

    def conflicts(self) -> DataFrame:
        """Return the stored and imported versions of conflicting transactions from all imports."""
        fields_ddl = ", ".join(
            f"{name}: {LEDGER.columns[name]}" for name in LEDGER.values
        )
        comparisons = self._spark.read.schema(
            f"txn_id string, line_id bigint, stored struct<{fields_ddl}>, imported struct<{fields_ddl}>, "
            "import_id bigint, outcome string"
        ).parquet(self._comparisons)
        return comparisons.filter(F.col("outcome") == "conflict").drop("outcome")


def _read_import_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    """Read raw lines from the ``files`` path or glob, defaulting to the import lines table."""
    return (
        read_text_lines(spark, files) if files else IMPORT_LINES.read(spark, data_dir)
    )


def run_txn_import_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load batch files into a typed table, quarantine bad lines and return each line's outcome."""
    target = ImportStore(spark, job_folder(spark, output_dir, "txn_import_load"))
    return target.load(_read_import_lines(spark, data_dir, files))


def run_txn_import_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append new imported transactions to the stored ledger and record conflicts for review."""
    job_dir = job_folder(spark, output_dir, "txn_import_merge")
    target = ImportedLedger(LEDGER.read_pinned(spark, data_dir, job_dir), job_dir)
    return target.merge(_read_import_lines(spark, data_dir, files))
