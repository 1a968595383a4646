"""CSV reader and writer configured to preserve values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults trim whitespace, escape with a backslash and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. File name order preserves row order.

    Every field is quoted. Null is written as an empty field, so empty strings read back as null.
    """
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_delimited`` output, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
