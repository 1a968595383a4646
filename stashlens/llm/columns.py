"""Column expressions shared across operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Key documents by ID and text hash, as IDs may be null or repeated. Duplicates share a key."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_rows(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each input row into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_rows``, adding result columns or replacing those of the same name."""
    result_names = {name.lower() for name in results}
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    # Compute results first: in a lambda, a name would resolve to an input column in the same select.
    computed = rows.select("row", *results.values()).toDF("row", *results)
    return computed.select(
        *(computed["row"][name].alias(name) for name in input_cols), *results
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        is_below = F.try_element_at(sorted_array, count + step) < value
        return F.when(is_below, count + step).otherwise(count)

    num_bits = F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int")
    steps = F.slice(
        F.lit([1 << bit for bit in range(30, -1, -1)]), 32 - num_bits, num_bits
    )
    return F.aggregate(steps, F.lit(0), advance)


def apply_arrow_udf(
    func_factory: Callable[[], Callable], result_type: str, *inputs: Column
) -> Column:
    """Apply a Python function, created once per task by ``func_factory``, to each row's inputs.

    Rows are transferred in Arrow batches and converted to Python objects one at a time. Each batch
    has several off-heap copies, so this sets a small session batch size unless one is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "2m")
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = func_factory()
        for batch in batches:
            rows = zip(*batch.flatten(), strict=True)
            yield pa.array(
                [row_func(*(cell.as_py() for cell in row)) for row in rows], arrow_type
            )

    return process_batches(
        F.struct(*(value.alias(f"input{n}") for n, value in enumerate(inputs)))
    )
