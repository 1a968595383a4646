"""Broadcast helpers for the small side of a join against document text."""

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.workspace import materialize

# Session config key for the maximum broadcast size, in bytes or as a size string such as "512m".
BROADCAST_BYTES = "spark.stashlens.broadcastBytes"

_HEAP_SETTINGS = ("spark.driver.memory", "spark.executor.memory")
_HEAP_TO_BROADCAST_RATIO = 16
_LEAST_LIMIT, _GREATEST_LIMIT = 64 << 20, 2 << 30
_ROW_BYTES = 96
# Hash partitioning is slightly uneven, so leave headroom in each slice.
_SLICE_FILL_FACTOR = 0.8


def broadcast_limit(spark: SparkSession) -> int:
    """Return ``BROADCAST_BYTES`` if set, else 1/16 of the smallest heap clamped to [64 MB, 2 GB]."""
    if configured_limit := spark.conf.get(BROADCAST_BYTES, None):
        return _parse_byte_size(configured_limit, "b")
    heap_bytes = min(
        _parse_byte_size(spark.conf.get(key, "1g"), "m") for key in _HEAP_SETTINGS
    )
    return min(
        max(heap_bytes // _HEAP_TO_BROADCAST_RATIO, _LEAST_LIMIT), _GREATEST_LIMIT
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size fits ``broadcast_limit``.

    ``payload_bytes`` is the size of a row's strings and arrays. Larger inputs fall back to a shuffle
    join, where adaptive query execution splits skewed partitions. The result is the same either way.
    """
    return _materialize_with_size(df, payload_bytes)[0]


def split_for_broadcast(df: DataFrame) -> list[DataFrame]:
    """Hash-partition fixed-width rows into broadcast-sized slices, or one slice if the limit is 0."""
    materialized_df, size = _materialize_with_size(df, None)
    limit = broadcast_limit(df.sparkSession)
    if not 0 < limit < size:
        return [materialized_df]
    num_slices = ceil(size / (limit * _SLICE_FILL_FACTOR))
    slice_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_slices))
    return [
        broadcast_if_small(materialized_df.filter(slice_id == i))
        for i in range(num_slices)
    ]


def _materialize_with_size(
    df: DataFrame, payload_bytes: Column | None
) -> tuple[DataFrame, int]:
    materialized_df = materialize(df)
    payload = F.lit(0) if payload_bytes is None else F.zeroifnull(payload_bytes)
    size = materialized_df.agg(F.sum(payload.cast("long") + _ROW_BYTES)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if size <= broadcast_limit(df.sparkSession)
        else materialized_df
    ), size


def _parse_byte_size(size: str, default_unit: str) -> int:
    match = re.fullmatch(r"(\d+)(?:([bkmgt])b?)?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size such as '512m'.")
    return int(match[1]) << 10 * "bkmgt".index(match[2] or default_unit)
