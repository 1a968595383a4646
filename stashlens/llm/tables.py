"""Readers for the ``<name>.parquet`` tables in a corpus directory, using their stored schemas."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stashlens.sources.files import Location


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def stamp(spark: SparkSession, data_dir: str) -> str:
    """Return a corpus fingerprint that is stable until one of its tables is rewritten."""
    table_names = ("documents", "labels", "benchmark")
    locations = (Location(spark, f"{data_dir}/{name}.parquet") for name in table_names)
    table_versions = [
        (location.qualified(), location.stamp()) for location in locations
    ]
    return hashlib.sha256(repr(table_versions).encode()).hexdigest()[:16]
