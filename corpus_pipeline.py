"""Pipeline that turns raw documents into training shards.

Toxicity filtering runs before deduplication, so a clean near-duplicate of a toxic document can
still represent its group. Source mixing runs after all filters, so the source weights apply to the
final training data. Each stage processes the full output of the previous one, and every stage
except the last preserves its input columns.

To run as a resumable job: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.llm import tables
from stashlens.llm.decontamination import drop_contaminated
from stashlens.llm.mixing import mix
from stashlens.llm.near_duplicates import drop_near_duplicates
from stashlens.llm.queries import SHARDS, SOURCE_WEIGHTS, toxicity_model
from stashlens.llm.sharding import with_shards, write_shards
from stashlens.llm.toxicity import drop_toxic
from stashlens.session import build_session
from stashlens.sources.files import Location
from stashlens.sources.published import publish, replace_table
from stashlens.workspace import IterationCheckpointer, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on ``sf_dir`` labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Identical rows share a group, as do texts with no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Keep null and empty texts."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times so that every source, including null, matches its weight."""
    return mix(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a unique ``position`` within it."""
    return with_shards(docs, SHARDS, scratch_folder(spark, "slot_maps"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each one."""
    docs = tables.documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def run_corpus_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write ``shards`` and a ``summary`` of row counts after each stage, and return the summary.

    Each stage's output is checkpointed under ``stages``. A rerun resumes after the last completed
    stage, unless a corpus table has since been rewritten.
    """
    checkpoint_dir = f"{output_dir}/stages/{tables.stamp(spark, data_dir)}"
    docs = tables.documents(spark, data_dir)
    stage_counts = []
    for number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = f"{checkpoint_dir}/{number}-{name}"
        if not Location(spark, stage_dir).exists():
            publish(spark, stage_dir, stage(spark, docs, data_dir).write.parquet)
        docs = spark.read.parquet(stage_dir)
        stage_cols = (F.lit(number).alias("number"), F.lit(name).alias("stage"))
        stage_counts.append(docs.agg(*stage_cols, F.count("*").alias("rows")))
    publish(spark, f"{output_dir}/shards", partial(write_shards, docs))
    summary = replace_table(
        reduce(DataFrame.unionByName, stage_counts), f"{output_dir}/summary"
    )
    return summary.orderBy("number")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="folder to store the shards in, and to resume from"
    )
    args = parser.parse_args()
    run_corpus_pipeline(build_session(), args.data_dir, args.output_dir).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
