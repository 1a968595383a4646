"""Jobs that run each operator on a corpus directory and return a compact report."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.llm import tables
from stashlens.llm.columns import text_bytes
from stashlens.llm.decontamination import find_benchmark_leaks
from stashlens.llm.fingerprints import with_fingerprints
from stashlens.llm.line_dedup import drop_duplicate_lines
from stashlens.llm.mixing import round_robin_weights, with_copy_counts
from stashlens.llm.model_files import load_or_create_model
from stashlens.llm.near_duplicates import near_duplicate_groups
from stashlens.llm.personal_data import with_personal_data
from stashlens.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    quality,
)
from stashlens.llm.sharding import record_size, with_shards
from stashlens.llm.token_counts import (
    ProvedVocabulary,
    prove_vocabulary,
    with_token_counts,
)
from stashlens.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    toxicity,
)
from stashlens.llm.training import is_held_out
from stashlens.workspace import job_folder

CONTEXT_TOKENS = 4096
SHARDS = 16
SOURCE_WEIGHTS = round_robin_weights((1, 2, 3))

# (number of folds, index of the fold held out from training to measure accuracy)
TOXICITY_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (4, 2)

_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the held-out fold."""
    labels = tables.labels(spark, data_dir).filter(~is_held_out(*TOXICITY_HOLD_OUT))
    return fit_toxicity(tables.documents(spark, data_dir), labels)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the corpus labels, excluding the held-out fold."""
    labels = tables.labels(spark, data_dir).filter(~is_held_out(*QUALITY_HOLD_OUT))
    return fit_quality_model(
        tables.documents(spark, data_dir), labels, metadata=["n_chars"]
    )


def _score_documents(
    docs: DataFrame, score: Column, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_toxicity_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score every document for toxicity, and flag those in the held-out fold."""
    fit = partial(toxicity_model, spark, data_dir)
    score = toxicity(load_or_create_model(spark, model_file, ToxicityModel, fit))
    return _score_documents(
        tables.documents(spark, data_dir), score, TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD
    )


def run_quality_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score every document for quality, and flag those in the held-out fold."""
    fit = partial(quality_model, spark, data_dir)
    score = quality(load_or_create_model(spark, model_file, QualityModel, fit))
    return _score_documents(
        tables.documents(spark, data_dir), score, QUALITY_HOLD_OUT, QUALITY_THRESHOLD
    )


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    context_tokens: int = CONTEXT_TOKENS,
    proof_file: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    verify = partial(prove_vocabulary, tokenizer_file)
    vocabulary = load_or_create_model(spark, proof_file, ProvedVocabulary, verify)
    return with_token_counts(tables.documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    mix_df = with_copy_counts(tables.documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return with_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(tables.documents(spark, data_dir))
    return groups.withColumn("fingerprint", hex_fingerprint)


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and the passage."""
    return find_benchmark_leaks(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document fingerprints that reflect the edit distance between texts."""
    return with_fingerprints(tables.documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def run_shard_assignment(
    spark: SparkSession,
    data_dir: str,
    shards: int = SHARDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, rebalancing any existing slot map."""
    map_folder = job_folder(spark, output_dir, "slot_maps")
    return with_shards(tables.documents(spark, data_dir), shards, map_folder).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines from documents, keeping the first occurrence."""
    deduplicated_df = drop_duplicate_lines(tables.documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "removed_lines")
