"""Shared classifier utilities: held-out folds and bounded sampling of labelled documents."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import document_key, text_bytes
from stashlens.sources.literals import from_rows
from stashlens.workspace import materialize


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``; false for null."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return doc_fold.eqNullSafe(fold)


def to_numeric_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, with null for non-numeric values."""
    return F.array(*(F.col(name).try_cast("double") for name in columns)).cast(
        "array<double>"
    )


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    class_rows: int,
    class_bytes: int,
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Sample at most ``class_rows`` whole documents and ``class_bytes`` of text per class.

    Returns ``text`` (UTF-8 bytes), ``metadata``, ``label``, ``place`` (the row's index in a
    deterministic random order), and a ``weight`` that restores the original class distribution.

    Documents are sampled by a hash of their ID, so reruns are reproducible. Documents that exceed
    the remaining byte budget are skipped. Labels other than 0 and 1 are ignored, conflicting labels
    resolve to 1, and duplicate rows count once.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    negative_df, positive_df = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(class_rows)
        for label in (0, 1)
    )
    candidates_df = materialize(
        docs.select(
            "doc_id",
            F.xxhash64(document_key()).alias("turn"),
            text_bytes().alias("text"),
            to_numeric_array(metadata).alias("metadata"),
        )
        .join(F.broadcast(negative_df.union(positive_df)), "doc_id")
        .dropDuplicates(["turn"])
    )
    class_counts = valid_labels.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    sizes_df = (
        candidates_df.select("turn", "label", F.length("text"))
        .orderBy("turn")
        .limit(2 * class_rows)
    )
    remaining_bytes = [class_bytes, class_bytes]
    sample_counts = [0, 0]
    selected = []
    for doc_hash, label, size in sizes_df.collect():
        if size <= remaining_bytes[label] and sample_counts[label] < class_rows:
            remaining_bytes[label], sample_counts[label] = (
                remaining_bytes[label] - size,
                sample_counts[label] + 1,
            )
            selected.append((doc_hash, label))
    sample_weights = (
        (
            doc_hash,
            index,
            class_counts[label]
            / sample_counts[label]
            * len(selected)
            / sum(class_counts),
        )
        for index, (doc_hash, label) in enumerate(selected)
    )
    sample_weights = from_rows(
        docs.sparkSession, sample_weights, "turn long, place int, weight double"
    )
    return candidates_df.join(F.broadcast(sample_weights), "turn").drop(
        "turn", "doc_id"
    )
