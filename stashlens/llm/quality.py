"""A quality classifier: a factorisation machine over words, structure and metadata.

Words are hashed into a fixed number of features. Each structural statistic and numeric metadata
column is binned at its quantiles in the training sample and linearly interpolated between the two
nearest bin edges, so the model can learn nonlinear effects. All three feature groups interact
pairwise: a high symbol ratio may be normal with some words and indicate low quality with others.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame

from stashlens.llm.columns import apply_arrow_udf, text_bytes
from stashlens.llm.factorisation import FactorisationMachine, SparseRow
from stashlens.llm.training import sample_labelled_docs, to_numeric_array, sigmoid

QUALITY_THRESHOLD = 0.7
WORD_FEATURES = 1 << 16
RANK = 4
EPOCHS = 3
MAX_ROWS_PER_CLASS = 3000
MAX_BYTES_PER_CLASS = 12 << 20

_NUM_QUANTILES = 12
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, ".!?", ",;:", _SYMBOLS, " \t")
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

Metadata = Sequence[float | None]


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``cuts`` has a row of ascending quantiles per statistic and metadata column."""

    machine: FactorisationMachine
    cuts: np.ndarray
    metadata: tuple[str, ...]

    def score(self, text: bytes, metadata: Metadata) -> float:
        return float(
            sigmoid(
                self.machine.logit(
                    _encode_features(*_extract_features(text, metadata), self.cuts)
                )
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    class_rows: int = MAX_ROWS_PER_CLASS,
    class_bytes: int = MAX_BYTES_PER_CLASS,
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality``), sampling within the per-class limits.

    ``metadata`` names numeric columns to use as additional features. Without labels, every score is
    close to 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, "quality", class_rows, class_bytes, metadata
    )
    examples = sorted(
        (
            row.place,
            row.label,
            row.weight,
            _extract_features(bytes(row.text), row.metadata),
        )
        for row in sample.toLocalIterator()
    )
    targets, weights, raw_features = (
        [example[i] for example in examples] for i in (1, 2, 3)
    )
    empty_features = _extract_features(b"", [0.0] * len(metadata))
    statistics = np.array([values for _, values in (empty_features, *raw_features)])
    bin_edges = np.nanquantile(statistics, np.linspace(0, 1, _NUM_QUANTILES), axis=0).T
    rows = [
        _encode_features(words, values, bin_edges) for words, values in raw_features
    ]
    num_features = WORD_FEATURES + bin_edges.size + 1
    machine = FactorisationMachine.fit(
        rows, np.array(targets), np.array(weights), num_features, rank, EPOCHS
    )
    return QualityModel(machine, bin_edges, tuple(metadata))


def quality(model: QualityModel) -> Column:
    """Return the probability that a row is high quality. No shuffle is required.

    Null text is scored as empty text, and null or non-finite metadata is ignored.
    """
    return apply_arrow_udf(
        lambda: model.score, "double", text_bytes(), to_numeric_array(model.metadata)
    )


def _extract_features(text: bytes, metadata: Metadata) -> tuple[SparseRow, np.ndarray]:
    """Return L2-normalised hashed word features, and the text statistics followed by metadata."""
    word_counts = Counter(text.lower().split())
    indices = np.unique(
        np.fromiter(map(crc32, word_counts), np.int64, len(word_counts)) % WORD_FEATURES
    )
    words = SparseRow(
        indices, np.full(len(indices), max(len(indices), 1) ** -0.5, np.float32)
    )
    values = np.array([*_compute_text_stats(text, word_counts), *metadata], np.float64)
    return words, np.where(np.isfinite(values), values, np.nan)


def _compute_text_stats(text: bytes, word_counts: Counter) -> list[float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    num_bytes = max(len(text), 1)
    num_words = max(word_counts.total(), 1)
    num_lines = max(len(lines), 1)
    char_class_counts = _CHAR_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        word_counts.total(),
        num_bytes / num_words,
        num_words / num_lines,
        len(word_counts) / num_words,
        np.log1p(len(word_counts)) / np.log1p(num_words),
        max(word_counts.values(), default=0) / num_words,
        len(set(lines)) / num_lines,
        sum(map(len, set(lines))) / num_bytes,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / num_lines,
        sum(line[:1].islower() for line in lines) / num_lines,
        *(char_class_counts / num_bytes),
    ]


def _encode_features(
    words: SparseRow, values: np.ndarray, bin_edges: np.ndarray
) -> SparseRow:
    """Combine word features, non-NaN values interpolated between bin edges, and a bias feature."""
    valid = np.flatnonzero(~np.isnan(values))
    bins = np.clip(
        (bin_edges[valid] < values[valid, None]).sum(axis=1) - 1, 0, _NUM_QUANTILES - 2
    )
    low = bin_edges[valid, bins]
    high = bin_edges[valid, bins + 1]
    upper_weight = np.clip((values[valid] - low) / np.maximum(high - low, 1e-12), 0, 1)
    lower_index = WORD_FEATURES + valid * _NUM_QUANTILES + bins
    return SparseRow(
        np.concatenate(
            [
                words.features,
                lower_index,
                lower_index + 1,
                [WORD_FEATURES + bin_edges.size],
            ]
        ),
        np.concatenate(
            [words.values, 1 - upper_weight, upper_weight, [1]], dtype=np.float32
        ),
    )
