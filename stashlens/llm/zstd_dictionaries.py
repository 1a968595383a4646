"""Train a pair of zstandard dictionaries for binary text classification.

The default trainer selects frequent substrings, which are the same common language in both classes,
so any difference in compressed length would be noise. These dictionaries are trained contrastively
instead: each gets the words and word prefixes that are far more frequent in its own class. Their
shorter prefixes, which both classes use, go into both dictionaries, so that a harmless word with a
similar prefix compresses equally well under either.

Texts pass through a reversible encoding that restricts matches to start at word boundaries.
Otherwise any word that happens to contain a substring of a toxic word would compress better.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stashlens.llm.columns import apply_arrow_udf
from stashlens.workspace import materialize

MAX_STEMS_PER_CLASS = 1000

_SPACE = ord(" ")
# Lowercases A to Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_BYTE_INCREMENTS = (
    np.random.RandomState(0).permutation(np.arange(1, 1 << 16))[:256].astype("<u2")
)

_STEM_LENGTHS = range(3, 17)
_MIN_RATE_RATIO = 10
_MIN_LOG_LIKELIHOOD_RATIO = 11.0


@dataclass(frozen=True)
class DictionaryPair:
    """The contents of two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


def encode_word_prefix_sums(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized text encoded as per-word prefix sums, and the indices of its spaces."""
    chars = np.frombuffer(b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8)
    is_space = chars == _SPACE
    chars = chars[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    space_indices = np.flatnonzero(chars == _SPACE)
    sums = np.cumsum(_BYTE_INCREMENTS.take(chars), dtype=_BYTE_INCREMENTS.dtype)
    return (
        sums
        - np.repeat(sums[space_indices], np.diff(space_indices, append=len(chars))),
        space_indices,
    )


def train_dictionaries(sample: DataFrame, num_folds: int) -> list[DictionaryPair]:
    """Train one pair per held-out ``fold`` of a labelled sample, then a final pair on all rows."""
    word_counts = materialize(_count_words(sample))
    trials = [
        (held_out_fold, label)
        for held_out_fold in range(num_folds + 1)
        for label in (0, 1)
    ]
    trial_sums = [
        F.sum(
            F.when(
                (F.col("fold") != held_out_fold) & (F.col("label") == label),
                F.col("count"),
            )
        )
        for held_out_fold, label in trials
    ]
    trial_counts = F.array(*map(F.zeroifnull, trial_sums)).alias("uses")
    word_totals = word_counts.agg(trial_counts).first()[0]

    # The two classes of a fold have adjacent indices, so ``trial ^ 1`` gives the opposite class.
    scores = (
        _log_likelihood_ratio(
            F.col("uses")[trial],
            word_totals[trial],
            F.col("uses")[trial ^ 1],
            word_totals[trial ^ 1],
        )
        for trial in range(len(trials))
    )
    rank_window = Window.partitionBy("trial").orderBy(F.desc("strength"), "stem")
    top_stems = (
        word_counts.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter(F.col("length") <= F.length("word"))
        .groupBy(F.substring("word", 1, "length").alias("stem"))
        .agg(trial_counts)
        .select("stem", F.posexplode(F.array(*scores)).alias("trial", "strength"))
        .filter(F.col("strength") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= MAX_STEMS_PER_CLASS)
        .collect()
    )
    stems_by_trial = [
        {bytes(row.stem) for row in top_stems if row.trial == n}
        for n in range(len(trials))
    ]
    return list(map(_build_dictionary_pair, stems_by_trial[::2], stems_by_trial[1::2]))


def _tokenize(text: bytes) -> list[bytes]:
    return [word + b" " for word in text.translate(_NORMALIZATION_TABLE).split()]


def _count_words(sample: DataFrame) -> DataFrame:
    """Count words, deduplicated by adjacent words so that duplicate texts do not inflate counts."""
    words = apply_arrow_udf(lambda: _tokenize, "array<binary>", F.col("text"))
    position = F.col("at")
    context_hash = F.xxhash64(
        F.get("words", position - 1), F.get("words", position + 1)
    )
    return (
        sample.withColumn("words", words)
        .select("label", "fold", "words", F.posexplode("words").alias("at", "word"))
        .groupBy("word", "label", context_hash)
        .agg(F.min("fold").alias("fold"))
        .groupBy("word", "label", "fold")
        .count()
    )


def _log_likelihood_ratio(
    class_count: Column, class_total: int, other_count: Column, other_total: int
) -> Column:
    """Return a stem's log likelihood ratio, or null unless it is far more frequent in its class."""
    pooled_rate = F.greatest(class_count + other_count, F.lit(1)) / (
        class_total + other_total + 2
    )
    ratio = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (pooled_rate * (total + 1)))
        for count, total in ((class_count, class_total), (other_count, other_total))
    )
    return F.when(
        class_count * other_total > other_count * class_total * _MIN_RATE_RATIO, ratio
    )


def _build_dictionary_pair(
    ordinary_marks: set[bytes], toxic_marks: set[bytes]
) -> DictionaryPair:
    stems = toxic_marks | ordinary_marks
    shared = _build_dictionary_content(
        {stem[:end] for stem in stems for end in range(1, len(stem))} - stems
    )
    return DictionaryPair(
        _build_dictionary_content(toxic_marks) + shared,
        _build_dictionary_content(ordinary_marks) + shared,
    )


def _build_dictionary_content(stems: set[bytes]) -> bytes:
    """Encode and join stems that no other extends by one byte. Whole words keep their space."""
    maximal_stems = sorted(stems - {stem[:-1] for stem in stems})
    separator = b"\xff\xff"
    return (
        separator.join(
            encode_word_prefix_sums(stem)[0][: len(stem) + 1].tobytes()
            for stem in maximal_stems
        )
        + separator * 4
    )
