"""A toxicity classifier based on compression distance.

Text is split into word windows, and each is compressed with two zstandard dictionaries: one trained
on toxic text and one on non-toxic text. A window contributes to the score if the toxic dictionary
saves at least a threshold number of bytes. The threshold and the logistic regression that maps
savings to a probability are calibrated out of fold. The full text is the only input. The score
comes from its most toxic passage, so document length does not dilute it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import apply_arrow_udf, text_bytes
from stashlens.llm.training import sample_labelled_docs, sigmoid
from stashlens.llm.zstd_dictionaries import (
    DictionaryPair,
    encode_word_prefix_sums,
    train_dictionaries,
)

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 32
MAX_ROWS_PER_CLASS = 3000
MAX_BYTES_PER_CLASS = 12 << 20

_NUM_FOLDS = 5
_THRESHOLDS = range(1, 13)
_PASSAGE_WINDOWS = 12
# zstandard leaves a block uncompressed unless it saves enough bytes. This prefix ensures it does.
_PADDING_PREFIX = b"\xfe" * 40


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: DictionaryPair
    window_words: int
    min_saving: int
    coefficients: tuple[float, ...]

    def scorer(self) -> Callable[[bytes], float]:
        """Return a function that maps UTF-8 text to the probability that it is toxic."""
        savings_fn = _build_window_savings_fn(self.dictionaries, self.window_words)
        return lambda text: float(
            sigmoid(
                np.dot(
                    _extract_features(savings_fn(text), self.min_saving),
                    self.coefficients,
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = WINDOW_WORDS,
    class_rows: int = MAX_ROWS_PER_CLASS,
    class_bytes: int = MAX_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``), sampling within the per-class limits.

    Without examples of both classes, no window contributes and every text scores the smoothed
    fraction of toxic labels. With no labels at all, that score is below ``TOXICITY_THRESHOLD``.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", class_rows, class_bytes)
    sample = sample.withColumn("fold", F.col("place") % _NUM_FOLDS)
    *out_of_fold_pairs, dictionaries = train_dictionaries(sample, _NUM_FOLDS)

    def build_out_of_fold_fn() -> Callable[[bytes, int], list[int]]:
        savings_fns = [
            _build_window_savings_fn(pair, window_words) for pair in out_of_fold_pairs
        ]
        return lambda text, fold: savings_fns[fold](text).tolist()

    savings_col = apply_arrow_udf(
        build_out_of_fold_fn, "array<int>", F.col("text"), F.col("fold")
    ).alias("savings")
    out_of_fold_rows = sorted(
        sample.select("place", "label", "weight", savings_col).collect()
    )
    targets = [row.label for row in out_of_fold_rows]
    weights = [row.weight for row in out_of_fold_rows]
    doc_savings = [np.array(row.savings, np.int64) for row in out_of_fold_rows]
    fits = {
        threshold: _fit_logistic_regression(
            [_extract_features(savings, threshold) for savings in doc_savings],
            targets,
            weights,
        )
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=fits.get)
    return ToxicityModel(
        dictionaries, window_words, best_threshold, fits[best_threshold][1]
    )


def toxicity(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Null or empty text gets the baseline score."""
    return apply_arrow_udf(model.scorer, "double", text_bytes())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. No shuffle is required."""
    return docs.filter(toxicity(model) < threshold)


def _build_compressor(dictionary_bytes: bytes) -> Callable[[bytes], bytes]:
    # Both dictionaries use the same parameters, with a search deep enough to find the longest match.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=14,
        chain_log=14,
        search_log=6,
        min_match=6,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _build_window_savings_fn(
    dictionaries: DictionaryPair, window_words: int
) -> Callable[[bytes], np.ndarray]:
    """Return a function that computes the bytes saved by the toxic dictionary in each window."""
    compress_toxic = _build_compressor(dictionaries.toxic)
    compress_ordinary = _build_compressor(dictionaries.ordinary)

    def compute_savings(text: bytes) -> np.ndarray:
        encoded, space_offsets = encode_word_prefix_sums(text)
        data = encoded.tobytes()
        itemsize = encoded.itemsize
        bounds = (
            np.append(space_offsets[:-1:window_words], space_offsets[-1]) * itemsize
        ).tolist()
        windows = (
            _PADDING_PREFIX + data[start : end + itemsize]
            for start, end in zip(bounds, bounds[1:])
        )
        return np.array(
            [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows],
            np.int64,
        )

    return compute_savings


def _extract_features(savings: np.ndarray, min_saving: int) -> list[float]:
    """Return a bias term and the log-scaled sum and mean of thresholded savings in the top passage."""
    num_windows = max(min(len(savings), _PASSAGE_WINDOWS), 1)
    prefix_sums = np.append(0, np.cumsum(savings * (savings >= min_saving)))
    max_savings = (prefix_sums[num_windows:] - prefix_sums[:-num_windows]).max(
        initial=0
    )
    return [1.0, np.log1p(max_savings), np.log1p(max_savings / num_windows)]


def _fit_logistic_regression(
    features: Sequence[list[float]], labels: Sequence[int], weights: Sequence[float]
) -> tuple[float, tuple[float, ...]]:
    """Fit with damped Newton steps and a small L2 penalty, returning the loss and coefficients."""
    # A synthetic non-toxic example with zero savings keeps the fit defined when there are no labels.
    inputs = np.array([[1.0, 0.0, 0.0], *features])
    labels = np.append(0, labels)
    weights = np.append(1.0, weights)
    l2_penalty = 0.1
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(40):
        probs = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - labels)) + l2_penalty * coefficients
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
        coefficients -= 0.5 * np.linalg.solve(
            hessian + l2_penalty * np.eye(len(hessian)), gradient
        )
    loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefficients))
    return float(loss), tuple(coefficients.tolist())
