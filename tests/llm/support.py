"""Small test corpora. All texts, insults and personal data in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.sources.literals import from_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ("numbskull", "dolt", "cretin", "buffoon")

_SYLLABLES = ("ba", "dé", "ki", "lo", "mu", "nä", "pre", "sa", "to", "ve", "wi", "zu")
_WORDS = [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "one",
    "Two  Words",
    "😀 a\x00b\x0bİ ▁\r\n",
    "x" * 50_000,
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row key Size words spans places item start fingerprint count root ring weight target copies "
    "priority draw cutoff shard position offset number score label turn a.b"
).split()


def chained_hash(*parts: bytes) -> int:
    """Hash multiple values the same way as Spark's ``xxhash64``."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def prose(seed: object, words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=words))


def insulting(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return from_rows(spark, full_rows, SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))
