"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stashlens.llm.fingerprints import fingerprint_similarity, with_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    chained_hash,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_fingerprint(text: str | None) -> str:
    tokens = [*(text or "").encode().split(), b""]
    counts = Counter()
    keys = []
    for position in range(max(len(tokens) - 2, 1)):
        key = chained_hash(*tokens[position : position + 3]) >> 32
        repeat_key = (
            chained_hash(struct.pack("<Q", key << 32), struct.pack("<i", counts[key]))
            >> 32
        )
        keys.append(repeat_key if counts[key] else key)
        counts[key] += 1
    hashes = []
    for permutation in range(64):
        ranks = [(key + 2**31 - permutation * 2**26) % 2**32 for key in keys]
        smallest = (sorted(range(len(keys)), key=ranks.__getitem__) * 2)[:2]
        hashes.append(
            chained_hash(*(struct.pack("<Q", keys[n] << 32) for n in sorted(smallest)))
        )
    return "".join(f"{value % 2**32:08x}" for value in hashes)


def test_fingerprints_match_reference_without_python_udfs_or_shuffle(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in (3, 4, 9, 5000)),
        "a b c " * 300,
        "one",
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in texts])
    )
    result = with_fingerprints(docs)
    assert rows_of(result.select("fingerprint")) == [
        (reference_fingerprint(text),) for text in texts
    ]
    assert result.columns == docs.columns and with_fingerprints(docs.limit(0)).isEmpty()
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


@pytest.fixture
def likeness_to_first(spark):
    def compare(*texts, **options):
        df = with_fingerprints(
            make_corpus(spark, enumerate(texts)), tuples=256, **options
        )
        first = F.lit(df.first()["fingerprint"])
        return [
            value
            for (value,) in rows_of(
                df.select(fingerprint_similarity(first, F.col("fingerprint")))
            )
        ]

    return compare


def test_similarity_decreases_with_more_edits(likeness_to_first):
    words = prose(0, 2000).split()
    edit_order = random.Random(0).sample(range(2000), 2000)
    edited_texts = [
        " ".join(
            f"new{n}" if edit_order[n] < num_edits else word
            for n, word in enumerate(words)
        )
        for num_edits in (0, 20, 150, 500, 2000)
    ]
    similarities = likeness_to_first(*edited_texts)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0) and similarities[1] > 0.85


def test_similarity_is_sensitive_to_kmer_order_and_repetition(likeness_to_first):
    prefix, suffix = prose(1, 1000), prose(2, 1000)
    original = f"{prefix} {suffix} "
    _, swapped, doubled = likeness_to_first(
        original, f"{suffix} {prefix}", original * 2
    )
    assert (swapped, doubled) == pytest.approx((0.5, 0.25), abs=0.1)


def test_supports_character_level_tokens(likeness_to_first):
    text = prose(3, 200).replace(" ", "")
    assert (
        likeness_to_first(text, text[1:], kmer_tokens=8, token_pattern="(?s).")[1] > 0.9
    )
