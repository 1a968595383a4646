"""Test that token counts match SentencePiece."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stashlens.llm.token_counts import (
    MODEL_FILE,
    TokenCounter,
    prove_vocabulary,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import in_any_order

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary"
)

EDGE_CASE_FRAGMENTS = [*" ▁\n\r\té😀1", "  ", " " * 17, "the", "<s>", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def vocabulary():
    return prove_vocabulary()


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
    ).map("".join)
)
def test_count_matches_sentencepiece_for_any_text(counter, library, text):
    assert counter(text.encode()) == len(library.encode(text))


def test_whole_tokens_are_counted_without_merging(vocabulary, library):
    words = [token[1:].decode() for token in vocabulary.whole_tokens if token != b" "]
    assert len(words) > 10_000 and {len(ids) for ids in library.encode(words)} == {1}
    counter = TokenCounter(vocabulary)
    counter.encoder = None
    assert counter(b"the cat sat on the mat") == 6


def test_rejects_model_that_normalises_text(vocabulary, tmp_path):
    # Deliberately corrupt the model by enabling its flag for removing repeated spaces.
    (tmp_path / "other.model").write_bytes(
        vocabulary.model[:-3] + b"\x01" + vocabulary.model[-2:]
    )
    with pytest.raises(ValueError, match="rewrites"):
        prove_vocabulary(f"{tmp_path}/other.model")


def test_handles_edge_cases_and_duplicate_rows(spark, vocabulary, library):
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 30_000)])) * 2
    docs = with_conflicting_columns(make_corpus(spark, rows))
    counts = with_token_counts(docs, vocabulary).select("doc_id", "n_tokens")
    assert in_any_order(counts) == sorted(
        (n, len(library.encode(text or ""))) for n, text in rows
    )
    assert with_token_counts(docs.limit(0), vocabulary).isEmpty()
