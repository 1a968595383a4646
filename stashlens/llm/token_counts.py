"""Exact token counts for a SentencePiece BPE vocabulary, with a single-token fast path.

Two properties of the vocabulary are verified before any text is read. First, no piece spans a word
and the spaces after it, so text can be split there into pre-tokens that encode independently.
Second, certain pieces encode to exactly one token on their own; vocabulary membership does not
guarantee this, since BPE merges may never produce the piece. A pre-token matching such a piece
counts as 1 without encoding. Only the rest are encoded, and each task keeps a bounded cache of the
results.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stashlens.llm.columns import apply_arrow_udf, text_bytes

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece represents a space with this character and treats the two as equivalent.
_SPACE_MARK = "▁"
_PRE_TOKEN_PATTERN = re.compile(rb" +[^ ]*")
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_BYTES = 64


@dataclass(frozen=True)
class ProvedVocabulary:
    """A SentencePiece model and the pieces that encode to a single token on their own."""

    model: bytes
    whole_tokens: frozenset[bytes] = frozenset()


class TokenCounter(dict):
    """Callable that counts tokens in UTF-8 text. Its entries cache the count per pre-token."""

    def __init__(self, vocabulary: ProvedVocabulary):
        self.update(dict.fromkeys(vocabulary.whole_tokens, 1))
        self.encoder = SentencePieceProcessor(model_proto=vocabulary.model)
        self._lead_tokens = len(self.encoder.encode("a"))

    def __call__(self, text: bytes) -> int:
        if not text:
            return 0
        pre_tokens = _PRE_TOKEN_PATTERN.findall(
            b" " + text.replace(_SPACE_MARK.encode(), b" ")
        )
        return sum(map(self.__getitem__, pre_tokens))

    def __missing__(self, pre_token: bytes) -> int:
        # Prefix a dummy word to absorb the space that the encoder prepends to every input.
        count = len(self.encoder.encode(b"a" + pre_token)) - self._lead_tokens
        if len(self) < _MAX_CACHE_ENTRIES and len(pre_token) <= _MAX_CACHE_KEY_BYTES:
            self[pre_token] = count
        return count


def prove_vocabulary(model_path: str | None = None) -> ProvedVocabulary:
    """Load a model and verify its vocabulary. Defaults to ``MODEL_FILE`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if the model does not allow splitting text into independent pre-tokens.
    """
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ).read_bytes()
    counter = TokenCounter(ProvedVocabulary(model))
    encoder = counter.encoder
    pieces = [
        encoder.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        for piece_id in range(encoder.vocab_size())
    ]
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(
            "The vocabulary has pieces that reach across the end of a word."
        )
    probe = (
        "  " + "".join(map(chr, (*range(1, 0xD800), *range(0xE000, 0x10000)))) + "  "
    )
    if encoder.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError("The model rewrites texts before it encodes them.")
    whole_tokens = (
        piece for piece in pieces if piece.startswith(b" ") and counter[piece] == 1
    )
    return ProvedVocabulary(model, frozenset(whole_tokens))


def with_token_counts(docs: DataFrame, vocabulary: ProvedVocabulary) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full text without BOS or EOS tokens.

    Null and empty texts have 0 tokens. Special token strings are treated as ordinary text. No
    shuffle is required.
    """
    token_count = apply_arrow_udf(
        lambda: TokenCounter(vocabulary), "long", text_bytes()
    )
    return docs.withColumn("n_tokens", token_count)
