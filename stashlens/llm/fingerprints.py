"""Order MinHash fingerprints using only built-in Spark functions.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each
k-mer is tagged with its occurrence number, so repeats count. For each of several random
permutations, the smallest few k-mers are selected, sorted by position and hashed as one tuple. Two
texts share a tuple only if they have the same k-mers in the same order, so unlike plain MinHash the
fingerprint changes when passages are reordered.

The permutations are rotations of a single hash ring, each with its own starting point. Each is as
random as an independent hash function, and they all share the work of hashing and sorting a text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import WORD_PATTERN, eval_once, search_sorted, text_or_empty

KMER_TOKENS = 3
TUPLE_SIZE = 2
TUPLES = 64

# Pack each k-mer into one long for fast sorting: hash in the high 32 bits, position in the low 32.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK
_TUPLE_DIGITS = 8
_END_OF_TEXT = ""


def with_fingerprints(
    docs: DataFrame,
    kmer_tokens: int = KMER_TOKENS,
    tuple_size: int = TUPLE_SIZE,
    tuples: int = TUPLES,
    token_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Add a ``fingerprint`` of the full text, with eight hexadecimal digits per tuple.

    Tokens are words by default; use the pattern ``(?s).`` for characters. A text that is null,
    empty or shorter than a k-mer is treated as a single k-mer. Equal texts have equal fingerprints.
    No shuffle is required.
    """
    # Reuse the output column for intermediate arrays to avoid overwriting any other column.
    tokens = kmers = ring = F.col("fingerprint")

    def encode_kmer(kmer: Column, position: Column) -> Column:
        return F.xxhash64(kmer).bitwiseAND(_HASH_MASK).bitwiseOR(position)

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        # Equal k-mers are adjacent and in text order. Rehash all but the first occurrence.
        hashed = kmer.bitwiseAND(_HASH_MASK)
        occurrence = index - search_sorted(kmers, hashed)
        rehashed = F.xxhash64(hashed, occurrence).bitwiseAND(_HASH_MASK)
        is_repeat = F.get(kmers, index - 1) >= hashed
        return F.when(
            is_repeat, rehashed.bitwiseOR(kmer.bitwiseAND(_POSITION_MASK))
        ).otherwise(kmer)

    def hash_tuple_at(start: Column) -> Column:
        smallest = (ring[(start + rank) % F.size(ring)] for rank in range(tuple_size))
        in_text_order = F.sort_array(F.array(*map(_position_sort_key, smallest)))
        digits = F.hex(F.xxhash64(in_text_order["hash"]).bitwiseAND(_POSITION_MASK))
        return F.lpad(digits, _TUPLE_DIGITS, "0")

    raw_tokens = F.regexp_extract_all(text_or_empty(), F.lit(token_pattern), 0)
    kmer_count = F.greatest(F.size(tokens) - kmer_tokens + 1, F.lit(1))
    raw_kmers = F.arrays_zip(
        *(F.slice(tokens, offset + 1, kmer_count) for offset in range(kmer_tokens))
    )
    start_points = [((n << 32) // tuples << 32) - (1 << 63) for n in range(tuples)]
    signature = F.transform(
        F.lit(start_points).cast("array<long>"),
        lambda point: eval_once(search_sorted(ring, point), hash_tuple_at),
    )
    return (
        docs.withColumn(
            "fingerprint", F.concat(raw_tokens, F.array(F.lit(_END_OF_TEXT)))
        )
        .withColumn("fingerprint", F.sort_array(F.transform(raw_kmers, encode_kmer)))
        .withColumn("fingerprint", F.sort_array(F.transform(kmers, rehash_if_repeated)))
        .withColumn("fingerprint", F.lower(F.array_join(signature, "")))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of tuples that match between two fingerprints, from 0 to 1."""

    def tuples_match(start: Column) -> Column:
        return F.substring(left, start, _TUPLE_DIGITS) == F.substring(
            right, start, _TUPLE_DIGITS
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(_TUPLE_DIGITS))
    return F.size(F.filter(starts, tuples_match)) / F.size(starts)


def _position_sort_key(kmer: Column) -> Column:
    return F.struct(
        kmer.bitwiseAND(_POSITION_MASK).alias("position"),
        kmer.bitwiseAND(_HASH_MASK).alias("hash"),
    )
