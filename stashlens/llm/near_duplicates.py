"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``radius`` if and only if their Hamming balls of half
that radius share a variant. Each distinct fingerprint therefore emits the variants in its ball, a
shuffle co-locates equal variants, and colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants, so they are expanded only after the shuffle. The shuffle key
is a variant's leading byte, and one row represents all of a fingerprint's variants with that
prefix. A bucket that would expand to more than ``bucket_variants`` is split by adding a byte to its
prefix, repeatedly if needed. This bounds task memory regardless of corpus or group size.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import (
    document_key,
    pack_rows,
    apply_arrow_udf,
    text_bytes,
    unpack_rows,
)
from stashlens.llm.sides import broadcast_if_small
from stashlens.operators.components import connected_components
from stashlens.operators.skew import salted_lookup_join
from stashlens.workspace import materialize

SHINGLE_WORDS = 4
RADIUS = 4
MAX_BUCKET_VARIANTS = 1 << 22

_SIMHASH_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A to Z are lowercased, and every occurrence of a
    shingle counts. A text shorter than a shingle is one shingle. A text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(_SIMHASH_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _SIMHASH_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    The component id is the smallest id reachable through fingerprints at most ``radius`` bits
    apart. Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null
    or duplicate id are grouped by their own text, and a group of only null ids has a null component.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by text hash, then by the hash of the whole row.
    """
    grouped = materialize(_assign_components(docs, shingle_words, radius))
    canonical_keys = (
        grouped.filter(F.col("key.doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "key")
        .count()
        .groupBy("root")
        .agg(F.min(F.struct("key", "count")).alias("first"))
    )
    canonical_keys = materialize(canonical_keys.select("first.*"))
    keyed = pack_rows(docs, key=document_key())
    # Far fewer documents are dropped than kept, so broadcast the keys to drop.
    keys_to_drop = (
        grouped.select("key")
        .distinct()
        .join(canonical_keys.filter("count = 1"), "key", "left_anti")
    )
    deduplicated = keyed.join(broadcast_if_small(keys_to_drop), "key", "left_anti")
    tied_keys = canonical_keys.filter("count > 1")
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(broadcast_if_small(tied_keys), "key", "left_semi")
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(canonical_row)
        )
    return unpack_rows(deduplicated)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Build edges (``fingerprint``, ``other``) that connect near-duplicate fingerprints.

    Each bucket emits only a spanning forest, which gives the same connected components as linking
    all pairs within ``radius``. Input ``fingerprint`` values must be unique.
    """
    max_flips = (radius + 1) // 2
    pending = fingerprints.select("fingerprint", F.col("fingerprint").alias("stem"))
    buckets = []
    for suffix_bits in range(_SIMHASH_BITS - 8, -1, -8):
        rows = _expand_next_byte(pending, suffix_bits, max_flips)
        ball_sizes = [
            sum(comb(suffix_bits, n) for n in range(flips_left + 1))
            for flips_left in range(max_flips, -1, -1)
        ]
        bucket_sizes = rows.groupBy("bucket").agg(
            F.sum(F.lit(ball_sizes)[_flipped_bit_count()]).alias("variants")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("variants") > bucket_variants).select("bucket")
        )
        if not suffix_bits or oversized.isEmpty():
            buckets.append(rows)
            break
        oversized = broadcast_if_small(oversized)
        buckets.append(rows.join(oversized, "bucket", "left_anti"))
        pending = rows.join(oversized, "bucket", "left_semi")
    return (
        reduce(DataFrame.unionByName, buckets)
        .groupBy("open_bits", "bucket")
        .applyInArrow(
            lambda bucket: _build_bucket_edges(bucket, radius),
            "fingerprint long, other long",
        )
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` and its group's ``root`` and ``component_id``."""
    hash_text = partial(simhash, shingle_words=shingle_words)
    fingerprint = apply_arrow_udf(lambda: hash_text, "long", text_bytes())
    rows = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, radius), "fingerprint", "other"
    )
    roots = roots.select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root")
    )
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_lookup_join(
        rows,
        salted_lookup_join(with_roots.drop("first_id"), groups, "root"),
        "fingerprint",
    )


def _flipped_bit_count() -> Column:
    return F.bit_count(F.col("stem").bitwiseXOR(F.col("fingerprint")))


def _bit_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` of the lowest ``num_bits`` bits."""
    combos_by_size = (
        combinations(range(num_bits), flips) for flips in range(max_flips + 1)
    )
    return [
        sum(1 << bit for bit in positions)
        for combos in combos_by_size
        for positions in combos
    ]


def _expand_next_byte(df: DataFrame, suffix_bits: int, max_flips: int) -> DataFrame:
    """Expand the next byte of each partial variant (``stem``), above the low ``suffix_bits``."""
    masks_by_flips_used = F.array(
        *(
            F.lit(_bit_flip_masks(8, flips_left))
            for flips_left in range(max_flips, -1, -1)
        )
    )
    stem = F.col("stem").bitwiseXOR(
        F.shiftleft(F.col("mask").cast("long"), suffix_bits)
    )
    return df.withColumn(
        "mask", F.explode(masks_by_flips_used[_flipped_bit_count()])
    ).select(
        "fingerprint",
        stem.alias("stem"),
        F.shiftrightunsigned(stem, suffix_bits).alias("bucket"),
        F.lit(suffix_bits).alias("open_bits"),
    )


def _build_bucket_edges(bucket: pa.Table, radius: int) -> pa.Table:
    """Expand a bucket's variants and return a spanning forest of the verified collisions."""
    fingerprints, stems = (bucket[name].to_numpy() for name in ("fingerprint", "stem"))
    suffix_bits = bucket["open_bits"][0].as_py()
    max_flips = (radius + 1) // 2
    flips_used = _hamming_distance(stems, fingerprints)
    variants, row_ids = [], []
    for flips in range(max_flips + 1):
        rows = np.flatnonzero(flips_used == flips).astype(np.int32)
        masks = np.array(
            _bit_flip_masks(suffix_bits, max_flips - flips) if len(rows) else [],
            np.int64,
        )
        variants.append((stems[rows, None] ^ masks).ravel())
        row_ids.append(np.repeat(rows, len(masks)))
    variants, row_ids = _find_collisions(
        np.concatenate(variants), np.concatenate(row_ids)
    )

    # If two fingerprints within the radius share a variant, both are also within the radius of the
    # fingerprint nearest to that variant, so it is enough to compare against that one.
    row_ids = row_ids[
        np.lexsort((_hamming_distance(variants, fingerprints[row_ids]), variants))
    ]
    _, group_starts, counts = np.unique(variants, return_index=True, return_counts=True)
    pairs = np.unique(
        row_ids.astype(np.int64) << 32 | np.repeat(row_ids[group_starts], counts)
    )
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    verified = _hamming_distance(fingerprints[left], fingerprints[right]) <= radius
    roots = _connected_components(fingerprints, left[verified], right[verified])
    is_non_root = roots != fingerprints
    return pa.table(
        {"fingerprint": fingerprints[is_non_root], "other": roots[is_non_root]}
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_collisions(
    variants: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variants that occur more than once, in ascending order, with their row ids."""
    order = np.argsort(variants)
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    collides = np.append(equals_next, False) | np.append(False, equals_next)
    return variants[collides], row_ids[order[collides]]


def _connected_components(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each value to the minimum of its component, given edges as indices into ``values``."""
    sorted_values, rank = np.unique(values, return_inverse=True)
    parent = np.arange(len(sorted_values))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return sorted_values[parent[rank]]
