"""SimHash fingerprints of sliding word windows, using only built-in Spark functions.

A fingerprint bit is set when it is set in more than half of the window's word hashes. The 63 bit
counters are packed seven per long, nine bits each, and stored as prefix sums over the text. The
counts for a window of any size are then the difference of two prefix sums. Texts are split into
overlapping segments short enough that no counter overflows.

Very short words are hashed together with the following word. They are so frequent that they would
otherwise dominate the bit counts and give unrelated windows similar fingerprints.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import eval_once
from stashlens.llm.sides import split_for_broadcast
from stashlens.workspace import materialize

FINGERPRINT_BITS = 63
MAX_WINDOW_WORDS = 128
SHORT_WORD_BYTES = 3

# Each stride is first summed in narrower counters, which takes a third of the operations.
_NARROW_BITS = 3
_COUNTER_BITS = 9
_SEGMENT_WORDS = (1 << _COUNTER_BITS) - 1
# The least significant bit of each packed counter.
_COUNTER_LSB_MASK = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, _COUNTER_BITS))
_LANE_SHIFTS = {f"lane{shift}": shift for shift in range(_COUNTER_BITS)}


def compute_window_fingerprints(
    texts: DataFrame, window_sizes: Column, stride: int
) -> DataFrame:
    """Explode ``words`` into one row per window, with ``start``, ``size`` and ``fingerprint``.

    At every multiple of ``stride``, a window is emitted for each of ``window_sizes`` that fits.
    The stride must be at most 7, and sizes must be multiples of it up to ``MAX_WINDOW_WORDS``.
    """
    passthrough_cols = [name for name in texts.columns if name != "words"]
    steps_per_segment = (_SEGMENT_WORDS - MAX_WINDOW_WORDS) // stride
    offset, step, size, prefix_sums = map(F.col, ("offset", "step", "size", "totals"))

    offsets = F.sequence(F.lit(0), F.size("words"), F.lit(steps_per_segment * stride))
    segment = F.slice(
        "words",
        offset + 1,
        (steps_per_segment - 1) * stride + F.array_max(window_sizes) + 1,
    )
    segments = texts.withColumn("offset", F.explode(offsets)).select(
        *passthrough_cols, "offset", F.explode(F.array(segment)).alias("words")
    )
    hashes = F.transform("words", _hash_word)
    segment_sums = segments.select(
        *passthrough_cols,
        "offset",
        eval_once(hashes, lambda values: _packed_prefix_sums(values, stride)).alias(
            "totals"
        ),
    )
    end_step = step + F.call_function("div", size, F.lit(stride)).cast("int")
    windows = (
        segment_sums.withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.size(prefix_sums), F.lit(steps_per_segment)) - 1
                )
            ),
        )
        .withColumn("before", prefix_sums[step])
        .withColumn("size", F.explode(window_sizes))
        .filter(end_step < F.size(prefix_sums))
        .withColumn("after", prefix_sums[end_step])
    )
    # Exploding prevents Spark from inlining the expression into a later filter or join condition.
    fingerprint = F.explode(
        F.array(_majority_bits(F.col("before"), F.col("after"), size))
    )
    start = offset + step * stride
    return windows.select(
        *passthrough_cols,
        start.alias("start"),
        "size",
        fingerprint.alias("fingerprint"),
    )


def find_hamming_matches(
    windows: DataFrame, indexed_items: DataFrame, radius: int
) -> DataFrame:
    """Join rows of equal ``size`` whose fingerprints are within Hamming distance ``radius``.

    Compares ``fingerprint`` with ``item_fingerprint``. Every such pair is returned, once for each
    matching block. Windows are many times larger than their source texts, so a large index is
    broadcast one chunk at a time to avoid shuffling them.
    """
    num_blocks = max(2, radius // 2 + 1)
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    blocks = [range(low, high) for low, high in zip(boundaries, boundaries[1:])]
    max_block_bits = max(map(len, blocks))

    def block_key(fingerprint_col: str, block_id: int) -> Column:
        block = blocks[block_id]
        bits = F.shiftright(fingerprint_col, block.start).bitwiseAND(
            (1 << len(block)) - 1
        )
        return F.shiftleft(
            F.col("size").cast("long") * num_blocks + block_id, max_block_bits
        ).bitwiseOR(bits)

    def neighbourhood_keys(block_id: int) -> Column:
        flip_masks = F.lit([0, *(1 << bit for bit in range(len(blocks[block_id])))])
        return F.transform(
            flip_masks,
            lambda mask: block_key("item_fingerprint", block_id).bitwiseXOR(mask),
        )

    index = indexed_items.withColumn(
        "block", F.explode(F.concat(*map(neighbourhood_keys, range(num_blocks))))
    )
    probe_keys = F.explode(
        F.array(*(block_key("fingerprint", block_id) for block_id in range(num_blocks)))
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    keyed_windows = windows.withColumn("block", probe_keys)
    chunk_matches = [
        keyed_windows.join(chunk, "block").filter(distance <= radius).drop("block")
        for chunk in split_for_broadcast(index.drop("size"))
    ]
    # Materializing runs the joins sequentially, so a task holds only one chunk in memory.
    return reduce(
        DataFrame.unionByName,
        map(materialize, chunk_matches) if len(chunk_matches) > 1 else chunk_matches,
    )


def _hash_word(word: Column, index: Column) -> Column:
    is_short = F.octet_length(word) <= SHORT_WORD_BYTES
    return F.xxhash64(word, F.when(is_short, F.get("words", index + 1)))


def _packed_prefix_sums(hashes: Column, stride: int) -> Column:
    """Return the packed bit counts of the first 0, ``stride``, ``2 * stride``, ... hashes."""

    def group_hashes(end: Column) -> Column:
        return F.struct(
            *(hashes[end - (n + 1)].alias(f"hash{n}") for n in range(stride))
        )

    def compute_narrow_counts(hash_group: Column) -> Column:
        def count_bits(shift: int) -> Column:
            bits = (
                _extract_strided_bits(hash_group[f"hash{n}"], _NARROW_BITS, shift)
                for n in range(stride)
            )
            return reduce(add, bits).alias(f"narrow{shift}")

        return F.struct(*map(count_bits, range(_NARROW_BITS)))

    def prepend_prefix_sum(acc: Column, narrow_counts: Column) -> Column:
        def accumulate_lane(name: str, shift: int) -> Column:
            counts = narrow_counts[f"narrow{shift % _NARROW_BITS}"]
            increment = _extract_strided_bits(
                counts, _COUNTER_BITS, shift - shift % _NARROW_BITS, _NARROW_BITS
            )
            return (acc[0][name] + increment).alias(name)

        return F.concat(
            F.array(
                F.struct(*(accumulate_lane(*lane) for lane in _LANE_SHIFTS.items()))
            ),
            acc,
        )

    stride_ends = F.array_remove(F.sequence(F.lit(0), F.size(hashes), F.lit(stride)), 0)
    zero = F.struct(*(F.lit(0).cast("long").alias(name) for name in _LANE_SHIFTS))
    stride_counts = F.transform(
        F.transform(stride_ends, group_hashes), compute_narrow_counts
    )
    return F.reverse(F.aggregate(stride_counts, F.array(zero), prepend_prefix_sum))


def _extract_strided_bits(
    value: Column, period: int, shift: int, width: int = 1
) -> Column:
    """Extract ``width`` bits at offset ``shift`` of each ``period``-bit field into its low bits."""
    mask = sum((1 << width) - 1 << bit for bit in range(0, FINGERPRINT_BITS, period))
    return (F.shiftright(value, shift) if shift else value).bitwiseAND(mask)


def _majority_bits(start_sums: Column, end_sums: Column, size: Column) -> Column:
    """Bias each counter so its top bit is set above ``size / 2``, then combine the top bits."""
    top_bit = _COUNTER_BITS - 1
    bias = ((1 << top_bit) - 1 - F.shiftright(size, 1)) * _COUNTER_LSB_MASK
    bits = (
        F.shiftleft(
            _extract_strided_bits(
                end_sums[name] - start_sums[name] + bias, _COUNTER_BITS, top_bit
            ),
            shift,
        )
        for name, shift in _LANE_SHIFTS.items()
    )
    return reduce(lambda acc, lane_bits: acc.bitwiseOR(lane_bits), bits)
