"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A share is the target fraction of the input for one salt bucket or slice of a hot key.
SAMPLE_ROWS_PER_SHARE = 20
_SHARES_PER_PARTITION = 8
_MAX_SHARES = 50_000

_SALT_COLUMN = "_salt"

HotKeys = Mapping[object, int]


def _num_shares(df: DataFrame) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _SHARES_PER_PARTITION, _MAX_SHARES)


def sample_for_skew(df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Sample about ``SAMPLE_ROWS_PER_SHARE`` rows per share, up to roughly a million in total.

    The sample only affects partitioning, never results. Pass ``estimated_rows``, an estimated
    upper bound on the row count, to avoid the scan that counts the input.
    """
    sample_size = _num_shares(df) * SAMPLE_ROWS_PER_SHARE
    row_count = df.count() if estimated_rows is None else estimated_rows
    return df.sample(fraction=sample_size / max(row_count, sample_size), seed=0)


def find_hot_keys_from_counts(counts: DataFrame, key: str, count_col: str) -> HotKeys:
    """Like ``find_hot_keys``, but use precomputed counts (one row per key) instead of a sample."""
    total_rows = counts.agg(F.sum(count_col)).first()[0] or 0
    rows_per_share = max(total_rows // _num_shares(counts), SAMPLE_ROWS_PER_SHARE)
    hot_counts = (
        counts.filter(F.col(count_col) >= 2 * rows_per_share)
        .select(key, count_col)
        .collect()
    )
    return {value: count // rows_per_share for value, count in hot_counts}


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return estimated share counts for ``key`` values, including null, with two or more shares."""
    counts = sample_for_skew(df.select(key)).groupBy(key).count()
    hot_counts = counts.filter(F.col("count") >= 2 * SAMPLE_ROWS_PER_SHARE).collect()
    return {value: count // SAMPLE_ROWS_PER_SHARE for value, count in hot_counts}


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
    and_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-one ``left`` or ``inner`` join of facts to a dimension, salting hot keys.

    The salt is a hash of the fact row, so it is deterministic across task retries. Only the
    dimension rows of hot keys are replicated, once per salt bucket. Pass precomputed ``hot`` keys
    when the facts are expensive to compute and their source has the same hot keys. Use ``and_on``
    for the remaining columns of a composite join key.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}.")
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(dimension, [key, *and_on], how)
    num_buckets = _num_salt_buckets(F.col(key), hot)
    salt = F.when(
        num_buckets > 1, F.pmod(F.hash(*facts.columns), num_buckets)
    ).otherwise(0)
    salted_dim = dimension.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        facts.withColumn(_SALT_COLUMN, salt)
        .join(salted_dim, [key, *and_on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def _num_salt_buckets(key: Column, hot: HotKeys) -> Column:
    """Return each key's bucket count, a power of two so a few ``isin`` checks cover all keys."""
    keys_by_bucket_count = defaultdict(list)
    for value, shares in hot.items():
        keys_by_bucket_count[1 << (shares - 1).bit_length()].append(value)
    cases = []
    for num_buckets, values in keys_by_bucket_count.items():
        matches = key.isin([value for value in values if value is not None])
        cases.append(
            F.when(matches | key.isNull() if None in values else matches, num_buckets)
        )
    return F.coalesce(*cases, F.lit(1))
