"""Skew-resistant operators match their native Spark equivalents and keep partitions balanced."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stashlens.operators import ordered
from stashlens.operators.components import connected_components
from stashlens.operators.ordered import OrderedGroups
from stashlens.operators.quantiles import cumulative_distribution, quantile
from stashlens.operators.skew import find_hot_keys, salted_lookup_join
from stashlens.sources.literals import from_rows
from stashlens.workspace import materialize
from tests.support import in_any_order, rows_of

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: key 1 has a third of the rows, mostly at one time; the null key has a sixth."""
    rng = random.Random(0)
    keys = rng.choices([1, None, *range(2, 302)], [200, 100, *[1] * 300], k=ROWS)
    rows = [
        (
            key,
            rng.choice([5, 5, 5, None, rng.randrange(9)]),
            f'é"{n}',
            rng.choice([None, n % 97]),
        )
        for n, key in enumerate(keys)
    ]
    return materialize(
        from_rows(spark, rows, "key bigint, time int, id string, value bigint")
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and broadcast joins so that partition sizes reflect only the operator."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_task_share(df) -> float:
    tasks = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(count["counts"] for count in tasks.value_counts().to_pylist()) / len(
        tasks
    )


@pytest.mark.parametrize("by", [["key"], ["key", "time"], ["id"], []])
def test_ordered_groups_match_window_functions(skewed, by):
    value = F.col("value")
    filled = F.zeroifnull("value")
    window = Window.partitionBy(*by).orderBy("time", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expr_pairs = {
        "so_far": (ordered.running_sum(filled), F.sum(filled).over(window)),
        "highest": (ordered.running_max(value), F.max(value).over(window)),
        "lowest": (ordered.running_min(value), F.min(value).over(window)),
        "total": (ordered.group_sum(value), F.sum(value).over(unbounded_window)),
        "peak": (ordered.group_max(value), F.max(value).over(unbounded_window)),
        "before": (ordered.lag(value), F.lag(value).over(window)),
        "after": (ordered.lead(value), F.lead(value).over(window)),
    }
    groups = OrderedGroups.of(skewed, by, ["time", "id"])
    actual = groups.with_columns(
        **{name: pair[0] for name, pair in expr_pairs.items()}
    ).rows()
    expected = skewed.withColumns({name: pair[1] for name, pair in expr_pairs.items()})
    assert in_any_order(actual) == in_any_order(expected)


def test_ordered_groups_lag_skips_slices_emptied_by_filter(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    predicate = F.col("number") % 700 == 1
    actual = (
        OrderedGroups.of(skewed, ["key"], ["time", "id"])
        .with_columns(number=ordered.running_sum(F.lit(1)))
        .filter(predicate)
        .with_columns(before=ordered.lag(F.col("id")))
    )
    expected = skewed.withColumn("number", F.row_number().over(window)).filter(
        predicate
    )
    expected = expected.withColumn("before", F.lag("id").over(window))
    assert in_any_order(actual.rows()) == in_any_order(expected)


@pytest.mark.parametrize("by", [["key"], []])
def test_ordered_groups_split_hot_key_across_partitions(skewed, plain_shuffles, by):
    groups = OrderedGroups.of(skewed, by, ["time", "id"])
    assert (
        largest_task_share(groups.with_columns(n=ordered.running_sum(F.lit(1))).rows())
        < 0.1
    )


def test_hot_keys_include_null(skewed):
    assert set(find_hot_keys(skewed, "key")) == {1, None}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_native_join_and_reduces_skew(
    spark, skewed, plain_shuffles, how
):
    dimension = spark.range(1, 250).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    salted = salted_lookup_join(skewed, dimension, "key", how)
    native = skewed.join(dimension, "key", how)
    assert in_any_order(salted) == in_any_order(native)
    assert largest_task_share(salted) < 0.1 < 0.3 < largest_task_share(native)


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(skewed):
    with pytest.raises(ValueError, match="left or an inner"):
        salted_lookup_join(skewed, skewed, "key", "full")


def test_quantiles_are_exact(skewed):
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    values_by_key = {}
    for key, _, _, value in rows_of(skewed.filter("value IS NOT NULL")):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, *(sorted(group)[math.ceil(p * len(group)) - 1] for p in probabilities))
        for key, group in values_by_key.items()
    ]
    by_key = cumulative_distribution(skewed, ["key"], "value").groupBy("key")
    actual = by_key.agg(*(quantile(F.col("value"), p) for p in probabilities))
    assert in_any_order(actual) == in_any_order(expected)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(500, node) for node in range(300, 700)]
    edges += [(1, 2), (2, 1), (1, 2), (3, 3), (4, None)]
    actual = connected_components(
        from_rows(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        (1, 1),
        (2, 1),
        *((n, 300) for n in range(300, 700)),
        *((n, 1000) for n in chain),
    ]
    assert in_any_order(actual) == in_any_order(expected)
