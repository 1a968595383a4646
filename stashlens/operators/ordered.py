"""Window functions over skewed groups that may be too large for one task.

A Spark window processes each group in a single task. This module range-partitions large groups
into slices by sort key, applies a regular window to each slice, and joins in the other slices'
contributions from a summary table with one row per slice. Smaller groups are not split. Results
are exact regardless of the slice boundaries::

    OrderedGroups.of(txns, by=["plan_id"], order=["txn_at", "txn_id"]).with_columns(
        balance=running_sum(amount), previous_at=lag(F.col("txn_at"))
    ).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stashlens.operators.skew import SAMPLE_ROWS_PER_SHARE, sample_for_skew

_POSITION_COLUMN = "_position"
_SLICE_COLUMN = "_slice"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum of a non-null value up to and including the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + F.zeroifnull(carry)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum up to and including the current row, ignoring nulls."""
    return _running_aggregate(F.max, value, F.greatest)


def running_min(value: Column) -> SlicedWindowFunction:
    """Compute the minimum up to and including the current row, ignoring nulls."""
    return _running_aggregate(F.min, value, F.least)


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the entire group."""
    return _group_aggregate(F.sum, value)


def group_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the entire group, ignoring nulls."""
    return _group_aggregate(F.max, value)


def lag(value: Column) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row of a group."""
    return _offset_value(F.lag, F.max_by, value)


def lead(value: Column) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row of a group."""
    return _offset_value(F.lead, F.min_by, value)


def _running_aggregate(
    agg_fn: Callable, value: Column, combine: Callable
) -> SlicedWindowFunction:
    def aggregate_up_to(offset: int, column: Column, window: WindowSpec) -> Column:
        return agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )

    return SlicedWindowFunction(
        within_slice=lambda window: aggregate_up_to(0, value, window),
        slice_summary=lambda position: agg_fn(value),
        from_other_slices=lambda summary, window: aggregate_up_to(-1, summary, window),
        combine=combine,
    )


def _group_aggregate(agg_fn: Callable, value: Column) -> SlicedWindowFunction:
    def aggregate_unbounded(column: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return agg_fn(column).over(frame)

    return SlicedWindowFunction(
        within_slice=lambda window: aggregate_unbounded(value, window),
        slice_summary=lambda position: agg_fn(value),
        from_other_slices=aggregate_unbounded,
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def _offset_value(
    offset_fn: Callable, boundary_fn: Callable, value: Column
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from a missing adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        slice_summary=lambda position: boundary_fn(wrapped, position),
        from_other_slices=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows prepared for window functions, ordered ascending with nulls first."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        about: int | None = None,
    ) -> OrderedGroups:
        """Split large groups into slices. ``order`` should be unique within each group.

        ``df`` is scanned more than once, so materialize it first if it comes from a shuffle.
        ``about`` is an estimated upper bound on the row count, passed to ``sample_for_skew``.
        """
        group_hash = F.xxhash64(*by) if by else F.lit(0)
        position = F.struct(group_hash.alias("_group"), *order)
        boundaries = _choose_slice_boundaries(
            df.select(position.alias(_POSITION_COLUMN)), about
        )
        if not boundaries:
            return cls(df.withColumn(_SLICE_COLUMN, F.lit(0)), by, order, None)
        is_split = group_hash.isin(sorted({hash_value for hash_value, _ in boundaries}))
        positioned = df.withColumn(_POSITION_COLUMN, F.when(is_split, position))
        return cls(
            _assign_slice_ids(positioned, [bound for _, bound in boundaries]),
            by,
            order,
            is_split,
        )

    def with_columns(self, **values: SlicedWindowFunction) -> OrderedGroups:
        """Add window columns. Chained calls share one shuffle and may use earlier columns."""
        window = Window.partitionBy(*self.by, _SLICE_COLUMN).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within_slice(window) for name, func in values.items()}
        )
        carry = dict.fromkeys(values, F.lit(None))
        if self.is_cut is not None:
            # Safe to broadcast: one row per slice of a split group, bounded by the sample size.
            join_condition = self._slice_key() == F.col("_key")
            df = df.join(F.broadcast(self._carried(values)), join_condition, "left")
            carry = {name: F.col("_carried")[name] for name in values}
        df = df.withColumns(
            {
                name: func.combine(F.col(name), carry[name])
                for name, func in values.items()
            }
        )
        return replace(self, sliced=df.drop("_key", "_carried"))

    def filter(self, condition: Column) -> OrderedGroups:
        """Filter rows; subsequent window columns are computed over the remaining rows only."""
        return replace(self, sliced=self.sliced.filter(condition))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def _slice_key(self) -> Column:
        """Build the join key for a row's slice. The struct makes group key matching null-safe."""
        return F.struct(F.struct(*self.by).alias("group"), _SLICE_COLUMN)

    def _carried(self, values: dict[str, SlicedWindowFunction]) -> DataFrame:
        position = F.struct(*self.order)
        summaries = (
            self.sliced.filter(self.is_cut)
            .groupBy(self._slice_key().alias("_key"))
            .agg(
                *(
                    func.slice_summary(position).alias(name)
                    for name, func in values.items()
                )
            )
        )
        window = Window.partitionBy("_key.group").orderBy(F.col("_key")[_SLICE_COLUMN])
        return summaries.withColumns(
            {
                name: func.from_other_slices(F.col(name), window)
                for name, func in values.items()
            }
        ).select("_key", F.struct(*values).alias("_carried"))


def _choose_slice_boundaries(
    positions: DataFrame, about: int | None
) -> list[tuple[int, str]]:
    """Return sorted (group hash, JSON position) boundaries, one per full share in each group."""
    position = F.col(_POSITION_COLUMN)
    row_number = F.row_number().over(
        Window.partitionBy(position["_group"]).orderBy(position)
    )
    # The sample size is bounded regardless of input size, so a single task can sort it.
    boundaries = (
        sample_for_skew(positions, about)
        .repartition(1)
        .withColumn("ends_share", row_number % SAMPLE_ROWS_PER_SHARE == 0)
        .filter("ends_share")
        .sortWithinPartitions(position)
    )
    return boundaries.select(
        position["_group"], F.to_json(position, _JSON_TIMESTAMP_OPTIONS)
    ).collect()


def _assign_slice_ids(positioned: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Replace each row's position with a slice ID: the number of sorted boundaries at or before it.

    This is a binary search with one projection per step, each adding one bit of the ID. Projections
    support codegen, whereas a search inside a higher-order function would be interpreted.
    """
    array_type = ArrayType(positioned.schema[_POSITION_COLUMN].dataType)
    df = positioned.withColumn(_SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[(1 << bit) - 1 :: 2 << bit])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, _JSON_TIMESTAMP_OPTIONS),
            _SLICE_COLUMN,
        )
        in_upper_half = F.when(midpoint <= F.col(_POSITION_COLUMN), 1).otherwise(0)
        df = df.withColumn(_SLICE_COLUMN, F.col(_SLICE_COLUMN) * 2 + in_upper_half)
    return df.drop(_POSITION_COLUMN)
