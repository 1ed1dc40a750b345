"""An index of the store's sorted distinct timestamps, split chronologically into train/val/test.

Windows and forecast steps are measured in positions on this axis, not clock hours, so an hour
that is missing for every point is skipped.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import coordinates_from_key, position_from_key, point_key
from windrow.functions.times import filter_time_range
from windrow.settings import SPLITS, SplitFractions, WindowShape
from windrow.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class Split:
    """A range of ``size`` positions from ``start``. An empty split has no first or last time."""

    start: int
    size: int
    first_time: datetime | None = None
    last_time: datetime | None = None

    @property
    def stop(self) -> int:
        return self.start + self.size

    def windows(self, span: int) -> int:
        """Count the windows that fit in this split, each ending ``span`` positions past its start."""
        return max(0, self.size - span)


@dataclass(frozen=True)
class TimeAxis:
    """Maps timestamps to positions and splits.

    ``numbered`` is a materialized table of each ``valid_time``, its ``t_pos`` and ``stored_rows``.
    """

    numbered: DataFrame
    splits: dict[str, Split]

    @property
    def size(self) -> int:
        return sum(split.size for split in self.splits.values())

    @property
    def times(self) -> DataFrame:
        """The indexed timestamps with ``split`` and ``split_pos`` columns added."""
        return self.numbered.withColumns(self.in_split())

    def _by_split(self, expr_fn: Callable[[str, Split], str | int]) -> Column:
        """Build a non-null CASE on ``t_pos``, with ``expr_fn`` supplying the SQL for each split."""
        *earlier_splits, last_split = self.splits.items()
        cases = (
            f"WHEN t_pos < {split.stop} THEN {expr_fn(name, split)}"
            for name, split in earlier_splits
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE {expr_fn(*last_split)} END")

    def in_split(self) -> dict[str, Column]:
        """Return expressions that derive ``split`` and ``split_pos`` from ``t_pos``."""
        return {
            "split": self._by_split(lambda name, _: f"'{name}'"),
            "split_pos": self._by_split(lambda _, split: f"t_pos - {split.start}"),
        }

    def window_count(self, span: int, splits: Sequence[str] = SPLITS) -> Column:
        """Return the window count of the split containing ``t_pos``, or 0 outside ``splits``."""
        return self._by_split(
            lambda name, split: split.windows(span) if name in splits else 0
        )

    def lookup(self, time_col: str = "valid_time") -> DataFrame:
        """Return a lookup table of ``time_col`` and non-null ``t_pos``, broadcast if small."""
        lookup_df = self.numbered.selectExpr(
            f"valid_time AS {time_col}", "zeroifnull(t_pos) AS t_pos"
        )
        return broadcast_if_small(lookup_df, self.size)

    def place(self, df: DataFrame) -> DataFrame:
        """Join on ``valid_time`` to add ``t_pos``, ``split`` and ``split_pos``."""
        return df.join(self.lookup(), "valid_time").withColumns(self.in_split())

    def keyed(self, df: DataFrame, time_col: str = "valid_time") -> DataFrame:
        """Encode the grid point and ``time_col`` as ``key``, dropping rows not on the axis."""
        indexed_df = df.join(self.lookup(time_col), time_col)
        return indexed_df.withColumn("key", point_key() + F.col("t_pos")).drop("t_pos")

    def with_time(self, df: DataFrame, time_col: str, position: Column) -> DataFrame:
        """Add ``position`` as ``t_pos`` and its timestamp as ``time_col``."""
        return df.withColumn("t_pos", position).join(self.lookup(time_col), "t_pos")

    def unkeyed(
        self, df: DataFrame, time_col: str = "valid_time", offset: int = 0
    ) -> DataFrame:
        """Decode ``key`` into coordinates and ``time_col``, shifted ``offset`` positions forward."""
        return self.with_time(df, time_col, position_from_key() + offset).withColumns(
            coordinates_from_key()
        )

    def times_at(self, positions: Sequence[int]) -> dict[int, datetime]:
        """Collect the timestamps for a small number of positions to the driver."""
        return _collect_times_at(self.numbered, positions)

    def during(
        self, df: DataFrame, splits: Sequence[str], time_col: str = "valid_time"
    ) -> DataFrame:
        """Filter to the overall time range of ``splits`` using predicate pushdown."""
        non_empty_splits = [
            self.splits[name] for name in splits if self.splits[name].size
        ]
        first_time = min((split.first_time for split in non_empty_splits), default=None)
        last_time = max((split.last_time for split in non_empty_splits), default=None)
        return filter_time_range(df, first_time, last_time, time_col)

    def windows(self, shape: WindowShape, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Return one row per window with its split, window_idx, init_time and init_pos."""
        window_idx = F.col("split_pos") - shape.history
        in_bounds = (window_idx >= 0) & (
            window_idx < self.window_count(shape.span, splits)
        )
        return self.times.filter(in_bounds).select(
            "split",
            window_idx.cast("int").alias("window_idx"),
            F.col("valid_time").alias("init_time"),
            F.col("t_pos").alias("init_pos"),
        )


def _collect_times_at(
    indexed_times: DataFrame, positions: Sequence[int]
) -> dict[int, datetime]:
    selected_times = indexed_times.filter(F.col("t_pos").isin(list(positions)))
    return dict(selected_times.select("t_pos", "valid_time").collect())


def window_batch_index(window_idx: Column, shape: WindowShape) -> Column:
    """Assign consecutive windows to batches. The last batch may be partial."""
    return F.floor(window_idx / shape.batch_size).cast("int")


def split_positions(
    num_times: int, shares: SplitFractions = SplitFractions()
) -> dict[str, range]:
    """Return each split's position range on an axis of ``num_times`` timestamps."""
    test_start = num_times - int(num_times * shares.test)
    val_start = int(test_start * shares.train)
    return {
        "train": range(val_start),
        "val": range(val_start, test_start),
        "test": range(test_start, num_times),
    }


def build_time_axis(
    observations: DataFrame, shares: SplitFractions = SplitFractions()
) -> TimeAxis:
    """Index and split the distinct timestamps with a single scan of the time column.

    Timestamps are ranked within monthly partitions. Only the monthly counts are collected to the
    driver to compute global offsets.
    """
    month_expr = "year(valid_time) * 12 + month(valid_time)"
    month_window = f"OVER (PARTITION BY {month_expr} ORDER BY valid_time)"
    row_counts = observations.groupBy("valid_time").count()
    ranked_times = materialize(
        row_counts.selectExpr(
            "*",
            f"{month_expr} AS month",
            f"row_number() {month_window} AS rank",
            f"lead(valid_time) {month_window} IS NULL AS is_last",
        )
    )
    month_offsets, num_times = {}, 0
    for month, month_size in sorted(
        ranked_times.filter("is_last").selectExpr("month", "rank").collect()
    ):
        month_offsets[month], num_times = num_times, num_times + month_size
    offset_expr = f"from_json('{json.dumps(month_offsets)}', 'map<string, bigint>')[string(month)]"
    indexed_times = ranked_times.selectExpr(
        "valid_time", f"{offset_expr} + rank - 1 AS t_pos", "count AS stored_rows"
    )
    return split_time_axis(indexed_times, num_times, shares)


def split_time_axis(
    indexed_times: DataFrame, num_times: int, shares: SplitFractions
) -> TimeAxis:
    """Split a materialized table of ``num_times`` indexed timestamps into train, val and test."""
    split_ranges = split_positions(num_times, shares)
    boundaries = [
        position
        for span in split_ranges.values()
        if span
        for position in (span[0], span[-1])
    ]
    boundary_times = _collect_times_at(indexed_times, boundaries)
    splits = {
        name: (
            Split(
                span.start, len(span), boundary_times[span[0]], boundary_times[span[-1]]
            )
            if span
            else Split(span.start, 0)
        )
        for name, span in split_ranges.items()
    }
    return TimeAxis(indexed_times, splits)
