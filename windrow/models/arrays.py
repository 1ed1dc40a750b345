"""Distributed NumPy computations over windows: second moments for training, and predictions.

Tasks receive blocks of series and extract the windows locally, so each value is transferred to
Python once instead of once for every window that contains it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.time_axis import TimeAxis
from windrow.settings import POINT_COLUMNS, WindowShape

# Limits the windows a task holds in memory to a few megabytes.
_BLOCKS_PER_CHUNK = 32
_SUMS_SCHEMA = pa.schema(
    {"split": pa.string(), "part": pa.int32(), "sums": pa.list_(pa.float64())}
)


class Windows:
    """NumPy access to windows in a batch of :func:`windrow.operators.series.build_split_blocks`."""

    def __init__(self, blocks: pa.RecordBatch):
        counts = blocks["windows"].to_numpy()
        self._blocks = blocks
        self._block = np.repeat(np.arange(len(blocks)), counts)
        self._start = np.concatenate([np.arange(count) for count in counts])
        self.index = self.column("first_window") + self._start
        self.key = self.column("key") + self._start

    def column(self, name: str) -> np.ndarray:
        """Return a scalar block column, repeated for each window."""
        return self._blocks[name].to_numpy(zero_copy_only=False)[self._block]

    def values(self, names: Sequence[str], offsets: Sequence[int]) -> np.ndarray:
        """Return values indexed [window, offset, name], with NaN where missing."""
        arrays = [self._blocks[f"{name}_block"] for name in names]
        flattened = [array.flatten().to_numpy(zero_copy_only=False) for array in arrays]
        lengths = arrays[0].value_lengths().to_numpy()
        starts = (lengths.cumsum() - lengths)[self._block] + self._start
        return np.stack(flattened, axis=1, dtype=float).take(
            starts[:, np.newaxis] + offsets, axis=0
        )


def iter_window_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
    """Yield the windows in a partition of blocks, in chunks of a few thousand."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_CHUNK):
            yield Windows(batch.slice(start, _BLOCKS_PER_CHUNK))


def encode_hour_of_day(hours: np.ndarray, harmonic: int = 1) -> np.ndarray:
    """Encode each hour of day as cyclical sine and cosine features."""
    angle = hours.ravel() * (harmonic * math.tau / 24)
    return np.column_stack([np.sin(angle), np.cos(angle)])


def count_complete_steps(targets: np.ndarray) -> np.ndarray:
    """Count the leading steps with no missing values in targets indexed [window, step, name]."""
    return np.isfinite(targets).all(axis=2).cumprod(axis=1).sum(axis=1)


def second_moments(
    blocks: DataFrame, vectorize_fn: Callable[[Windows], tuple[np.ndarray, np.ndarray]]
) -> dict[tuple[str, int], np.ndarray]:
    """Sum the outer products of the window vectors, grouped by (split, part).

    These sums exactly determine the squared error of any linear prediction, so one pass is enough
    to train a linear model. Their size depends on the model, not on the data volume.

    ``vectorize_fn`` returns a group ID (``part``) and a vector for each window. Keep the number of
    groups small, as every task holds one matrix per group. Windows with a negative group ID are
    excluded, and NaN in a vector is treated as 0.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for windows in iter_window_chunks(batches):
            splits, (group_ids, vectors) = windows.column("split"), vectorize_fn(
                windows
            )
            vectors[np.isnan(vectors)] = 0
            for split in set(splits):
                valid_mask = (splits == split) & (group_ids >= 0)
                for group_id in np.unique(group_ids[valid_mask]):
                    group_vectors = vectors[valid_mask & (group_ids == group_id)]
                    sums[split, group_id] += group_vectors.T @ group_vectors
        for (split, group_id), total in sums.items():
            yield pa.record_batch(
                [[split], [group_id], [total.ravel()]], schema=_SUMS_SCHEMA
            )

    totals = (
        blocks.mapInArrow(
            compute_partial_sums, "split string, part int, sums array<double>"
        )
        .groupBy("split", "part")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
    )
    return {
        (split, group_id): total.toArray().reshape(math.isqrt(len(total)), -1)
        for split, group_id, total in totals.collect()
    }


def predict_windows(
    blocks: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    names: Sequence[str],
    predict_fn: Callable[[Windows], np.ndarray],
) -> DataFrame:
    """Run predictions on every window and return one row per init time, step and point.

    ``predict_fn`` returns an array indexed [window, step, name]. Windows with NaN predictions,
    caused by missing input, are dropped.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in iter_window_chunks(batches):
            predictions = predict_fn(windows)
            offsets = np.arange(len(predictions) + 1, dtype=np.int32) * shape.steps
            columns = {"key": windows.key}
            for i, name in enumerate(names):
                columns[name] = pa.ListArray.from_arrays(
                    offsets, predictions[..., i].ravel()
                )
            yield pa.record_batch(columns).filter(
                ~np.isnan(predictions).any(axis=(1, 2))
            )

    series_schema = ", ".join(f"{name} array<double>" for name in names)
    predictions_df = blocks.mapInArrow(
        predict_partition, f"key bigint, {series_schema}"
    )
    return (
        axis.unkeyed(predictions_df, "init_time", shape.history)
        .select(
            "init_time",
            *POINT_COLUMNS,
            F.posexplode(F.arrays_zip(*names)).alias("index", "state"),
        )
        .select(
            "init_time", (F.col("index") + 1).alias("step"), *POINT_COLUMNS, "state.*"
        )
    )
