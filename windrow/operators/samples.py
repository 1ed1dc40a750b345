"""Build dense model inputs by splitting the grid into model-sized tiles of nested float arrays.

A tile's grid is assembled once per timestamp. Windows then slide over those grids, so the
fourteenfold duplication in the samples happens after the last shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import position_from_key, series_from_key, series_key
from windrow.functions.weather import row_per_variable
from windrow.operators.grid import (
    MODEL_COLUMNS,
    MODEL_ROWS,
    GridAxes,
    get_statics_per_split,
)
from windrow.operators.readings import get_latest_readings
from windrow.operators.series import (
    value_at_offset,
    collect_slots,
    pad_slots,
    values_at_offsets,
    explode_windows,
    build_split_blocks,
)
from windrow.operators.time_axis import TimeAxis
from windrow.settings import MODELLED_COLUMNS, SHORT_NAMES, SPLITS, WindowShape
from windrow.workspace import materialize

TILE = ("tile_row", "tile_col")

# The upper-air variables and pressure levels (hPa) that models require but the store lacks.
UPPER_AIR_VARIABLES = ("z", "u", "v", "t", "q")
PRESSURE_LEVELS = (100, 250, 500, 850)

# A block of this many windows holds about a hundred grids, less than a megabyte.
_WINDOWS_PER_BLOCK = 64


def _zero() -> Column:
    return F.lit(0).cast("float")


@dataclass(frozen=True)
class Tiling:
    """Tiles of ``rows`` by ``columns`` cells; those at the southern and eastern edges are smaller.

    Each tile is a time series, so a ``key`` identifies its grid at one timestamp.
    """

    axes: GridAxes
    rows: int = MODEL_ROWS
    columns: int = MODEL_COLUMNS

    @property
    def _across(self) -> int:
        return max(1, math.ceil(len(self.axes.longitudes) / self.columns))

    def tiles(self) -> DataFrame:
        """Return the ``key`` of every tile, including tiles with no observed points."""
        tile_count = math.ceil(len(self.axes.latitudes) / self.rows) * self._across
        return self.axes.spark.range(tile_count).select(
            series_key(F.col("id")).alias("key")
        )

    def key_tile(self) -> dict[str, Column]:
        """Decode ``key`` into ``tile_row`` and ``tile_col``."""
        tile_indices = (
            F.floor(series_from_key() / self._across),
            series_from_key() % self._across,
        )
        return {name: index.cast("int") for name, index in zip(TILE, tile_indices)}

    def _key_size(self) -> tuple[Column, Column]:
        tile_row, tile_col = self.key_tile().values()
        height = F.least(
            len(self.axes.latitudes) - tile_row * self.rows, F.lit(self.rows)
        )
        width = F.least(
            len(self.axes.longitudes) - tile_col * self.columns, F.lit(self.columns)
        )
        return height, width

    def zero_grid(self) -> Column:
        """Return a grid of zeros with the shape of the tile identified by ``key``."""
        height, width = self._key_size()
        return F.array_repeat(F.array_repeat(_zero(), width), height)

    def grids(
        self, cells: DataFrame, axis: TimeAxis, value_columns: Sequence[str]
    ) -> DataFrame:
        """Build the ``key`` and one grid per value column for each tile and ``valid_time``.

        Missing values are filled with 0.
        """
        height, width = self._key_size()
        tile_id = F.col("tile_row") * self._across + F.col("tile_col")
        entries = (
            cells.join(axis.lookup(), "valid_time")
            .join(self.axes.latitude_index(self.rows), "latitude")
            .join(self.axes.longitude_index(self.columns), "longitude")
            .withColumn("key", series_key(tile_id) + F.col("t_pos"))
            .withColumn("slot", F.expr("row * width + col"))
        )
        row_starts = "sequence(1, size(slots), width)"
        grid_exprs = (
            f"transform({row_starts}, i -> slice(slots, i, width).{name}) AS {name}"
            for name in value_columns
        )
        padded = pad_slots(
            collect_slots(entries, value_columns, _zero()),
            value_columns,
            height * width,
            _zero(),
        )
        return padded.withColumn("width", width).selectExpr("key", *grid_exprs)


def build_grid_samples(
    observations: DataFrame, tiling: Tiling, axis: TimeAxis, shape: WindowShape
) -> DataFrame:
    """Build ``inputs`` (past, now) and ``targets`` by step per split, window, tile and variable.

    The underlying grids are materialized, so the result is cheap to read more than once.
    """
    float_observations = observations.withColumns(
        {name: F.col(name).cast("float") for name in MODELLED_COLUMNS}
    )
    grids = tiling.grids(
        get_latest_readings(float_observations, MODELLED_COLUMNS),
        axis,
        MODELLED_COLUMNS,
    )
    variables = F.explode(F.lit(list(SHORT_NAMES.values())))
    blocks = build_split_blocks(
        grids.select(
            "key",
            row_per_variable(MODELLED_COLUMNS, lambda name: {"grid": F.col(name)}),
        ),
        axis,
        ["grid"],
        SPLITS,
        shape.span,
        within=["variable"],
        members=tiling.tiles().withColumn("variable", variables),
        fill=tiling.zero_grid(),
        block_size=_WINDOWS_PER_BLOCK,
    )
    windows = explode_windows(materialize(blocks)).withColumns(tiling.key_tile())
    samples = windows.select(
        "key",
        "split",
        "window_idx",
        *TILE,
        "variable",
        F.array(
            value_at_offset("grid", 0), value_at_offset("grid", shape.history)
        ).alias("inputs"),
        values_at_offsets("grid", shape.target_offsets).alias("targets"),
    )
    timestamped_samples = axis.with_time(
        samples, "init_time", position_from_key() + shape.history
    )
    return timestamped_samples.select(
        "split", "window_idx", *TILE, "variable", "init_time", "inputs", "targets"
    )


def build_tile_constants(
    observations: DataFrame, tiling: Tiling, axis: TimeAxis
) -> DataFrame:
    """Build the constants per split and tile: axes, static grids and zero-filled upper-air fields."""
    cells = get_statics_per_split(observations, tiling.axes, axis)
    cells = cells.withColumnRenamed("source_time", "valid_time")
    level_grids = F.array_repeat(tiling.zero_grid(), len(PRESSURE_LEVELS))
    upper_air = F.map_from_arrays(
        F.lit(list(UPPER_AIR_VARIABLES)),
        F.array_repeat(level_grids, len(UPPER_AIR_VARIABLES)),
    )
    grids = tiling.grids(cells, axis, ["latitude", "lon360", "elevation_km", "lsm"])
    grids = grids.withColumn("t_pos", position_from_key())
    return grids.withColumns(tiling.key_tile() | axis.in_split()).select(
        "split",
        *TILE,
        F.transform("latitude", lambda row: row[0]).alias("latitudes"),
        F.get("lon360", 0).alias("longitudes"),
        "elevation_km",
        "lsm",
        F.lit(list(PRESSURE_LEVELS)).alias("levels"),
        upper_air.alias("upper_air"),
    )
