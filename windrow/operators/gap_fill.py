"""Impute missing wind values, working inwards from the boundary of each gap.

Observed values have ``fill_round`` 0. In each subsequent round, a missing cell gets the mean of its
already known neighbours and that round's number. Each pass fills up to ``depth`` cells into every
gap, using overlapping tiles. Passes repeat on the remaining gaps until no more cells can be filled.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import coordinates_from_key, position_from_key
from windrow.functions.scores import all_finite
from windrow.operators.grid import expand_over_times
from windrow.operators.readings import get_latest_keyed_readings, point_keys
from windrow.operators.tiles import (
    TILE_KEY,
    TILE_SIZE,
    Raster,
    neighbour_keys,
    neighbour_sum,
    replicate_to_tiles,
)
from windrow.operators.time_axis import TimeAxis
from windrow.settings import READING_KEY, WIND_COLUMNS
from windrow.workspace import materialize, materialize_lookup

_TIMES_PER_TILE = 16


def _fill_tile(rounds: range, tile: pa.Table) -> pa.Table:
    """Run the given fill ``rounds`` and return the originally missing cells that the tile owns."""
    raster = Raster.of_tile(tile, "t_pos")
    missing = tile["u10"].is_null().to_numpy()
    known = raster.paint(~missing)
    wind = np.stack(
        [raster.paint(tile[name].fill_null(0).to_numpy()) for name in WIND_COLUMNS]
    )
    cell_rounds = np.zeros(known.shape, np.int32)
    for fill_round in rounds:
        neighbour_counts = neighbour_sum(known)
        fillable = raster.present & ~known & (neighbour_counts > 0)
        if not fillable.any():
            break
        wind[:, fillable] = (
            neighbour_sum(wind)[:, fillable] / neighbour_counts[fillable]
        )
        cell_rounds[fillable] = fill_round
        known |= fillable

    result = tile.select(["key"])
    for name, array in zip((*WIND_COLUMNS, "fill_round"), (*wind, cell_rounds)):
        result = result.append_column(
            name, pa.array(raster.read(array), mask=~raster.read(known))
        )
    return result.filter(missing & tile["owned"].to_numpy())


def _fill_pass(
    gaps: DataFrame, boundary: DataFrame, rounds: range, tile_size: int
) -> DataFrame:
    cells = boundary.unionByName(gaps, allowMissingColumns=True)
    cells_with_coords = cells.withColumns(
        coordinates_from_key() | {"t_pos": position_from_key()}
    )
    period = F.floor(F.col("t_pos") / _TIMES_PER_TILE).alias("period")
    return (
        replicate_to_tiles(cells_with_coords, len(rounds), tile_size)
        .select(period, *TILE_KEY, "key", "t_pos", "row", "col", "owned", *WIND_COLUMNS)
        .groupBy("period", *TILE_KEY)
        .applyInArrow(lambda tile: _fill_tile(rounds, tile), cells.schema)
    )


def fill_wind(
    observations: DataFrame, axis: TimeAxis, depth: int = 24, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return gap-filled wind for every timestamp and observed point.

    Cells that are not connected to any observed wind remain null.
    """
    readings = get_latest_keyed_readings(observations, axis, WIND_COLUMNS).filter(
        all_finite(*WIND_COLUMNS)
    )
    observed_winds = readings.select("key", *WIND_COLUMNS, F.lit(0).alias("fill_round"))
    cells = materialize(
        expand_over_times(point_keys(observations), axis).join(
            observed_winds, "key", "left"
        )
    )
    frontier = cells.filter(F.isnotnull("fill_round"))
    finished_dfs = [frontier]
    for first_round in count(1, depth):
        rounds = range(first_round, first_round + depth)
        gaps = cells.filter(F.isnull("fill_round")).select("key")
        boundary = frontier.join(
            materialize_lookup(neighbour_keys(gaps)), "key", "left_semi"
        )
        cells = materialize(_fill_pass(gaps, boundary, rounds, tile_size))
        frontier = cells.filter(F.col("fill_round") == rounds[-1])
        if frontier.isEmpty():
            filled = axis.unkeyed(reduce(DataFrame.unionByName, finished_dfs, cells))
            return filled.select(*READING_KEY, *WIND_COLUMNS, "fill_round")
        finished_dfs.append(cells.filter(F.isnotnull("fill_round")))
