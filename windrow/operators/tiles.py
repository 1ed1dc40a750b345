"""Stencil computations on overlapping tiles.

A radius-1 stencil can be applied ``margin`` times to a tile with a halo of ``margin`` cells and
still give exact results in the tile's interior. Multiple iterations therefore need only one
shuffle, and each task holds fixed-size arrays.

Neighbours are exactly one grid spacing apart. Points that are offset from the regular grid form
separate lattices, and there is no wraparound at the date line.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import to_hundredths
from windrow.functions.keys import LONGITUDE_STRIDE, LATITUDE_STRIDE
from windrow.operators.numbering import explode_range
from windrow.settings import GRID_SPACING, POINT_COLUMNS

TILE_KEY = ("lattice", "tile_row", "tile_col")
TILE_SIZE = 96

_SPACING = round(GRID_SPACING * 100)


def replicate_to_tiles(
    points: DataFrame, margin: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Replicate each row to every tile whose interior or halo contains it.

    Adds the tile key, the grid indices ``row`` and ``col``, and ``owned`` (false for halo copies).
    """
    lat_offset = to_hundredths("latitude").cast("int") + 9000
    lon_offset = to_hundredths("longitude").cast("int") + 18000
    row, col = F.col("row"), F.col("col")

    def explode_tile_indices(index: Column) -> Column:
        return explode_range(
            F.floor((index - margin) / tile_size), F.floor((index + margin) / tile_size)
        )

    is_owned = (F.floor(row / tile_size) == F.col("tile_row")) & (
        F.floor(col / tile_size) == F.col("tile_col")
    )
    return (
        points.withColumns(
            {
                "lattice": (lat_offset % _SPACING) * _SPACING + lon_offset % _SPACING,
                "row": F.floor(lat_offset / _SPACING).cast("int"),
                "col": F.floor(lon_offset / _SPACING).cast("int"),
            }
        )
        .withColumn("tile_row", explode_tile_indices(row))
        .withColumn("tile_col", explode_tile_indices(col))
        .withColumn("owned", is_owned)
    )


def neighbour_keys(rows: DataFrame) -> DataFrame:
    """Return the distinct keys one grid spacing north, south, east and west of each ``key``."""
    key_offsets = [
        _SPACING * stride
        for stride in (
            LATITUDE_STRIDE,
            -LATITUDE_STRIDE,
            LONGITUDE_STRIDE,
            -LONGITUDE_STRIDE,
        )
    ]
    neighbours = F.array(*(F.col("key") + offset for offset in key_offsets))
    return rows.select(F.explode(neighbours).alias("key")).distinct()


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


class Raster:
    """Converts table columns to and from dense arrays indexed by [layer, row, col]."""

    def __init__(self, layers: np.ndarray, rows: np.ndarray, cols: np.ndarray):
        self._index = (dense_ranks(layers), rows - rows.min(), cols - cols.min())
        self._shape = tuple(index.max() + 1 for index in self._index)
        self.present = self.paint(np.ones(len(rows), bool))

    @classmethod
    def of_tile(cls, tile: pa.Table, layer_col: str) -> "Raster":
        """Build a raster from one tile produced by :func:`replicate_to_tiles`."""
        return cls(*(tile[name].to_numpy() for name in (layer_col, "row", "col")))

    @classmethod
    def of_grid(cls, points: pa.Table, layer_col: str) -> "Raster":
        """Build a raster with one row per distinct latitude and one column per distinct longitude."""
        return cls(
            *(
                dense_ranks(points[name].to_numpy())
                for name in (layer_col, *POINT_COLUMNS)
            )
        )

    def paint(self, values: np.ndarray) -> np.ndarray:
        """Scatter ``values`` into a dense array, zero-filling cells that have no input row."""
        array = np.zeros(self._shape, values.dtype)
        array[self._index] = values
        return array

    def read(self, array: np.ndarray) -> np.ndarray:
        """Gather the value of ``array`` for each input row."""
        return array[self._index]


def neighbour_sum(array: np.ndarray) -> np.ndarray:
    """Sum each cell's neighbours (up to four) along the last two axes."""
    total = np.zeros(array.shape)
    total[..., 1:, :] += array[..., :-1, :]
    total[..., :-1, :] += array[..., 1:, :]
    total[..., 1:] += array[..., :-1]
    total[..., :-1] += array[..., 1:]
    return total
