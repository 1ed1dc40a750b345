"""Grid geometry: regular grids, the axes of the stored data, model crops and dense fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points, wrap_longitude
from windrow.functions.keys import point_key
from windrow.functions.times import timestamp_literal
from windrow.operators.numbering import expand_over_positions
from windrow.operators.readings import (
    distinct_keys,
    distinct_points,
    get_latest_keyed_readings,
    get_latest_readings,
)
from windrow.operators.time_axis import TimeAxis
from windrow.settings import (
    GRAVITY,
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    READING_KEY,
    STATIC_COLUMNS,
    AxisRange,
    Region,
)
from windrow.workspace import create_local_dataframe

# Number of latitudes and longitudes in one model input.
MODEL_ROWS = 32
MODEL_COLUMNS = 56

_LATITUDE_INDEX = "latitude double, lat_idx int, tile_row int, row int, height int"
_LONGITUDE_INDEX = "longitude double, lon_idx int, tile_col int, col int, width int"


def _index_pairs(spark: SparkSession, num_rows: int, num_cols: int) -> DataFrame:
    cell_id = F.col("id")
    return spark.range(num_rows * num_cols).select(
        F.floor(cell_id / num_cols).cast("int").alias("lat_idx"),
        (cell_id % num_cols).cast("int").alias("lon_idx"),
    )


def build_regular_grid(spark: SparkSession, region: Region) -> DataFrame:
    """Generate all points in ``region``, with ``lat_idx`` and ``lon_idx`` from the south-west."""

    def index_to_coordinate(axis: AxisRange, index_col: str) -> Column:
        return axis.start + F.col(index_col) * axis.spacing

    pairs = _index_pairs(spark, region.latitudes.size, region.longitudes.size)
    latitude = index_to_coordinate(region.latitudes, "lat_idx")
    longitude = index_to_coordinate(region.longitudes, "lon_idx")
    return snap_points(
        pairs.withColumns({"latitude": latitude, "longitude": longitude})
    )


@dataclass(frozen=True)
class GridAxes:
    """Distinct stored coordinates, with latitudes sorted north to south, longitudes west to east.

    Coordinates have two decimal places, so the axes hold at most 18,001 and 36,001 values
    regardless of data volume. This makes them safe to keep in memory and broadcast.
    """

    spark: SparkSession
    latitudes: Sequence[float]
    longitudes: Sequence[float]

    def cropped(self, num_rows: int, num_cols: int) -> "GridAxes":
        """Return the axes cropped to the north-western corner."""
        return GridAxes(
            self.spark, self.latitudes[:num_rows], self.longitudes[:num_cols]
        )

    def bounds(self, spacing: float) -> Region:
        """Return the bounding region of the axes with the given grid ``spacing``."""
        if not self.latitudes:
            return Region(
                AxisRange(0, -spacing, spacing), AxisRange(0, -spacing, spacing)
            )
        axes = (self.latitudes, self.longitudes)
        return Region(*(AxisRange(min(axis), max(axis), spacing) for axis in axes))

    def latitude_index(self, tile_height: int = MODEL_ROWS) -> DataFrame:
        """Map each latitude to ``lat_idx``, ``tile_row``, in-tile ``row`` and tile ``height``."""
        return self._index(
            self.latitudes, tile_height, lambda lat: -lat, _LATITUDE_INDEX
        )

    def longitude_index(self, tile_width: int = MODEL_COLUMNS) -> DataFrame:
        """Map each longitude to ``lon_idx``, ``tile_col``, in-tile ``col`` and tile ``width``.

        Models expect longitudes in [0, 360), so negative longitudes sort last within a tile.
        """
        return self._index(
            self.longitudes, tile_width, lambda lon: (lon % 360, lon), _LONGITUDE_INDEX
        )

    def _index(
        self, axis: Sequence[float], tile_size: int, sort_key, schema: str
    ) -> DataFrame:
        entries = []
        for tile_idx, start in enumerate(range(0, len(axis), tile_size)):
            tile_coords = axis[start : start + tile_size]
            ranks = {
                coord: rank
                for rank, coord in enumerate(sorted(tile_coords, key=sort_key))
            }
            entries += [
                (coord, i, tile_idx, ranks[coord], len(tile_coords))
                for i, coord in enumerate(tile_coords, start)
            ]
        return F.broadcast(create_local_dataframe(self.spark, entries, schema))

    def cells(self) -> DataFrame:
        """Return the Cartesian product of latitudes and longitudes, including unobserved cells."""
        return (
            _index_pairs(self.spark, len(self.latitudes), len(self.longitudes))
            .join(self.latitude_index(), "lat_idx")
            .join(self.longitude_index(), "lon_idx")
            .select(*POINT_COLUMNS)
        )


def find_grid_axes(observations: DataFrame) -> GridAxes:
    """Find both axes in one scan of the coordinates."""
    latitudes, longitudes = (
        distinct_points(observations).agg(*map(F.collect_set, POINT_COLUMNS)).first()
    )
    return GridAxes(
        observations.sparkSession, sorted(latitudes, reverse=True), sorted(longitudes)
    )


def compute_grid_coverage(observations: DataFrame, region: Region) -> DataFrame:
    """Compute the count and fraction of stored timestamps present at each point in ``region``."""
    counts_by_point = distinct_keys(observations).groupBy(*POINT_COLUMNS).count()
    num_times = observations.agg(F.count_distinct("valid_time")).scalar()
    return (
        build_regular_grid(observations.sparkSession, region)
        .join(counts_by_point, list(POINT_COLUMNS), "left")
        .select(
            "lat_idx",
            "lon_idx",
            *POINT_COLUMNS,
            F.zeroifnull("count").alias("stored_times"),
        )
        .withColumn("coverage", F.try_divide("stored_times", num_times))
    )


def crop_readings(
    observations: DataFrame, axes: GridAxes, num_rows: int, num_cols: int
) -> DataFrame:
    """Crop readings to the north-west ``num_rows`` by ``num_cols`` cells and add array indexes."""
    crop = axes.cropped(num_rows, num_cols)
    # A padded bounding box on the stored coordinates allows data skipping; the joins are exact.
    in_bounds = (F.col("latitude") > min(crop.latitudes, default=0) - 0.01) & (
        F.col("longitude") < max(crop.longitudes, default=0) + 0.01
    )
    return (
        get_latest_readings(observations.filter(in_bounds), MODELLED_COLUMNS)
        .join(crop.latitude_index(num_rows), "latitude")
        .join(crop.longitude_index(num_cols), "longitude")
        .select(
            *READING_KEY,
            "lat_idx",
            "lon_idx",
            wrap_longitude().alias("lon360"),
            F.col("col").alias("model_lon_idx"),
            *MODELLED_COLUMNS,
        )
    )


def expand_over_times(points: DataFrame, axis: TimeAxis) -> DataFrame:
    """Expand each point's ``key`` into one key per position on the time axis."""
    point_times = expand_over_positions(points, "t_pos", axis.size)
    return point_times.select((F.col("key") + F.col("t_pos")).alias("key"))


def build_dense_fields(
    observations: DataFrame, axes: GridAxes, axis: TimeAxis
) -> DataFrame:
    """Return one row per cell and timestamp, with missing values zero-filled and counted."""
    dense_keys = expand_over_times(axes.cells().select(point_key().alias("key")), axis)
    fields = dense_keys.join(
        get_latest_keyed_readings(observations, axis, MODELLED_COLUMNS), "key", "left"
    )
    return axis.unkeyed(fields).select(
        *READING_KEY,
        *(F.zeroifnull(name).alias(name) for name in MODELLED_COLUMNS),
        F.isnotnull("obs_id").alias("observed"),
        sum(F.isnull(name).cast("int") for name in MODELLED_COLUMNS).alias(
            "filled_values"
        ),
    )


def expand_cells_over_splits(axes: GridAxes, axis: TimeAxis) -> DataFrame:
    """Return one row per cell and non-empty split, with the split's ``first_time``."""
    splits = (
        F.struct(
            F.lit(name).alias("split"),
            timestamp_literal(split.first_time).alias("first_time"),
        )
        for name, split in axis.splits.items()
    )
    return (
        axes.cells()
        .select(F.inline(F.array(*splits)), *POINT_COLUMNS)
        .filter(F.isnotnull("first_time"))
    )


def get_statics_per_split(
    observations: DataFrame, axes: GridAxes, axis: TimeAxis
) -> DataFrame:
    """Return each cell's elevation in km and land fraction at the first timestamp of each split."""
    first_times = [
        timestamp_literal(split.first_time) for split in axis.splits.values()
    ]
    readings = get_latest_readings(
        observations.filter(F.col("valid_time").isin(*first_times)), STATIC_COLUMNS
    )
    return (
        expand_cells_over_splits(axes, axis)
        .withColumnRenamed("first_time", "valid_time")
        .join(readings, list(READING_KEY), "left")
        .select(
            "split",
            *POINT_COLUMNS,
            F.col("valid_time").alias("source_time"),
            wrap_longitude().alias("lon360"),
            (F.zeroifnull("z") / GRAVITY / 1000).cast("float").alias("elevation_km"),
            F.zeroifnull("lsm").cast("float").alias("lsm"),
        )
    )
