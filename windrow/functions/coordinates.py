"""Column expressions for normalizing latitudes and longitudes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.settings import GRID_SPACING, POINT_COLUMNS


def to_hundredths(col_name: str) -> Column:
    """Convert degrees to whole hundredths, rounding half to even like ``bround``.

    Comparing the value with the nearest rounding midpoint is exact and avoids BigDecimal.
    """
    midpoint = f"(rint({col_name} * 100 - 0.5D) + 0.5D)"
    return F.expr(f"rint({midpoint} + signum({col_name} - {midpoint} / 100) * 0.25D)")


def snap_coordinate(col_name: str) -> Column:
    """Round a coordinate to two decimals so that noisy values map to the same grid point.

    Adding zero normalizes -0.0 to 0.0 for points just west of the prime meridian.
    """
    return to_hundredths(col_name) / 100 + 0


def snap_points(df: DataFrame) -> DataFrame:
    """Snap each row's latitude and longitude to its grid point."""
    return df.withColumns(
        {col_name: snap_coordinate(col_name) for col_name in POINT_COLUMNS}
    )


def wrap_longitude(col_name: str = "longitude") -> Column:
    """Snap a longitude and wrap it to [0, 360), the convention of global weather models."""
    return F.pmod(to_hundredths(col_name).cast("int"), F.lit(36000)) / 100


def nearest_grid_line(degrees: Column, spacing: float = GRID_SPACING) -> Column:
    """Round to the nearest multiple of ``spacing``, with ties toward positive infinity."""
    return F.round(F.floor(degrees / spacing + 0.5) * spacing, 2)
