"""Encode and decode ``key``, a bit-packed composite key of series ID and position.

A series is usually a grid point, and positions index the stored timestamps. Spark sorts, joins and
groups on one ``bigint`` several times faster than on a timestamp and two doubles. Offsets also
reduce to addition: ``key + n`` is ``n`` positions later, and neighbours are a fixed stride apart.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.coordinates import to_hundredths

_POSITION_BITS = 31
_LONGITUDE_BITS = 17
_LONGITUDE_OFFSET = 1 << (_LONGITUDE_BITS - 1)

# Key increment per hundredth of a degree.
LONGITUDE_STRIDE = 1 << _POSITION_BITS
LATITUDE_STRIDE = LONGITUDE_STRIDE << _LONGITUDE_BITS


def series_key(series_id: Column) -> Column:
    """Return the key for position 0 of ``series_id``, which must not be null.

    The result is non-nullable, so Spark does not recompute it for a null check before every join.
    """
    return F.shiftleft(F.zeroifnull(F.floor(series_id)), _POSITION_BITS)


def point_key() -> Column:
    """Return the key for position 0 of a row's grid point. Coordinates need not be snapped."""
    lat_hundredths = to_hundredths("latitude")
    lon_hundredths = to_hundredths("longitude")
    return series_key(
        lat_hundredths * (1 << _LONGITUDE_BITS) + lon_hundredths + _LONGITUDE_OFFSET
    )


def series_from_key() -> Column:
    """Extract the series ID from ``key``."""
    return F.expr(f"key >> {_POSITION_BITS}")


def series_start_key() -> Column:
    """Return the key for position 0 of the series that ``key`` belongs to."""
    return F.expr(f"key & {-LONGITUDE_STRIDE}")


def position_from_key() -> Column:
    """Extract the position within the series from ``key``."""
    return F.expr(f"key & {LONGITUDE_STRIDE - 1}")


def coordinates_from_key() -> dict[str, Column]:
    """Decode ``latitude`` and ``longitude`` from a grid point's ``key``."""
    lat_expr = f"key >> {_POSITION_BITS + _LONGITUDE_BITS}"
    lon_expr = f"((key >> {_POSITION_BITS}) & {(1 << _LONGITUDE_BITS) - 1}) - {_LONGITUDE_OFFSET}"
    return {
        "latitude": F.expr(f"({lat_expr}) / 100"),
        "longitude": F.expr(f"({lon_expr}) / 100"),
    }
