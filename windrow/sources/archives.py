"""Parse downloaded point time series: ZIP archives containing a Latin-1 CSV file.

Only decompression runs in Python. Spark expressions split, cast and validate the lines while they
are still an array column in the download's row, so per-download validation needs no shuffle.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.parsing import (
    field_position,
    has_text,
    parse_finite,
    parse_timestamp,
    split_fields,
    split_nonblank_lines,
)
from windrow.settings import MEASURED_COLUMNS, POINT_COLUMNS

CSV_CHARSET = "latin-1"
AUDIT_COLUMNS = (
    "download_id",
    "status",
    "member_name",
    "kept_lines",
    "surplus_lines",
    "bad_times",
)

# Exceptions raised by zipfile for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Decompressed text is far larger than its archive, so return it to Spark in small batches.
_ARCHIVES_PER_BATCH = 128
_DECOMPRESSED_SCHEMA = "download_id bigint, fetched_at timestamp_ntz, failure string, member_name string, text string"


def inflate(archive: bytes | None) -> tuple[str | None, str | None, str | None]:
    """Decompress an archive's first CSV member and return ``(failure, member name, text)``."""
    if archive is None:
        return "no_file", None, None
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            csv_member = next(
                (m for m in zip_file.infolist() if m.filename.lower().endswith(".csv")),
                None,
            )
            for other_member in (
                member for member in zip_file.infolist() if member is not csv_member
            ):
                # Read the member to EOF to verify its CRC.
                with zip_file.open(other_member) as stream:
                    while stream.read(1 << 20):
                        pass
            if csv_member is None:
                return "no_csv", None, None
            return (
                None,
                csv_member.filename,
                zip_file.read(csv_member).decode(CSV_CHARSET),
            )
    except _CORRUPT_ARCHIVE_ERRORS:
        return "unreadable", None, None


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ARCHIVES_PER_BATCH):
            chunk = batch.slice(start, _ARCHIVES_PER_BATCH)
            columns = zip(*map(inflate, chunk["zip_bytes"].to_pylist()))
            for name, column in zip(("failure", "member_name", "text"), columns):
                chunk = chunk.append_column(name, pa.array(column, pa.string()))
            yield chunk.drop_columns("zip_bytes")


def unpack_downloads(downloads: DataFrame) -> DataFrame:
    """Return one row per download with audit columns, ``header`` and ``lines`` split into fields.

    Drops comments, blank lines, lines with more fields than the header, and lines with no ``time``
    value if that column exists. Lines with fewer fields are kept. ``status`` is ``ok`` or the
    rejection reason; a single invalid timestamp rejects the whole download.
    """
    header, rows = F.col("header"), F.col("rows")
    data_rows = F.slice(rows, 2, F.size(rows))

    def fits_header(fields: Column) -> Column:
        return F.size(fields) <= F.size(header)

    def should_keep_line(fields: Column) -> Column:
        return fits_header(fields) & (
            (F.col("time_at") < 0) | has_text(F.get(fields, "time_at"))
        )

    def has_invalid_timestamp(fields: Column) -> Column:
        return parse_timestamp(F.get(fields, "valid_time_at")).isNull()

    status = (
        F.when(F.isnotnull("failure"), F.col("failure"))
        .when(F.col("kept_lines") == 0, "empty")
        .when(F.col("bad_times") > 0, "bad_time")
        .otherwise("ok")
    )
    positions = {
        f"{name}_at": field_position(header, name) for name in ("time", "valid_time")
    }
    text_without_comments = F.regexp_replace(
        F.coalesce("text", F.lit("")), "#[^\n]*", ""
    )
    return (
        downloads.select("download_id", "fetched_at", "zip_bytes")
        .mapInArrow(_decompress_batches, _DECOMPRESSED_SCHEMA)
        .withColumn(
            "rows",
            F.transform(split_nonblank_lines(text_without_comments), split_fields),
        )
        .withColumn("header", F.get(rows, 0))
        .withColumns(positions)
        .withColumn("lines", F.filter(data_rows, should_keep_line))
        .withColumns(
            {
                "kept_lines": F.size("lines").cast("long"),
                "surplus_lines": F.size(
                    F.filter(data_rows, lambda fields: ~fits_header(fields))
                ).cast("long"),
                "bad_times": F.size(F.filter("lines", has_invalid_timestamp)).cast(
                    "long"
                ),
            }
        )
        .withColumn("status", status)
        .select(*AUDIT_COLUMNS, "fetched_at", "header", "lines")
    )


def parse_series_lines(unpacked: DataFrame) -> DataFrame:
    """Explode ``lines`` into rows numbered from 1, with raw ``valid_time`` and parsed numbers."""
    numeric_columns = (*POINT_COLUMNS, *MEASURED_COLUMNS)
    positions = {
        f"{name}_at": field_position(F.col("header"), name)
        for name in ("valid_time", *numeric_columns)
    }

    def get_field(name: str) -> Column:
        return F.get("fields", f"{name}_at")

    # With an inner explode, the optimizer would add a non-empty filter and parse each file twice.
    return (
        unpacked.withColumns(positions)
        .select("*", F.posexplode_outer("lines").alias("index", "fields"))
        .filter(F.isnotnull("index"))
        .select(
            "download_id",
            "fetched_at",
            (F.col("index") + 1).alias("line_no"),
            F.nullif(get_field("valid_time"), F.lit("")).alias("valid_time"),
            *(parse_finite(get_field(name)).alias(name) for name in numeric_columns),
        )
    )


def rejected_downloads(unpacked: DataFrame) -> DataFrame:
    """Return the audit rows of rejected downloads, which must be fetched again."""
    return unpacked.filter(F.col("status") != "ok").select(*AUDIT_COLUMNS)


def get_loadable_lines(unpacked: DataFrame) -> DataFrame:
    """Return the lines of valid downloads with parsed timestamps and grid-snapped coordinates.

    Lines missing either coordinate are dropped.
    """
    lines = parse_series_lines(unpacked.filter(F.col("status") == "ok")).dropna(
        subset=POINT_COLUMNS
    )
    return snap_points(lines).withColumn(
        "valid_time", parse_timestamp(F.col("valid_time"))
    )
