"""Test result CSV files: one line per batch and step, with columns that vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.parsing import (
    field_position,
    parse_finite,
    parse_integer,
    split_fields,
    split_nonblank_lines,
)

_RESULT_PATH_PATTERN = r"^results/[^/]*\.csv\z"


def filter_result_files(files: DataFrame) -> DataFrame:
    """Keep only the CSV files directly under ``results/``."""
    return files.filter(F.col("file_path").rlike(_RESULT_PATH_PATTERN))


def parse_result_lines(files: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Parse the given scores from lines with an integer ``step``; non-finite values become null."""
    header = split_fields(F.get("lines", 0))
    positions = {
        f"{name}_at": field_position(header, name) for name in ("step", *score_columns)
    }
    lineage_columns = ["file_id", "experiment_id", "file_path"]

    def get_field(name: str) -> Column:
        return F.get("fields", f"{name}_at")

    # The final filter also drops the header row, since "step" does not parse as an integer.
    return (
        filter_result_files(files)
        .withColumn("lines", split_nonblank_lines(F.col("csv_text")))
        .withColumns(positions)
        .select(
            *lineage_columns,
            *positions,
            F.explode(F.transform("lines", split_fields)).alias("fields"),
        )
        .select(
            *lineage_columns,
            parse_integer(get_field("step")).alias("step"),
            *(parse_finite(get_field(name)).alias(name) for name in score_columns),
        )
        .filter(F.isnotnull("step"))
    )
