"""Per-epoch metric files: one header line and one value line, with columns that vary by phase."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.naming import EPOCH_FILE
from windrow.functions.parsing import (
    field_position,
    parse_finite,
    parse_number,
    split_fields,
    split_nonblank_lines,
)
from windrow.operators.dedup import keep_latest

RUN_KEYS = ("experiment_id", "phase", "lr_label")
EPOCH_KEYS = (*RUN_KEYS, "epoch")

_EPOCH_PATH_PATTERN = (
    rf"^training/([^/]+)/lr_([^/]+)/epoch_([0-9]+)/{re.escape(EPOCH_FILE)}\z"
)
# Matches a metric column name, capturing its stage, metric, and step without leading zeros.
_METRIC_NAME_PATTERN = (
    r"(?<![^,])(train|val)/([^,]+?)(?:_step_(?=[0-9])0*+([0-9]*+))?(?![^,])"
)


def _select_epoch_files(files: DataFrame) -> DataFrame:
    """Return the epoch keys, ``file_id`` and text of all epoch files, including superseded ones."""
    phase, lr_label, epoch = (
        F.regexp_extract("file_path", _EPOCH_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    keyed_files = files.withColumns(
        {"phase": phase, "lr_label": lr_label, "epoch": epoch.try_cast("int")}
    )
    return keyed_files.filter(F.isnotnull("epoch")).select(
        *EPOCH_KEYS, "file_id", "csv_text"
    )


def _with_header_and_cells(files: DataFrame) -> DataFrame:
    """Add the ``header`` line and the ``cells`` of the value line; null where a line is missing."""
    files_with_lines = files.withColumn(
        "lines", split_nonblank_lines(F.col("csv_text"))
    )
    header = F.get("lines", 0)
    value_line = F.get("lines", 1)
    return files_with_lines.withColumns(
        {"header": header, "cells": split_fields(value_line)}
    )


def extract_file_metrics(files: DataFrame, **metrics: str) -> DataFrame:
    """Extract the given metrics, such as ``val_loss="val/loss"``, from every epoch file.

    Values that are not finite numbers become null. Supports streaming DataFrames.
    """
    column_names = F.col("names")
    cells = {
        name: F.get("cells", field_position(column_names, m))
        for name, m in metrics.items()
    }
    return (
        _with_header_and_cells(_select_epoch_files(files))
        .withColumn("names", split_fields(F.col("header")))
        .withColumns(cells)
        .select(
            *EPOCH_KEYS,
            "file_id",
            *(parse_finite(F.col(name)).alias(name) for name in metrics),
        )
    )


def extract_latest_epoch_metrics(files: DataFrame, **metrics: str) -> DataFrame:
    """Return :func:`extract_file_metrics` for the latest file of each epoch.

    Metrics are extracted before deduplication to avoid shuffling the CSV text.
    """
    return keep_latest(
        extract_file_metrics(files, **metrics), EPOCH_KEYS, "file_id"
    ).drop("file_id")


def unpivot_epoch_metrics(files: DataFrame) -> DataFrame:
    """Unpivot all logged metrics to rows of stage, metric, step (0 if absent) and ``metric_value``.

    Column names are first normalized to three newline-delimited parts. Duplicate columns are then
    detected within each file's row, so the exploded values need no shuffle.
    """
    normalized_names = split_fields(
        F.regexp_replace("header", _METRIC_NAME_PATTERN, "$1\n$2\n0$3")
    )
    is_first_occurrence = F.col("all_differ") | (
        F.array_position("names", F.col("name")) > F.col("index")
    )
    stage, metric, step = (F.get("parts", index) for index in range(3))
    return (
        _with_header_and_cells(
            keep_latest(_select_epoch_files(files), EPOCH_KEYS, "file_id")
        )
        .withColumn("names", F.when(F.isnotnull("cells"), normalized_names))
        .withColumn("all_differ", F.size(F.array_distinct("names")) == F.size("names"))
        .select("*", F.posexplode_outer("names").alias("index", "name"))
        .filter(F.col("name").contains("\n") & is_first_occurrence)
        .withColumns({"parts": F.split("name", "\n"), "cell": F.get("cells", "index")})
        .select(
            *EPOCH_KEYS,
            stage.alias("stage"),
            metric.alias("metric"),
            step.try_cast("int").alias("step"),
            parse_number(F.col("cell")).alias("metric_value"),
        )
    )
