"""Select model checkpoints from file listings for evaluation, resuming and warm starts."""

import math
import re

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from windrow.functions.naming import (
    CHECKPOINT_FOLDER,
    CHECKPOINT_PREFIX,
    CHECKPOINT_SUFFIX,
    COMPLETED_FLAG,
    LAST_CHECKPOINT,
    file_name,
    parent_folder,
)
from windrow.functions.parsing import parse_finite
from windrow.functions.times import descending_time_key
from windrow.operators.dedup import keep_latest
from windrow.operators.runs import with_lr_label

FOLDER_KEY = ["experiment_id", "folder"]

_CHECKPOINT_NAME_PATTERN = (
    rf"^{CHECKPOINT_PREFIX}[0-9]+-([0-9]+\.[0-9]+){re.escape(CHECKPOINT_SUFFIX)}\z"
)


def _with_folder_and_name(files: DataFrame) -> DataFrame:
    path = F.col("file_path")
    return files.withColumns({"folder": parent_folder(path), "name": file_name(path)})


def _get_latest_listings(files: DataFrame) -> DataFrame:
    """Return the latest listing per experiment and path, adding ``folder`` and ``name``."""
    return _with_folder_and_name(
        keep_latest(files, ["experiment_id", "file_path"], "file_id")
    )


def _with_run_folder(run_plans: DataFrame) -> DataFrame:
    folder = F.format_string(CHECKPOINT_FOLDER, "phase", "lr_label")
    return with_lr_label(run_plans).withColumn("folder", folder)


def _is_rolling_checkpoint() -> Column:
    """Check if a path may be a rolling checkpoint, which holds the latest weights, not the best."""
    return F.col("file_path").contains("last")


def _path_with_lowest(sort_key: Column, condition: Column) -> Column:
    return F.min(F.when(condition, F.struct(sort_key.alias("order"), "file_path")))[
        "file_path"
    ]


def get_best_per_folder(files: DataFrame) -> DataFrame:
    """Return the checkpoint with the lowest loss in its file name, per experiment and folder.

    The loss follows the last hyphen or equals sign. Names without a loss are scored as infinity.
    """
    name = F.col("name")
    is_checkpoint = name.startswith(CHECKPOINT_PREFIX) & name.endswith(
        CHECKPOINT_SUFFIX
    )
    loss_text = F.regexp_extract(
        F.replace(name, F.lit(CHECKPOINT_SUFFIX)), r"[-=]([^-=]*)\z", 1
    )
    best = F.min(F.struct("score", "file_path", "file_id"))
    return (
        _get_latest_listings(files)
        .filter(is_checkpoint & ~_is_rolling_checkpoint())
        .withColumn("score", F.coalesce(parse_finite(loss_text), F.lit(math.inf)))
        .groupBy(FOLDER_KEY)
        .agg(
            *(best[field].alias(field) for field in ("file_id", "file_path", "score")),
            F.count("*").alias("candidates"),
            F.count_if(F.col("score") == math.inf).alias("unscored"),
        )
    )


def find_checkpoint_with_weights(
    files: DataFrame,
    weights: DataFrame,
    phase: str,
    id_or_path: int | str | None = None,
) -> Row | None:
    """Return the ``file_id``, ``file_path`` and weights of the checkpoint to run, or ``None``.

    Among files with weights, select the one matching ``id_or_path`` or, if omitted, the lowest-loss
    checkpoint of ``phase`` with a standard name across all experiments. Ties go to the highest id.
    """
    loss = F.regexp_extract("name", _CHECKPOINT_NAME_PATTERN, 1).try_cast("double")
    if id_or_path is None:
        condition = (
            parent_folder(F.col("folder")) == f"checkpoints/{phase}"
        ) & loss.isNotNull()
        condition &= file_name(F.col("folder")) != ""
    else:
        condition = (
            F.col("file_path" if isinstance(id_or_path, str) else "file_id")
            == id_or_path
        )
    candidates = (
        _with_folder_and_name(files)
        .filter(condition)
        .select("file_id", "file_path", loss.alias("loss"))
    )
    return (
        candidates.join(weights, "file_id").orderBy("loss", F.desc("file_id")).first()
    )


def plan_retention(files: DataFrame) -> DataFrame:
    """Assign each checkpoint a retention ``verdict``: best in folder, rolling, surplus or unscored.

    A checkpoint is ``surplus`` only if the loss in its name is greater than or equal to the best.
    Files that cannot be classified by name are marked ``unscored``.
    """
    scored = get_best_per_folder(files).filter(F.col("score") < math.inf)
    best_ids = scored.select(*FOLDER_KEY, F.col("file_id").alias("best_id"))
    name = F.col("name")
    verdict = (
        F.when(F.col("file_id") == F.col("best_id"), "best")
        .when(name == LAST_CHECKPOINT, "rolling")
        .when(
            name.rlike(_CHECKPOINT_NAME_PATTERN) & ~_is_rolling_checkpoint(), "surplus"
        )
        .otherwise("unscored")
    )
    return (
        _get_latest_listings(files)
        .filter(name.endswith(CHECKPOINT_SUFFIX))
        .join(best_ids, FOLDER_KEY, "left")
        .select("experiment_id", "file_path", "size_bytes", verdict.alias("verdict"))
    )


def plan_resume_actions(run_plans: DataFrame, files: DataFrame) -> DataFrame:
    """Determine whether to skip, resume or start each planned run, and which checkpoint to use.

    A completed run uses its lowest-loss checkpoint, or its latest if any name lacks a loss. Other
    runs use their rolling checkpoint, falling back to their latest.
    """
    name = F.col("name")
    loss = F.col("loss")
    age = descending_time_key(F.col("modified_at"))
    is_checkpoint = name.endswith(CHECKPOINT_SUFFIX)
    is_candidate = is_checkpoint & ~_is_rolling_checkpoint()
    stem = F.left(name, F.length(name) - len(CHECKPOINT_SUFFIX))

    is_completed = F.some(name == COMPLETED_FLAG)
    all_scored = F.every(~is_candidate | loss.isNotNull())
    best_path = F.when(all_scored, _path_with_lowest(loss, is_candidate))
    path = F.coalesce(
        F.when(is_completed, best_path.otherwise(_path_with_lowest(age, is_candidate))),
        _path_with_lowest(age, name == LAST_CHECKPOINT),
        _path_with_lowest(age, is_checkpoint),
    )
    action = F.when(is_completed, "skip").when(F.some(is_checkpoint), "resume")
    folder_actions = (
        _get_latest_listings(files)
        .withColumn("loss", parse_finite(F.substring_index(stem, "-", -1)))
        .groupBy(FOLDER_KEY)
        .agg(action.alias("next_action"), path.alias("checkpoint_path"))
    )
    return (
        _with_run_folder(run_plans)
        .join(folder_actions, FOLDER_KEY, "left")
        .fillna({"next_action": "start"})
        .select("run_id", "experiment_id", "lr_label", "next_action", "checkpoint_path")
    )


def get_warm_start_checkpoints(run_plans: DataFrame, files: DataFrame) -> DataFrame:
    """Return, per experiment and phase, the best checkpoint of the nearest earlier phase with one.

    Only checkpoints with standard names from completed runs are eligible.
    """
    loss = F.regexp_extract("name", _CHECKPOINT_NAME_PATTERN, 1).try_cast("double")
    candidates = (
        _with_folder_and_name(files)
        .withColumn("loss", loss)
        .groupBy(FOLDER_KEY)
        .agg(
            F.some(F.col("name") == COMPLETED_FLAG).alias("finished"),
            F.min("loss").alias("loss"),
            _path_with_lowest(F.col("loss"), F.isnotnull("loss")).alias(
                "checkpoint_path"
            ),
        )
        .filter(F.col("finished") & F.isnotnull("loss"))
    )
    candidate = F.when(
        F.isnotnull("loss"), F.struct("loss", "run_id", "checkpoint_path", "phase")
    )
    phase_window = Window.partitionBy("experiment_id").orderBy("first_run")
    preceding_window = phase_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_run_folder(run_plans)
        .join(candidates, FOLDER_KEY, "left")
        .groupBy("experiment_id", "phase")
        .agg(F.min("run_id").alias("first_run"), F.min(candidate).alias("offer"))
        .withColumn("source", F.last("offer", ignorenulls=True).over(preceding_window))
        .select(
            "experiment_id",
            "phase",
            F.col("source.phase").alias("from_phase"),
            F.col("source.run_id").alias("from_run_id"),
            "source.checkpoint_path",
            "source.loss",
        )
    )
