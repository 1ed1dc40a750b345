"""Distributed fine-tuning of multiple experiments.

Experiments are independent, as are the runs within a phase. The first phases of all experiments
therefore train in parallel across the cluster, followed by all second phases, and so on. Every
run reads the same moments, whose size does not depend on the data volume.

Each experiment writes to a folder named after its ID, in the layout the experiment jobs expect.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windrow.functions.naming import rate_label
from windrow.models.network import PRETRAINED_FILE
from windrow.models.step_model import TrainingData
from windrow.models.sweep import Run, train_stacked_runs, load_checkpoint
from windrow.settings import Phase
from windrow.sources.text_files import TextFolder
from windrow.workspace import get_parallelism, create_local_dataframe, materialize

# Sized so that the rollouts of one stack of runs fit in the CPU cache.
_RUNS_PER_STACK = 48

_PHASE_KEY = ["experiment_id", "phase"]
_OUTCOME_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "experiment_id": pa.int64(),
        "turn": pa.int32(),
        "started_from": pa.string(),
        "epochs_run": pa.int32(),
        "best_epoch": pa.int32(),
        "best_val_loss": pa.float64(),
        "checkpoint_path": pa.string(),
        "is_fallback": pa.bool_(),
    }
)


def _open_run(plan: dict, folder: TextFolder) -> Run:
    steps = plan["forecast_hours"]
    learning_rate = plan["learning_rate"]
    phase = Phase(
        plan["phase"], steps, (learning_rate,), plan["max_epochs"], plan["min_delta"]
    )
    initial_weights = load_checkpoint(folder, plan["started_from"])["weights"]
    return Run(
        folder.subfolder(plan["experiment_id"]), phase, learning_rate, initial_weights
    )


def _train_plans(
    plans: Iterable[dict], data: TrainingData, folder: TextFolder
) -> Iterator[dict]:
    """Train and yield each plan with its outcome, batching consecutive plans of equal horizon."""
    for steps, plan_group in groupby(plans, itemgetter("forecast_hours")):
        shards, (validation,) = (
            data.objectives(split, steps) for split in ("train", "val")
        )
        while plan_batch := list(islice(plan_group, _RUNS_PER_STACK)):
            runs = [_open_run(plan, folder) for plan in plan_batch]
            for plan, outcome in zip(
                plan_batch, train_stacked_runs(runs, shards, validation)
            ):
                path = f"{plan['experiment_id']}/{outcome.checkpoint_path}"
                yield plan | asdict(outcome) | {"checkpoint_path": path}


def _train_distributed(
    plans: DataFrame, data: TrainingData, folder: TextFolder
) -> DataFrame:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = list(_train_plans(batch.to_pylist(), data, folder))
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    repartitioned = plans.repartition(
        get_parallelism(plans.sparkSession)
    ).sortWithinPartitions("forecast_hours")
    return repartitioned.mapInArrow(train_partition, from_arrow_schema(_OUTCOME_SCHEMA))


def _with_skip_reason(run_plans: DataFrame, data: TrainingData) -> DataFrame:
    """Add a ``skip_reason`` column, which is null for plans that can run.

    Plans in a phase with the same learning-rate label would share an output folder, so only the
    valid plan with the lowest ``run_id`` runs.
    """
    max_horizon = min(
        max(
            (horizon for split_name, _, horizon in data.sums if split_name == split),
            default=0,
        )
        for split in ("train", "val")
    )
    invalid_reason = F.when(
        F.expr("max_epochs < 1 OR forecast_hours < 1"), "nothing_to_train"
    ).when(F.col("forecast_hours") > max_horizon, "no_complete_window")
    folder_window = Window.partitionBy(*_PHASE_KEY, rate_label("learning_rate"))
    first_valid_id = F.min(F.when(invalid_reason.isNull(), F.col("run_id"))).over(
        folder_window
    )
    duplicate_reason = F.when(F.col("run_id") > first_valid_id, "folder_taken")
    return run_plans.withColumn(
        "skip_reason", F.coalesce(invalid_reason, duplicate_reason)
    )


def _with_phase_order(plans: DataFrame) -> DataFrame:
    """Add ``turn``, the 1-based position of each plan's phase within its experiment."""
    experiment_window = Window.partitionBy("experiment_id").orderBy("first_run")
    phases = plans.groupBy(_PHASE_KEY).agg(F.min("run_id").alias("first_run"))
    return plans.join(
        phases.withColumn("turn", F.row_number().over(experiment_window)), _PHASE_KEY
    )


def _select_best_runs(outcomes: DataFrame) -> DataFrame:
    best_run = F.min(F.struct("best_val_loss", "run_id", "checkpoint_path")).alias(
        "best"
    )
    return outcomes.groupBy("experiment_id", "turn").agg(best_run).select("*", "best.*")


def finetune(run_plans: DataFrame, data: TrainingData, folder: TextFolder) -> DataFrame:
    """Run the plans, starting each phase from the best run of its experiment's previous phase.

    Returns every plan with its outcome or a ``skip_reason``. A retried task resumes its runs from
    their latest checkpoints.
    """
    plans = materialize(_with_skip_reason(run_plans, data))
    runs = materialize(_with_phase_order(plans.where(F.isnull("skip_reason"))))
    outcomes = create_local_dataframe(
        run_plans.sparkSession, [], from_arrow_schema(_OUTCOME_SCHEMA)
    )
    (num_phases,) = runs.agg(F.zeroifnull(F.max("turn"))).first()
    for phase_num in range(1, num_phases + 1):
        latest_checkpoint = F.max_by("checkpoint_path", "turn").alias("started_from")
        checkpoints = (
            _select_best_runs(outcomes).groupBy("experiment_id").agg(latest_checkpoint)
        )
        phase_runs = runs.where(F.col("turn") == phase_num).join(
            checkpoints, "experiment_id", "left"
        )
        phase_runs = phase_runs.fillna({"started_from": PRETRAINED_FILE})
        outcomes = outcomes.unionByName(
            materialize(_train_distributed(phase_runs, data, folder))
        )

    return (
        plans.select("run_id", *_PHASE_KEY, "learning_rate", "skip_reason")
        .join(outcomes.drop("experiment_id", "turn"), "run_id", "left")
        .join(
            _select_best_runs(outcomes).selectExpr("run_id", "true AS is_winner"),
            "run_id",
            "left",
        )
        .fillna({"epochs_run": 0, "is_winner": False})
    )
