"""Monitor training runs for early stopping as their epoch files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators.dedup import keep_latest
from windrow.operators.early_stopping import compute_stopping_states
from windrow.settings import EARLY_STOPPING_PATIENCE, PHASES, Phase
from windrow.sources.epoch_logs import EPOCH_KEYS, RUN_KEYS, extract_file_metrics
from windrow.sources.tables import PartitionedTable
from windrow.streaming.job import StreamJob, cached

_RUN_FIELDS = "experiment_id bigint, phase string, lr_label string"
_LOSSES_SCHEMA = f"{_RUN_FIELDS}, epoch int, file_id bigint, val_loss double"
_RUN_STATUS_SCHEMA = f"{_RUN_FIELDS}, best_epoch int, best_val_loss double, waited int, should_stop boolean"
_PARTITION_BY_EXPERIMENT = "pmod(experiment_id, 64)"


class EarlyStopMonitor(StreamJob):
    """Track each run's best epoch, patience counter and stop flag in ``run_status``.

    A late or redelivered epoch affects every subsequent stopping decision, so per-epoch losses are
    stored in ``losses`` and the early stopping state is recomputed for each run in a micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        phases: Sequence[Phase] = PHASES,
        patience: int = EARLY_STOPPING_PATIENCE,
    ):
        super().__init__(spark, path)
        self.phases, self.patience = phases, patience
        self.losses = PartitionedTable(
            spark, f"{path}/losses", _LOSSES_SCHEMA, _PARTITION_BY_EXPERIMENT
        )
        self.status = PartitionedTable(
            spark, f"{path}/run_status", _RUN_STATUS_SCHEMA, _PARTITION_BY_EXPERIMENT
        )

    def stream(self) -> DataFrame:
        return extract_file_metrics(self.arrivals("epoch_files"), val_loss="val/loss")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        min_delta_exprs = (
            F.when(F.col("phase") == phase.name, phase.min_delta)
            for phase in self.phases
        )
        with cached(keep_latest(batch, EPOCH_KEYS, "file_id")) as updates_df:
            affected_partitions = self.losses.keep_highest(
                updates_df, EPOCH_KEYS, F.col("file_id")
            )
            epochs_df = self.losses.read(affected_partitions).join(
                updates_df, list(RUN_KEYS), "left_semi"
            )
            epochs_df = epochs_df.withColumn(
                "min_delta", F.coalesce(*min_delta_exprs, F.lit(0.0))
            )
            states_df = compute_stopping_states(epochs_df, RUN_KEYS, self.patience)
            self.status.upsert(
                states_df.withColumn("should_stop", F.isnotnull("stop_epoch")), RUN_KEYS
            )

    def result(self) -> DataFrame:
        return self.status.read()
