"""Continuously score forecasts against observations, regardless of which arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.keys import coordinates_from_key, point_key
from windrow.functions.scores import all_finite, pooled_scores, wind_scores
from windrow.functions.times import hour_interval
from windrow.operators.forecasts import step_in_range
from windrow.settings import WIND_COLUMNS, WindowShape
from windrow.sources.tables import (
    PARTITION_BY_DATE,
    PARTITION_BY_DATE_AND_ZONE,
    PARTITION_BY_ZONE,
    PartitionedTable,
)
from windrow.streaming.job import NON_WIND_COLUMNS, StreamJob
from windrow.workspace import tasks_for

_TARGET_KEYS = ["valid_time", "key"]
_FORECAST_FIELD_KEYS = ["valid_time", "step", "model_name"]
_WIND_FIELDS = (
    "valid_time timestamp_ntz, key bigint, latitude double, u10 double, v10 double"
)
_OBSERVED_WIND_SCHEMA = f"obs_id bigint, {_WIND_FIELDS}"
_FORECAST_WIND_SCHEMA = (
    f"forecast_id bigint, model_name string, step int, {_WIND_FIELDS}"
)
_SCORES_SCHEMA = (
    "model_name string, step int, valid_date date, zone bigint, "
    "pairs bigint, rmse double, mae double"
)


def _file(
    table: PartitionedTable,
    df: DataFrame,
    counts_df: DataFrame,
    field_keys: list[str],
    id_col: str,
) -> set[str]:
    """Upsert one source's latest row per ``field_keys`` and point; return affected partitions."""
    source_df = df.filter(F.isnotnull(id_col))
    source_counts_df = counts_df.filter(f"has_{id_col}")
    return table.keep_latest(
        source_df, [*field_keys, "key"], id_col, by=field_keys, groups=source_counts_df
    )


class VerificationStream(StreamJob):
    """Maintain wind error metrics by model, step, valid date and latitude zone in ``scores``.

    Steps are measured in clock hours here. A stream-stream join cannot retract a pair when either
    side is revised, so both sides are stored in tables partitioned by valid date and zone.
    Forecasts remain available there for observations that arrive later, and each micro-batch
    recomputes the scores of the affected partitions.
    """

    unused_columns = NON_WIND_COLUMNS

    def __init__(
        self, spark: SparkSession, path: str, shape: WindowShape = WindowShape()
    ):
        super().__init__(spark, path)
        self.shape = shape
        self.observed = PartitionedTable(
            spark, f"{path}/observed", _OBSERVED_WIND_SCHEMA, PARTITION_BY_DATE_AND_ZONE
        )
        self.issued = PartitionedTable(
            spark, f"{path}/issued", _FORECAST_WIND_SCHEMA, PARTITION_BY_DATE_AND_ZONE
        )
        partition_expr = "concat(valid_date, '_', zone)"
        self.scores = PartitionedTable(
            spark, f"{path}/scores", _SCORES_SCHEMA, partition_expr
        )

    def stream(self) -> DataFrame:
        valid_time = F.col("init_time") + hour_interval(
            F.col("step") * self.shape.stride
        )
        forecasts_df = self.arrivals("forecasts").filter(step_in_range(self.shape))
        return forecasts_df.withColumn("valid_time", valid_time).unionByName(
            self.arrivals("observations"), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        keyed_df = batch.withColumn("key", point_key()).withColumns(
            coordinates_from_key()
        )
        # Every scan of the micro-batch reads both sources' files, so count both in a single pass.
        source_flags = {
            f"has_{id_col}": F.isnotnull(id_col) for id_col in ("forecast_id", "obs_id")
        }
        counts_df = self.issued.count_groups(
            keyed_df.withColumns(source_flags), [*source_flags, *_FORECAST_FIELD_KEYS]
        )
        affected_partitions = _file(
            self.issued, keyed_df, counts_df, _FORECAST_FIELD_KEYS, "forecast_id"
        )
        affected_partitions |= _file(
            self.observed, keyed_df, counts_df, ["valid_time"], "obs_id"
        )
        affected_partitions &= self.issued.partitions() & self.observed.partitions()
        if not affected_partitions:
            return
        observed_df = self.observed.read(affected_partitions).selectExpr(
            *_TARGET_KEYS, "u10 AS true_u", "v10 AS true_v"
        )
        # Keep invalid pairs as nulls so a partition is overwritten even if no valid pairs remain.
        is_valid = all_finite(*WIND_COLUMNS, "true_u", "true_v")
        errors = {
            f"d{axis}": F.when(is_valid, F.expr(f"{axis}10 - true_{axis}"))
            for axis in "uv"
        }
        partition_cols = F.expr(PARTITION_BY_DATE).alias("valid_date"), F.expr(
            PARTITION_BY_ZONE
        ).alias("zone")
        forecasts_df = self.issued.read(affected_partitions)
        pairs_df = forecasts_df.join(observed_df, _TARGET_KEYS).withColumns(errors)
        scores_df = pairs_df.groupBy("model_name", "step", *partition_cols).agg(
            *wind_scores()
        )
        with tasks_for(forecasts_df, observed_df):
            self.scores.replace_partitions(scores_df)

    def result(self) -> DataFrame:
        zone_scores_df = self.scores.read().filter("pairs > 0")
        return zone_scores_df.groupBy("model_name", "step", "valid_date").agg(
            *pooled_scores()
        )
