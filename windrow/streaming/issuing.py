"""Issue a point-in-time forecast for each load date that advances the latest observed hour."""

from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.keys import coordinates_from_key, series_from_key, point_key
from windrow.functions.times import timestamp_literal
from windrow.operators.dedup import keep_latest
from windrow.operators.rollout import PointModel, as_forecast_rows, roll_out_points
from windrow.settings import (
    MEASURED_COLUMNS,
    MODELLED_COLUMNS,
    STATIC_COLUMNS,
    ComparisonModels,
    WindowShape,
)
from windrow.sources.catalog import MODELLED_FIELDS, SCHEMAS, STATIC_FIELDS
from windrow.sources.tables import PartitionedTable, SnapshotTable
from windrow.streaming.job import StreamJob
from windrow.workspace import broadcast_if_small, create_local_dataframe

_RECENT_READINGS_SCHEMA = (
    "valid_time timestamp_ntz, key bigint, load_date date, obs_id bigint, "
    f"{MODELLED_FIELDS}, {STATIC_FIELDS}"
)
_ISSUED_FORECASTS_SCHEMA = f"{SCHEMAS['forecasts']}, load_date date, filled_values int"


@dataclass
class _IssuingState:
    """The latest timestamps, the open load date and the prior high-water mark, as ISO strings."""

    newest: list[str] = field(default_factory=list)
    open_date: str | None = None
    mark: str = ""
    batch_id: int = -1

    def advance(
        self, load_date: date, times: list[datetime], window_size: int
    ) -> list[datetime]:
        """Record a date's latest timestamps; return the past and init times if a forecast is due."""
        if str(load_date) != self.open_date:
            self.open_date, self.mark = str(load_date), max(self.newest, default="")
        self.newest = sorted({*self.newest, *map(str, times)})[-window_size:]
        if len(self.newest) < window_size or self.newest[-1] <= self.mark:
            return []
        return [datetime.fromisoformat(self.newest[index]) for index in (0, -1)]


class ForecastIssuingStream(StreamJob):
    """Writes a rollout from each load date's latest hour to ``forecasts``, for every point.

    A forecast looks back only ``history`` timestamps, and the window only moves forward, so the
    state is limited to the ``recent`` readings in that window and the list of ``points``. The
    latest load date stays open: further rows for it, or late rows for closed dates, cause its
    forecast to be reissued. Later dates never change it. Without a ``model`` nothing is issued.
    """

    unused_columns = tuple(
        name for name in MEASURED_COLUMNS if name not in MODELLED_COLUMNS
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: PointModel | None,
        shape: WindowShape = WindowShape(),
    ):
        super().__init__(spark, path)
        self.model, self.shape = model, shape
        self.recent = SnapshotTable(spark, f"{path}/recent", _RECENT_READINGS_SCHEMA)
        self.points = SnapshotTable(
            spark, f"{path}/points", "key bigint, load_date date"
        )
        self.issued = PartitionedTable(
            spark, f"{path}/forecasts", _ISSUED_FORECASTS_SCHEMA, "load_date"
        )

    def stream(self) -> DataFrame:
        return self.arrivals("observations").withColumn("key", point_key())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state = _IssuingState(**self.recent.note())
        window_size = self.shape.history + 1
        if state.batch_id == batch_id:
            return
        load_date = F.greatest(
            F.to_date("loaded_at"), F.lit(state.open_date).cast("date")
        )
        incoming_df = batch_df.withColumn("load_date", load_date).select(
            self.recent.schema.names
        )
        readings_df = self.recent.read().union(incoming_df)
        points_df = self.points.read().union(incoming_df.select("key", "load_date"))
        self.points.replace(
            points_df.groupBy("key").agg(F.min("load_date").alias("load_date"))
        )

        windows = {
            day: state.advance(day, times, window_size)
            for day, times in _newest(incoming_df, window_size)
        }
        windows = {day: bounds for day, bounds in windows.items() if bounds}
        if windows and self.model:
            self.issued.replace_partitions(
                self._forecasts(self._states(readings_df, windows))
            )

        # Commit the state last so that a retried batch starts from the same state.
        state.batch_id = batch_id
        retained_df = readings_df.filter(
            F.col("valid_time") >= timestamp_literal(min(state.newest, default=None))
        )
        self.recent.replace(
            keep_latest(retained_df, ["valid_time", "key"], "obs_id"),
            note=asdict(state),
        )

    def _states(
        self, readings_df: DataFrame, windows: dict[date, list[datetime]]
    ) -> DataFrame:
        """Build the initial states for each date's forecast from the rows loaded by that date."""
        input_times = [
            (day, bounds[1], time) for day, bounds in windows.items() for time in bounds
        ]
        schema = "day date, init_time timestamp_ntz, valid_time timestamp_ntz"
        input_times = broadcast_if_small(
            create_local_dataframe(self.spark, input_times, schema), len(input_times)
        )
        forecast_runs = F.array(
            [
                F.struct(F.lit(day), timestamp_literal(init_time))
                for day, (_, init_time) in windows.items()
            ]
        )
        point_runs_df = self.points.read().select(
            "*", F.inline(forecast_runs).alias("day", "init_time")
        )
        is_init_time = F.col("valid_time") == F.col("init_time")
        obs_ids = {
            "past": F.when(~is_init_time, F.col("obs_id")),
            "now": F.when(is_init_time, F.col("obs_id")),
        }
        agg_exprs = {
            f"{prefix}_{name}": F.max_by(name, obs_ids[prefix])
            for prefix in obs_ids
            for name in MODELLED_COLUMNS
        }
        null_count = sum(F.isnull(name).cast("int") for name in agg_exprs)
        agg_exprs |= {name: F.max_by(name, obs_ids["now"]) for name in STATIC_COLUMNS}
        return (
            readings_df.join(input_times, "valid_time")
            .unionByName(point_runs_df, allowMissingColumns=True)
            .filter("load_date <= day")
            .groupBy(F.col("day").alias("load_date"), "init_time", "key")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(coordinates_from_key() | {"filled_values": null_count})
            .fillna(0.0, list(agg_exprs))
        )

    def _forecasts(self, states_df: DataFrame) -> DataFrame:
        passthrough_cols = ["key", "load_date", "filled_values"]
        predictions_df = roll_out_points(
            states_df,
            {ComparisonModels.tuned: self.model},
            self.shape,
            passthrough_cols,
        )
        # IDs are derived from the date, point and step, so they are stable across reissues.
        base_id = (
            F.shiftleft(F.unix_date("load_date").cast("long"), 32) + series_from_key()
        )
        forecasts_df = as_forecast_rows(
            predictions_df, F.col("model_name"), passthrough_cols
        )
        return forecasts_df.withColumn(
            "forecast_id", base_id * self.shape.steps + F.col("step")
        )

    def result(self) -> DataFrame:
        return self.issued.read()


def _newest(df: DataFrame, window_size: int) -> list[tuple[date, list[datetime]]]:
    """Return each load date in ascending order with its latest ``window_size`` timestamps."""
    window_spec = Window.partitionBy("load_date").orderBy(F.desc("valid_time"))
    times_df = df.select("load_date", "valid_time").distinct()
    times_df = times_df.withColumn("age", F.row_number().over(window_spec)).filter(
        F.col("age") <= window_size
    )
    return sorted(
        times_df.groupBy("load_date").agg(F.collect_list("valid_time")).collect()
    )
