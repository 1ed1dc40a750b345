"""Summarize stored test results into chart data and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.naming import file_name
from windrow.functions.scores import skill
from windrow.operators.dedup import keep_latest
from windrow.operators.evaluation import SCORE_COLUMNS, step_summary
from windrow.operators.numbering import number_by_ranges, with_sorted_ranges
from windrow.sources.result_files import filter_result_files, parse_result_lines
from windrow.sources.text_files import format_csv_line

SKILL_COLUMNS = ("skill_vs_persist", "skill_vs_base")
CHART_COLUMNS = (
    "step",
    "file_id",
    "horizon",
    *SCORE_COLUMNS,
    *SKILL_COLUMNS,
    "axis_min",
    "axis_max",
)

# Axis padding above and below the skill curves, in percentage points.
AXIS_MARGIN = 10
# Whiskers extend up to this many interquartile ranges, plus a tolerance for floating-point error.
WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_RANKING_DECIMALS = 6


def build_latest_charts(files: DataFrame) -> DataFrame:
    """Compute step means, skill scores and axis bounds from each experiment's latest result file."""
    latest_files = keep_latest(
        filter_result_files(files), ["experiment_id"], "modified_at", "file_id"
    )
    experiment_window = Window.partitionBy("experiment_id")
    step_scores = step_summary(
        parse_result_lines(latest_files, SCORE_COLUMNS),
        "experiment_id",
        "file_id",
        "file_path",
    )
    return step_scores.withColumns(
        {
            "horizon": F.concat("step", F.lit("h")),
            "axis_min": F.min(F.least(*SKILL_COLUMNS)).over(experiment_window)
            - AXIS_MARGIN,
            "axis_max": F.max(F.greatest(*SKILL_COLUMNS)).over(experiment_window)
            + AXIS_MARGIN,
        }
    ).select("experiment_id", *CHART_COLUMNS, "file_path")


def render_chart_csvs(charts: DataFrame) -> DataFrame:
    """Render each chart as a CSV file named after its result file, which bounds its line count."""
    path = F.concat_ws(
        "/", "experiment_id", F.lit("charts"), file_name(F.col("file_path"))
    )
    lines = F.sort_array(
        F.collect_list(F.struct("step", format_csv_line(CHART_COLUMNS).alias("line")))
    )
    text = F.concat_ws("\n", F.lit(",".join(CHART_COLUMNS)), lines["line"], F.lit(""))
    return charts.groupBy(path.alias("file_path")).agg(text.alias("text"))


def experiments_without_results(files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the ids in ``experiments`` that have no result file."""
    experiment_ids = experiments.select("experiment_id").distinct()
    return experiment_ids.join(filter_result_files(files), "experiment_id", "left_anti")


def compute_box_plot_stats(files: DataFrame, score_column: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outliers of ``score_column`` per result file and step.

    A group's values all come from one input row, so sorting them needs no more memory than that row.
    """
    values = F.col("values")
    q1 = F.col("q1")
    q3 = F.col("q3")

    def quantile(probability: float) -> Column:
        position = probability * (F.size(values) - 1)
        lower, upper = (
            F.get(values, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    fence_distance = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    lower_fence = q1 - fence_distance - _FENCE_TOLERANCE
    upper_fence = q3 + fence_distance + _FENCE_TOLERANCE
    return (
        parse_result_lines(files, [score_column])
        .groupBy("file_id", "step")
        .agg(F.sort_array(F.collect_list(score_column)).alias("values"))
        .filter(F.size(values) > 0)
        .withColumns(
            {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}
        )
        .withColumn(
            "inside",
            F.filter(values, lambda value: value.between(lower_fence, upper_fence)),
        )
        .select(
            "file_id",
            "step",
            F.size(values).cast("long").alias("batches"),
            q1,
            "median",
            q3,
            F.least(F.array_min("inside"), q1).alias("whisker_low"),
            F.greatest(F.array_max("inside"), q3).alias("whisker_high"),
            (F.size(values) - F.size("inside")).cast("long").alias("outliers"),
        )
    )


def rank_by_skill(files: DataFrame) -> DataFrame:
    """Rank result files at each step by skill over persistence, overall and per experiment.

    There are only a dozen steps, so each is ranked in sorted ranges rather than in a single task.
    """
    score_columns = ["rmse_tuned", "rmse_persist"]
    skill_scores = (
        parse_result_lines(files, score_columns)
        .groupBy("file_id", "step", "experiment_id")
        .agg(*(F.avg(name).alias(name) for name in score_columns))
        .withColumn("skill", skill(*score_columns))
        .filter(F.isnotnull("skill"))
    )
    sort_order = [F.round("skill", _RANKING_DECIMALS).desc(), "file_id"]
    ranked = with_sorted_ranges(skill_scores, ["step", *sort_order])
    rank_partitions = {
        "overall_place": ["step"],
        "experiment_place": ["step", "experiment_id"],
    }
    for rank_column, partition_columns in rank_partitions.items():
        ranked = number_by_ranges(
            ranked, rank_column, sort_order, F.col("range_id"), partition_columns
        )
    return ranked.select(
        *skill_scores.columns,
        *((F.col(name) + 1).alias(name) for name in rank_partitions)
    )
