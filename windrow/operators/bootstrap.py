"""Bootstrap confidence intervals, resampling over forecast initialization times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import month_number
from windrow.operators.numbering import (
    expand_over_positions,
    explode_range,
    number_by_ranges,
)
from windrow.workspace import materialize

# Round off floating-point noise that depends on summation order.
_ROUNDING_DECIMALS = 12


def bootstrap_gain_intervals(
    gains: DataFrame, confidence: float, n_resamples: int, seed: int
) -> DataFrame:
    """Compute each step's mean ``gain`` over initialization times, with a percentile interval.

    Each draw selects an initialization time by hashing its index, so the result is independent of
    partitioning and retries. Resamples are aggregated as they are drawn and never materialized.
    """
    gains = materialize(gains)
    month = month_number(F.col("init_time"))
    indexed_gains = number_by_ranges(gains, "pick", ["init_time"], month, ["step"])
    step_stats = gains.groupBy("step").agg(
        F.count("*").alias("starts"), F.avg("gain").alias("mean")
    )
    tail_prob = (1 - confidence) / 2
    bounds = (
        expand_over_positions(
            step_stats.select("step", "starts"), "resample", n_resamples
        )
        .withColumn("draw", explode_range(1, F.col("starts")))
        .withColumn(
            "pick",
            F.pmod(F.xxhash64(F.lit(seed), "step", "resample", "draw"), "starts"),
        )
        .join(indexed_gains, ["step", "pick"])
        .groupBy("step", "resample")
        .agg(F.avg("gain").alias("gain"))
        .groupBy("step")
        .agg(F.percentile("gain", [tail_prob, 1 - tail_prob]).alias("bounds"))
    )
    low, high = F.get("bounds", 0), F.get("bounds", 1)
    estimates = {"mean_gain": F.col("mean"), "gain_low": low, "gain_high": high}
    return step_stats.join(bounds, "step").select(
        "step",
        "starts",
        *(
            F.round(value, _ROUNDING_DECIMALS).alias(name)
            for name, value in estimates.items()
        ),
    )
