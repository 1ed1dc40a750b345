"""Change detection for upserts into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.workspace import broadcast_if_small


def classify_changes(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows as they would be upserted, with ``outcome`` and ``old`` values.

    Keys must be unique on both sides. Incoming values overwrite existing ones, even when null, and
    the other existing columns are preserved. ``outcome`` is inserted, updated or unchanged.
    """
    value_cols = [name for name in incoming.columns if name not in key_cols]
    preserved_cols = [name for name in existing.columns if name not in incoming.columns]
    old_rows = existing.select(
        *key_cols, *preserved_cols, F.struct(*value_cols).alias("old")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old").eqNullSafe(F.struct(*value_cols)), "unchanged")
        .otherwise("updated")
    )
    return incoming.join(old_rows, list(key_cols), "left").withColumn(
        "outcome", outcome
    )


def filter_changes_to_write(changes: DataFrame) -> DataFrame:
    """Return only the inserted and updated rows."""
    return changes.filter(F.col("outcome") != "unchanged")


def with_outcomes(
    merged: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``outcome`` and ``old`` to the merged table, marking rows not in ``changes`` as kept."""
    outcomes = broadcast_if_small(
        changes.select(*key_cols, "old", "outcome"), changes.count()
    )
    return merged.join(outcomes, list(key_cols), "left").fillna({"outcome": "kept"})
