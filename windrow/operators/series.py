"""Compute sliding windows over long series with a single shuffle.

A series is partitioned into blocks of consecutive window starts. Each block also includes the
``reach`` positions after its last start, so all its windows can be read from one short array per
value column, ``<name>_block``. On average a value is shuffled just over once, not once per window
that uses it, and no group has more than ``block_size + reach`` entries, regardless of series length.

Rows, blocks and windows all have a ``key`` (see :mod:`windrow.functions.keys`); for a block or a
window it identifies the first position. Window rows reference their block's arrays. Select values
with :func:`value_at_offset` before the next shuffle to avoid copying the arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import position_from_key
from windrow.operators.time_axis import Split, TimeAxis
from windrow.workspace import broadcast_if_small, counted

BLOCK_SIZE = 256

# For broadcast size estimates, this many numeric array elements count as one narrow row.
_NUMBERS_PER_ROW = 12


def collect_slots(
    entries: DataFrame,
    values: Sequence[str],
    fill: Column | float | None = None,
    within: Sequence[str] = (),
    constant_columns: Sequence[str] = (),
) -> DataFrame:
    """Collect each row's ``slot`` and ``values`` into an array ``found`` per ``key`` and ``within``.

    A group has a fixed number of slots and uses each at most once. Null values become ``fill``. A
    row with a null slot is a placeholder that creates its group and can supply ``constant_columns``.
    """
    group_keys = ["key", *within]
    filled_values_sql = ", ".join(
        f"coalesce({name}, fill) AS {name}" for name in values
    )
    collect_expr = F.expr(
        f"collect_list(if(slot IS NULL, NULL, struct(slot, {filled_values_sql}))) AS found"
    )
    # Partial aggregation would not reduce the data, so shuffle the raw rows and sort them only once.
    return (
        entries.selectExpr(*group_keys, "slot", *values, *constant_columns)
        .repartition(*group_keys)
        .withColumn("fill", F.lit(fill))
        .groupBy(group_keys)
        .agg(collect_expr, *(F.max(name).alias(name) for name in constant_columns))
    )


def pad_slots(
    collected: DataFrame,
    values: Sequence[str],
    length: Column,
    fill: Column | float | None = None,
) -> DataFrame:
    """Expand ``found`` into a dense ``slots`` array of size ``length``, padded with ``fill``."""
    passthrough_columns = [name for name in collected.columns if name != "found"]
    padding_sql = f"arrays_zip(slot, {', '.join(values)})"
    return (
        collected.withColumn(
            "slot", F.array_except(F.sequence(F.lit(0), length - 1), "found.slot")
        )
        .withColumns(dict.fromkeys(values, F.array_repeat(F.lit(fill), F.size("slot"))))
        .selectExpr(
            *passthrough_columns, f"sort_array(concat(found, {padding_sql})) AS slots"
        )
    )


def _replicate_to_blocks(rows: DataFrame, reach: int, block_size: int) -> DataFrame:
    """Replicate each row to every block that covers its ``offset`` in the series."""
    block_shifts = range(0, block_size + reach, block_size)
    slots_sql = ", ".join(
        f"int(offset % {block_size}) + {shift}" for shift in block_shifts
    )
    # An inner explode would push a copy of all this arithmetic down to the scan as a filter.
    return (
        rows.selectExpr("*", f"explode_outer(array({slots_sql})) AS slot")
        .filter(f"slot < {block_size + reach} AND slot <= offset")
        .withColumn("key", F.expr("key - slot"))
    )


def _generate_all_blocks(
    members: DataFrame, splits: Sequence[Split], span: int, block_size: int
) -> DataFrame:
    starts_sql = ", ".join(
        f"sequence({split.start}, {split.start + split.windows(span) - 1}, {block_size})"
        for split in splits
        if split.windows(span)
    )
    if not starts_sql:
        return members.limit(0)
    blocks = members.selectExpr("*", f"explode(concat({starts_sql})) AS start")
    return blocks.withColumn("key", F.expr("key + start"))


def _slots_to_arrays(blocks: DataFrame, values: Sequence[str]) -> DataFrame:
    array_exprs = (f"slots.{name} AS {name}_block" for name in values)
    return blocks.selectExpr("* EXCEPT (slots)", *array_exprs)


def build_unbounded_blocks(
    rows: DataFrame, values: Sequence[str], reach: int, within: Sequence[str] = ()
) -> DataFrame:
    """Build the blocks covering ``rows``, with a window per position and null for missing values."""
    entries = _replicate_to_blocks(
        rows.withColumn("offset", position_from_key()), reach, BLOCK_SIZE
    )
    blocks = pad_slots(
        collect_slots(entries, values, within=within), values, F.lit(BLOCK_SIZE + reach)
    )
    window_columns = {"first_window": position_from_key(), "windows": F.lit(BLOCK_SIZE)}
    return _slots_to_arrays(blocks, values).withColumns(window_columns)


def build_split_blocks(
    rows: DataFrame,
    axis: TimeAxis,
    values: Sequence[str],
    splits: Sequence[str],
    span: int,
    *,
    reach: int | None = None,
    within: Sequence[str] = (),
    members: DataFrame | None = None,
    fill: Column | float | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build blocks per series and ``split``. Rows must be unique by ``key`` and ``within``.

    A block has ``windows`` windows, starting at ``first_window``. A window exists if the ``span``
    positions after its start lie in its split. It can look ahead ``reach`` positions (at least
    ``span``); missing values and positions past the end of the split are set to ``fill``.

    Series listed in ``members`` get every block, along with any other columns of ``members``.
    For other series, blocks with no rows are omitted.
    """
    reach = reach or span
    split_position = axis.in_split()
    window_count = axis.window_count(span, splits)
    split_columns = {
        "split": split_position["split"],
        "offset": split_position["split_pos"],
        "in_split": window_count,
    }

    def with_split_columns(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("t_pos", position_from_key())
            .withColumns(split_columns)
            .drop("t_pos")
        )

    entries = _replicate_to_blocks(with_split_columns(rows), reach, block_size).filter(
        "offset - slot < in_split"
    )
    constant_columns = []
    if members is not None:
        constant_columns = [
            name for name in members.columns if name not in ("key", *within)
        ]
        placeholders = _generate_all_blocks(
            members, [axis.splits[name] for name in splits], span, block_size
        )
        entries = entries.unionByName(placeholders, allowMissingColumns=True)
    collected = with_split_columns(
        collect_slots(entries, values, fill, within, constant_columns)
    ).selectExpr(
        "* EXCEPT (offset, in_split)",
        "offset AS first_window",
        f"int(least(in_split - offset, {block_size})) AS windows",
    )
    return _slots_to_arrays(
        pad_slots(collected, values, F.col("windows") + reach, fill), values
    )


def explode_windows(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per window, numbered by ``window_idx``."""
    windows = blocks.selectExpr(
        "*", "explode_outer(sequence(0, windows - 1)) AS start_slot"
    )
    return windows.selectExpr(
        "* EXCEPT (key)",
        "key + start_slot AS key",
        "int(first_window + start_slot) AS window_idx",
    )


def materialize_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize numeric blocks; return them both unhinted and with a broadcast hint if small."""
    size_exprs = (f"size({name})" for name in blocks.columns if name.endswith("_block"))
    materialized, estimated_elements = counted(
        blocks, " + ".join([str(_NUMBERS_PER_ROW), *size_exprs])
    )
    return materialized, broadcast_if_small(
        materialized, estimated_elements // _NUMBERS_PER_ROW
    )


def join_windows(
    rows: DataFrame, blocks: DataFrame, start: int = 0, offset: int = 0
) -> DataFrame:
    """Join each row to the window that has the row's ``key`` at ``offset``; drop unmatched rows.

    The windows of ``blocks`` are numbered from position ``start``, such as the start of a split.
    """
    window_idx = (position_from_key() - (start + offset)).cast("int")
    return (
        rows.withColumn("window_idx", window_idx)
        .withColumn("start_slot", F.expr(f"zeroifnull(pmod(window_idx, {BLOCK_SIZE}))"))
        .withColumn("key", F.expr(f"key - {offset} - start_slot"))
        .join(blocks, "key")
        .filter("start_slot < windows")
        .withColumn("key", F.expr("key + start_slot"))
    )


def value_at_offset(name: str, offset: int | str) -> Column:
    """Return the value of ``name`` at ``offset`` (an int or SQL expression) from the window start."""
    return F.expr(f"get({name}_block, start_slot + {offset})")


def values_at_offsets(name: str, offsets: range) -> Column:
    """Return the values of ``name`` at the given offsets as an array."""
    if offsets.step == 1:
        return F.expr(
            f"slice({name}_block, start_slot + {offsets.start + 1}, {len(offsets)})"
        )
    return F.array(*(value_at_offset(name, offset) for offset in offsets))
