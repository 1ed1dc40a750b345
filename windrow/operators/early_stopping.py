"""Apply early stopping to the logged losses of many training runs at once.

Whether a loss counts as an improvement depends on earlier improvements, so each run's epochs are
folded in order. Each pass processes one bounded chunk of epochs per run. Only runs that have epochs
remaining and have not stopped need another pass.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.workspace import materialize

EPOCHS_PER_STRETCH = 65_536


def _improved_state(epoch: Column, loss: Column) -> Column:
    return F.struct(
        epoch.cast("int").alias("best_epoch"),
        loss.alias("best_val_loss"),
        F.lit(0).alias("waited"),
        F.lit(None).cast("int").alias("stop_epoch"),
        F.lit(0).alias("wasted_epochs"),
    )


def _update_state(patience: int, state: Column, logged: Column) -> Column:
    epoch = logged["epoch"]
    loss = logged["val_loss"]
    wait_count = state["waited"] + 1
    stopped_state = state.withField("wasted_epochs", state["wasted_epochs"] + 1)
    stop_epoch = F.when(wait_count >= patience, epoch)
    return (
        F.when(state["stop_epoch"].isNotNull(), stopped_state)
        .when(
            state["best_val_loss"] - loss > F.col("min_delta"),
            _improved_state(epoch, loss),
        )
        .otherwise(
            state.withField("waited", wait_count).withField("stop_epoch", stop_epoch)
        )
    )


def _fold_first_chunk(
    pending_chunks: DataFrame, key_cols: Sequence[str], patience: int
) -> DataFrame:
    """Fold each run's first pending chunk into its ``state``.

    The result also has the chunk index (``reached``) and the remaining epoch count (``later``).
    """
    first_chunks = pending_chunks.groupBy(*key_cols).agg(
        F.min("stretch").alias("reached"),
        F.min_by("history", "stretch").alias("history"),
        F.sum(F.size("history")).alias("epochs"),
        F.first("state").alias("state"),
    )
    state = F.aggregate("history", "state", partial(_update_state, patience))
    remaining_epochs = F.col("epochs") - F.size("history")
    return first_chunks.select(
        *key_cols, "reached", state.alias("state"), remaining_epochs.alias("later")
    )


def compute_stopping_states(
    epochs: DataFrame,
    run_cols: Sequence[str],
    patience: int,
    stretch: int = EPOCHS_PER_STRETCH,
) -> DataFrame:
    """Compute the final early-stopping state for each run and ``min_delta``.

    ``epochs`` holds a ``val_loss`` per ``epoch`` and is processed in chunks of ``stretch`` epochs.
    The result has the ``best_epoch`` and ``best_val_loss`` of the last improvement, the number of
    epochs ``waited`` since, the ``stop_epoch`` and the number of ``wasted_epochs`` after it.
    """
    key_cols = [*run_cols, "min_delta"]
    history = F.sort_array(F.collect_list(F.struct("epoch", "val_loss"))).alias(
        "history"
    )
    chunk_idx = F.floor(F.col("epoch") / stretch).alias("stretch")
    chunks = epochs.groupBy(*key_cols, chunk_idx).agg(history)
    pending_chunks = chunks.withColumn(
        "state", _improved_state(F.lit(None), F.lit(math.inf))
    )
    is_active = F.isnull("state.stop_epoch") & (F.col("later") > 0)
    finished_dfs = []
    while True:
        states = materialize(_fold_first_chunk(pending_chunks, key_cols, patience))
        finished_dfs.append(
            states.filter(~is_active).select(*key_cols, "state.*", "later")
        )
        if states.filter(is_active).isEmpty():
            break
        pending_chunks = chunks.join(states.filter(is_active), key_cols).filter(
            "stretch > reached"
        )
    final_cols = {
        "best_val_loss": F.when(F.isnotnull("best_epoch"), F.col("best_val_loss")),
        "wasted_epochs": F.col("wasted_epochs") + F.col("later"),
    }
    return reduce(DataFrame.union, finished_dfs).withColumns(final_cols).drop("later")
