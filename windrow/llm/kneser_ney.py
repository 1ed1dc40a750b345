"""Byte-level interpolated Kneser-Ney models of the words in two classes of text.

A word's probability is the product over its bytes and end-of-word marker, each conditioned on up
to ``ORDER - 1`` preceding bytes in the word. The highest-order n-grams are counted per class. The
discounted probability mass goes to lower-order n-grams, whose continuation counts both classes
share. An expression that is rare in both classes therefore scores similarly in both, and an unseen
inflection inherits the evidence of its stem.

Each n-gram is packed into one integer, with its last byte least significant. Several model pairs
are fitted together: column ``2 * m + c`` of a table is class ``c`` of pair ``m``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import (
    texts_to_bytes,
    concat_ranges,
    split_text_batches,
    tokenize_words,
)
from windrow.workspace import materialize_as_parquet

ORDER = 7
BATCH_BYTES = 1 << 21
_END_OF_WORD = 1


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts`` and the distinct (text index, word index) pairs.

    Counting each word once per text prevents repetitive texts from dominating the counts.
    """
    words, offsets = tokenize_words(texts)
    encoded = words.dictionary_encode()
    text_idx = np.arange(len(texts)).repeat(np.diff(offsets))
    pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct highest-order n-grams and the (word index, n-gram index) pairs."""
    data, offsets = texts_to_bytes(words)
    symbols = np.pad(np.insert(data, offsets[1:], _END_OF_WORD), (ORDER - 1, 0))
    lengths = np.diff(offsets) + 1
    ngrams = np.zeros(lengths.sum(), np.int64)
    for shift in range(ORDER):
        ngrams = ngrams << 8 | symbols[shift : shift + len(ngrams)]
    ngram_lengths = np.minimum(concat_ranges(np.ones_like(lengths), lengths), ORDER)
    ngram_idx, distinct_ngrams = pd.factorize(ngrams & ((1 << 8 * ngram_lengths) - 1))
    return distinct_ngrams, np.arange(len(words)).repeat(lengths), ngram_idx


def _sum_by_group(
    group_idx: np.ndarray, values: np.ndarray, row_idx: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows ``values[row_idx]``, grouped by ``group_idx``."""
    return np.column_stack(
        [np.bincount(group_idx, column[row_idx], num_groups) for column in values.T]
    )


@dataclass(frozen=True)
class _Table:
    """Lookup table of numeric rows by key. The last row holds the default for missing keys."""

    keys: pd.Index
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray, default: float) -> "_Table":
        keys, first_idx = np.unique(keys, return_index=True)
        return cls(
            pd.Index(keys),
            np.pad(rows[first_idx], ((0, 1), (0, 0)), constant_values=default),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self.rows[self.keys.get_indexer(keys)]

    def only(self, columns: slice) -> "_Table":
        return _Table(self.keys, self.rows[:, columns].copy())


@dataclass(frozen=True)
class LanguageModels:
    """Discounted probabilities and context backoff weights for each n-gram order."""

    levels: tuple[tuple[_Table, _Table], ...]

    def pair(self, index: int) -> "LanguageModels":
        """Return only the model pair at ``index``."""
        columns = slice(2 * index, 2 * index + 2)
        return LanguageModels(
            tuple(
                (probs.only(columns), backoffs.only(columns))
                for probs, backoffs in self.levels
            )
        )

    def probabilities(self, ngrams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, under each model."""
        if length == 0:
            return np.full((len(ngrams), 1), 1 / 256)
        discounted_probs, backoffs = self.levels[length - 1]
        suffix_idx, suffixes = pd.factorize(ngrams & ((1 << 8 * (length - 1)) - 1))
        lower_order_probs = self.probabilities(suffixes, length - 1)[suffix_idx]
        return (
            discounted_probs.find(ngrams)
            + backoffs.find(ngrams >> 8) * lower_order_probs
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-probability of each word under each model."""
        ngrams, word_idx, ngram_idx = _extract_ngrams(words)
        return _sum_by_group(
            word_idx, np.log(self.probabilities(ngrams)), ngram_idx, len(words)
        )


def _count(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, BATCH_BYTES):
        vocab, text_idx, vocab_idx = distinct_words(batch["text"])
        train_mask = (
            batch["trains"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(names))
        )
        ngrams, word_idx, ngram_idx = _extract_ngrams(vocab)
        counts = _sum_by_group(
            ngram_idx,
            _sum_by_group(vocab_idx, train_mask, text_idx, len(vocab)),
            word_idx,
            len(ngrams),
        )
        yield pa.record_batch(
            {"gram": ngrams} | dict(zip(names, counts.T.astype(np.int32)))
        )


def _continuation_counts(ngram_counts: DataFrame, names: list[str]) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram in either class of a pair."""
    pair_cols = {
        f"seen{index}": names[2 * index :][:2] for index in range(len(names) // 2)
    }
    suffix_expr = "gram & (shiftleft(1L, 8 * length) - 1) AS gram"
    seen_exprs = [
        f"int({first} + {second} > 0) AS {name}"
        for name, (first, second) in pair_cols.items()
    ]
    return (
        ngram_counts.withColumn("length", F.explode(F.sequence(F.lit(2), F.lit(ORDER))))
        .selectExpr("length", suffix_expr, *seen_exprs)
        .groupBy("length", "gram")
        .agg(*(F.max(name).alias(name) for name in pair_cols))
        .withColumn("length", F.col("length") - 1)
        .selectExpr("length", suffix_expr, *pair_cols)
        .groupBy("length", "gram")
        .agg(
            *(
                F.sum(seen_col).alias(name)
                for seen_col, count_cols in pair_cols.items()
                for name in count_cols
            )
        )
    )


def fit_language_models(
    texts: DataFrame, num_pairs: int, discount: float, max_grams: int
) -> LanguageModels:
    """Fit model pairs on the ``text`` column. ``trains`` flags the models that each row trains.

    N-grams seen at most ``discount`` times need no entry. Above ``max_grams`` entries, the rarest
    contexts are pruned and back off entirely, which bounds the data collected to the driver and
    sent to tasks.
    """
    names = [f"count{index}" for index in range(2 * num_pairs)]
    schema = ", ".join(["gram long", *(f"{name} int" for name in names)])
    partial_counts = texts.select("text", "trains").mapInArrow(
        partial(_count, names=names), schema
    )
    ngram_counts = materialize_as_parquet(
        partial_counts.groupBy("gram").agg(*(F.sum(name).alias(name) for name in names))
    )
    ngrams = ngram_counts.withColumn("length", F.lit(ORDER))
    ngrams = ngrams.unionByName(
        materialize_as_parquet(_continuation_counts(ngram_counts, names))
    )

    # Each context's window partition has at most 256 rows.
    context_window = Window.partitionBy("length", F.shiftright("gram", 8))
    discounted_probs, backoffs, totals = [], [], []
    for name in names:
        total = F.sum(name).over(context_window)
        applied_discount = F.least(name, F.lit(float(discount)))
        discounted_probs.append(
            F.zeroifnull(F.try_divide(F.col(name) - applied_discount, total))
        )
        backoffs.append(
            F.coalesce(
                F.try_divide(F.sum(applied_discount).over(context_window), total),
                F.lit(1.0),
            )
        )
        totals.append(total)
    entries = ngrams.select(
        "length",
        "gram",
        F.array(*discounted_probs, *backoffs).cast("array<float>").alias("numbers"),
        F.greatest(*totals).alias("support"),
        F.greatest(*names).alias("count"),
    )
    entries = materialize_as_parquet(
        entries.where(F.col("count") > discount).drop("count")
    )
    if entries.count() > max_grams:
        top_supports = (
            entries.select("support").orderBy(F.desc("support")).limit(max_grams + 1)
        )
        entries = entries.where(
            F.col("support") > top_supports.agg(F.min("support")).first()[0]
        )

    table = entries.drop("support").toArrow()
    length = table["length"].to_numpy()
    ngram_keys = table["gram"].to_numpy()
    params = (
        table["numbers"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, len(names))
    )
    levels = []
    for mask in (length == n for n in range(1, ORDER + 1)):
        prob_table = _Table.of(ngram_keys[mask], params[mask, 0], 0.0)
        levels.append(
            (prob_table, _Table.of(ngram_keys[mask] >> 8, params[mask, 1], 1.0))
        )
    return LanguageModels(tuple(levels))
