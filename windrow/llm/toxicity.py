"""Toxicity scoring with two class-conditional Kneser-Ney language models.

A text's *margin* is its per-word log-likelihood ratio between the toxic and non-toxic models. Even
toxic text is mostly ordinary language, so the toxic model is a mixture that gives a small weight
to the toxic class and the rest to the non-toxic class. Otherwise, estimation noise on common words
would outweigh the signal from the few informative ones.

Words are deduplicated within each chunk of a text. This limits the effect of a local burst of one
unusual word, while a word that recurs throughout has the same weight in long and short texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    lengths_to_offsets,
    split_text_batches,
    iter_text_slices,
    tokenize_words,
)
from windrow.llm.documents import text_or_empty
from windrow.llm.kneser_ney import BATCH_BYTES, LanguageModels, fit_language_models
from windrow.workspace import broadcast_if_small, materialize_as_parquet

OWN_WORD_SHARE = 0.01
# Neutral pseudo-count added to each text's length so one unusual word cannot dominate a short text.
PRIOR_WORDS = 20
MAX_CHUNK_WORDS = 300
_FOLDS = 3


def _distinct_words_per_chunk(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the text index and word id of each distinct word in each chunk.

    Each text is split evenly into the fewest chunks of at most ``MAX_CHUNK_WORDS`` words.
    """
    words, offsets = tokenize_words(texts)
    encoded = words.dictionary_encode()
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // MAX_CHUNK_WORDS)
    row_indices = np.arange(len(texts))
    text_idx = row_indices.repeat(lengths)
    chunk_idx = (
        (np.arange(len(words)) - offsets[text_idx])
        * chunk_counts[text_idx]
        // lengths[text_idx]
    )
    pairs = np.sort(
        (lengths_to_offsets(chunk_counts)[text_idx] + chunk_idx) << 32
        | encoded.indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        encoded.dictionary,
        row_indices.repeat(chunk_counts)[pairs >> 32],
        pairs & 0xFFFFFFFF,
    )


def compute_margins(models: LanguageModels, texts: pa.Array) -> np.ndarray:
    """Compute each text's margin under each model pair, or NaN for a text without words."""
    vocabulary, text_idx, word_ids = _distinct_words_per_chunk(texts)
    log_likelihoods = models.log_likelihoods(vocabulary)
    non_toxic_ll = log_likelihoods[:, 0::2]
    toxic_ll = log_likelihoods[:, 1::2]
    mixture_ll = np.logaddexp(
        non_toxic_ll + np.log1p(-OWN_WORD_SHARE), toxic_ll + np.log(OWN_WORD_SHARE)
    )
    sums = [
        np.bincount(text_idx, log_ratios[word_ids], len(texts))
        for log_ratios in (mixture_ll - non_toxic_ll).T
    ]
    lengths = np.bincount(text_idx, minlength=len(texts))[:, None]
    return np.where(
        lengths > 0, np.column_stack(sums) / (lengths + PRIOR_WORDS), np.nan
    )


def _log_transform_margin(margins: np.ndarray) -> np.ndarray:
    """Subtract the lowest possible margin and take the logarithm to compress the upper tail."""
    return np.log(margins - np.log1p(-OWN_WORD_SHARE))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def _calibrate(raw_scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return its slope and intercept. Smoothed targets keep both finite."""
    num_positives = is_toxic.sum()
    num_negatives = (~is_toxic).sum()
    if not num_positives:
        return 0.0, -np.inf
    targets = np.where(
        is_toxic, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.column_stack(
        [raw_scores - raw_scores.mean(), np.ones(len(raw_scores))]
    )
    ridge = np.diag([1e-2, 1e-9])
    weights = np.zeros(2)
    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        weights -= (
            np.linalg.solve(hessian, features.T @ (probs - targets) + ridge @ weights)
            / 2
        )
    slope = max(0.0, weights[0])
    return slope, weights[1] - slope * raw_scores.mean()


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of language models and the calibration that maps their margin to log-odds."""

    models: LanguageModels
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        margins = np.empty(len(texts))
        for row_slice in iter_text_slices(texts, BATCH_BYTES):
            margins[row_slice] = compute_margins(self.models, texts[row_slice])[:, 0]
        logits = (
            self.slope * _log_transform_margin(np.nan_to_num(margins)) + self.intercept
        )
        return np.where(np.isnan(margins), 0.0, _logistic(logits))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _held_out_margins(
    batches: Iterator[pa.RecordBatch], models: LanguageModels
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, BATCH_BYTES // 2):
        margins = compute_margins(models, batch["text"])[
            np.arange(len(batch)), batch["fold"].to_numpy()
        ]
        yield pa.record_batch({"margin": margins, "toxic": batch["toxic"]})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_grams: int = 600_000,
    discount: float = 3.0,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_documents`` labelled documents are sampled by a hash of their id, and the models
    hold at most ``max_grams`` n-grams. Label rows with a null id or label are ignored. Duplicate
    ids are reduced to their maximum label and maximum text. With no toxic examples, all scores are 0.

    Margins are calibrated on held-out texts using three-fold cross-validation, with all folds
    fitted in the same pass. The discount is higher than is usual for prediction, so that n-grams
    shared by chance between a few documents are not treated as evidence.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", _valid_utf8_text().alias("text"))
    sample = texts.join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
    sample = materialize_as_parquet(
        sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    sample = sample.selectExpr(
        "text", "toxic", f"pmod(xxhash64(text), {_FOLDS}) AS fold"
    )

    # Model pair m holds out fold m. The last pair trains on all folds and becomes the final model.
    training_filters = [
        (F.col("fold") != pair_idx) & (F.col("toxic") == is_toxic)
        for pair_idx in range(_FOLDS + 1)
        for is_toxic in (False, True)
    ]
    models = fit_language_models(
        sample.withColumn("trains", F.array(training_filters)),
        _FOLDS + 1,
        discount,
        max_grams,
    )
    score_batches = partial(_held_out_margins, models=models)
    held_out = (
        sample.mapInArrow(score_batches, "margin double, toxic boolean")
        .dropna()
        .toArrow()
    )
    calibration = _calibrate(
        _log_transform_margin(held_out["margin"].to_numpy()),
        held_out["toxic"].to_numpy(),
    )
    return ToxicityModel(models.pair(_FOLDS), *calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 without a shuffle. Null and wordless texts score 0.

    The score depends only on the text, so identical texts get the same score regardless of other
    columns.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return docs.withColumn(
        "toxicity", toxicity.asNondeterministic()(_valid_utf8_text())
    )
