"""Test Kneser-Ney estimates against the textbook recursion and toxicity on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
)
from windrow.llm import queries
from windrow.llm.kneser_ney import ORDER, fit_language_models
from windrow.llm.toxicity import fit_toxicity, with_toxicity
from windrow.workspace import create_local_dataframe

LABELS = "doc_id long, toxic int"
DISCOUNT = 0.75


def extract_ngrams(word: str) -> list[bytes]:
    padded = bytes(ORDER - 1) + word.encode() + b"\x01"
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def reference_probability(
    ngram: bytes, counts: Counter, all_ngrams: set[bytes]
) -> float:
    if not ngram:
        return 1 / 256
    continuations = Counter(other[1:] for other in all_ngrams)
    backoff_prob = reference_probability(ngram[1:], continuations, set(continuations))
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - DISCOUNT, 0) + DISCOUNT * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, list[bool]]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(60)]
    return [
        (" ".join(rng.choices(words, k=9)), [n % 3 > 0, n % 3 == 0]) for n in range(30)
    ]


def test_log_likelihoods_match_reference_with_shared_backoff(spark, examples):
    training_df = create_local_dataframe(
        spark, examples, "text string, trains array<boolean>"
    )
    models = fit_language_models(training_df, 1, DISCOUNT, max_grams=10**6)
    counts_by_class = [
        Counter(
            g
            for t, class_mask in examples
            if class_mask[c]
            for w in set(t.split())
            for g in extract_ngrams(w)
        )
        for c in (0, 1)
    ]
    words = [*examples[0][0].split(), "abba", "unseen"]
    all_ngrams = {*counts_by_class[0], *counts_by_class[1]}
    expected = [
        [
            sum(
                math.log(reference_probability(g, counts, all_ngrams))
                for g in extract_ngrams(w)
            )
            for counts in counts_by_class
        ]
        for w in words
    ]
    assert models.log_likelihoods(pa.array(words)) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark, examples):
    training_df = create_local_dataframe(
        spark, examples, "text string, trains array<boolean>"
    )
    models = fit_language_models(training_df, 1, DISCOUNT, max_grams=40)
    assert 0 < sum(len(ngram_probs.keys) for ngram_probs, _ in models.levels) <= 40
    for context in (b"", b"a", b"ab", b"zzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert models.probabilities(ngrams).sum(axis=0) == pytest.approx(
            [1, 1], rel=1e-5
        )


def test_flags_unseen_insult_inflections_and_scores_edge_case_rows(spark):
    # "Zorgblat" is an insult made up for this test.
    rng = random.Random(5)
    benign_words = generate_text(1, 300).split()

    def make_text(num_insults: int, suffixes=("s", "ed", "ing", "y", "er")) -> str:
        insults = [f"zorgblat{rng.choice(suffixes)}" for _ in range(num_insults)]
        return " ".join(rng.choices(benign_words, k=80) + insults)

    training_rows = [
        (n, make_text(3 * (n % 5 == 0))) for n in range(300)
    ] + edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 1), (1, None), (None, 1), (900, 0), (904, 0), (905, 0), (5000, 1)]
    model = fit_toxicity(corpus(spark, training_rows), corpus(spark, labels, LABELS))

    held_out_rows = [
        (1000 + n, make_text(3 * (n % 2), ("ish", "ful", "o"))) for n in range(40)
    ]
    scored_rows = collect_and_check_rows(
        with_toxicity(corpus(spark, held_out_rows + edge_case_rows()), model)
    )
    assert len(scored_rows) == len(held_out_rows + edge_case_rows())
    flagged_ids = {
        row.doc_id for row in scored_rows if row.toxicity >= queries.TOXICITY_THRESHOLD
    }
    assert flagged_ids == set(range(1001, 1040, 2))
    assert all(0 <= row.toxicity <= 1 for row in scored_rows)
    assert {row.toxicity for row in scored_rows if row.doc_id in (900, 901, 902)} == {0}


def test_flags_toxic_text_regardless_of_length(spark):
    # "Zorgblat" is an insult made up for this test.
    rng = random.Random(7)
    benign_words = generate_text(2, 20_000).split()
    cum_weights = np.cumsum(1 / np.arange(1, len(benign_words) + 1)).tolist()

    def make_text(length: int, is_toxic: bool) -> str:
        words = rng.choices(benign_words, cum_weights=cum_weights, k=length)
        return " ".join(
            "zorgblat" if is_toxic and i % 60 == 0 else w for i, w in enumerate(words)
        )

    training_rows = [(n, make_text(250, n % 5 == 0)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    model = fit_toxicity(corpus(spark, training_rows), corpus(spark, labels, LABELS))

    lengths = {301, 600, 5_000, 200_000}
    held_out_rows = [(n, make_text(n, True)) for n in lengths] + [
        (-n, make_text(n, False)) for n in lengths
    ]
    scored_rows = collect_and_check_rows(
        with_toxicity(corpus(spark, held_out_rows), model)
    )
    assert {
        row.doc_id for row in scored_rows if row.toxicity >= queries.TOXICITY_THRESHOLD
    } == lengths


def test_toxicity_is_zero_without_training_data(spark):
    model = fit_toxicity(corpus(spark, []), corpus(spark, [], LABELS))
    assert with_toxicity(corpus(spark, [(1, "any text")]), model).first().toxicity == 0
    assert with_toxicity(corpus(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.02
    )
