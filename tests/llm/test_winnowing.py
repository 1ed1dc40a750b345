"""Test winnowing against a brute-force reference that hashes every k-gram and scans every window."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm.documents import WORD_PATTERN
from windrow.llm.winnowing import (
    CHARACTER_PATTERN,
    format_fingerprint,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from windrow.workspace import create_local_dataframe


def reference_winnow(
    text: str | None, k: int, window: int, token_pattern: str
) -> list[tuple]:
    tokens = re.findall(token_pattern, (text or "").lower(), re.ASCII)
    tokens = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    if not tokens:
        return []
    hashes = []
    for start in range(max(1, len(tokens) - k + 1)):
        kgram_hash = 0
        for token_hash in (tokens[start : start + k] + [0] * k)[:k]:
            kgram_hash = (kgram_hash << 1 | kgram_hash >> 63) % 2**64 ^ token_hash
        hashes.append(kgram_hash - (kgram_hash >> 63 << 64))
    starts = range(max(1, len(hashes) - window + 1))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    min_positions = {
        min(reversed(positions), key=lambda pos: hashes[pos] >> 31)
        for positions in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize(
    "k, window, token",
    [(5, 8, WORD_PATTERN), (1, 1, WORD_PATTERN), (12, 21, CHARACTER_PATTERN)],
)
def test_selects_rightmost_minimum_hash_per_window(spark, k, window, token):
    rows = (
        edge_case_rows()
        + [(n, generate_text(n, n)) for n in range(1, 80)]
        + [(80, "echo " * 50)]
    )
    result = collect_and_check_rows(
        with_fingerprints(corpus(spark, rows), k, window, token)
    )
    assert len(result) == len(rows)
    for row in result:
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            row.text, k, window, token
        )


def test_twelve_word_overlap_shares_a_hash_at_the_same_relative_position(spark):
    pairs = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(-n, 12)} x",
            f"{generate_text(n + 500, n)} {generate_text(-n, 12)} y",
        )
        for n in range(1, 200)
    ]
    pairs_df = create_local_dataframe(spark, pairs, "n int, a string, b string")
    for n, left, right in pairs_df.select("n", winnow("a"), winnow("b")).collect():
        assert {(pos - 20, value) for pos, value in left} & {
            (pos - n, value) for pos, value in right
        }


def test_jaccard_similarity_ranges_from_zero_to_one(spark):
    a, b, c = (generate_text(n, 300) for n in range(3))
    pairs = [(a, a), (None, ""), (a, b), (a, None), (f"{a} {b}", f"{a} {c}")]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(winnow("a"), winnow("b"))
        ).collect()
    ]
    assert similarities == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.08)]
    assert re.fullmatch(
        r"(\d+:[0-9A-F]+ ?)+",
        pairs_df.select(format_fingerprint(winnow(F.col("a")))).first()[0],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("k, window", [(10, 16), (7, 2), (3, 5), (65, 4)])
def test_character_winnowing_avoids_repeated_array_copies(spark, capsys, k, window):
    # These texts are synthetic test data.
    texts = [generate_text(n, 30)[:n] for n in range(90)] + [
        "é😀\u00a0\u2003 \x0bÄ" * 30,
        " \t\n",
        "a" * 70,
    ]
    docs_df = corpus(spark, list(enumerate(texts))).repartition(2)
    fingerprinted_df = with_fingerprints(docs_df, k, window, CHARACTER_PATTERN)
    for row in collect_and_check_rows(fingerprinted_df):
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            row.text, k, window, CHARACTER_PATTERN
        )
    fingerprinted_df.explain()
    assert not re.search("zip_with|array_insert|array_append", capsys.readouterr().out)


@pytest.mark.parametrize(
    "k, window, token",
    [
        (10, 16, CHARACTER_PATTERN),
        (65, 3, CHARACTER_PATTERN),
        (1, 1, CHARACTER_PATTERN),
        (5, 8, WORD_PATTERN),
    ],
)
def test_chunking_preserves_rows_and_fingerprints(spark, k, window, token):
    # These texts are synthetic test data. Their lengths cover every end offset within a chunk.
    unspaced_text = generate_text(1, 50).replace(" ", "")
    texts = [unspaced_text[:n] for n in range(280)] + [
        "é😀\u00a0\u2003 \x0b\fÄ" * 60,
        "a " * 350,
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    result = collect_and_check_rows(
        with_fingerprints(corpus(spark, rows), k, window, token, within="doc_id")
    )
    assert rows_equal(((row.doc_id, row.text) for row in result), rows)
    for row in result:
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            row.text, k, window, token
        )


def test_prepartitioned_input_needs_no_extra_shuffle(spark, capsys):
    docs_df = corpus(spark, edge_case_rows()).repartition(3, "doc_id")
    with_fingerprints(docs_df, within="doc_id").groupBy("doc_id").agg(
        F.max("fingerprint")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
