"""Test greedy tiling against a brute-force reference and the seed join against all-pairs tiling."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm import queries
from windrow.llm.decontamination import find_benchmark_overlaps, with_contamination
from windrow.llm.tiling import greedy_tiles

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_match - 1, -1):
        for p in range(len(pattern) - length + 1):
            for t in range(len(text) - length + 1):
                window = pattern[p : p + length]
                if None not in window and window == text[t : t + length]:
                    tiles.append((p, t, length))
                    pattern[p : p + length] = text[t : t + length] = [None] * length
    return tiles


def words(text: str | None) -> list[int]:
    return [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.sampled_from([-1, 0, 0, 1, 1, None]), max_size=40),
    st.integers(1, 4),
)
def test_karp_rabin_greedy_tiling_matches_reference(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_seed_join_finds_all_pairs_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr("windrow.llm.decontamination.MAX_FILTER_WORDS", 16)
    template = generate_text(99, 12)
    items = [(n, f"{template} {generate_text(n, 2 * n)}") for n in range(1, 15)]
    items += [
        (20, None),
        (21, "too short"),
        (None, generate_text(22, 9)),
        (23, "la " * 12),
        items[0],
    ]
    docs = [(n, f"{generate_text(n, n)} and {template}") for n in range(1, 15)]
    docs += [
        (30, template),
        (31, generate_text(22, 5)),
        (32, "la " * 5),
        (33, "la " * 500),
        (34, None),
    ]
    expected = []
    for doc_id, text in docs:
        for item_id, item in set(items):
            tiles = sorted(map(tuple, greedy_tiles(words(item), words(text), 4)))
            coverage = sum(tile[2] for tile in tiles) / max(1, len(words(item)))
            expected += [(doc_id, item_id, coverage, tiles)] * (coverage >= 0.5)
    actual = find_benchmark_overlaps(
        corpus(spark, docs), corpus(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    actual = [
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in actual
    ]
    assert rows_equal(actual, expected)


def test_flags_reordered_and_reformatted_items_but_not_edge_case_rows(spark):
    a, b, c = (generate_text(n, 10) for n in range(3))
    rows = edge_case_rows() + [
        (
            1,
            f"{c}. {generate_text(7, 30)} “{a.upper()}”—{generate_text(8, 9)}\n{b.replace(' ', ', ')}",
        ),
        (2, f"{generate_text(9, 50)} {a}"),
        (None, f"{b} {a}"),
        (None, f"{b} {a}"),
    ]
    benchmark_df = corpus(spark, [(5, f"{a} {b} {c}")], BENCHMARK_SCHEMA)
    result = collect_and_check_rows(
        with_contamination(corpus(spark, rows), benchmark_df)
    )
    assert len(result) == len(rows)
    assert rows_equal(
        [
            (row.doc_id, row.coverage, row.leaked_items)
            for row in result
            if row.contaminated
        ],
        [(1, 1.0, [5]), (None, 2 / 3, [5]), (None, 2 / 3, [5])],
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = with_contamination(
        corpus(spark, [(1, generate_text(1, 9))]), corpus(spark, [], BENCHMARK_SCHEMA)
    )
    assert result_df.select("contaminated", "coverage", "leaked_items").first() == (
        False,
        0,
        [],
    )


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    docs, items = (
        queries.read_corpus_table(spark, small_dir, name).collect()
        for name in ("documents", "benchmark")
    )

    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    item_texts = [normalize_text(item.text) for item in items]
    doc_texts = {doc.doc_id: normalize_text(doc.text) for doc in docs}
    expected_ids = {
        doc_id
        for doc_id, text in doc_texts.items()
        if any(item in text for item in item_texts)
    }
    flagged = queries.benchmark_leaks(spark, small_dir).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
