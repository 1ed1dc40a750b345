"""Test suffix-array deduplication against brute-force sliding-window counts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm import bwt, queries
from windrow.llm.suffix_dedup import remove_repeated_substrings


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\x01" * length
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\x01+", removal_mask)],
                deduped_bytes,
            )
        )
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 12)
)
def test_suffix_and_lcp_arrays_match_reference(values, max_length):
    block = np.array(values, np.uint8)
    suffix_array = bwt.build_suffix_array(block, max_length)
    prefixes = [
        [values[(start + n) % len(values)] for n in range(max_length)]
        for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        next((n for n in range(max_length) if a[n] != b[n]), max_length)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert bwt.compute_lcp_array(block[suffix_array - 1], max_length).tolist() == [
        0,
        *expected,
    ]


@pytest.mark.parametrize("length, max_anchor_bytes", [(200, 1 << 19), (24, 100)])
def test_removes_all_repeated_windows_with_skewed_anchors(
    spark, length, max_anchor_bytes
):
    passage = generate_text(1, 80)
    ascii_text = generate_text(2, 80).replace("é", "e")
    rows = edge_case_rows() + [
        *(
            (n, f"{generate_text(n, 40)}{passage}{generate_text(50 + n, n)}")
            for n in range(10, 40)
        ),
        (40, "a" * length),
        (41, "b" * (length + 1)),
        (42, "xyz" * 5000),
        (43, f"<{ascii_text[:length]}>"),
        (44, f"({ascii_text[:length]})"),
        (45, f"[{ascii_text[-length + 1 :]}]"),
        (46, f"{{{ascii_text[-length + 1 :]}}}"),
        (47, ascii_text[: length // 2]),
        (48, ascii_text[length // 2 : length]),
    ]
    result = collect_and_check_rows(
        remove_repeated_substrings(corpus(spark, rows), length, max_anchor_bytes)
    )
    actual = [(r.doc_id, list(map(tuple, r.removed)), bytes(r.kept)) for r in result]
    assert rows_equal(actual, reference_substring_dedup(rows, length))
    texts_by_id = {row.doc_id: row.text for row in result}
    assert [texts_by_id[n] for n in (900, 901, 40, 41, 43)] == [
        None,
        "",
        "a" * length,
        "",
        "<>",
    ]


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    rows = remove_repeated_substrings(
        corpus(spark, [(1, "shared é"), (2, "shared è")]), 8
    ).collect()
    assert sorted((bytes(row.kept), row.text) for row in rows) == [
        (b"\xa8", "�"),
        (b"\xa9", "�"),
    ]


def test_query_reports_counts_and_sha256_of_deduplicated_bytes(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans, deduped_bytes in reference_substring_dedup(
        list(zip(table["doc_id"], table["text"])), 200
    ):
        num_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        expected.append(
            (doc_id, len(deduped_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert rows_equal(queries.repeated_bytes(spark, tiny_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus(spark, [])).isEmpty()
