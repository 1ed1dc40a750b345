"""Test boilerplate line removal and passage deduplication."""

import random
import re
from itertools import groupby
from operator import itemgetter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm import queries
from windrow.llm.line_dedup import drop_common_lines
from windrow.llm.passage_dedup import remove_repeated_passages

FOOTER = "All rights reserved by the made-up café."


def test_keeps_common_line_only_for_largest_doc_id(spark):
    rare_line = FOOTER.replace("é", "É")
    short_line = FOOTER[:-1]
    rows = [
        (1, f"{FOOTER}\none\n{short_line}\n{FOOTER}"),
        (2, f"\t {FOOTER.replace('rights', 'RIGHTS')}\r\n{rare_line}\n{short_line}"),
        (3, FOOTER),
        (3, FOOTER),
        (4, f"\n{FOOTER}\n"),
        (5, f"{FOOTER}\n{FOOTER}\n{short_line}"),
        (5, FOOTER),
        (None, f"{FOOTER}\n{rare_line}"),
        *((n, f"{rare_line}\n{rare_line}\n{short_line}") for n in (6, 7, 8, 8)),
    ]
    expected_changes = {
        0: (f"one\n{short_line}", 2),
        1: (f"{rare_line}\n{short_line}", 1),
        2: ("", 1),
        3: ("", 1),
    }
    expected_changes |= {4: ("\n", 1), 7: (rare_line, 1)}
    rows += edge_case_rows()
    expected = [
        (doc_id, (text or "").count("\n") + 1, *expected_changes.get(i, (text, 0)))
        for i, (doc_id, text) in enumerate(rows)
    ]
    result = collect_and_check_rows(drop_common_lines(corpus(spark, rows)))
    assert rows_equal(
        [(r.doc_id, r.n_lines, r.text, r.n_dropped) for r in result], expected
    )


def test_line_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.COMMON_LINES_SQL).fetchall()
    assert sum(row[2] for row in expected) > 0
    assert rows_equal(queries.common_lines(spark, small_dir).collect(), expected)


def reference_passage_dedup(
    rows: list[tuple], unit_pattern: bytes, min_words: int
) -> list[tuple]:
    first_seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, units = (text or "").encode(), []
        for match in re.finditer(unit_pattern, data):
            if words := tuple(match[0].decode().lower().encode().split()):
                units.append(
                    (
                        words in first_seen,
                        match.span(),
                        len(words),
                        first_seen.get(words),
                    )
                )
                first_seen.setdefault(words, (doc_id, match.start()))
        runs = [
            list(run)
            for is_duplicate, run in groupby(units, itemgetter(0))
            if is_duplicate
        ]
        runs = [run for run in runs if sum(map(itemgetter(2), run)) >= min_words]
        spans = [(run[0][1][0], run[-1][1][1], *run[0][3]) for run in runs]
        for start, stop, *_ in reversed(spans):
            data = data[:start] + data[stop:]
        results[doc_id, text] = (doc_id, spans, text and data.decode())
    return [results[row] for row in rows]


def test_removes_duplicate_lines_and_reports_offsets(spark):
    a, b = generate_text(1, 5), generate_text(2, 5)
    rows = edge_case_rows() + [
        (2, f"{a.upper()}\r\n\n {b}\nnew\n{a}"),
        (1, f"{a}\n{b}\n{a}\n"),
    ]
    result = collect_and_check_rows(
        remove_repeated_passages(corpus(spark, rows), min_words=0)
    )
    actual = [(row.doc_id, list(map(tuple, row.removed)), row.text) for row in result]
    assert rows_equal(actual, reference_passage_dedup(rows, rb".*\n?", 0))
    assert {row.doc_id: row.text for row in result}[2] == "new\n"


def test_paragraph_dedup_keeps_passage_in_top_ranked_document(spark):
    a, b = generate_text(1, 30), generate_text(2, 30)
    rows = [
        (1, f"one\n\n{a}\n{b}\n \nend"),
        (2, f"two\n\n\n{a} {b}"),
        (None, f"{a} {b}"),
    ]
    result_df = remove_repeated_passages(
        corpus(spark, rows), "paragraph", rank=-F.col("doc_id")
    )
    assert rows_equal(
        result_df.select("doc_id", "text").collect(),
        [(1, "one\n\nend"), rows[1], (None, "")],
    )


def test_sentence_dedup_removes_inline_passage_and_keeps_short_phrase(spark):
    opening = generate_text(1, 8)
    passage = " ".join(f"{generate_text(n, 9)}." for n in range(2, 8))
    rows = [
        (n, f"Thank you. Text {n} has {opening}! {passage} and ends {n}\nbye")
        for n in (1, 2)
    ]
    result_df = remove_repeated_passages(corpus(spark, rows), "sentence").select(
        "doc_id", "text"
    )
    assert rows_equal(
        result_df.collect(), [rows[0], (2, rows[1][1].replace(f"{passage} ", ""))]
    )


def load_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def test_sentence_dedup_matches_sequential_reference(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    result = remove_repeated_passages(docs, "sentence", 40).collect()
    actual = [(row.doc_id, list(map(tuple, row.removed)), row.text) for row in result]
    assert rows_equal(
        actual,
        reference_passage_dedup(load_sample_rows(small_dir), rb".*?[.!?]+ *|.+", 40),
    )


def reference_line_and_window_dedup(rows: list[tuple], length: int) -> list[tuple]:
    line_results = dict(zip(rows, reference_passage_dedup(rows, rb".*\n?", length)))
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        words = (text or "").lower().encode().split()
        spans = [span[:2] for span in line_results[doc_id, text][1]]
        for i in range(len(words) - length + 1):
            window = b" ".join(words[i : i + length])
            if window in seen:
                spans.append((word_spans[i][0], word_spans[i + length - 1][1]))
            seen.add(window)
        removal_mask = bytearray(len(data))
        for start, stop in spans:
            removal_mask[start:stop] = b"x" * (stop - start)
        deduped_text = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ).decode()
        merged_spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results[doc_id, text] = (doc_id, merged_spans, text and deduped_text)
    return [results[row] for row in rows]


def get_removed_spans(row) -> list[tuple]:
    return [(span.start, span.stop) for span in row.removed]


def test_window_dedup_requires_at_least_fifty_words(spark):
    passage = generate_text(1, 50)
    rewrapped = passage.upper().replace(" ", " \n", 3)
    truncated = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"a {passage} b"),
        (2, f"İ {rewrapped} d"),
        (3, f"e {truncated} f"),
        *edge_case_rows(),
    ]
    result = collect_and_check_rows(
        remove_repeated_passages(corpus(spark, rows), inside_units=True)
    )
    assert rows_equal(
        [(r.doc_id, get_removed_spans(r), r.text) for r in result],
        reference_line_and_window_dedup(rows, 50),
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert [rows_by_id[n].text for n in (1, 2, 3)] == [rows[0][1], "İ  d", rows[2][1]]
    assert rows_by_id[2].removed == [(3, 3 + len(rewrapped.encode()), 1, 2)]


@pytest.mark.parametrize("length", [1, 7, 12])
def test_window_dedup_matches_reference_on_periodic_and_edited_texts(
    spark, many_partitions, length
):
    rng = random.Random(length)

    def generate_words(count: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice("    \n\t") for _ in range(count)
        )

    base_text = generate_words(60)
    texts = [generate_words(rng.randrange(90)) for _ in range(40)]
    texts += [generate_words(period) * (70 // period) for period in range(1, 20)]
    texts += [
        base_text[: 2 * i] + generate_words(2) + base_text[2 * i :]
        for i in range(0, 60, 3)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + list(enumerate(texts[:9]))
    result_df = remove_repeated_passages(
        corpus(spark, rows), min_words=length, inside_units=True
    )
    actual = [
        (row.doc_id, get_removed_spans(row), row.text)
        for row in collect_and_check_rows(result_df)
    ]
    assert rows_equal(actual, reference_line_and_window_dedup(rows, length))


def test_window_dedup_keeps_passage_in_top_ranked_document(spark):
    passage = generate_text(1, 70)
    rows = [
        (n, f"<{n} {passage} {n}>", rank) for n, rank in enumerate([None, "b", "a"])
    ]
    docs = corpus(spark, rows, "doc_id long, text string, grade string")
    result_df = remove_repeated_passages(docs, rank="grade", inside_units=True)
    assert rows_equal(
        result_df.select("text").collect(), [("<0  0>",), ("<1  1>",), (rows[2][1],)]
    )


def test_passage_query_matches_sequential_reference(spark, small_dir):
    result = queries.repeated_passages(spark, small_dir).collect()
    actual = [(row.doc_id, get_removed_spans(row), row.kept_text) for row in result]
    assert rows_equal(
        actual, reference_line_and_window_dedup(load_sample_rows(small_dir), 50)
    )
    assert 0 < sum(row.n_spans > 0 for row in result) < len(result) / 2


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(corpus(spark, [])).isEmpty()
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()
    assert remove_repeated_passages(corpus(spark, []), inside_units=True).isEmpty()
