"""Test source targets against hand-computed values and check systematic sampling guarantees."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm import queries
from windrow.llm.mixing import (
    assign_round_robin_weights,
    apply_mixing_plan,
    build_mixing_plan,
    with_source_targets,
)
from windrow.workspace import create_local_dataframe

SCHEMA = "doc_id long, text string, source string"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    source_names = [None, "😀", "￿", "b", "B", "a10", "a9", "b"]
    weights_df = assign_round_robin_weights(
        create_local_dataframe(spark, zip(source_names), "source string"), (1, 2, 3)
    )
    expected = {"B": 1, "a10": 2, "a9": 3, "b": 1, "￿": 2, "😀": 3, None: 1}
    assert dict(weights_df.collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [("a", 890, 1.0), ("b", 100, 1.0), ("c", 10, 3.0), ("d", 0, 1.0)]
    sources_df = create_local_dataframe(
        spark, rows, "source string, source_size long, weight double"
    )
    targets_df = with_source_targets(sources_df, 1.0, 3).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(
        {"a": 670, "b": 300, "c": 30, "d": 0}
    )
    capped_targets_df = with_source_targets(sources_df, 5.0, 3).select(
        "source", "target"
    )
    assert dict(capped_targets_df.collect()) == {"a": 2670, "b": 300, "c": 30, "d": 0}


def test_mix_meets_targets_regardless_of_partitioning(spark, request):
    rows = [
        (n, generate_text(n, 1 + n % 40), "hot" if n % 5 else f"cold{n % 3}")
        for n in range(800)
    ]
    rows += [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    docs = corpus(spark, rows, SCHEMA)
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    plan_df = build_mixing_plan(docs, weights_df, share=0.3)
    plan_rows = plan_df.collect()
    for source in {source for *_, source in rows}:
        source_rows = [row for row in plan_rows if row.source == source and row.size]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        word_counts = [row.size * row.rows for row in source_rows]
        assert abs(
            sum(n * row.copies for n, row in zip(word_counts, source_rows))
            - source_rows[0].target
        ) < max(word_counts)
    assert not any(row.copies for row in plan_rows if not row.size)

    actual_copies = Counter(
        (row.doc_id, row.copy_no)
        for row in collect_and_check_rows(apply_mixing_plan(docs, plan_df))
    )
    expected_copies = (
        (r.doc_id, n + 1)
        for r in plan_rows
        for n in range(r.copies)
        for _ in range(r.rows)
    )
    assert actual_copies == Counter(expected_copies)

    request.getfixturevalue("many_partitions")
    assert rows_equal(
        build_mixing_plan(docs.repartition(7), weights_df, share=0.3).collect(),
        plan_rows,
    )


def test_query_targets_sum_to_total_word_count(spark, tiny_dir):
    rows = queries.source_mix(spark, tiny_dir).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 200
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
