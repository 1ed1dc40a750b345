"""Test the corpus pipeline end to end and each stage on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import corpus, edge_case_rows, rows_equal
from windrow.llm.queries import read_corpus_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, data_root, out_dir):
    # The smaller samples have too few non-English toxic examples to train on.
    data_dir = f"{data_root}/sf0.1"
    mixed_rows = corpus_pipeline.run(spark, data_dir, out_dir).collect()
    docs = read_corpus_table(spark, data_dir, "documents")
    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    raw, non_toxic, line_deduped, near_deduped, decontaminated = (
        {row.doc_id: row for row in df.collect()} for df in (docs, *stage_dfs)
    )

    labels = read_corpus_table(spark, data_dir, "labels").collect()
    dropped_by_label = Counter(
        row.toxic for row in labels if row.doc_id not in non_toxic
    )
    total_by_label = Counter(row.toxic for row in labels)
    assert (
        dropped_by_label[1] >= 0.8 * total_by_label[1]
        and dropped_by_label[0] <= 0.03 * total_by_label[0]
    )

    assert line_deduped.keys() == non_toxic.keys() < raw.keys()
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    line_counts = Counter(
        line for row in line_deduped.values() for line in set(row.text.split("\n"))
    )
    assert (
        max(count for line, count in line_counts.items() if len(line.strip()) >= 40) < 5
    )

    assert near_deduped.keys() < line_deduped.keys()
    assert len({row.text for row in near_deduped.values()}) == len(near_deduped)

    item_texts = [
        item.text for item in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    assert 0.9 * len(near_deduped) < len(decontaminated) < len(near_deduped)
    assert not any(
        item in row.text for item in item_texts for row in decontaminated.values()
    )

    assert all(
        row.text == decontaminated[row.doc_id].text and row.copy_no <= 3
        for row in mixed_rows
    )
    word_counts = [
        sum(len(row.text.split()) for row in rows)
        for rows in (mixed_rows, decontaminated.values())
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.05)
    assert rows_equal(
        corpus_pipeline.run(spark, data_dir, out_dir).collect(), mixed_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]
    result_df = stage(spark, corpus(spark, rows, SCHEMA), small_dir)
    assert result_df.columns[:5] == corpus_pipeline.COLUMNS
    actual = [tuple(row[:5]) for row in result_df.collect()]
    if name == "toxicity":
        assert set(rows[:3]) <= set(actual) <= set(rows)
    elif name == "simhash_near_dedup":
        assert rows_equal(actual, [rows[i] for i in (0, 3, 4, 6, 7, 8, 11)])
    elif name == "source_mixing":
        assert rows_equal(actual, [row for row in rows if (row[1] or "").strip()])
    else:
        assert rows_equal(actual, rows)
    assert stage(spark, corpus(spark, [], SCHEMA), small_dir).isEmpty()
