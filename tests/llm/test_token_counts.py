"""Test batched token counts against tokenizing each text independently."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.support import collect_and_check_rows, corpus, edge_case_rows, rows_equal
from windrow.llm import queries
from windrow.llm.token_counts import (
    Vocabulary,
    count_tokens,
    read_pieces,
    with_token_counts,
)

PIECES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    " a": -4.0,
    "ab": -4.5,
    "bab": -4.25,
    "abé": -9.0,
}


def reference_token_count(text: str) -> int:
    best_paths = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in reversed(range(end)):
            (score, count), piece = best_paths[start], text[start:end]
            if piece in PIECES:
                candidates.append((score + PIECES[piece], count + 1))
            elif len(piece) == 1:
                candidates.append((score - 19.0, count + len(piece.encode())))
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab é😀", max_size=25), max_size=12))
def test_prefix_sharing_preserves_token_counts(texts):
    counts = count_tokens(
        pa.array(texts, pa.string()), Vocabulary(PIECES, byte_fallback=True)
    )
    assert counts.tolist() == [reference_token_count(text) for text in texts]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("abé😀", min_size=60, max_size=90), max_size=40))
def test_deep_trie_branches_resume_from_prefix_scores(texts):
    counts = count_tokens(
        pa.array(texts, pa.string()), Vocabulary(PIECES, byte_fallback=True)
    )
    assert counts.tolist() == [reference_token_count(text) for text in texts]


def test_counts_all_tokens_in_long_text_without_spaces():
    assert count_tokens(pa.array(["bab" * 200_000]), Vocabulary(PIECES)).tolist() == [
        200_000
    ]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """Write the public BPE vocabulary as a unigram model using the ``read_pieces`` scores."""
    bpe_model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(bpe_model_path, "rb") as model_file:
        model = ModelProto.FromString(model_file.read())
    scores, _ = read_pieces(bpe_model_path)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = scores.get(piece.piece.replace("▁", " "), 0.0)
    path = tmp_path_factory.mktemp("tokenizer") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_edge_case_token_counts_match_sentencepiece(spark, unigram_file):
    rows = edge_case_rows() + [
        (1, "x" * 3000),
        (2, "  indented\n        code ▁marked  "),
    ]
    encode = sentencepiece.SentencePieceProcessor(model_file=unigram_file).encode
    vocabulary = Vocabulary.from_sentencepiece(unigram_file)
    result = collect_and_check_rows(with_token_counts(corpus(spark, rows), vocabulary))
    assert len(result) == len(rows)
    for row in result:
        # SentencePiece accumulates scores in float32, which loses precision on long texts.
        parts = row.text.split(" ") if row.doc_id == 903 else [row.text or ""]
        assert row.n_tokens == sum(map(len, encode(parts)))
    assert with_token_counts(corpus(spark, []), vocabulary).isEmpty()


def test_query_token_counts_match_sentencepiece(spark, tiny_dir, unigram_file):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    encode = sentencepiece.SentencePieceProcessor(model_file=unigram_file).encode
    rows = zip(table["doc_id"], table["text"])
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert rows_equal(queries.token_counts(spark, tiny_dir).collect(), expected)
