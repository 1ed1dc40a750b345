"""WARC archives must round-trip exactly for any split size. All pages are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import corpus, edge_case_rows, generate_text, rows_equal
from windrow.llm import queries
from windrow.llm.warc import resolve_page_captures, read_warc, write_warc
from windrow.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)

SCHEMA = "page_id long, html string, url string"


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    source, size = io.BytesIO(archive), len(archive)
    splits = (
        (start, min(start + split_bytes, size), size)
        for start in range(0, size, split_bytes)
    )
    return [
        record.block
        for split in splits
        for record in read_records_in_range(source, *split)
    ]


def expected_captures(rows: list[tuple], min_dedup_bytes: int = 0) -> list[tuple]:
    captures = []
    for page_id, html, *_ in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, other_html, *_ in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = (
            min(matching_ids, default=None)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        captures.append((page_id, len(payload), digest, *type_and_ref))
    return captures


@pytest.mark.parametrize("step", [1, 7, 100, 4097, 10**6])
def test_reads_each_record_once_when_payloads_resemble_archives(step):
    nested_archive = b"".join(
        encode_record({"WARC-Type": "resource"}, b"nested", 6) for _ in range(3)
    )
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"WARC/1.1"),
        nested_archive,
    ]
    blocks.insert(2, random.Random(1).randbytes(9000))
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert nested_archive in archive
    assert read_in_ranges(archive, step) == blocks


@pytest.mark.parametrize("step", [50, 10**6])
def test_corrupt_archive_raises(step):
    archive = b"".join(
        encode_record({}, generate_text(n, 30).encode(), 6) for n in range(9)
    )
    # Both archives are corrupted on purpose.
    for corrupt_archive in (archive[:-5], archive[:900] + b"??" + archive[902:]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupt_archive, step)


@pytest.mark.parametrize("least", [0, 10])
def test_edge_case_pages_round_trip(spark, out_dir, least):
    rows = [(page_id, html, None) for page_id, html in edge_case_rows()]
    rows += [
        (n, f"<p>\r\n\r\n{generate_text(n % 3, 9)}", "http://a.example/é\r\nX: y")
        for n in range(30)
    ]
    assert write_warc(corpus(spark, rows, SCHEMA), out_dir, least) == len(rows)
    records_df = read_warc(spark, out_dir, split_bytes=1000)
    expected = expected_captures(rows, least)
    assert rows_equal(resolve_page_captures(records_df).collect(), expected)

    responses = records_df.filter("record_type = 'response'").collect()
    expected_responses = [
        row for row, capture in zip(rows, expected) if capture[3] == "response"
    ]
    assert rows_equal(
        [(row.page_id, row.payload.decode()) for row in responses],
        [(page_id, html or "") for page_id, html, _ in expected_responses],
    )
    assert {row.target_uri for row in responses} == {
        "about:blank",
        "http://a.example/%C3%A9%0D%0AX:%20y",
    }
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out_dir).glob("*.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_empty_input_writes_no_records_and_existing_output_raises(spark, out_dir):
    assert write_warc(corpus(spark, [], SCHEMA), out_dir) == 0
    assert resolve_page_captures(read_warc(spark, out_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(corpus(spark, [], SCHEMA), out_dir)


def test_archived_pages_query_returns_every_page(spark, small_dir):
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pydict()
    expected = expected_captures(list(zip(pages["page_id"], pages["html"])))
    assert rows_equal(queries.archived_pages(spark, small_dir).collect(), expected)
