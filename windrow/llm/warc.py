"""Write web pages to WARC archives and read archives of any size in parallel."""

import base64
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records_in_range,
)
from windrow.sources.filesystem import Folder, generate_staging_name
from windrow.sources.text_files import TextFolder
from windrow.workspace import counted, materialize_as_parquet

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, "
    "date string, page_id long, refers_to_id string, declared_digest string, "
    "payload binary, payload_digest string"
)

# The standard WARC profile for a revisit record with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _encode_page(page: dict, date: str, level: int) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    payload = page["payload"]
    digest = payload_digest(payload)
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return encode_record(
        fields, http_header if is_revisit else http_header + payload, level
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: TextFolder, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one archive. A task retry overwrites the entire file."""
    record_count = 0
    if (batch := next(batches, None)) is not None:
        with folder.writing(
            f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as sink:
            while batch is not None:
                for start in range(0, len(batch), 256):
                    pages = batch[start : start + 256].to_pylist()
                    sink.write(
                        b"".join(_encode_page(page, date, level) for page in pages)
                    )
                record_count += len(batch)
                batch = next(batches, None)
    yield pa.record_batch({"records": [record_count]})


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one WARC record per row to a new folder and return the record count.

    Only ``page_id``, ``url`` and ``html`` are used. The payload is the UTF-8 encoded HTML, or empty
    if it is null. A missing URL is written as ``about:blank``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written
    as a response and the other pages as revisits. Rows with the same id and payload as a response
    are also responses, as are rows without an id unless a page with an id has the same payload.
    The folder becomes visible only after all of its archives are complete.
    """
    spark = pages.sparkSession
    parent_uri, folder_name = posixpath.split(Folder(spark, path).uri)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        page_payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    page_payloads = page_payloads.join(
        materialize_as_parquet(originals), "content", "left"
    ).drop("content", "pages")

    staging_name = generate_staging_name()
    Folder(spark, parent_uri).create(staging_name)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    staging_folder = TextFolder(spark, f"{parent_uri}/{staging_name}")
    write_batches = partial(
        _write_partition, folder=staging_folder, date=date, level=level
    )
    record_count = (
        materialize_as_parquet(page_payloads.mapInArrow(write_batches, "records long"))
        .agg(F.sum("records"))
        .first()[0]
    )
    Folder(spark, parent_uri).rename(staging_name, folder_name)
    return record_count or 0


def _record_to_row(file_name: str, record: Record) -> dict:
    fields, payload = record.fields, record.payload
    page_id = fields.get("page-id", "")
    return {
        "file": file_name,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_id": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: TextFolder, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with io.BufferedReader(folder.open(split["file"]), _BUFFER_BYTES) as source:
            try:
                for record in read_records_in_range(source, *split["extent"]):
                    rows.append(_record_to_row(split["file"], record))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{split['file']}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files as ``RECORD_SCHEMA`` rows, in splits of ``split_bytes``.

    Each record must be a separate gzip member, as is conventional. A task reads the records that
    start in its split, so no index is needed. A corrupt file fails the read with an error that
    reports the file name and byte offset.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    stop = F.least(F.col("start") + split_bytes, "length")
    splits, num_splits = counted(
        files.select(
            file_name.alias("file"), "length", F.explode(starts).alias("start")
        ).select("file", F.array("start", stop, "length").alias("extent"))
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_splits = partial(
        _read_ranges, folder=TextFolder(spark, path), schema=to_arrow_schema(schema)
    )
    num_partitions = min(
        num_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return splits.repartition(max(1, num_partitions)).mapInArrow(read_splits, schema)


def resolve_page_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its resolved payload size and digest.

    A revisit takes both values from the response it references, and ``refers_to`` holds that
    response's page id. All three are null if the response is missing from ``records``.
    """
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    metadata_cols = [
        "page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        "payload_digest",
    ]
    metadata = materialize_as_parquet(records.select(*metadata_cols, payload_size))
    responses = metadata.where("record_type = 'response'")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_cols
    )
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_cols)
    revisits = revisits.join(
        materialize_as_parquet(originals.distinct()), "refers_to_id", "left"
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.select("page_id", *payload_cols, "record_type", "refers_to")
