"""SimHash near-deduplication: group documents by the Hamming distance of 64-bit fingerprints.

When split into ``radius + 1`` bands, two fingerprints within the radius match on at least one band,
so each distinct fingerprint is assigned to one bucket per band. Oversized buckets are split the
same way on the remaining bits, without losing any matches. Tasks compare a bucket's members using
bit planes and emit only a spanning forest of the edges they find.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import rebatch_by_key
from windrow.llm.bit_slices import find_pairs_within_radius
from windrow.llm.components import find_connected_components, label_components
from windrow.llm.documents import (
    DOC_KEY,
    doc_id_sort_key,
    key_columns,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from windrow.workspace import materialize_as_parquet

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 1 << 13


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = b"".join(
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", pa.array(np.frombuffer(fingerprints, "<i8"))
        )


def _split_buckets(members: DataFrame, width: int, num_bands: int) -> DataFrame:
    """Assign each member to one sub-bucket per band of ``rest``, its ``width`` unused bits."""
    band_width = width // num_bands

    def extract_bits_sql(start: int, count: int) -> str:
        rotated = (
            f"shiftrightunsigned(rest, {start}) | shiftleft(rest, {width - start})"
        )
        return f"({rotated}) & {(1 << count) - 1 if count < 64 else -1}L"

    sub_buckets = ", ".join(
        f"struct(xxhash64(bucket, {band}, {extract_bits_sql(band * band_width, band_width)}) AS bucket, "
        f"{extract_bits_sql((band + 1) * band_width, width - band_width)} AS rest)"
        for band in range(num_bands)
    )
    return members.selectExpr("fingerprint", f"inline(array({sub_buckets}))")


def _build_buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Build small buckets such that any two fingerprints within ``radius`` share at least one."""
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    width = 64
    num_bands = radius + 1
    final_buckets = []
    while width >= num_bands:
        members = _split_buckets(members, width, num_bands)
        width -= width // num_bands
        oversized = materialize_as_parquet(
            members.groupBy("bucket").count().filter(F.col("count") > max_bucket)
        )
        if oversized.isEmpty():
            break
        final_buckets.append(members.join(oversized, "bucket", "anti"))
        members = materialize_as_parquet(members.join(oversized, "bucket", "semi"))
    return reduce(DataFrame.unionByName, final_buckets, members).drop("rest")


def _link_near_duplicates(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
        buckets = members["bucket"].to_numpy()
        fingerprints = members["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        left, right = find_pairs_within_radius(
            fingerprints.view(np.uint64), bucket_ends, radius
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            label_components(len(nodes), node_indices[left], node_indices[right])
        ]
        yield pa.record_batch(
            {"high": nodes[roots < nodes], "low": roots[roots < nodes]}
        )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int = 2048
) -> DataFrame:
    """Map each linked fingerprint (``node``) to the smallest in its connected component (``root``).

    ``max_bucket`` limits the work per bucket and does not affect the result.
    """
    members = _build_buckets(
        materialize_as_parquet(fingerprints.select("fingerprint").distinct()),
        radius,
        max_bucket,
    )
    members = members.repartition("bucket").sortWithinPartitions("bucket")
    return find_connected_components(
        members.mapInArrow(
            partial(_link_near_duplicates, radius=radius), "high long, low long"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``leads`` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words have fingerprint
    0 and are matched like any other. A group is a connected component of fingerprints linked by a
    Hamming distance of at most ``radius``. Its id is its smallest ``doc_id`` (null if no member
    has one), and ``leads`` marks that document as its representative. Ties on ``doc_id`` are
    broken by text hash.
    """
    texts = docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))
    compute_fingerprints = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = materialize_as_parquet(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, edition long, fingerprint long"
        )
    )
    clustered = fingerprints.join(
        cluster_fingerprints(fingerprints, radius), F.expr("fingerprint = node"), "left"
    )
    clustered = materialize_as_parquet(
        clustered.selectExpr(
            *fingerprints.columns, "coalesce(root, fingerprint) AS root"
        )
    )
    representatives = materialize_as_parquet(
        clustered.groupBy("root").agg(F.min(doc_id_sort_key()).alias("leader"))
    )
    return clustered.join(representatives, "root").select(
        *fingerprints.columns,
        F.col("leader.doc_id").alias("component_id"),
        (doc_id_sort_key() == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one representative row per group from :func:`find_near_duplicate_groups`."""
    representatives = find_near_duplicate_groups(docs, shingle_words, radius).filter(
        "leads"
    )
    count_col = unique_column_name(docs, "rows")
    representative_docs = join_document_results(
        docs,
        materialize_as_parquet(representatives.groupBy(DOC_KEY).count()),
        lambda result: {count_col: result["count"]},
    )
    deduplicated = representative_docs.filter(F.col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        representative_docs.filter(F.col(count_col) == 1)
        .union(deduplicated)
        .drop(count_col)
    )
