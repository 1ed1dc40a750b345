"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    collect_and_check_rows,
    corpus,
    edge_case_rows,
    generate_text,
    rows_equal,
)
from windrow.llm import queries
from windrow.llm.bit_slices import find_pairs_within_radius
from windrow.llm.components import find_connected_components
from windrow.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from windrow.workspace import create_local_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[set[int]]:
    """Return the indices in each fingerprint's connected component."""
    components = [{i} for i in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            components[a] is not components[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return components


def make_clustered_fingerprints(count: int, flip_limit: int) -> np.ndarray:
    rng = random.Random(count)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    bit_flips = (rng.sample(range(64), rng.randrange(flip_limit)) for _ in range(count))
    return np.array(
        [rng.choice(centres) ^ sum(1 << b for b in bits) for bits in bit_flips], "u8"
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_finds_exact_pairs_within_hamming_radius(radius):
    fingerprints = make_clustered_fingerprints(333, radius + 3)
    bucket_ends = np.repeat([1, 64, 200, 333], [1, 63, 136, 133])
    expected = [
        (a, b)
        for a in range(333)
        for b in range(a + 1, bucket_ends[a])
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(zip(*find_pairs_within_radius(fingerprints, bucket_ends, radius)))
        == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = sorted(
        set(make_clustered_fingerprints(600, 5).view(np.int64).tolist())
    )
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    roots = [
        (fp, fingerprints[min(component)])
        for fp, component in zip(fingerprints, reference_components(fingerprints, 3))
    ]
    expected = [(fp, root) for fp, root in roots if fp != root]
    assert rows_equal(
        cluster_fingerprints(fingerprints_df, 3, max_bucket=20).collect(), expected
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]
    assert rows_equal(find_connected_components(edges_df).collect(), expected)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 2000)
    rows = edge_case_rows() + [
        (1, long_text),
        (2, long_text.replace("a", "A") + " more"),
        (3, "two words"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in reference_components(fingerprints, 3)
    ]
    actual = find_near_duplicate_groups(corpus(spark, rows)).collect()
    assert rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [
            (doc_id, fp, component_id)
            for (doc_id, _), fp, component_id in zip(rows, fingerprints, component_ids)
        ],
    )
    deduped_rows = collect_and_check_rows(drop_near_duplicates(corpus(spark, rows)))
    assert rows_equal(
        zip(row.doc_id for row in deduped_rows),
        zip([-7, 1, 3, 900, 903, 904, 905, 905, None]),
    )


def test_query_matches_pairwise_reference(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    fingerprints = [reference_fingerprint(text) for text in table["text"]]
    expected = [
        (doc_id, f"{fp:016x}", min(table["doc_id"][i] for i in component))
        for doc_id, fp, component in zip(
            table["doc_id"], fingerprints, reference_components(fingerprints, 3)
        )
    ]
    assert rows_equal(queries.simhash_groups(spark, tiny_dir).collect(), expected)
