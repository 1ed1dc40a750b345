"""Document fingerprinting by winnowing, using DataFrame operations that need no Python workers.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). Two texts that share ``k + window - 1`` consecutive tokens share a fingerprint hash, whose
positions locate the match. Matches shorter than ``k`` tokens are not detected.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.documents import WORD_PATTERN
from windrow.llm.expressions import let

CHARACTER_PATTERN = r"\S"

# Windows are probed at this stride first. Adjacent probes usually have the same minimum, in which
# case the windows between them do too.
_STRIDE = 4
_MAX_POSITION = (1 << 31) - 1
_MAX_RANK = (1 << 63) - 1
_WHITE_SPACE = " \t\n\x0b\f\r"
# Tokens between chunk starts. Larger chunks duplicate fewer tokens but slow down query planning.
_CHUNK_SIZE = 100


def _rotate_left(value: Column, bits: int) -> Column:
    if bits % 64 == 0:
        return value
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )


def _combine_hashes(
    prefix_hashes: Column, prefix_length: int, suffix_hashes: Column, suffix_length: int
) -> Column:
    """Combine the hashes of adjacent prefix and suffix n-grams into hashes of their concatenation."""

    def combine(prefix_hash: Column, position: Column) -> Column:
        return _rotate_left(prefix_hash, suffix_length).bitwiseXOR(
            F.get(suffix_hashes, position + prefix_length)
        )

    return F.transform(prefix_hashes, combine)


def _kgram_hashes(token_hashes: Column, k: int) -> Column:
    """Hash the k-gram at each position by recursive halving; null if fewer than k tokens remain."""
    if k == 1:
        return token_hashes
    if k % 2:
        return _combine_hashes(
            _kgram_hashes(token_hashes, k - 1), k - 1, token_hashes, 1
        )
    half = k // 2
    return let(
        _kgram_hashes(token_hashes, half),
        lambda hashes: _combine_hashes(hashes, half, hashes, half),
    )


def rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of each k-gram, zero-padding inputs shorter than ``k``."""
    pad_length = k - F.size(token_hashes)
    padded = F.concat(token_hashes, F.array_repeat(F.lit(0).cast("long"), pad_length))
    input_hashes = F.when(pad_length > 0, padded).otherwise(token_hashes)
    return let(
        input_hashes,
        lambda hashes: F.slice(_kgram_hashes(hashes, k), 1, F.size(hashes) - (k - 1)),
    )


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _distinct_minima(ranks: Column, window: int) -> Column:
    """Return the distinct sliding-window minima of unique ranks, reusing per-block minima."""
    last_start = F.greatest(F.size(ranks) - window, F.lit(0))

    def map_strided(stop: Column, func: Callable[[Column, Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), stop, F.lit(_STRIDE)), func)

    def compute_block_min(start: Column, _: Column) -> Column:
        return _least([F.get(ranks, start + i) for i in range(_STRIDE)])

    def merge_block_minima(block_minima: Column) -> Column:
        def compute_window_min(start: Column, block_idx: Column, offset: int) -> Column:
            full_blocks = range(
                math.ceil(offset / _STRIDE), (offset + window) // _STRIDE
            )
            edge_offsets = (
                i
                for i in range(offset, offset + window)
                if i // _STRIDE not in full_blocks
            )
            full_block_minima = [
                F.get(block_minima, block_idx + i) for i in full_blocks
            ]
            return _least(
                full_block_minima + [F.get(ranks, start + i) for i in edge_offsets]
            )

        def fill_skipped_windows(probe_minima: Column) -> Column:
            def compute_stride_minima(start: Column, block_idx: Column) -> Column:
                probe_min = probe_minima[block_idx]
                skipped_minima = (
                    F.when(
                        start + offset <= last_start,
                        compute_window_min(start, block_idx, offset),
                    ).otherwise(probe_min)
                    for offset in range(1, _STRIDE)
                )
                matches_next = probe_min == F.get(probe_minima, block_idx + 1)
                return F.when(matches_next, F.array()).otherwise(
                    F.array(probe_min, *skipped_minima)
                )

            return F.array_distinct(
                F.flatten(map_strided(last_start, compute_stride_minima))
            )

        return let(
            map_strided(
                last_start,
                lambda start, block_idx: compute_window_min(start, block_idx, 0),
            ),
            fill_skipped_windows,
        )

    return let(map_strided(F.size(ranks) - 1, compute_block_min), merge_block_minima)


def _decode_rank(rank: Column, hashes: Column, start: Column | int = 0) -> Column:
    """Decode a rank into a (position, hash) struct, where ``hashes`` begins at position ``start``."""
    index = F.bitwise_not(rank).bitwiseAND(F.lit(_MAX_POSITION)).cast("int")
    return F.struct((index + start).alias("position"), hashes[index].alias("hash"))


def window_minima(hashes: Column, window: int) -> Column:
    """Return the ``position`` and ``hash`` of each window's minimum, taking the rightmost on ties.

    Hashes are ordered by their upper 33 bits. The lower bits encode the position in reverse order,
    so a plain minimum also breaks ties. An input shorter than ``window`` is treated as one window.
    """

    def encode_rank(hash_value: Column, position: Column) -> Column:
        return hash_value.bitwiseOR(F.lit(_MAX_POSITION)) - position

    minima = let(
        F.transform(hashes, encode_rank), lambda ranks: _distinct_minima(ranks, window)
    )
    return F.transform(minima, lambda rank: _decode_rank(rank, hashes))


def _token_hashes(text: Column | str, token_pattern: str) -> Column:
    """Tokenise a text and hash each token. The result is null or empty if there are no tokens."""
    if token_pattern == CHARACTER_PATTERN:
        stripped_text = reduce(F.replace, map(F.lit, _WHITE_SPACE), F.lower(text))
        tokens = F.when(
            F.regexp_like(text, F.lit(token_pattern)), F.split(stripped_text, "")
        )
    else:
        tokens = F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)
    return F.transform(tokens, lambda token: F.xxhash64(token))


def winnow(
    text: Column | str, k: int = 5, window: int = 8, token_pattern: str = WORD_PATTERN
) -> Column:
    """Compute a text's fingerprint: the ``position`` and ``hash`` of each selected k-gram, in order.

    Tokens are the matches of ``token_pattern`` in the lower-cased text, and positions are zero-based
    token indices. Use ``CHARACTER_PATTERN`` for scripts without spaces. A text with fewer than ``k``
    tokens gets one entry covering all of them; a null text or one without tokens gets none.
    """

    def build_fingerprint(token_hashes: Column) -> Column:
        entries = let(
            rolling_hashes(token_hashes, k),
            lambda hashes: window_minima(hashes, window),
        )
        return F.when(F.array_size(token_hashes) > 0, entries).otherwise(F.array())

    return let(_token_hashes(text, token_pattern), build_fingerprint)


def _split_into_chunks(docs: DataFrame, overlap: int, token_pattern: str) -> DataFrame:
    """Split each text's ``tokens`` into overlapping chunks. Only the first keeps the full ``row``."""
    hashed_docs = docs.withColumn(
        "tokens", F.coalesce(_token_hashes("row.text", token_pattern), F.array())
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("tokens") - overlap, F.lit(0)), F.lit(_CHUNK_SIZE)
    )

    def build_chunk(start: Column) -> Column:
        return F.struct(
            F.when(start == 0, F.col("row")).alias("row"),
            start.alias("start"),
            F.slice("tokens", start + 1, _CHUNK_SIZE + overlap).alias("tokens"),
        )

    return hashed_docs.select(
        "part", "ordinal", F.inline_outer(F.transform(starts, build_chunk))
    )


def _compute_chunk_minima(chunks: DataFrame, k: int, window: int) -> DataFrame:
    """Compute each chunk's k-gram ``hashes`` and the distinct window ``minima`` of their ranks.

    Spark generates code for column expressions but interprets those in ``transform``, so each
    position gets its own column. Each token hash is rotated right by its position, which reduces
    hashing a k-gram to a plain XOR.
    """
    num_windows = _CHUNK_SIZE + 1
    num_kgrams = num_windows + window - 1
    position_cols = [f"at{i}" for i in range(num_kgrams + k - 1)]

    def project(
        df: DataFrame, position_exprs: Iterable[str], *extra_exprs: str
    ) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name not in position_cols]
        return df.selectExpr(
            *passthrough_cols,
            *extra_exprs,
            *map("{} AS {}".format, position_exprs, position_cols),
        )

    def rotate_left_sql(expr: str, bits: int) -> str:
        return (
            f"shiftleft({expr}, {bits % 64}) | shiftrightunsigned({expr}, {-bits % 64})"
        )

    def least_sql(exprs: list[str]) -> str:
        return f"least({', '.join(exprs)})" if len(exprs) > 1 else exprs[0]

    def ngram_count_sql(length: int) -> str:
        return f"least(size(tokens), greatest(size(tokens) - {length - 1}, 1))"

    def token_hash_sql(i: int) -> str:
        return f"coalesce({rotate_left_sql(f'get(tokens, {i})', -i)}, 0L)"

    def rank_sql(i: int) -> str:
        return f"if({i} < grams, ({position_cols[i]} | {_MAX_POSITION}L) - {i}L, {_MAX_RANK}L)"

    count_exprs = (
        f"{ngram_count_sql(k)} AS grams",
        f"{ngram_count_sql(k + window - 1)} AS windows",
    )
    df = project(
        chunks, map(token_hash_sql, range(len(position_cols))), *count_exprs
    ).drop("tokens")
    df = project(df, (" ^ ".join(position_cols[i : i + k]) for i in range(num_kgrams)))
    df = project(
        df, (rotate_left_sql(position_cols[i], i + k - 1) for i in range(num_kgrams))
    )
    df = project(
        df,
        map(rank_sql, range(num_kgrams)),
        f"array({', '.join(position_cols[:num_kgrams])}) AS hashes",
    )
    block_size = math.isqrt(window)
    df = project(
        df,
        (
            least_sql(position_cols[i : i + block_size])
            for i in range(num_kgrams - block_size + 1)
        ),
    )
    offsets = [*range(0, window - block_size, block_size), window - block_size]
    minima_sql = ", ".join(
        least_sql([position_cols[i + offset] for offset in offsets])
        for i in range(num_windows)
    )
    return project(
        df, [], f"array_distinct(slice(array({minima_sql}), 1, windows)) AS minima"
    )


def _winnow_in_chunks(
    docs: DataFrame, k: int, window: int, token_pattern: str, within: str
) -> DataFrame:
    """Explode texts into chunks, winnow each chunk and aggregate one fingerprint per document."""
    docs = docs.drop("fingerprint")
    numbered_docs = docs.select(
        F.col(within).alias("part"),
        F.row_number()
        .over(Window.partitionBy(within).orderBy(within))
        .alias("ordinal"),
        F.struct("*").alias("row"),
    )
    # A chunk's first window is also the previous chunk's last, so skip its duplicate minimum.
    new_minima = F.slice(
        "minima", F.when(F.col("start") == 0, 1).otherwise(2), F.size("minima")
    )
    entries = F.transform(
        new_minima, lambda rank: _decode_rank(rank, F.col("hashes"), F.col("start"))
    )
    fingerprints = (
        _compute_chunk_minima(
            _split_into_chunks(numbered_docs, k + window - 1, token_pattern), k, window
        )
        .select("part", "ordinal", "row", entries.alias("marks"))
        .groupBy("part", "ordinal")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.flatten(F.sort_array(F.collect_list("marks"))).alias("fingerprint"),
        )
    )

    def restore_column(name: str) -> Column:
        return (fingerprints.part if name == within else fingerprints.row[name]).alias(
            name
        )

    return fingerprints.select(*map(restore_column, docs.columns), "fingerprint")


def with_fingerprints(
    docs: DataFrame,
    k: int = 5,
    window: int = 8,
    token_pattern: str = WORD_PATTERN,
    within: str | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` column (see :func:`winnow`). Rows are processed independently of their ids.

    For a large corpus, set ``within`` to the column that ``docs`` is partitioned by. Texts are then
    winnowed in chunks and regrouped within each partition, giving the same result in far less CPU
    time. Any other high-cardinality column, such as ``doc_id``, works at the cost of one shuffle.
    """
    if within is None:
        return docs.withColumn("fingerprint", winnow("text", k, window, token_pattern))
    return _winnow_in_chunks(docs, k, window, token_pattern, within)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` pairs."""
    pairs = F.transform(
        fingerprint, lambda entry: F.concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return F.array_join(pairs, " ")
