"""Detect near-duplicate documents using SimHash and pivot distance tables.

The pivot table stores each fingerprint's Hamming distances to a fixed set of pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their Hamming distance. Pairs are pruned by this bound, and only the rest are verified.

To distribute the search, the 64 bits are split into more than ``max_distance`` blocks. Matching
fingerprints agree on some combination of blocks and share its bucket, so no match is missed.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from castlake.functions.scalar import array_literal
from castlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    unused_column_name,
)
from castlake.llm.tiles import TileGrid, assign_tiles, find_local_roots
from castlake.llm.union_find import with_component_min
from castlake.llm.workers import make_row_udf, ship_library
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import keeps_only_result, materialize, save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_BUCKET_ROWS = 256

# Walsh codes: any two differ in half of their bits, so no pivot is redundant.
_PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(_BITS))
        for row in range(16, 48)
    ],
    np.uint64,
)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's word shingles, as a signed int.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count.
    A text shorter than one shingle is a single shingle. Tied bits are unset. Returns zero if the
    text is null or has no words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(width)
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts with no words share fingerprint zero,
    which is matched like any other. Duplicate rows are preserved. Rows with a null id are also
    matched; a component containing only such rows has a null ``component_id``.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _find_group_representatives(fingerprints_df, max_distance)
    return skew_join(fingerprints_df, representatives_df, "fingerprint").select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`simhash_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash, and any
    remaining ties are broken arbitrarily.
    """
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_df = representatives_df.where(F.col("first") == F.col("least")).select(
        "first.*"
    )
    join_key = {
        unused_column_name(docs, name): value for name, value in document_key().items()
    }
    # Duplicate rows are combined map-side before the only shuffle, which the join then reuses.
    deduped_df = docs.withColumns(join_key).dropDuplicates(list(join_key))
    return deduped_df.join(
        canonical_df.select(DOCUMENT_KEY).toDF(*join_key), list(join_key), "left_semi"
    ).drop(*join_key)


def find_fingerprint_edges(
    fingerprints_df: DataFrame,
    count: int,
    max_distance: int = MAX_DISTANCE,
    piece_rows: int = 1024,
) -> DataFrame:
    """Return edges that give the same connected components as the full set of matching pairs.

    The input must contain ``count`` distinct ``fingerprint`` values.
    """
    ship_library(fingerprints_df.sparkSession)
    num_buckets = max(1, math.ceil(count / _BUCKET_ROWS))
    masks = array_literal(_block_masks(max_distance, num_buckets), "array<bigint>")
    bucket_index = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(num_buckets)
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select("fingerprint", F.xxhash64("mask", bucket_index).alias("bucket"))
    tiles = assign_tiles(bucketed_df, "fingerprint", piece_rows).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "bigint"
    )
    return materialize(
        docs.select(
            "doc_id",
            *alias_columns(document_key()),
            simhash_udf("text").alias("fingerprint"),
        )
    )


@keeps_only_result
def _find_group_representatives(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's ``first`` document and its component's (``least``)."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id"))
    distinct = save(prints.groupBy("fingerprint").agg(first_doc.alias("first")))
    edges_df = find_fingerprint_edges(distinct.rows, distinct.count, max_distance)
    return with_component_min(distinct.rows, "fingerprint", "first", edges_df)


def _block_masks(max_distance: int, num_buckets: int) -> list[int]:
    """Build bitmasks wide enough to fill the buckets; every matching pair agrees under some mask."""
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    blocks_per_mask = 1
    while _BITS * blocks_per_mask / (blocks_per_mask + max_distance) < min(
        math.log2(num_buckets), _BITS / 2
    ):
        blocks_per_mask += 1
    bit_ranges = np.array_split(np.arange(_BITS), blocks_per_mask + max_distance)
    blocks = [sum(1 << int(bit) for bit in bit_range) for bit_range in bit_ranges]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_tile_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    signed = tile["fingerprint"].to_numpy()
    fingerprints = signed.view(np.uint64)
    grid = TileGrid(tile)
    pivot_table = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(np.int8)

    lower_bound = np.zeros((len(grid.left), len(grid.right)), np.int8)
    for distances in pivot_table:
        difference = np.abs(distances[grid.left, None] - distances[grid.right])
        np.maximum(lower_bound, difference, out=lower_bound)
    a, b = grid.pairs(lower_bound <= max_distance)

    is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    roots = signed[find_local_roots(len(fingerprints), a[is_match], b[is_match])]
    return pa.table({"a": signed[roots != signed], "b": roots[roots != signed]})
