"""Group near-duplicate embeddings by cosine similarity using locality-sensitive hashing (LSH).

Identical vectors are deduplicated first. Each distinct vector is quantized to a binary code, and
vectors that match on a band of bits share a bucket. Within a bucket, pairs are prefiltered on their
codes: the exact cosine is computed only if the estimate's upper confidence bound reaches the
threshold. Full vectors are shuffled only to tiles where they have a candidate pair. Pairs stay
local to their task; each tile emits link counts and a spanning forest.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.llm.frames import alias_columns, with_struct_fields
from castlake.llm.rotation_codes import codec_for
from castlake.llm.tiles import TileGrid, assign_tiles, find_local_roots
from castlake.llm.union_find import with_component_min
from castlake.llm.workers import make_row_udf
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import keeps_only_result, materialize, save

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_CODE_SCHEMA = (
    "dimensions int, code binary, factors array<float>, band_keys array<bigint>"
)
_CANDIDATE_SCHEMA = "tile bigint, side tinyint, band int, node bigint"

_BUCKET_ROWS = 256
_MIN_BAND_BITS = 4
_PRODUCTS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CosineSearch:
    """Cosine similarity threshold and recall settings for the search.

    A pair exactly at the threshold shares no band with probability about ``miss_rate``, regardless
    of table size; more similar pairs are missed far less often. The prefilter prunes a pair only if
    its estimated cosine is ``confidence`` standard deviations below the threshold.
    """

    threshold: float = 0.9
    miss_rate: float = 1e-4
    confidence: float = 5.0
    piece_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")


def group_similar_embeddings(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Return the link count and connected component for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold.
    ``component_id`` is the minimum ``vec_id`` in the component, and ``kept`` is true for rows with
    that id. Null, empty and zero vectors, and those containing null or non-finite values, have no
    links. Vectors of different dimensions never link. Duplicate rows link to each other. Rows with
    a null id link normally but are never kept.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: coalesce_default(F.abs(x) < math.inf, False)
    )
    is_usable = coalesce_default(
        is_finite & F.exists(embedding, lambda x: x != 0), False
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    groups = _group_distinct_vectors(df.where(is_usable), search)

    digests = {
        name: F.when(is_usable, digest) for name, digest in _hash_embedding().items()
    }
    joined = skew_join(
        materialize(df.select("vec_id", *alias_columns(digests))),
        groups,
        _DIGEST_COLUMNS,
        "left",
    )
    component_id = F.coalesce("least", "vec_id")
    return joined.select(
        "vec_id",
        coalesce_default("n_links", 0).alias("n_links"),
        component_id.alias("component_id"),
        coalesce_default(F.col("vec_id") == component_id, False).alias("kept"),
    )


def _hash_embedding() -> dict[str, Column]:
    return {name: F.xxhash64(F.lit(name), "embedding") for name in _DIGEST_COLUMNS}


@keeps_only_result
def _group_distinct_vectors(usable: DataFrame, search: CosineSearch) -> DataFrame:
    """Return each distinct vector's digest, ``n_links`` and component's minimum id (``least``)."""
    distinct = save(
        usable.groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    index = _Index.sized_for(distinct.count, search)
    encode_udf = make_row_udf(usable.sparkSession, index.encode, _CODE_SCHEMA)
    encoded = materialize(with_struct_fields(distinct.rows, encode_udf("embedding")))

    banded = encoded.select(
        "node",
        "dimensions",
        "code",
        "factors",
        F.posexplode("band_keys").alias("band", "bucket"),
    ).withColumn("bucket", F.xxhash64("dimensions", "band", "bucket"))
    tiles = assign_tiles(banded, "node", search.piece_rows)
    candidates = tiles.groupBy("tile").applyInArrow(
        lambda tile: index.screen(tile), _CANDIDATE_SCHEMA
    )
    links = materialize(
        candidates.join(encoded.drop("first_id", "band_keys"), "node")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: index.verify(tile), "node bigint, root bigint, links bigint"
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + coalesce_default("links", 0)
    nodes = distinct.rows.withColumns(_hash_embedding()).join(
        link_counts, "node", "left"
    )
    nodes = nodes.select("node", "first_id", *_DIGEST_COLUMNS, n_links.alias("n_links"))
    grouped = with_component_min(
        nodes, "node", "first_id", links.select("node", "root")
    )
    return grouped.select(*_DIGEST_COLUMNS, "n_links", "least")


@dataclass(frozen=True)
class _Index:
    """LSH banding parameters for one table, with the search steps that run on executors."""

    search: CosineSearch
    bands: int
    band_bits: int

    @classmethod
    def sized_for(cls, num_vectors: int, search: CosineSearch) -> "_Index":
        """Scale band width with table size to bound bucket size, adding bands to maintain recall."""
        band_bits = max(_MIN_BAND_BITS, (num_vectors // _BUCKET_ROWS).bit_length())
        collision_prob = (1 - math.acos(search.threshold) / math.pi) ** band_bits
        return cls(
            search, math.ceil(math.log(search.miss_rate, 1 - collision_prob)), band_bits
        )

    def encode(self, embedding: list[float]) -> tuple:
        codec = codec_for(len(embedding), self.search.seed)
        vector = _rescale(np.array([embedding], np.float64))
        codes, factors = codec.encode(vector / np.linalg.norm(vector))
        keys = self._band_keys(codec.signs(codes))
        return len(embedding), codes.tobytes(), factors[0].astype(np.float32), keys[0]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that are in a candidate pair and need their full vectors."""
        is_candidate = np.zeros(tile.num_rows, bool)
        for indices in self._doubtful_pairs(tile):
            is_candidate[indices] = True
        return tile.select(["tile", "side", "band", "node"]).filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked row's root and link count within the tile, including duplicates."""
        a, b = self._doubtful_pairs(tile)
        vectors = _rescale(_to_matrix(tile["embedding"]).astype(np.float64))
        is_similar = _cosine_similarities(vectors, a, b) >= self.search.threshold
        a = a[is_similar]
        b = b[is_similar]
        size = tile.num_rows
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = (
            np.bincount(a, copies[b], size) + np.bincount(b, copies[a], size)
        ).astype(np.int64)
        result = pa.table(
            {
                "node": nodes,
                "root": nodes[find_local_roots(size, a, b)],
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    def _doubtful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs that pass the prefilter and do not collide in an earlier band."""
        search, grid = self.search, TileGrid(tile)
        codec = codec_for(tile["dimensions"][0].as_py(), search.seed)
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
        signs = codec.signs(codes.reshape(tile.num_rows, -1))
        factors = _to_matrix(tile["factors"])
        estimate = codec.estimate(signs, factors, grid.left, grid.right)
        stddev = codec.deviation(factors, grid.left, grid.right, search.threshold)
        a, b = grid.pairs(
            estimate + search.confidence * stddev + _ROUNDING_TOLERANCE
            >= search.threshold
        )
        if len(a):
            for keys in self._band_keys(signs).T[: tile["band"][0].as_py()]:
                keys_differ = keys[a] != keys[b]
                a, b = a[keys_differ], b[keys_differ]
        return a, b

    def _band_keys(self, signs: np.ndarray) -> np.ndarray:
        positions = _band_positions(signs.shape[1], self.bands, self.band_bits)
        return signs[:, positions] @ (1 << np.arange(self.band_bits))


@lru_cache(maxsize=8)
def _band_positions(code_bits: int, bands: int, band_bits: int) -> np.ndarray:
    """Return the bit positions for each band, using every bit before reusing any."""
    rng = np.random.default_rng(0)
    total_bits = bands * band_bits
    permutations = [
        rng.permutation(code_bits) for _ in range(math.ceil(total_bits / code_bits))
    ]
    return np.concatenate(permutations)[:total_bits].reshape(bands, band_bits)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = np.empty(len(a))
    batch_size = max(1, _PRODUCTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[a[batch]], vectors[b[batch]]
        )
    return dot_products / (norms[a] * norms[b])
