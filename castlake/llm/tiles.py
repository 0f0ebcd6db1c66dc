"""Pairwise comparison within buckets, using bounded-size tasks and without emitting the pairs.

An oversized bucket is split into shards, and each pair of shards is compared in its own tile. A
tile emits its matches as a spanning forest, which has fewer edges than the tile has rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import materialize


def assign_tiles(df: DataFrame, node_col: str, rows_per_shard: int) -> DataFrame:
    """Replace ``bucket`` with ``tile`` and ``side`` so each row pair in a bucket is compared once.

    ``side`` is -1 or 1 when a tile compares two shards, and 0 when it compares a shard with itself.
    """
    shard_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_shard).alias("pieces")
    )
    oversized_buckets = materialize(shard_counts.where(F.col("pieces") > 1))
    shard_count = coalesce_default("pieces", 1)
    shard = F.pmod(F.xxhash64(node_col), shard_count)
    other_shard = F.col("other_piece")
    return (
        skew_join(df, oversized_buckets, "bucket", "left")
        .withColumn("other_piece", F.explode(F.sequence(F.lit(0), shard_count - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(shard, other_shard), F.greatest(shard, other_shard)
            ),
        )
        .withColumn("side", F.signum(shard - other_shard).cast("tinyint"))
        .drop("bucket", "pieces", "other_piece")
    )


class TileGrid:
    """A tile's comparison matrix. ``left`` and ``right`` hold the tile's row indices for each axis."""

    def __init__(self, tile: pa.Table):
        side = tile["side"].to_numpy()
        self.left = np.flatnonzero(side <= 0)
        self.right = np.flatnonzero(side >= 0)
        self._meets_itself = not side.any()

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs selected by ``mask``, excluding duplicates and self-pairs."""
        i, j = np.nonzero(np.triu(mask, 1) if self._meets_itself else mask)
        return self.left[i], self.right[j]


def find_local_roots(row_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, given edges ``src[i]``-``dst[i]``."""
    roots = np.arange(row_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
