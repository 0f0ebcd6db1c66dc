"""Character shingles and line signatures, computed with native Spark expressions.

Lines are encoded as UTF-32, so each shingle is a constant-time slice at a known offset, regardless
of position or line length. A line shorter than the shingle width is treated as a single shingle.
"""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.frames import alias_columns
from castlake.runtime.scratch import materialize
from castlake.runtime.session import default_settings

PARITY_WORDS = [f"word_{index}" for index in range(32)]
_CHAR_BYTES = 4
_BANDS_PER_PART = 3

# Aggregation does one hash map lookup per shingle. These settings keep a task's signatures in
# Spark's codegen fast hash map (about 50 MB). Any overflow falls back to the slower regular map.
_SIGNATURE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Lines of similarity s share a band with probability 1 - (1 - s ** band_rows) ** bands. The
    defaults give 99.8% recall at 0.8 and miss one pair in 350,000 at 0.9. Bands are computed in
    groups of three.

    No Python runs on the executors unless ``use_numpy`` enables it for the per-shingle steps.
    """

    similarity: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4
    use_numpy: bool = False


def band_keys(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Materialize one row per ``line_id`` and signature part, with a key column per band in it.

    Uses one-permutation MinHash: each shingle is hashed to one bin, and each bin keeps its minimum
    hash. Bins are aggregated in parts of a few bands, so the cost per shingle is independent of
    signature length. Empty bins are densified from other bins in the same part in a fixed random
    order, which keeps the per-bin collision probability equal to the Jaccard similarity.

    ``copies`` holds the line's occurrence count in one of its rows and zero in the others.
    """
    num_parts = math.ceil(matching.bands / _BANDS_PER_PART)
    bins = [f"bin_{index}" for index in range(_BANDS_PER_PART * matching.band_rows)]
    shingles = (
        lines.select("line_id", F.encode("line", "UTF-32").alias("chars"))
        .withColumn("at", F.explode(_shingle_offsets(F.col("chars"), matching)))
        .withColumn("hash", _hash_shingle(F.col("chars"), F.col("at"), matching))
        .withColumn("part", F.expr(f"int(((hash & 65535) * {num_parts}) >> 16)"))
        .withColumn("bin", F.expr(f"(((hash >> 16) & 65535) * {len(bins)}) >> 16"))
        .withColumn("value", F.expr("int(hash >>> 40)"))
    )
    min_exprs = (
        f"min(value) FILTER (WHERE bin = {i}) AS {name}" for i, name in enumerate(bins)
    )
    copies = F.expr("count(*) FILTER (WHERE at = 1) AS copies")
    signatures = shingles.groupBy("line_id", "part").agg(
        copies, *map(F.expr, min_exprs)
    )

    def densify_bin(name: str) -> Column:
        return F.coalesce(name, *random.Random(name).sample(bins, len(bins)))

    keys = {
        f"band_{band}": F.xxhash64(
            "part", F.lit(band), *map(densify_bin, bins[band::_BANDS_PER_PART])
        )
        for band in range(_BANDS_PER_PART)
    }
    with default_settings(lines.sparkSession, _SIGNATURE_SETTINGS):
        return materialize(signatures.select("line_id", "copies", *alias_columns(keys)))


def with_similarity(pairs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Add the Jaccard ``similarity`` of ``line_a`` and ``line_b``."""
    shingle_sets = {
        f"set_{side}": _shingle_set(F.col(f"line_{side}"), matching) for side in "ab"
    }
    return (
        pairs.withColumns(shingle_sets)
        .withColumn("shared", F.size(F.array_intersect(*shingle_sets)))
        .withColumn(
            "similarity", F.expr("shared / (size(set_a) + size(set_b) - shared)")
        )
        .drop("shared", *shingle_sets)
    )


def parity_maps(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each line's shingle set ``size`` and ``parity`` bitmap (one bit flip per shingle)."""
    hashes = F.explode(_shingle_set(F.col("line"), matching))
    bits = lines.withColumn("hash", hashes).selectExpr(
        "line_id",
        f"pmod(hash >> 6, {len(PARITY_WORDS)}) AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    words = (
        F.expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {index}), 0) AS {name}")
        for index, name in enumerate(PARITY_WORDS)
    )
    return bits.groupBy("line_id").agg(
        F.count("*").alias("size"), F.struct(*words).alias("parity")
    )


def may_be_similar(a: str, b: str, matching: LineMatchConfig) -> Column:
    """Build a prefilter on aliases ``a`` and ``b`` that rejects only provably dissimilar pairs.

    The Hamming distance between the parity bitmaps and the difference in set size are both lower
    bounds on the size of the shingle sets' symmetric difference.
    """
    max_diff_ratio = (1 - matching.similarity) / (1 + matching.similarity) + 1e-9
    max_diff = F.expr(f"{a}.size + {b}.size") * max_diff_ratio
    hamming_terms = (
        f"bit_count({a}.parity.{word} ^ {b}.parity.{word})" for word in PARITY_WORDS
    )
    within_size_bound = F.expr(f"abs({a}.size - {b}.size)") <= max_diff
    return within_size_bound & (F.expr(" + ".join(hamming_terms)) <= max_diff)


def _shingle_set(line: Column, matching: LineMatchConfig) -> Column:
    """Return the 64-bit hashes of a line's distinct shingles."""

    def hash_shingles(chars: Column) -> Column:
        return F.transform(
            _shingle_offsets(chars, matching),
            lambda offset: _hash_shingle(chars, offset, matching),
        )

    # Bind the encoded line in the outer lambda to avoid re-encoding it for every shingle.
    return F.array_distinct(
        F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]
    )


def _shingle_offsets(chars: Column, matching: LineMatchConfig) -> Column:
    last_offset = F.greatest(
        F.length(chars) - matching.shingle_chars * _CHAR_BYTES + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))


def _hash_shingle(chars: Column, offset: Column, matching: LineMatchConfig) -> Column:
    return F.xxhash64(F.substring(chars, offset, matching.shingle_chars * _CHAR_BYTES))
