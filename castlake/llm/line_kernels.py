"""NumPy implementations of the per-shingle steps in ``line_signatures``, run on Arrow batches.

Native Spark expressions incur a hash map lookup or an interpreted call per shingle, so this backend
is faster where executors can run Python. The backends use different hash functions, so their few
LSH false negatives differ and they must not be mixed.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.line_signatures import PARITY_WORDS, LineMatchConfig
from castlake.llm.workers import code_points, make_row_udf, ship_library
from castlake.runtime.scratch import materialize

_LINES_PER_BATCH = 64
_EMPTY_BIN = np.uint64(2**64 - 1)


def band_keys(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Materialize one row per ``line_id`` with its count (``copies``) and a key column per band."""
    ship_library(lines.sparkSession)
    band_names = [f"band_{band}" for band in range(matching.bands)]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in band_names))
    def compute_band_keys(batch: pa.Array) -> pa.Array:
        keys = np.empty((len(batch), matching.bands), np.int64)
        for start in range(0, len(batch), _LINES_PER_BATCH):
            chunk = slice(start, start + _LINES_PER_BATCH)
            keys[chunk] = _band_hashes(batch[chunk].to_pylist(), matching).view(
                np.int64
            )
        return pa.StructArray.from_arrays(
            list(np.ascontiguousarray(keys.T)), band_names
        )

    by_line_id = lines.select(
        "line_id", compute_band_keys("line").alias("keys")
    ).groupBy("line_id")
    keys = (F.min(f"keys.{name}").alias(name) for name in band_names)
    return materialize(by_line_id.agg(F.count("*").alias("copies"), *keys))


def with_similarity(pairs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Add the Jaccard ``similarity`` of ``line_a`` and ``line_b``."""

    def jaccard(*lines: str) -> float:
        shingles = np.concatenate(
            [_deduplicate_sorted(_hash_shingles(line, matching)) for line in lines]
        )
        union_size = len(_deduplicate_sorted(shingles))
        return (len(shingles) - union_size) / union_size

    similarity_udf = make_row_udf(pairs.sparkSession, jaccard, "double")
    return pairs.withColumn("similarity", similarity_udf("line_a", "line_b"))


def parity_maps(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each line's shingle set ``size`` and ``parity`` bitmap (one bit flip per shingle)."""
    num_bits = 64 * len(PARITY_WORDS)

    def compute_parity_map(line: str) -> tuple:
        shingles = _deduplicate_sorted(_hash_shingles(line, matching))
        flip_counts = np.bincount(_hash_to_bin(shingles, num_bits), minlength=num_bits)
        return len(shingles), tuple(
            np.packbits(flip_counts % 2).view(np.int64).tolist()
        )

    parity_fields = ", ".join(f"{word}: bigint" for word in PARITY_WORDS)
    parity_udf = make_row_udf(
        lines.sparkSession,
        compute_parity_map,
        f"size bigint, parity struct<{parity_fields}>",
    )
    return lines.select("line_id", parity_udf("line").alias("map")).select(
        "line_id", "map.*"
    )


def _band_hashes(lines: list[str], matching: LineMatchConfig) -> np.ndarray:
    """Compute one-permutation MinHash band hashes, densifying empty bins in a fixed random order."""
    width = matching.shingle_chars
    num_bins = matching.bands * matching.band_rows
    padded = [line.ljust(width, "\n") for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(lines))
    hashes = _hash_shingles("".join(padded), matching)
    bin_indices = np.repeat(np.arange(len(lines)) * num_bins, lengths)[
        : len(hashes)
    ] + _hash_to_bin(hashes, num_bins)
    cross_line_indices = lengths.cumsum()[:-1, None] - np.arange(1, width)
    hashes[cross_line_indices] = _EMPTY_BIN
    min_hashes = np.full(len(lines) * num_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, bin_indices, hashes)

    signatures = min_hashes.copy()
    empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
    for offsets in _densification_offsets(num_bins):
        signatures[empty_bins] = min_hashes[empty_bins + offsets[empty_bins % num_bins]]
        if not len(empty_bins := empty_bins[signatures[empty_bins] == _EMPTY_BIN]):
            break
    weighted = signatures.reshape(-1, num_bins) * _weights(num_bins)
    return weighted.reshape(len(lines), matching.bands, -1).sum(axis=2)


def _hash_shingles(text: str, matching: LineMatchConfig) -> np.ndarray:
    """Return a 64-bit hash per shingle. Pad short text with line feeds, which no line contains."""
    chars = code_points(text.ljust(matching.shingle_chars, "\n")).astype(np.uint64)
    hashes = np.correlate(chars, _weights(matching.shingle_chars))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * num_bins >> 32


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


@cache
def _weights(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(
        2**64, size=count, dtype=np.uint64
    ) | np.uint64(1)


@cache
def _densification_offsets(size: int) -> np.ndarray:
    """Return offsets to the source bins used to fill empty bins, indexed by attempt and bin."""
    source_bins = np.random.default_rng(0).permuted(
        np.tile(np.arange(size), (size, 1)), axis=1
    )
    return source_bins.T - np.arange(size)
