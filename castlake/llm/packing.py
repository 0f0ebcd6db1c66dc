"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Only documents that exceed the maximum sequence length are split. Pieces are hash-partitioned into
groups of a few thousand, and each group is packed by one task. All groups have the same size
distribution, so padding is nearly the same as when packing the whole corpus at once.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.workers import ship_library
from castlake.operators.relational import repeat_rows
from castlake.runtime.scratch import save

# Sequence cost in token steps: fixed overhead, a per-token term and a quadratic attention term.
SEQUENCE_COSTS = {
    n: 128 + n + n * n / 32_768 for n in (256, 512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "position")
_RESULT_COLUMNS = ("doc_id", "copy", "piece_start", "piece_tokens", *_PLACEMENT_COLUMNS)


def pack_sequences(
    docs: DataFrame,
    token_count: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Assign all document tokens to sequences. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``piece_tokens`` tokens of ``doc_id``, starting at ``piece_start``,
    are placed at ``position`` in sequence ``sequence_id`` of capacity ``sequence_length``. Rows
    with the same id and size, including null ids, are packed separately and distinguished by the
    zero-based ``copy``. A document with a null or non-positive size yields one row with zero tokens
    and no sequence. The result is independent of input order and partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    ship_library(docs.sparkSession)
    costs, max_length = dict(costs), max(costs)
    size = F.greatest(token_count.cast("bigint"), F.lit(0))
    piece_count = F.greatest(F.ceil(F.col("size") / max_length), F.lit(1))
    sizes_df = docs.select(F.col("doc_id").cast("bigint"), size.alias("size"))
    doc_counts = save(
        sizes_df.groupBy("doc_id", "size").count(),
        pieces=F.sum(F.col("count") * piece_count),
    )

    num_groups = math.ceil((doc_counts.metrics["pieces"] or 1) / pieces_per_group)
    start = F.col("piece") * max_length
    copies_df = repeat_rows(doc_counts.rows, F.col("count"), "copy")
    pieces_df = repeat_rows(copies_df, piece_count, "piece").select(
        F.pmod(F.xxhash64("doc_id", "size", "copy", "piece"), F.lit(num_groups)).alias(
            "group"
        ),
        "doc_id",
        "size",
        "copy",
        start.alias("piece_start"),
        F.least(F.col("size") - start, F.lit(max_length)).alias("piece_tokens"),
    )
    schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    return pieces_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, costs), schema
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (bin index, bin length, offset) per item. ``sizes`` must be positive and descending.

    Each item goes into the open bin, of any length, where it leaves the least free space. If none
    fits, a new bin is opened at the length with the lowest cost per token it can still expect to
    hold. Finally, each bin is shrunk to the cheapest length that fits its contents.
    """
    remaining = sum(sizes)
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size in sizes:
        best_position = bisect_left(open_bins, (size, 0))
        if best_position < len(open_bins):
            free_space, index = open_bins.pop(best_position)
        else:
            _, free_space = min(
                (cost / min(n, remaining), n) for n, cost in costs.items() if n >= size
            )
            index = len(bin_loads)
            bin_loads.append(0)
        placements.append((index, bin_loads[index]))
        bin_loads[index] += size
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, index))
    lengths = [
        min((cost, n) for n, cost in costs.items() if n >= load)[1]
        for load in bin_loads
    ]
    return [(index, lengths[index], offset) for index, offset in placements]


def _pack_group(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "size", "copy", "piece_start")
    ]
    pieces = pieces.sort_by([("piece_tokens", "descending"), *tie_breakers])
    sizes = pieces["piece_tokens"].to_numpy()
    placements = np.zeros((len(sizes), len(_PLACEMENT_COLUMNS)), np.int64)
    placements[sizes > 0] = np.reshape(
        best_fit(sizes[sizes > 0].tolist(), costs), (-1, 3)
    )
    placements[:, 0] += pieces["group"][0].as_py() << 32
    for name, values in zip(_PLACEMENT_COLUMNS, placements.T):
        pieces = pieces.append_column(name, pa.array(values, mask=sizes == 0))
    return pieces.select(_RESULT_COLUMNS)
