"""Mix corpus sources according to target weights, in fixed-size blocks of words.

Sainte-Laguë apportionment allocates blocks to sources, then each source's blocks to its
shards. Each shard concatenates its documents in a seeded random order and takes its block quota
from the start, wrapping around for additional epochs. Large sources are split into many shards, so
no task sorts an entire source, and at most one document per shard is truncated.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castlake.llm.apportionment import allocate_capped_shares, sainte_lague
from castlake.llm.frames import NON_SPACE, SPACE, unused_column_name, word_count
from castlake.llm.workers import ship_library
from castlake.runtime.scratch import materialize

# Limit the number of sources, since one row per source is collected and broadcast.
MAX_SOURCES = 100_000

# A source's shards are apportioned in a single task. Past this limit, shards get larger instead.
_MAX_SHARDS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much data is sampled from each source.

    ``weights`` is either a mapping of source to weight (omitted sources get zero) or a sequence
    cycled over the sources in code point order, nulls last. The mix contains ``volume`` times the
    corpus word count, unless that would use a source more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 32
    shard_documents: int = 128
    seed: int = 0

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the word counts ``size``, ``source_size``, ``target`` (per source) and ``taken``.

    ``taken`` includes repeats and is at most ``max_epochs`` times ``size``. Each source's total is
    within about one block of its target, or about half a block per shard at the epoch limit.
    A null ``source`` is treated as a regular source, and texts with no words are never sampled.
    Sampling depends only on ids, texts and the seed. Duplicate rows are sampled separately.
    """
    doc_counts = _count_docs_by_source(docs)
    shard_col, hash_col, quota_col = (
        unused_column_name(docs, base) for base in ("shard", "lot", "quota")
    )
    hashed_df = docs.withColumns(
        {
            "size": word_count(),
            hash_col: F.xxhash64(F.lit(config.seed), "doc_id", "text"),
        }
    )
    sharded_df = _with_shard(hashed_df, doc_counts, F.col(hash_col), shard_col, config)
    shards_df = sharded_df.groupBy(F.col(shard_col).alias("shard")).agg(
        F.sum("size").alias("words")
    )
    quotas_df = _compute_shard_quotas(materialize(shards_df), list(doc_counts), config)

    shard_window = (
        Window.partitionBy(shard_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.col("size")
    shard_words = F.greatest(F.col(quota_col)["words"], F.lit(1))
    quota_words = F.least(
        F.col(quota_col)["blocks"] * config.block_words, shard_words * config.max_epochs
    )
    offset = F.sum(size).over(shard_window) - size
    partial_epoch_words = F.least(
        size, F.greatest(quota_words % shard_words - offset, F.lit(0))
    )
    output_columns = {
        "source_size": F.col(quota_col)["source_size"],
        "target": F.col(quota_col)["target"],
        "taken": F.call_function("div", quota_words, shard_words) * size
        + partial_epoch_words,
    }
    lookup_df = quotas_df.select(
        F.col("shard").alias(shard_col), F.struct("*").alias(quota_col)
    )
    return (
        sharded_df.join(lookup_df, shard_col)
        .withColumns(output_columns)
        .drop(shard_col, hash_col, quota_col)
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Expand the output of :func:`plan_mix` into one row per sampled document and ``epoch``.

    A partially sampled document is truncated after its last sampled word.
    """
    size, taken = F.col("size"), F.col("taken")
    remaining = taken - F.col("epoch") * size
    words = F.split("text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = F.array_join(F.slice(words, 1, remaining.cast("int")), "")
    return (
        plan_df.where(taken > 0)
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)),
        )
        .withColumn(
            "text", F.when(remaining < size, truncated_text).otherwise(F.col("text"))
        )
    )


def _count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Return the document count per source, in code point order with nulls last."""
    counts = docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(counts, key=lambda row: (row.source is None, row.source)))


def _with_shard(
    docs: DataFrame,
    doc_counts: Mapping[str | None, int],
    doc_hash: Column,
    name: str,
    config: MixConfig,
) -> DataFrame:
    """Add a shard id column that also encodes the source index."""
    shard_ranges = [
        (
            source,
            index * _MAX_SHARDS,
            min(math.ceil(count / config.shard_documents), _MAX_SHARDS),
        )
        for index, (source, count) in enumerate(doc_counts.items())
    ]
    ranges_df = _create_dataframe(
        docs.sparkSession, shard_ranges, "source string, first bigint, shards bigint"
    )
    lookup_df = ranges_df.select(F.struct("*").alias(name))
    shard_range = F.col(name)
    joined_df = docs.join(
        F.broadcast(lookup_df), F.col("source").eqNullSafe(shard_range["source"])
    )
    return joined_df.withColumn(
        name, shard_range["first"] + F.pmod(doc_hash, shard_range["shards"])
    )


def _compute_shard_quotas(
    shards_df: DataFrame, sources: list[str | None], config: MixConfig
) -> DataFrame:
    """Add each shard's ``blocks`` quota, and its source's ``source_size`` and ``target``."""
    ship_library(shards_df.sparkSession)
    shards_df = shards_df.withColumn("place", F.floor(F.col("shard") / _MAX_SHARDS))
    word_counts = dict(shards_df.groupBy("place").sum("words").collect())
    sizes = [word_counts[source_index] for source_index in range(len(sources))]
    targets = allocate_capped_shares(
        Fraction(config.volume) * sum(sizes),
        config.weights_of(sources),
        [config.max_epochs * size for size in sizes],
    )
    blocks = sainte_lague(targets, round(sum(targets) / config.block_words))
    source_quotas_df = _create_dataframe(
        shards_df.sparkSession,
        list(zip(range(len(sources)), sizes, map(float, targets), blocks)),
        "place bigint, source_size bigint, target double, blocks bigint",
    )

    def allocate_blocks(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        quotas = sainte_lague(shards["words"].to_pylist(), shards["blocks"][0].as_py())
        return shards.drop_columns("blocks").append_column(
            "blocks", pa.array(quotas, pa.int64())
        )

    joined_df = shards_df.join(F.broadcast(source_quotas_df), "place")
    return materialize(
        joined_df.groupBy("place").applyInArrow(allocate_blocks, joined_df.schema)
    )


def _create_dataframe(
    spark: SparkSession, rows: list[tuple], columns: str
) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
