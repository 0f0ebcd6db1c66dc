"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most
joins here join an aggregate back to its source rows, which AQE can't split, so hot keys are salted
explicitly. Sampling affects only the partitioning, never the results.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from castlake.functions.scalar import all_of, coalesce_default, array_literal
from castlake.runtime.sizing import fits_broadcast, is_small_input, shuffle_partitions

HOT_KEY_SETTING = "spark.castlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the top 1,000 has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

# Inputs this small don't justify a sampling job. The threshold is higher for joins, which Spark
# can convert to broadcast joins at runtime.
_MAX_UNSAMPLED_BYTES = 512 * 1024
_MAX_UNSALTED_JOIN_BYTES = 4 * 1024 * 1024

_SAMPLED_ROWS_PER_HOT_KEY = 20
_SALTS_PER_PARTITION = 4
_SALTED_KEY = "_salted_key"
_FILTERING_JOINS = ("left_semi", "left_anti")

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


class HotKeys:
    """The values of ``key`` that have too many rows in ``df`` for a single task.

    Hot keys are detected lazily, with one scan of the key columns. Create an instance from a stored
    table and reuse it for every join on DataFrames derived from that table.
    """

    def __init__(self, df: DataFrame, key: Key):
        self.key = key_columns(key)
        self._values = df.select(*self.key)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a skewed ``df`` to a ``lookup_df`` that has few rows per key.

        A lookup under the broadcast threshold needs no shuffle. Otherwise each hot key is salted
        across many tasks, and only that key's lookup rows are replicated, once per salt.
        """
        if how not in ("inner", "left", *_FILTERING_JOINS):
            raise ValueError(f"a {how} join would return the repeated lookup rows")
        is_small = is_small_input(self._values, _MAX_UNSALTED_JOIN_BYTES)
        if is_small or fits_broadcast(lookup_df) or not self.row_estimates:
            joined_df = df.join(lookup_df, self.key, how)
        else:
            joined_df = self.join_salted(self.salt(df), lookup_df, how)
        return joined_df.select(*df.columns) if how in _FILTERING_JOINS else joined_df

    def with_totals(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Add per-key aggregates to each row. Keys must be non-null.

        Without hot keys, this uses a window and needs one shuffle. With hot keys, it uses partial
        aggregation and joins the result back, since a window would send each key to a single task.
        """
        if not self.row_estimates:
            window = Window.partitionBy(*self.key)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
        totals_df = df.groupBy(*self.key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return self.join(df, totals_df)

    def colocated(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition by key, unless there are hot keys.

        Use this before operations that don't benefit from map-side aggregation, such as collecting
        lists or dropping rare duplicates. Later operations on the same key reuse the shuffle.
        """
        repartition_args = (
            self.key if num_partitions is None else [num_partitions, *self.key]
        )
        return df if self.row_estimates else df.repartition(*repartition_args)

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a salted key column if there are hot keys.

        The salt is a hash of the row's values and its partition ID, which also spreads exact
        duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        if not self.row_estimates:
            return df
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        salt = F.pmod(row_hash, self._piece_count).cast("int")
        return df.withColumn(_SALTED_KEY, self._salted(salt))

    def join_salted(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the output of :meth:`salt` to ``lookup_df``, as the second step of :meth:`join`."""
        if not self.row_estimates:
            return salted_df.join(lookup_df, self.key, how)
        salts = F.sequence(F.lit(0), coalesce_default(self._piece_count - 1, 0))
        aliases = {name: f"_lookup_{name}" for name in [*self.key, _SALTED_KEY]}
        replicated_df = (
            lookup_df.withColumn(_SALTED_KEY, F.explode(salts))
            .withColumn(_SALTED_KEY, self._salted(F.col(_SALTED_KEY)))
            .withColumnsRenamed(aliases)
        )
        # A single numeric key sorts and hashes much faster than several columns. The original keys
        # are also compared, using a range predicate so that Spark doesn't add them to the join key.
        salted_keys_match = F.col(_SALTED_KEY) == F.col(aliases[_SALTED_KEY])
        keys_match = all_of(
            F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
            for name in self.key
        )
        reordered_df = salted_df.select(*dict.fromkeys([*self.key, *salted_df.columns]))
        joined_df = reordered_df.join(
            replicated_df, salted_keys_match & keys_match, how
        )
        return joined_df.drop(_SALTED_KEY, *aliases.values())

    @property
    def salted_key(self) -> list[str]:
        """The partition columns that distribute salted rows evenly."""
        return [_SALTED_KEY] if self.row_estimates else self.key

    @property
    def is_hot(self) -> Column:
        return self.is_among_heaviest(MAX_HOT_KEYS)

    def is_among_heaviest(self, n: int) -> Column:
        """Return a predicate that matches the ``n`` most frequent hot keys."""
        return self._fingerprint.isin(list(self.row_estimates)[:n])

    @property
    def piece_budget(self) -> int:
        """The target number of salt buckets across all hot keys."""
        return _SALTS_PER_PARTITION * shuffle_partitions(self._values.sparkSession)

    @cached_property
    def row_estimates(self) -> dict[int, float]:
        """Estimated row counts keyed by hot key fingerprint, in descending order of count."""
        if is_small_input(self._values, _MAX_UNSAMPLED_BYTES):
            return {}
        conf = self._values.sparkSession.conf
        threshold = int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        top_keys_df = (
            self._values.sample(sample_rate, seed=0)
            .groupBy(self._fingerprint)
            .count()
            .where(F.col("count") >= threshold * sample_rate)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        return {
            fingerprint: count / sample_rate
            for fingerprint, count in top_keys_df.collect()
        }

    @cached_property
    def _fingerprint(self) -> Column:
        # Cast so that both sides of a join hash identically even if one has a narrower key type.
        return F.xxhash64(
            *(F.col(f.name).try_cast(f.dataType) for f in self._values.schema)
        )

    @cached_property
    def _piece_count(self) -> Column:
        """The number of salt buckets for the row's key, or null if the key is not hot."""
        rows_per_salt = sum(self.row_estimates.values()) / self.piece_budget
        counts = [
            math.ceil(row_count / rows_per_salt)
            for row_count in self.row_estimates.values()
        ]
        salt_count_map = F.map_from_arrays(
            array_literal(list(self.row_estimates), "array<bigint>"),
            array_literal(counts, "array<int>"),
        )
        return F.when(self.is_hot, salt_count_map[self._fingerprint])

    def _salted(self, salt: Column) -> Column:
        """Combine the key and salt into a single numeric join key.

        An unsalted integer key keeps its original value, which compresses best.
        """
        [first_field, *other_fields] = self._values.schema
        is_integer_key = (
            isinstance(first_field.dataType, IntegralType) and not other_fields
        )
        unsalted_key = (
            coalesce_default(first_field.name, 0)
            if is_integer_key
            else self._fingerprint
        )
        return F.when(salt > 0, F.xxhash64(self._fingerprint, salt)).otherwise(
            unsalted_key
        )


class HotIds(HotKeys):
    """The hot keys of a single ID column, tracked by value as well as by fingerprint.

    Filters on these values are pushed down to the scan, which prunes buckets and Parquet pages.
    """

    @classmethod
    def of_each(cls, df: DataFrame, *columns: str) -> list[Self]:
        """Eagerly detect the hot IDs of each column in a single scan."""
        instances, hot_id_rows = [cls(df, column) for column in columns], []
        if not is_small_input(df, _MAX_UNSAMPLED_BYTES):
            threshold = int(
                df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
            )
            sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
            hot_id_rows = (
                df.select(*columns)
                .sample(sample_rate, seed=0)
                .select(F.inline(F.array(*(hot_ids._entry for hot_ids in instances))))
                .groupBy("column", "id", "fingerprint")
                .agg((F.count("*") / sample_rate).alias("rows"))
                .where(F.col("rows") >= threshold)
                .orderBy(F.desc("rows"))
                .take(MAX_HOT_KEYS * len(columns))
            )
        for column, hot_ids in zip(columns, instances):
            hot_ids._heaviest = [row for row in hot_id_rows if row.column == column][
                :MAX_HOT_KEYS
            ]
        return instances

    def is_among_heaviest(self, n: int) -> Column:
        column = F.col(*self.key)
        ids = [row.id for row in self._heaviest[:n]]
        is_top_id = column.isin([id_ for id_ in ids if id_ is not None])
        return (
            column.isNull() | is_top_id
            if None in ids
            else column.isNotNull() & is_top_id
        )

    @cached_property
    def row_estimates(self) -> dict[int, float]:
        return {row.fingerprint: row.rows for row in self._heaviest}

    @cached_property
    def _heaviest(self) -> list[Row]:
        [hot_ids] = self.of_each(self._values, *self.key)
        return hot_ids._heaviest

    @property
    def _entry(self) -> Column:
        fields = dict(
            column=F.lit(*self.key), id=F.col(*self.key), fingerprint=self._fingerprint
        )
        return F.struct(*(expr.alias(name) for name, expr in fields.items()))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Run a one-off :meth:`HotKeys.join`. Use it when ``df`` is cheap to scan twice."""
    return HotKeys(df, key).join(df, lookup_df, how)
