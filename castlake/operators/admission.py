"""Resolve unique key conflicts between batches as if they had been applied sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.relational import union_all
from castlake.operators.skew import HotKeys
from castlake.runtime.scratch import materialize, save


def find_conflicting_batches(
    batch_keys: DataFrame, batch_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batches that share a key with an earlier accepted batch; all others are accepted.

    ``batch_keys`` has one row per batch and key. A rejected batch releases all its keys, so outcomes
    depend on each other. Each iteration accepts every batch that is the earliest for all its keys
    and rejects those that conflict with it. Only contested keys are considered. The iteration count
    is half the longest chain of overlapping batches; any number of resends resolves in one.
    """
    key_cols = list(key_cols)
    hot_keys = HotKeys(batch_keys, key_cols)
    hot_batches = HotKeys(batch_keys, batch_col)
    rejected_dfs = [batch_keys.select(batch_col).limit(0)]
    is_blocked = F.col(batch_col) != F.col("_first")
    while True:
        with_key_stats = hot_keys.with_totals(
            batch_keys, _first=F.min(batch_col), _claims=F.count("*")
        )
        conflicts = save(with_key_stats.where(F.col("_claims") > 1).drop("_claims"))
        if not conflicts.count:
            return union_all(rejected_dfs)

        dependencies = (
            conflicts.rows.where(is_blocked).select(batch_col, "_first").distinct()
        )
        blocked_batches = dependencies.select(batch_col).distinct()
        blocking_pairs = dependencies.select(
            F.col("_first").alias(batch_col), F.col(batch_col).alias("_loser")
        )
        blocked_by_accepted = hot_batches.join(
            blocking_pairs, blocked_batches, "left_anti"
        )
        rejected_dfs.append(
            materialize(
                blocked_by_accepted.select(F.col("_loser").alias(batch_col)).distinct()
            )
        )

        pending_batches = blocked_batches.join(rejected_dfs[-1], batch_col, "left_anti")
        batch_keys = hot_batches.join(
            conflicts.rows.drop("_first"), pending_batches, "left_semi"
        )
