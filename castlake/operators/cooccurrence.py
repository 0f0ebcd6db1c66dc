"""Count how often items from one link table co-occur in a group with labels from another.

Joining the two tables produces an item-label cross product per group, which is too expensive for a
group that is a hot key on both sides. The heaviest groups are therefore excluded from that join and
checked afterwards, only for candidate pairs that can reach the threshold. The counts remain exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.relational import union_all
from castlake.operators.skew import HotKeys, skew_join
from castlake.runtime.scratch import materialize


def find_frequent_cooccurrences(
    items: DataFrame,
    labels: DataFrame,
    group_col: str,
    pair_cols: tuple[str, str],
    min_count: int,
    *aggregates: Column,
) -> DataFrame:
    """Return the item-label pairs whose co-occurrence count (``meetings``) reaches ``min_count``.

    ``pair_cols`` names the item and label columns. Items are deduplicated per group, and
    ``aggregates`` are computed over the matching rows of ``labels``. A qualifying pair must
    co-occur at least once outside the ``min_count - 1`` heaviest groups.
    """
    hot_keys = HotKeys(items, group_col)
    distinct_items = hot_keys.colocated(
        items.select(group_col, pair_cols[0])
    ).distinct()
    joined = _join_cooccurrences(
        distinct_items, labels, hot_keys, pair_cols, heavy_groups=min_count - 1
    )
    pair_counts = joined.groupBy(*pair_cols).agg(
        F.count("*").alias("meetings"), *aggregates
    )
    return pair_counts.where(F.col("meetings") >= min_count)


def _join_cooccurrences(
    items: DataFrame,
    labels: DataFrame,
    hot_keys: HotKeys,
    pair_cols: tuple[str, str],
    heavy_groups: int,
) -> DataFrame:
    """Join items to labels, pruning the pairs that co-occur only in the heaviest hot groups."""
    (item_col, label_col), [group_col] = pair_cols, hot_keys.key
    if not hot_keys.row_estimates or heavy_groups < 1:
        return hot_keys.join(items, labels)

    is_heavy = hot_keys.is_among_heaviest(heavy_groups)
    joined = materialize(hot_keys.join(items, labels.where(~is_heavy)))
    candidates = materialize(
        joined.select(*pair_cols).distinct().join(items.where(is_heavy), item_col)
    )
    heavy_labels = materialize(labels.where(is_heavy))
    return union_all(
        [joined, skew_join(candidates, heavy_labels, [group_col, label_col])]
    )
