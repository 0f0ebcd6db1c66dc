"""Joins and aggregations over a many-to-many bridge table.

A bridge table links entities (films) to members (actors). A *path* is a two-hop traversal from an
entity through one of its members to any entity linked to that member, including the starting one.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from castlake.functions.aggregates import mean_from_unscaled, to_unscaled, total
from castlake.operators.skew import HotKeys, Key, key_columns, skew_join

# The exact sum and count of a measure. Unlike means, they can be added and subtracted.
TOTAL_COLUMNS = ("measure_units", "measure_count")


def bridge_left_join(
    entities: DataFrame,
    bridge: DataFrame,
    members: DataFrame,
    entity_key: str,
    member_key: str,
) -> DataFrame:
    """Left join entities to members through the bridge; unlinked entities get one null-padded row.

    The bridge's member key is returned as ``linked_<member_key>``. ``member_key`` itself comes
    from ``members``, so it is null for an orphaned link.
    """
    linked_key = f"linked_{member_key}"
    links = bridge.select(entity_key, member_key)
    entity_links = skew_join(links, entities, entity_key)
    member_lookup = members.withColumn("_found", F.col(member_key))
    linked = (
        HotKeys(links, member_key)
        .join(entity_links, member_lookup, "left")
        .withColumnsRenamed({member_key: linked_key, "_found": member_key})
    )
    # An outer join can't be split on its nullable side, so unlinked entities are added separately.
    unlinked = entities.join(
        links.select(entity_key).distinct(), entity_key, "left_anti"
    )
    combined = linked.unionByName(unlinked, allowMissingColumns=True)
    return combined.select(*entities.columns, linked_key, *members.columns)


def shared_member_join(
    bridge: DataFrame,
    entities: DataFrame,
    entity_key: str,
    member_key: str,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Return one row per path, optionally limited to paths starting at an entity in ``origins``.

    The destination entity's columns are prefixed with ``other_``. If it is missing from
    ``entities``, all of them except its key are null. Use :func:`shared_member_avg` to aggregate
    over all paths without enumerating them.
    """
    links = bridge.select(entity_key, member_key)
    entity_hot_keys = HotKeys(links, entity_key)
    origin_links = links
    if origins is not None:
        origin_links = entity_hot_keys.join(
            links, origins.select(entity_key), "left_semi"
        )
    paths = skew_join(
        links, origin_links.withColumnRenamed(entity_key, "_origin"), member_key
    )
    return entity_hot_keys.join(paths, entities, "left").select(
        F.col("_origin").alias(entity_key),
        member_key,
        *(F.col(name).alias(f"other_{name}") for name in entities.columns),
    )


def enrich_left_join(
    base: DataFrame, summaries: Iterable[DataFrame], key: Key
) -> DataFrame:
    """Left join each summary to ``base``. Summaries must have at most one row per key."""
    for summary in summaries:
        base = base.join(summary, key_columns(key), "left")
    return base


def member_totals(
    bridge: DataFrame,
    entities: DataFrame,
    entity_hot_keys: HotKeys,
    member_key: str,
    measure: str,
) -> DataFrame:
    """Return the exact sum (``measure_units``) and count of entity measures for each member.

    Members with no non-null measure are omitted.
    """
    scale = _decimal_scale(entities.schema[measure].dataType)
    non_null = entities.where(F.col(measure).isNotNull())
    unscaled = non_null.select(
        *entity_hot_keys.key, to_unscaled(measure, scale).alias("_units")
    )
    links = entity_hot_keys.join(
        bridge.select(*entity_hot_keys.key, member_key), unscaled
    )
    return measure_totals(links, member_key, "_units")


def measure_totals(links: DataFrame, member_key: str, measure: str) -> DataFrame:
    """Compute :func:`member_totals` from links that already include their entity's measure."""
    unscaled = to_unscaled(measure, _decimal_scale(links.schema[measure].dataType))
    return (
        links.where(F.col(measure).isNotNull())
        .groupBy(member_key)
        .agg(
            F.sum(unscaled).alias("measure_units"), F.count("*").alias("measure_count")
        )
    )


def sum_totals() -> list[Column]:
    """Sum the total columns. Summing over an entity's members gives the totals over its paths."""
    return [total(name).alias(name) for name in TOTAL_COLUMNS]


def mean_from_totals(measure_type: DataType) -> Column:
    """Compute the mean from a row's sum and count, or null if the count is zero."""
    return mean_from_unscaled(*TOTAL_COLUMNS, _decimal_scale(measure_type))


def shared_member_avg(
    bridge: DataFrame,
    entities: DataFrame,
    entity_key: str,
    member_key: str,
    measure: str,
    extra_aggs: Iterable[Column] = (),
) -> DataFrame:
    """Compute ``shared_avg`` per linked entity: the mean non-null measure of its path destinations.

    A member with d entities produces d * d paths. Pre-aggregating per member gives the same result
    in time linear in the links (Yan and Larson, "Eager Aggregation and Lazy Aggregation", 1995).
    ``extra_aggs`` are additional aggregates over the entity's links, computed in the same shuffle.
    """
    totals = member_totals(
        bridge, entities, HotKeys(bridge, entity_key), member_key, measure
    )
    links = skew_join(bridge, totals, member_key, "left")
    entity_totals = links.groupBy(entity_key).agg(*sum_totals(), *extra_aggs)
    mean = mean_from_totals(entities.schema[measure].dataType)
    return entity_totals.withColumn("shared_avg", mean).drop(*TOTAL_COLUMNS)


def _decimal_scale(measure_type: DataType) -> int:
    if isinstance(measure_type, DecimalType):
        return measure_type.scale
    if isinstance(measure_type, IntegralType):
        return 0
    raise TypeError(
        f"an exact mean needs integers or decimals, not {measure_type.simpleString()}"
    )
