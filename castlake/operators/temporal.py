"""Temporal joins that union both sides into one sorted timeline per key to avoid a range join."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.dates import to_micros
from castlake.operators.ordering import (
    first_after,
    last_before,
    preceding_sum,
    with_running_aggregates,
)
from castlake.operators.relational import union_all
from castlake.operators.skew import HotKeys


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
) -> DataFrame:
    """Add an ``as_of`` struct with the key's latest version at or before each event's timestamp.

    Timestamp ties are broken by the highest ``sequence_col``. ``as_of`` is null if no version
    matches. Both inputs must have non-null ``key``, ``time_col`` and ``sequence_col`` columns.
    """
    timeline_df = union_all(
        [
            events_df.withColumn("_is_event", F.lit(1)),
            versions_df.select(
                key,
                time_col,
                sequence_col,
                F.lit(0).alias("_is_event"),
                F.struct("*").alias("_version"),
            ),
        ]
    )
    order_by = [F.unix_micros(time_col), "_is_event", sequence_col]
    matched_df = with_running_aggregates(
        timeline_df, HotKeys(timeline_df, key), order_by, as_of=last_before("_version")
    )
    return matched_df.where(F.col("_is_event") == 1).select(*events_df.columns, "as_of")


def count_events_in_window(
    starts_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    duration: datetime.timedelta,
) -> DataFrame:
    """Count events with the same key within ``duration`` after each start, bounds inclusive.

    Adds ``event_count`` and ``first_event_at`` to ``starts_df``, whose rows must be distinct. The
    count is the difference between the cumulative event counts at the window's end and start.
    """
    start_marker, event_marker, end_marker = -1, 0, 1
    time_micros = F.unix_micros(time_col)

    def tag_rows(df: DataFrame, marker: int, offset_micros: int = 0) -> DataFrame:
        return df.withColumns(
            {"_kind": F.lit(marker), "_instant": time_micros + offset_micros}
        )

    event_counts_df = events_df.groupBy(key, time_col).agg(
        F.count("*").alias("_events")
    )
    timeline_df = union_all(
        [
            tag_rows(starts_df, start_marker),
            tag_rows(event_counts_df, event_marker),
            tag_rows(starts_df, end_marker, to_micros(duration)),
        ]
    )
    marker = F.col("_kind")
    cumulative_df = with_running_aggregates(
        timeline_df,
        HotKeys(starts_df.select(key).union(events_df.select(key)), key),
        ["_instant", "_kind", F.xxhash64(*starts_df.columns)],
        _seen=preceding_sum("_events"),
        _next=first_after(F.when(marker == event_marker, F.col(time_col))),
    )
    event_count = F.sum(marker * F.col("_seen"))
    first_event_at = F.when(
        event_count > 0, F.min(F.when(marker == start_marker, F.col("_next")))
    )
    return (
        cumulative_df.where(marker != event_marker)
        .groupBy(*starts_df.columns)
        .agg(event_count.alias("event_count"), first_event_at.alias("first_event_at"))
    )
