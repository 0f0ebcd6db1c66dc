"""Replay recorded feeds through a streaming job in arrival order, as in a backfill."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.operators.relational import union_all
from castlake.runtime.scratch import scratch_folder
from castlake.schema import TableSpec
from castlake.streaming.runner import read_feed

_QUANTILE_RELATIVE_ERROR = 0.01


def replay(
    recorded_feeds: Mapping[TableSpec, DataFrame],
    arrival_order: Column,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay all rows in ``num_batches`` batches, split on the numeric ``arrival_order`` column.

    ``start_query`` receives one stream per feed, and its query must stop once it has caught up. It
    is called after each batch lands, so it resumes from its checkpoint like a scheduled job.
    """
    arrivals = union_all(
        feed.select(arrival_order.alias("arrival")) for feed in recorded_feeds.values()
    )
    spark = arrivals.sparkSession
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        arrivals.approxQuantile("arrival", probabilities, _QUANTILE_RELATIVE_ERROR)
        if probabilities
        else []
    )
    landing_folder = scratch_folder(spark, "landing")
    paths = {spec: landing_folder.child(spec.name).path for spec in recorded_feeds}

    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        in_batch = (arrival_order > F.lit(lower)) & (arrival_order <= F.lit(upper))
        for spec, feed in recorded_feeds.items():
            feed.where(in_batch).write.mode("append").parquet(paths[spec])
        start_query(
            *(read_feed(spark, path, spec) for spec, path in paths.items())
        ).awaitTermination()
    landing_folder.remove()
