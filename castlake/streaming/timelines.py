"""History tables that depend on the order of a film's changes and are corrected for late data."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import CAST_CHANGES, FILM_CHANGES
from castlake.functions.dates import to_micros
from castlake.functions.scalar import coalesce_default
from castlake.operators.changes import DELETED, change_order, is_delete
from castlake.operators.ordering import last_before, with_running_aggregates
from castlake.operators.relational import filter_equals, union_all
from castlake.operators.skew import HotKeys, skew_join
from castlake.operators.temporal import count_events_in_window
from castlake.plans.edits import merge_rows
from castlake.plans.models import rating_category
from castlake.runtime.scratch import materialize, save
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import BatchDeduplicator, combine_feeds, start_job

BAND_TRANSITIONS = "rating_category_moves"
BAND_STATES = "rating_category_states"
NEW_FILM_CASTING = "new_film_casting"
INSERT_EVENTS = "new_film_casting_events"

CASTING_PERIOD = datetime.timedelta(hours=24)


def start_rating_category_moves(
    warehouse: Warehouse,
    films: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``rating_category_moves``, with one row per rating band transition.

    A film's initial state and its first state after a delete don't count as transitions. ``films``
    is read only on the first run.
    """
    if not warehouse.exists(BAND_STATES):
        null_change_id = F.lit(None).cast("bigint").alias("change_id")
        initial_states = films.select(
            "film_id", rating_category().alias("band"), null_change_id
        )
        warehouse.replace(BAND_STATES, initial_states)
    return start_job(
        "rating_category_moves", changes, warehouse, _log_band_transitions, interval
    )


def start_new_film_casting(
    warehouse: Warehouse,
    film_changes: DataFrame,
    cast_changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``new_film_casting``, counting credits added within 24 hours of each film insert.

    A film's row is created as soon as its insert arrives and is updated as more credits arrive.
    Credits that arrived before the insert are also counted.
    """
    feeds = combine_feeds({FILM_CHANGES: film_changes, CAST_CHANGES: cast_changes})
    inserts = filter_equals(feeds, "change_type", "insert")
    events = inserts.select("feed", "change_id", "film_id", "changed_at")
    return start_job(
        "new_film_casting", events, warehouse, _update_casting_counts, interval
    )


def _log_band_transitions(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update the transition log. A new state can affect its own entry and the next state's."""
    band = F.when(~is_delete(), rating_category()).alias("band")
    deduplicator = BatchDeduplicator(
        batch.select("film_id", band, "change_id", "changed_at"), "change_id"
    )
    new_states = deduplicator.not_in(warehouse, BAND_STATES)
    affected_films = deduplicator.rows.select("film_id").distinct()
    existing_states = skew_join(
        warehouse.read(BAND_STATES), affected_films, "film_id", "left_semi"
    )
    states = materialize(
        union_all([new_states.withColumn("is_new", F.lit(True)), existing_states])
    )

    previous_state = last_before(F.struct("band", "is_new"))
    with_previous = with_running_aggregates(
        states, HotKeys(states, "film_id"), change_order(), previous=previous_state
    )
    is_transition = coalesce_default(F.col("band") != F.col("previous.band"), False)
    needs_merge = F.when(F.col("is_new"), is_transition).otherwise(
        F.col("previous.is_new")
    )
    transition_updates = with_previous.where(needs_merge).select(
        "change_id",
        "film_id",
        "changed_at",
        F.col("previous.band").alias("old_category"),
        F.col("band").alias("new_category"),
        (~is_transition).alias(DELETED),
    )
    # Write transitions first: once the states are stored, a retried batch finds no new rows.
    merge_rows(warehouse, BAND_TRANSITIONS, transition_updates, ["change_id"])
    warehouse.append(BAND_STATES, new_states)


def _update_casting_counts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Recount credits for inserts whose window ends at or after their film's earliest new event."""
    event_micros = F.unix_micros("changed_at")
    window_micros = to_micros(CASTING_PERIOD)
    warehouse.append(INSERT_EVENTS, batch.distinct())
    affected_films = save(
        batch.groupBy("film_id").agg(
            (F.min(event_micros) - window_micros).alias("since")
        ),
        since=F.min("since"),
    )
    lookback_start = F.timestamp_micros(
        F.lit(affected_films.metrics["since"]).cast("bigint")
    )
    recent_events = warehouse.read(INSERT_EVENTS).where(
        F.col("changed_at") >= lookback_start
    )
    affected_events = skew_join(recent_events, affected_films.rows, "film_id").where(
        event_micros >= F.col("since")
    )
    events = materialize(affected_events.drop("since").distinct())

    films = filter_equals(events, "feed", FILM_CHANGES.name)
    credits = filter_equals(events, "feed", CAST_CHANGES.name)
    credit_counts = count_events_in_window(
        films, credits, "film_id", "changed_at", CASTING_PERIOD
    ).select(
        "change_id",
        "film_id",
        F.col("changed_at").alias("inserted_at"),
        F.col("event_count").alias("credits_added"),
        F.col("first_event_at").alias("first_credit_at"),
    )
    merge_rows(warehouse, NEW_FILM_CASTING, credit_counts, ["change_id"])
