"""Commands that modify warehouse tables in place."""

import datetime

from castlake.catalog import (
    CAST_CHANGES,
    CAST_INSERTS,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILM_CHANGES,
    FILM_INSERTS,
    FILMS,
)
from castlake.commands.output import write_or_show
from castlake.learning.casting import recommend_cast
from castlake.learning.film_details import (
    predict_certificate,
    predict_user_rating,
    suggest_categories,
)
from castlake.operators.relational import count_rows, group_count
from castlake.plans.incremental import merge_changes, purge_withdrawn_films
from castlake.plans.inserts import insert_cast_batches, insert_film_batches
from castlake.plans.refresh import refresh_film_ratings
from castlake.plans.repairs import sync_loaded_films
from castlake.plans.upkeep import expire_versions, compact_change_logs, compact_tables
from castlake.sources.tables import Source, scan_source
from castlake.sources.warehouse import Warehouse
from castlake.streaming.jobs import start_stream

PROPOSAL_SUBJECTS = ("scores", "certificates", "categories", "credits")


def insert_films(source: Source, warehouse: Warehouse, run_id: str | None) -> None:
    """Append the source's film_inserts to films, rejecting batches with any invalid row."""
    inserts_df = scan_source(source, FILM_INSERTS.name)
    write_or_show(count_rows(insert_film_batches(warehouse.tagged(run_id), inserts_df)))


def insert_credits(source: Source, warehouse: Warehouse, run_id: str | None) -> None:
    """Append the source's cast_inserts to film_actors, rejecting batches with key violations."""
    inserts_df = scan_source(source, CAST_INSERTS.name)
    batch_results_df = insert_cast_batches(warehouse.tagged(run_id), inserts_df)
    write_or_show(group_count(batch_results_df, "verdict", "batches"))


def merge(source: Source, warehouse: Warehouse) -> None:
    """Apply the source's two change feeds to films and film_actors."""
    for spec, feed in ((FILMS, FILM_CHANGES), (FILM_ACTORS, CAST_CHANGES)):
        merge_changes(warehouse, spec, scan_source(source, feed.name))


def refresh(source: Source, warehouse: Warehouse) -> None:
    """Apply the source's two change feeds and incrementally refresh the film ratings model."""
    feeds = (scan_source(source, spec.name) for spec in (FILM_CHANGES, CAST_CHANGES))
    refresh_film_ratings(warehouse, *feeds)


def stream(
    job: str,
    landing: str,
    warehouse: Warehouse,
    interval: str | None,
    batch_bytes: int | None,
) -> None:
    """Start or resume a streaming job."""
    start_stream(job, warehouse, landing, interval, batch_bytes).awaitTermination()


def purge(source: Source, warehouse: Warehouse, run_id: str | None) -> None:
    """Remove films deleted in the source's change feed, cascading to credits and categories."""
    changes_df = scan_source(source, FILM_CHANGES.name)
    write_or_show(purge_withdrawn_films(warehouse.tagged(run_id), changes_df))


def sync(source: Source, warehouse: Warehouse) -> None:
    """Sync loaded_films with the source's films, writing only the differences."""
    sync_log_df = sync_loaded_films(warehouse, scan_source(source, FILMS.name))
    write_or_show(group_count(sync_log_df, "action", "films"))


def fold(warehouse: Warehouse) -> None:
    """Compact tables with accumulated edits or appends to speed up reads."""
    print(*compact_tables(warehouse), sep="\n")


def fold_logs(warehouse: Warehouse, cutoff: datetime.datetime, keep: int) -> None:
    """Compact old change log entries into their base tables and drop superseded data."""
    compact_change_logs(warehouse, cutoff, keep)


def expire(warehouse: Warehouse, keep: int) -> None:
    """Print the data folders referenced only by expired versions, which can be deleted."""
    for path in expire_versions(warehouse, keep):
        print(path)


def propose(subject: str, source: Source, warehouse: Warehouse) -> None:
    """Predict missing values and store them with the model's holdout metrics."""
    specs = (FILMS, FILM_ACTORS, FILM_CATEGORY)
    films, film_actors, film_category = (
        scan_source(source, spec.name) for spec in specs
    )
    model_path = warehouse.folder.child(f"_models/{subject}").path
    predictors = {
        "scores": lambda: predict_user_rating(
            films, film_actors, film_category, model_path
        ),
        "certificates": lambda: predict_certificate(
            films, film_actors, film_category, model_path
        ),
        "categories": lambda: suggest_categories(films, film_actors, film_category),
        "credits": lambda: recommend_cast(film_actors),
    }
    predictors[subject]().store(warehouse)


COMMANDS = (
    *(insert_films, insert_credits, merge, refresh, stream),
    *(purge, sync, fold, fold_logs, expire, propose),
)
