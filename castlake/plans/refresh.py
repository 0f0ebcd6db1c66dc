"""Incrementally refresh the stored main model from change feeds.

A film's cast score is the ratio of two sums over its actors' totals, and sums can be updated with
deltas. The per-actor and per-film totals are therefore stored as narrow ledger tables to which each
refresh appends deltas. Full rows, including cast lists, are written only for films referenced by a
change. Credits are stored by film and, in a third ledger, by actor. All these tables are bucketed
and sorted by key, so a refresh shuffles only the affected rows.

A refresh first persists its edits along with the versions of all tables, and derives every write
from that snapshot. If it is interrupted, the next refresh uses it to complete the missing writes.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, FILM_ACTORS, FILMS
from castlake.functions.scalar import any_of, coalesce_default
from castlake.operators.bridges import TOTAL_COLUMNS, measure_totals
from castlake.operators.changes import (
    DELETED,
    LAST_CHANGE_ID,
    apply_changes,
    drop_tombstones,
    flag_matching_keys,
)
from castlake.operators.lookups import KeyFilter
from castlake.operators.relational import (
    filter_equals,
    prepend_literal_columns,
    union_all,
)
from castlake.operators.skew import HotIds, HotKeys, skew_join
from castlake.plans.edits import (
    read_current_rows,
    read_current_keyed_table,
    edits_of,
    merge_rows,
    rewrite_table,
)
from castlake.plans.incremental import get_pending_changes
from castlake.plans.models import (
    FILM_RATINGS,
    MODELS,
    actor_names,
    cast_list_aggregates,
    mean_cast_score,
    build_rating_rows,
)
from castlake.runtime.concurrency import map_concurrently, run_concurrently
from castlake.runtime.scratch import bounded_tasks, materialize, save, scratch_scope
from castlake.runtime.sizing import estimate_partition_count
from castlake.schema import TableSpec
from castlake.sources.buckets import BucketSpec
from castlake.sources.warehouse import Warehouse

ACTOR_TOTALS = "actor_score_totals"
FILM_TOTALS = "film_score_totals"
CREDITS_BY_ACTOR = "credits_by_actor"
LAST_REFRESH = "film_ratings_last_refresh"
MODEL_INPUTS = (FILMS, FILM_ACTORS, ACTORS)

# Ledger entries are additive per key and are stored sorted by key.
LEDGER_KEYS = {
    ACTOR_TOTALS: ["actor_id"],
    FILM_TOTALS: ["film_id"],
    CREDITS_BY_ACTOR: ["actor_id", "film_id"],
}

_LEDGER_MEASURES = {
    ACTOR_TOTALS: TOTAL_COLUMNS,
    FILM_TOTALS: TOTAL_COLUMNS,
    CREDITS_BY_ACTOR: ("copies",),
}
_EDITED_TABLES = (FILMS.name, FILM_ACTORS.name, FILM_RATINGS)
_OUTPUT_TABLES = (*map(edits_of, _EDITED_TABLES), *LEDGER_KEYS)
_TRACKED_TABLES = (*_OUTPUT_TABLES, *_EDITED_TABLES, ACTORS.name, edits_of(ACTORS.name))

logger = logging.getLogger(__name__)


def read_film_ratings(warehouse: Warehouse) -> DataFrame:
    """Read the stored model as of its last refresh."""
    if not warehouse.notes(FILM_RATINGS).get("is_tracked"):
        return read_current_rows(warehouse, FILM_RATINGS)
    model = read_current_keyed_table(warehouse, FILM_RATINGS, "film_id")
    ledger = warehouse.read_by(FILM_TOTALS, "film_id")
    film_buckets = model.buckets
    entry_dfs = [df for df, _ in ledger.parts]
    # A full refresh or compaction pre-aggregates the bucketed data, so only the other entries need summing.
    totals_dfs = [entry_dfs.pop(0)] if warehouse.buckets(FILM_TOTALS) else []
    totals_dfs += [
        sum_ledger_entries(film_buckets.colocated(df), FILM_TOTALS) for df in entry_dfs
    ]
    return union_all(
        _with_mean_cast_score(df, totals_dfs, film_buckets) for df, _ in model.parts
    )


def sync_film_ratings(warehouse: Warehouse, inputs: Sequence[DataFrame] = ()) -> None:
    """Bring ``film_ratings`` and its ledgers in sync with the stored inputs.

    A full refresh is needed only on the first run or after another job has written an input. New
    ``inputs``, given in ``MODEL_INPUTS`` order, are first written directly as bucketed tables.
    """
    warehouse = warehouse.tagged(None)
    if not inputs and resume_last_refresh(warehouse):
        return
    logger.info(
        "%s doesn't reflect its stored inputs and is built in full", FILM_RATINGS
    )
    stored_inputs = (read_current_rows(warehouse, spec.name) for spec in MODEL_INPUTS)
    tables = dict(zip(MODEL_INPUTS, inputs or stored_inputs, strict=True))

    def write_input(spec: TableSpec) -> None:
        # Only film_actors can be skewed: the other inputs are bucketed evenly by their primary key.
        buckets = BucketSpec(
            spec.key[0], num_buckets, hot_films if spec is FILM_ACTORS else None
        )
        if inputs:
            warehouse.replace(spec.name, tables[spec], buckets=buckets)
        else:
            rewrite_table(warehouse, spec.name, tables[spec], buckets)

    with bounded_tasks(*tables.values()):
        num_buckets = estimate_partition_count(
            union_all(df.select(*spec.names) for spec, df in tables.items())
        )
        hot_films, hot_actors = HotIds.of_each(
            tables[FILM_ACTORS], "film_id", "actor_id"
        )
        map_concurrently(warehouse.spark, tables, write_input)
        _run_full_refresh(
            warehouse,
            BucketSpec("film_id", num_buckets),
            BucketSpec("actor_id", num_buckets),
            hot_actors,
        )
    mark_as_refreshed(warehouse)


def refresh_film_ratings(
    warehouse: Warehouse, film_changes: DataFrame, cast_changes: DataFrame
) -> None:
    """Merge both change feeds into the stored inputs and incrementally update the model.

    :func:`read_film_ratings` then matches a full rebuild. Replaying applied changes is a no-op.
    """
    warehouse = warehouse.tagged(None)
    sync_film_ratings(warehouse)
    feeds = {FILMS: film_changes, FILM_ACTORS: cast_changes}
    pending_dfs = (
        prepend_literal_columns(get_pending_changes(warehouse, s, df), table=s.name)
        for s, df in feeds.items()
    )
    with scratch_scope(warehouse.spark), bounded_tasks(
        *_read_inputs(warehouse), *feeds.values()
    ):
        edits = save(union_all(pending_dfs))
        if edits.count:
            warehouse.replace(
                LAST_REFRESH,
                edits.rows,
                versions=_get_table_versions(warehouse),
                due=_OUTPUT_TABLES,
            )
            _apply_stored_edits(warehouse)


def resume_last_refresh(warehouse: Warehouse) -> bool:
    """Complete the last refresh. Return False if there was none or another job has written since."""
    metadata = warehouse.notes(LAST_REFRESH)
    run_warehouse = _get_last_refresh_warehouse(warehouse)
    written = {
        name for name in metadata.get("due", ()) if run_warehouse.has_written(name)
    }
    expected_versions = {
        name: version + (name in written)
        for name, version in metadata.get("versions", {}).items()
    }
    if _get_table_versions(warehouse) != expected_versions:
        return False
    if written != set(metadata["due"]):
        with scratch_scope(warehouse.spark), bounded_tasks(*_read_inputs(warehouse)):
            _apply_stored_edits(warehouse)
    return True


def mark_as_refreshed(warehouse: Warehouse) -> None:
    """Record that the model and its ledgers are up to date with the current table versions."""
    empty_edits = warehouse.spark.range(0, numPartitions=1)
    warehouse.replace(
        LAST_REFRESH, empty_edits, versions=_get_table_versions(warehouse), due=[]
    )


def sum_ledger_entries(entries: DataFrame, ledger_name: str) -> DataFrame:
    """Sum a ledger's entries by key, dropping keys whose measures all net to zero."""
    key_columns = LEDGER_KEYS[ledger_name]
    measures = _LEDGER_MEASURES[ledger_name]
    totals = entries.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.where(any_of(F.col(name) != 0 for name in measures))


def _with_mean_cast_score(
    ratings: DataFrame, totals_dfs: Sequence[DataFrame], film_buckets: BucketSpec
) -> DataFrame:
    """Add each film's cast score, computed from its totals summed across ``totals_dfs``."""
    with_totals = ratings.withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(0)))
    sum_exprs = {
        name: F.col(name) + coalesce_default(f"_more.{name}", 0)
        for name in TOTAL_COLUMNS
    }
    for totals in totals_dfs:
        increments = totals.select("film_id", F.struct(*TOTAL_COLUMNS).alias("_more"))
        with_totals = (
            film_buckets.join(with_totals, increments, "left")
            .withColumns(sum_exprs)
            .drop("_more")
        )
    return with_totals.withColumn("avg_actor_rating", mean_cast_score(ratings)).drop(
        *TOTAL_COLUMNS
    )


def _run_full_refresh(
    warehouse: Warehouse,
    film_buckets: BucketSpec,
    actor_buckets: BucketSpec,
    hot_actors: HotKeys,
) -> None:
    films, links, actors = (
        warehouse.read_by(spec.name, spec.key[0]) for spec in MODEL_INPUTS
    )

    # Denormalize the scores onto the credits so the totals can be summed without another shuffle.
    scored_credits = links.join(
        films.rows().select("film_id", "user_rating"), "left"
    ).select(
        *FILM_ACTORS.names,
        F.lit(1).cast("bigint").alias("copies"),
        F.col("user_rating").alias("opening_score"),
    )
    skew_aware_buckets = BucketSpec("actor_id", actor_buckets.count, hot_actors)
    warehouse.replace(CREDITS_BY_ACTOR, scored_credits, buckets=skew_aware_buckets)
    credits = warehouse.read_by(CREDITS_BY_ACTOR, "actor_id", hot_actors)
    actor_totals = (
        measure_totals(df, "actor_id", "opening_score") for df, _ in credits.parts
    )
    warehouse.replace(ACTOR_TOTALS, union_all(actor_totals), buckets=actor_buckets)

    credits_with_totals = credits.join(
        warehouse.read_by(ACTOR_TOTALS, "actor_id").rows()
    )
    warehouse.replace(
        FILM_TOTALS,
        sum_ledger_entries(credits_with_totals, FILM_TOTALS),
        buckets=film_buckets,
    )
    named_credits = film_buckets.colocated(credits.join(actor_names(actors.rows())))
    cast_lists = named_credits.groupBy("film_id").agg(*cast_list_aggregates())
    ratings = build_rating_rows(
        films.rows(), cast_lists, warehouse.read_by(FILM_TOTALS, "film_id").rows()
    )
    MODELS[FILM_RATINGS].store(
        ratings, warehouse, buckets=film_buckets, is_tracked=True
    )


def _apply_stored_edits(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    run_warehouse = _get_last_refresh_warehouse(warehouse)
    snapshot = warehouse.as_of(warehouse.notes(LAST_REFRESH)["versions"])
    edits = warehouse.read(LAST_REFRESH)
    film_edits, credit_edits = (
        filter_equals(edits, "table", spec.name).select(
            *spec.names, LAST_CHANGE_ID, DELETED
        )
        for spec in (FILMS, FILM_ACTORS)
    )
    edited_film_filter = KeyFilter(edits, "film_id")
    films, credits = (
        read_current_rows(snapshot, spec.name, edited_film_filter).select(*spec.names)
        for spec in (FILMS, FILM_ACTORS)
    )
    old_films, old_credits, *_ = run_concurrently(
        spark,
        lambda: materialize(films),
        lambda: materialize(
            flag_matching_keys(credits, credit_edits, FILM_ACTORS.key, "is_edited")
        ),
        lambda: merge_rows(run_warehouse, FILMS.name, film_edits, FILMS.key),
        lambda: merge_rows(
            run_warehouse, FILM_ACTORS.name, credit_edits, FILM_ACTORS.key
        ),
    )
    new_films = materialize(apply_changes(old_films, film_edits, FILMS.key))
    unchanged, removed, added = (
        df.select(*FILM_ACTORS.names, F.lit(1).alias("copies"))
        for df in (
            old_credits.where("NOT is_edited"),
            old_credits.where("is_edited"),
            drop_tombstones(credit_edits),
        )
    )
    hot_films, hot_actors = HotIds.of_each(
        union_all([old_credits, added]), "film_id", "actor_id"
    )

    def rebuild_cast_lists() -> None:
        upserts = _build_rows_with_cast_lists(
            snapshot, new_films, union_all([unchanged, added]), hot_films, hot_actors
        )
        tombstones = film_edits.where(DELETED).select("film_id", DELETED)
        merge_rows(
            run_warehouse, FILM_RATINGS, union_all([upserts, tombstones]), FILMS.key
        )

    def append_ledger_deltas() -> None:
        credit_deltas = materialize(
            _compute_ledger_deltas(added, removed, CREDITS_BY_ACTOR)
        )
        actor_deltas = materialize(
            _compute_actor_deltas(
                old_films, new_films, old_credits, credit_deltas, hot_films
            )
        )
        run_concurrently(
            spark,
            lambda: run_warehouse.append(
                FILM_TOTALS, _compute_film_deltas(snapshot, actor_deltas, credit_deltas)
            ),
            lambda: run_warehouse.append(ACTOR_TOTALS, actor_deltas),
            lambda: run_warehouse.append(CREDITS_BY_ACTOR, credit_deltas),
        )

    run_concurrently(spark, rebuild_cast_lists, append_ledger_deltas)


def _build_rows_with_cast_lists(
    snapshot: Warehouse,
    films: DataFrame,
    credits: DataFrame,
    hot_films: HotKeys,
    hot_actors: HotKeys,
) -> DataFrame:
    """Build the model's rows without the cast score, which is derived from its ledger on read."""
    actors = KeyFilter(credits, "actor_id").narrow(
        read_current_keyed_table(snapshot, ACTORS.name, "actor_id")
    )
    buckets = BucketSpec("actor_id", actors.buckets.count, hot_actors)
    named_credits = buckets.join(credits, actor_names(actors.rows()))
    cast_lists = (
        hot_films.colocated(named_credits)
        .groupBy("film_id")
        .agg(*cast_list_aggregates())
    )
    with_zero_totals = cast_lists.withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(0)))
    return build_rating_rows(films, with_zero_totals).drop("avg_actor_rating")


def _compute_ledger_deltas(
    new_entries: DataFrame, old_entries: DataFrame, ledger_name: str
) -> DataFrame:
    reversals = old_entries.withColumns(
        {name: -F.col(name) for name in _LEDGER_MEASURES[ledger_name]}
    )
    return sum_ledger_entries(
        union_all([new_entries, reversals]), ledger_name
    ).sortWithinPartitions(*LEDGER_KEYS[ledger_name])


def _compute_actor_deltas(
    old_films: DataFrame,
    new_films: DataFrame,
    old_credits: DataFrame,
    credit_deltas: DataFrame,
    hot_films: HotKeys,
) -> DataFrame:
    """Compute the deltas to the per-actor totals.

    An existing credit contributes its film's score delta. An added or removed credit adds or
    subtracts the film's new score.
    """
    old_totals, new_totals = (
        measure_totals(films, "film_id", "user_rating")
        for films in (old_films, new_films)
    )
    score_deltas = hot_films.join(
        old_credits, _compute_ledger_deltas(new_totals, old_totals, FILM_TOTALS)
    )
    contributions = [
        score_deltas.withColumn("copies", F.lit(1)),
        hot_films.join(credit_deltas, new_totals),
    ]
    return _to_ledger_entries(contributions, ACTOR_TOTALS).sortWithinPartitions(
        "actor_id"
    )


def _compute_film_deltas(
    snapshot: Warehouse, actor_deltas: DataFrame, credit_deltas: DataFrame
) -> DataFrame:
    """Compute the deltas to the per-film totals.

    An existing credit contributes its actor's delta. An added or removed credit adds or subtracts
    the actor's full new total.
    """
    old_credits = KeyFilter(actor_deltas, "actor_id").narrow(
        snapshot.read_by(CREDITS_BY_ACTOR, "actor_id")
    )
    old_totals = KeyFilter(credit_deltas, "actor_id").select_from(
        snapshot.read_by(ACTOR_TOTALS, "actor_id")
    )
    new_totals = sum_ledger_entries(union_all([old_totals, actor_deltas]), ACTOR_TOTALS)
    return _to_ledger_entries(
        [
            old_credits.join(actor_deltas),
            skew_join(credit_deltas, new_totals, "actor_id"),
        ],
        FILM_TOTALS,
    )


def _to_ledger_entries(
    contributions: Sequence[DataFrame], ledger_name: str
) -> DataFrame:
    """Aggregate per-credit totals into ledger entries, weighting each row by ``copies``."""
    weighted_totals = {name: F.col(name) * F.col("copies") for name in TOTAL_COLUMNS}
    return sum_ledger_entries(
        union_all(contributions).withColumns(weighted_totals), ledger_name
    )


def _read_inputs(warehouse: Warehouse) -> list[DataFrame]:
    return [
        read_current_rows(warehouse, spec.name).select(*spec.names)
        for spec in MODEL_INPUTS
    ]


def _get_table_versions(warehouse: Warehouse) -> Mapping[str, int]:
    return {name: warehouse.version(name) for name in _TRACKED_TABLES}


def _get_last_refresh_warehouse(warehouse: Warehouse) -> Warehouse:
    return warehouse.tagged(f"{LAST_REFRESH}#{warehouse.version(LAST_REFRESH)}")
