"""Apply insert statements in bulk. Each batch is inserted atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, FILM_ACTORS, FILMS
from castlake.operators.admission import find_conflicting_batches
from castlake.operators.constraints import (
    cast_to_schema,
    flag_violations,
    look_up_parents,
    parent_value,
)
from castlake.operators.ordering import assign_serial_ids
from castlake.operators.relational import group_count
from castlake.operators.skew import HotKeys, skew_join
from castlake.plans.edits import insert_rows, read_current_rows
from castlake.plans.typed_inserts import next_serial_id
from castlake.runtime.scratch import materialize
from castlake.sources.tables import materialize_table
from castlake.sources.warehouse import Warehouse

REJECTED_FILM_BATCHES = "refused_film_batches"
CAST_BATCH_VERDICTS = "cast_batch_verdicts"

ADMITTED = "admitted"
ALREADY_STORED = "already_stored"


def validate_film_rows(incoming: DataFrame) -> DataFrame:
    """Cast raw films to the schema and flag each row's first ``failed_column`` and ``failed_rule``."""
    return flag_violations(cast_to_schema(incoming, FILMS), FILMS)


def insert_film_batches(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Insert the batches of raw films whose rows are all valid, and return the inserted films.

    IDs are assigned sequentially after the highest stored ID, ordered by batch and then by row.
    This run's rejected batches are written to ``refused_film_batches``, each with its first
    violation. The ID range is saved in the write's metadata, so a rerun against a tagged warehouse
    returns the same films.
    """
    validated = materialize(validate_film_rows(incoming.distinct()))
    violations = validated.where(F.col("failed_rule").isNotNull()).groupBy("batch_id")
    first_violation = F.min(F.struct("row_id", "failed_column", "failed_rule")).alias(
        "first"
    )
    report = violations.agg(F.count("*").alias("invalid_rows"), first_violation)
    rejected_batches = materialize_table(
        report.select("batch_id", "invalid_rows", "first.*"),
        warehouse,
        REJECTED_FILM_BATCHES,
    )

    accepted_rows = skew_join(
        validated.select("batch_id", "row_id", *FILMS.value_names),
        rejected_batches.select("batch_id"),
        "batch_id",
        "left_anti",
    )
    first_id = next_serial_id(warehouse, FILMS)
    new_films = assign_serial_ids(
        accepted_rows, "film_id", ["batch_id", "row_id"], first_id
    )
    id_range = [first_id, first_id + new_films.count() - 1]
    metadata = insert_rows(
        warehouse, FILMS.name, new_films.select(*FILMS.names), inserted_ids=id_range
    )
    films = read_current_rows(warehouse, FILMS.name).select(*FILMS.names)
    return films.where(F.col("film_id").between(*metadata["inserted_ids"]))


def insert_cast_batches(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Insert credit batches as if run sequentially, enforcing the bridge table's key constraints.

    Returns each batch's ``row_count`` and ``verdict``: the first of ``null_key``, ``unknown_film``,
    ``unknown_actor``, ``repeated_in_batch`` and ``already_stored`` that applies, or ``admitted``.
    The results are written to ``cast_batch_verdicts``. A rejected batch doesn't block later ones,
    so it can be corrected and resubmitted.
    """
    key_columns = list(FILM_ACTORS.key)
    candidates = materialize(
        group_count(incoming.distinct(), ["batch_id", *key_columns], "copies")
    )
    batch_hot_keys = HotKeys(candidates, "batch_id")

    def get_accepted_rows(verdicts: DataFrame) -> DataFrame:
        accepted_batches = verdicts.where(F.col("verdict") == ADMITTED).select(
            "batch_id"
        )
        return batch_hot_keys.join(
            candidates.drop("copies"), accepted_batches, "left_semi"
        )

    initial_verdicts = materialize(
        _validate_batches_independently(warehouse, candidates)
    )
    conflicts = find_conflicting_batches(
        get_accepted_rows(initial_verdicts), "batch_id", key_columns
    )
    flagged = initial_verdicts.join(
        conflicts.withColumn("outbid", F.lit(ALREADY_STORED)), "batch_id", "left"
    )
    resolved = flagged.withColumn("verdict", F.coalesce("outbid", "verdict")).drop(
        "outbid"
    )
    verdicts = materialize_table(resolved, warehouse, CAST_BATCH_VERDICTS)
    insert_rows(
        warehouse, FILM_ACTORS.name, get_accepted_rows(verdicts).select(*key_columns)
    )
    return verdicts


def _validate_batches_independently(
    warehouse: Warehouse, candidates: DataFrame
) -> DataFrame:
    """Validate each batch in isolation, ignoring conflicts with other incoming batches."""
    key_columns = list(FILM_ACTORS.key)
    parents = {
        spec.name: read_current_rows(warehouse, spec.name) for spec in (FILMS, ACTORS)
    }
    existing_keys = (
        read_current_rows(warehouse, FILM_ACTORS.name)
        .join(candidates.select(*key_columns).distinct(), key_columns, "left_semi")
        .select(*key_columns, F.lit(True).alias("is_stored"))
        .distinct()
    )
    enriched = HotKeys(candidates, key_columns).join(
        look_up_parents(candidates, FILM_ACTORS, parents), existing_keys, "left"
    )
    violations = {
        "null_key": F.col("film_id").isNull() | F.col("actor_id").isNull(),
        "unknown_film": parent_value(FILM_ACTORS["film_id"]).isNull(),
        "unknown_actor": parent_value(FILM_ACTORS["actor_id"]).isNull(),
        "repeated_in_batch": F.col("copies") > 1,
        ALREADY_STORED: F.col("is_stored"),
    }
    reasons = [
        F.when(F.bool_or(condition), verdict)
        for verdict, condition in violations.items()
    ]
    return enriched.groupBy("batch_id").agg(
        F.sum("copies").alias("row_count"),
        F.coalesce(*reasons, F.lit(ADMITTED)).alias("verdict"),
    )
