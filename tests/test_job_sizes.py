"""Tests for intermediate data size, shuffle volume and task counts."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from castlake.catalog import (
    ACTORS,
    CAST_CHANGES,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILM_CHANGES,
    FILMS,
)
from castlake.plans.network import similar_films
from castlake.plans.refresh import (
    read_film_ratings,
    refresh_film_ratings,
    sync_film_ratings,
)
from castlake.sources.warehouse import Warehouse
from tests.support import make_timestamp, film, get_physical_plan, rows, table


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every table written during the test."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        captured_plans.append(get_physical_plan(writer._df.select("*")))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


def measure_shuffle_bytes(spark, job):
    """Run the job and return the total size in bytes of the shuffle files it leaves on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).rglob("*.data")
        }

    existing_files = list_shuffle_files()
    job()
    return sum(path.stat().st_size for path in list_shuffle_files() - existing_files)


def test_model_refresh_and_read_do_not_shuffle_stored_tables(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    monkeypatch.setattr("castlake.operators.lookups.MAX_LISTED_KEYS", 0)
    warehouse = Warehouse(session, str(tmp_path))
    ids = range(50_000)
    warehouse.replace("films", table(session, FILMS, [film(id_, "3.0") for id_ in ids]))
    warehouse.replace(
        "actors", table(session, ACTORS, [(id_, f"Actor {id_}") for id_ in ids])
    )
    warehouse.replace("film_actors", table(session, FILM_ACTORS, zip(ids, ids)))
    sync_film_ratings(warehouse)
    feeds = (
        table(
            session,
            FILM_CHANGES,
            [(1, "update", *film(1, "5.0"), make_timestamp(), make_timestamp())],
        ),
        table(
            session,
            CAST_CHANGES,
            [(1, "insert", 2, 1, make_timestamp(), make_timestamp())],
        ),
    )

    # Shuffling any of the stored tables would write several bytes per film.
    model_rows = []
    assert measure_shuffle_bytes(
        session, lambda: refresh_film_ratings(warehouse, *feeds)
    ) < len(ids)
    refreshed = read_film_ratings(warehouse).select(
        "film_id", "actors", "avg_actor_rating"
    )
    assert measure_shuffle_bytes(
        session, lambda: model_rows.extend(rows(refreshed))
    ) < len(ids)
    assert len(model_rows) == len(ids)
    assert model_rows[1:4] == [
        (1, "Actor 1", 4.0),
        (2, "Actor 1,Actor 2", 11 / 3),
        (3, "Actor 3", 3.0),
    ]


def test_similar_films_prunes_candidates_before_shuffle(spark):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    ids = range(3000)
    links = [(id_, actor_id) for id_ in ids for actor_id in rng.sample(range(200), 8)]
    tables = table(session, FILM_ACTORS, links), table(session, FILMS, map(film, ids))

    # Each credit pairs with about 120 others, and each shuffled pair costs several bytes.
    assert measure_shuffle_bytes(session, lambda: similar_films(*tables)) < 200 * len(
        links
    )
