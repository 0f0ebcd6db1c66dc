import json

import pytest

from castlake.catalog import FILM_CHANGES, LOADED_FILMS, SOURCE_NAMES
from castlake.cli import main
from castlake.plans.upkeep import MergeOnReadSource
from castlake.queries import get_query_sql
from tests.awkward_catalog import generate_edge_case_tables
from tests.support import assert_same_rows, rows, run_sql, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, status=0):
        assert main([str(arg) for arg in argv], spark.newSession()) == status
        return capsys.readouterr().out

    return run_command


def test_replicate_copies_tables_from_catalog_schema(
    spark, run, awkward_dir, warehouse
):
    spark.sql("CREATE SCHEMA cinema")
    spark.read.parquet(f"{awkward_dir}/films.parquet").write.saveAsTable("cinema.films")
    run(
        "replicate",
        "--source",
        "catalog:cinema",
        "--destination",
        warehouse.folder.path,
    )
    assert warehouse.tables() == ["films"]
    assert_same_rows(
        warehouse.read("films"), run_sql(awkward_dir, "SELECT * FROM films")
    )


def test_query_writes_result_to_output_path(spark, run, awkward_dir, tmp_path):
    assert "check_unique: The film ids" in run("queries")
    run("query", "check_unique", awkward_dir, "--output", tmp_path / "result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(saved_df, run_sql(awkward_dir, get_query_sql("check_unique")))


@pytest.fixture
def copied(run, awkward_dir, warehouse):
    """Replicate the catalog into the warehouse and return the source and warehouse CLI options."""
    table_args = ("--tables", *SOURCE_NAMES, LOADED_FILMS.name)
    run(
        "replicate",
        "--source",
        awkward_dir,
        "--destination",
        warehouse.folder.path,
        *table_args,
    )
    return "--source", awkward_dir, "--warehouse", warehouse.folder.path


def test_replica_passes_verification_until_changes_are_merged(
    run, copied, awkward_dir, warehouse
):
    verify_args = ("--source", awkward_dir, "--destination", warehouse.folder.path)
    assert "films: 0 missing, 0 surplus" in run("verify", *verify_args)
    run("merge", *copied)
    run("verify", *verify_args, "--tables", "films", status=1)
    expected = run_sql(awkward_dir, get_query_sql("merge_cast_changes"))
    assert_same_rows(MergeOnReadSource(warehouse).read("film_actors"), expected)


def test_stream_processes_available_data_and_stops(
    run, copied, awkward_dir, warehouse, tmp_path
):
    write_tables(
        tmp_path / FILM_CHANGES.name,
        {FILM_CHANGES: generate_edge_case_tables()[FILM_CHANGES]},
    )
    run(
        "stream",
        "film_replica",
        "--landing",
        tmp_path,
        "--warehouse",
        warehouse.folder.path,
    )
    expected = run_sql(awkward_dir, get_query_sql("merge_film_changes"))
    assert_same_rows(MergeOnReadSource(warehouse).read("films"), expected)


def test_dev_catalog_pipeline_runs_from_sample_to_publish(run, awkward_dir, warehouse):
    sampled, seeded, published = (
        warehouse.layer(name) for name in ("cut", "seeded", "public")
    )
    run(
        "sample",
        "--source",
        awkward_dir,
        "--destination",
        sampled.folder.path,
        "--fraction",
        0.5,
    )
    run(
        "replicate",
        "--source",
        awkward_dir,
        "--destination",
        sampled.folder.path,
        "--tables",
        "users",
    )
    run("seed", "--source", sampled.folder.path, "--warehouse", seeded.folder.path)
    run(
        "transform", "--source", seeded.folder.path, "--destination", seeded.folder.path
    )
    run(
        "publish",
        "--source",
        seeded.folder.path,
        "--destination",
        published.folder.path,
    )
    ids = [row[0] for name in published.tables() for row in rows(published.read(name))]
    assert ids and sorted(ids) == list(range(1, seeded.read("films").count() + 1))
