"""Tests for dump and restore. The malformed lines are synthetic."""

import re

import pytest

from castlake.catalog import ACTORS, DUMP_LINES, SOURCE_TABLES
from castlake.plans.backups import REJECTED_LINES, restore_dump
from castlake.queries.inputs import read, read_tables_by_name
from castlake.sources import dumps
from castlake.sources.dumps import (
    DumpFolder,
    extract_data_lines,
    parse_lines,
    read_script,
)
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    get_physical_plan,
    rows,
    table,
)


@pytest.fixture
def dump(spark, tmp_path):
    return DumpFolder(spark, str(tmp_path))


def test_dump_round_trip_preserves_schemas_and_rows(spark, awkward_dir, dump):
    tables = read_tables_by_name(spark, awkward_dir)
    dump.write(tables)
    for name, source_df in tables.items():
        assert (dump.read(name).dtypes, rows(dump.read(name))) == (
            source_df.dtypes,
            rows(source_df),
        )


def test_dump_overwrite_is_atomic(spark, dump):
    dump.write({"old": spark.range(9)})
    dump.write({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        dump.write({"a": spark.range(5), "b": inject_task_failure(spark.range(5))})
    assert {name: dump.read(name).count() for name in dump.tables()} == {"a": 1, "b": 2}


def test_reading_corrupt_dump_raises(spark, dump, tmp_path):
    dump.write({"a": spark.range(1)})
    [table_dir] = tmp_path.glob("data-*/a")
    (table_dir / "extra.txt").write_text("not a number\n")
    with pytest.raises(Exception, match="damaged line"):
        dump.read("a").collect()


def test_dump_rejects_unsupported_column_types(spark, dump):
    with pytest.raises(TypeError):
        dump.write({"a": table(spark, "x array<int>", [])})


def test_restore_unescapes_left_to_right_and_quarantines_rejected_lines(
    spark, warehouse
):
    script = [
        "COPY public.actors (actor_id, actor_name) FROM stdin;",
        "1\t" + r"\\t\\\t\\N\q\r\n",
    ]
    lines_df = table(spark, DUMP_LINES, enumerate([*script, "x\tBad id", "3"]))
    for _ in range(2):
        restore_dump(lines_df, warehouse, [ACTORS])
    assert rows(warehouse.read("actors")) == [(1, "\\t\\\t\\N\\q\r\n")]
    assert rows(warehouse.read(REJECTED_LINES)) == [
        ("actors", 2, "x\tBad id", "field_type"),
        ("actors", 3, "3", "field_count"),
    ]


def test_extracts_same_data_lines_with_and_without_shuffle(
    large_scale, awkward_dir, monkeypatch
):
    [script_df] = read(large_scale, awkward_dir, DUMP_LINES)
    lookup_based_df = extract_data_lines(script_df)
    monkeypatch.setattr(dumps, "MAX_SHARED_BOUNDARIES", 2)
    sort_based_df = extract_data_lines(script_df)
    assert "Exchange" not in get_physical_plan(lookup_based_df)
    assert "Exchange" in get_physical_plan(sort_based_df)
    assert rows(sort_based_df) == rows(lookup_based_df)


def test_read_script_preserves_line_order_across_splits(spark, tmp_path):
    lines = [*[""] * 100, *map(str, range(200)), "é" * 90, "", "end"]
    (tmp_path / "dump.sql").write_text("\n".join(lines), encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    numbered_lines = rows(read_script(session, str(tmp_path / "dump.sql")))
    assert [text for _, text in numbered_lines] == lines
    assert len({line_number for line_number, _ in numbered_lines}) == len(lines)


def test_parser_codegen_stays_below_jit_method_size_limit(spark, awkward_dir, capsys):
    lines_df = extract_data_lines(*read(spark, awkward_dir, DUMP_LINES))
    parse_lines(lines_df, {spec.name: spec.schema for spec in SOURCE_TABLES}).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 7500
