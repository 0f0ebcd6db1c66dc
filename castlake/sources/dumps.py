r"""Plain-text dumps: directories written in parallel by Spark, and SQL scripts with COPY blocks.

In a script, a header line starting with ``COPY public.NAME`` and a space begins a block of rows for
table NAME. The terminator ``\.`` or the next header ends it. Lines outside blocks are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from castlake.functions.conversion import parse_text
from castlake.functions.dump_text import decode_line, encode_line
from castlake.functions.scalar import any_of, bucket_index, array_literal
from castlake.operators.ordering import last_before, with_running_aggregates
from castlake.operators.relational import (
    prepend_literal_columns,
    with_non_inlined_columns,
)
from castlake.operators.skew import HotKeys
from castlake.runtime.concurrency import map_concurrently
from castlake.runtime.folders import Folder
from castlake.sources.commits import CommitLog
from castlake.sources.tables import MissingTableError

REJECT_REASON = "reject_reason"

# Maximum number of block boundaries sent to every task. Above this, fall back to a sort.
MAX_SHARED_BOUNDARIES = 10_000

_COPY_HEADER_PREFIX = "COPY public."
_PUBLIC_COPY_HEADER_PATTERN = r"\ACOPY public\.([^ ]+) "
_FULL_COPY_HEADER_PATTERN = (
    r"\ACOPY ([a-z0-9_]+\.[a-z0-9_]+) \(([a-z0-9_, ]+)\) FROM stdin;\z"
)
_COLUMN_NAME_PATTERN = r"\A[a-z0-9_]+\z"
_COPY_TERMINATOR = "\\."
_NO_TABLE = ""
_ROW_INDEX_MASK = (1 << 33) - 1


class DumpFolder:
    """A dump with one directory of text files per table and a commit log storing their schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(Folder(spark, path))

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Dump the tables, replacing the previous dump only after all writes succeed."""
        lines = {name: df.select(encode_line(df.schema)) for name, df in tables.items()}
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        with self._log.replacing(tables=schemas) as folder:
            map_concurrently(
                self.spark,
                lines,
                lambda name: lines[name].write.text(
                    folder.child(name).path, lineSep="\n"
                ),
            )

    def tables(self) -> list[str]:
        record = self._log.latest()
        return sorted(record["tables"]) if record else []

    def lines(self, name: str) -> DataFrame:
        """Return the table's raw data lines in a ``line_text`` column."""
        return self._lines(self._record_with(name), name)

    def read(self, name: str) -> DataFrame:
        """Read a table using its stored schema. A malformed line fails the job."""
        record = self._record_with(name)
        schema = StructType.fromJson(record["tables"][name])
        is_valid = F.col(REJECT_REASON).isNull()
        error_message = F.concat(
            F.lit(f"damaged line in the dump of {name}: "), F.col(REJECT_REASON)
        )
        parsed = parse_lines(
            prepend_literal_columns(self._lines(record, name), table_name="row"),
            {"row": schema},
        )
        return parsed.where(F.assert_true(is_valid, error_message).isNull()).select(
            "row.*"
        )

    def _record_with(self, name: str) -> dict:
        record = self._log.latest()
        if record is None or name not in record["tables"]:
            raise MissingTableError(f"the dump has no table {name!r}")
        return record

    def _lines(self, record: dict, name: str) -> DataFrame:
        path = self._log.path(f"{record['folder']}/{name}")
        return self.spark.read.text(path, lineSep="\n").toDF("line_text")


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read a single dump script in parallel splits, returning ``line_no`` and ``line_text``.

    Line numbers are increasing but not consecutive. They are derived from each split's byte offset,
    so no shuffle or counting pass is needed.
    """
    text = spark.read.text(path)
    if len(text.inputFiles()) > 1:
        raise ValueError(
            f"{path} holds several files, whose lines have no common order"
        )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    # Double the offset because a split can contain one more line than it has bytes.
    line_no = F.col("_metadata.file_block_start") * 2 + row_index + 1
    return text.select(line_no.alias("line_no"), F.col("value").alias("line_text"))


def extract_data_lines(script: DataFrame) -> DataFrame:
    """Return the data lines in a script's COPY blocks, each with its ``table_name``."""
    return _extract_block_lines(script, _parse_header_table(F.col("line_text")))


def extract_block_layouts(script: DataFrame) -> DataFrame:
    """Return ``layout``, ``table_name``, ``columns`` and first ``line_no`` per unique full header.

    A full header is exactly ``COPY SCHEMA.TABLE (COLUMNS) FROM stdin;``, in any schema. Identifiers
    may contain only lowercase letters, digits and underscores, and column names must be unique.
    """
    headers = script.where(_is_full_copy_header(F.col("line_text"))).groupBy(
        "line_text"
    )
    return headers.agg(F.min("line_no").alias("line_no")).select(
        F.md5("line_text").alias("layout"),
        F.regexp_extract("line_text", _FULL_COPY_HEADER_PATTERN, 1).alias("table_name"),
        _parse_header_columns(F.col("line_text")).alias("columns"),
        "line_no",
    )


def extract_lines_with_layout(script: DataFrame) -> DataFrame:
    """Return data lines and their ``layout`` for blocks found by :func:`extract_block_layouts`."""
    line = F.col("line_text")
    block_marker = F.when(_is_full_copy_header(line), F.md5(line)).when(
        line == _COPY_TERMINATOR, _NO_TABLE
    )
    return _extract_block_lines(script, block_marker).withColumnRenamed(
        "table_name", "layout"
    )


def parse_lines(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Parse each ``line_text`` with the schema for its ``table_name``, in a single pass.

    Adds one struct column per table, named after the table and null for other tables' lines, plus a
    ``reject_reason`` for lines that don't match their schema.
    """
    max_field_count = max(map(len, schemas.values()))
    fields = {
        f"_field_{index}": F.get("_fields", index) for index in range(max_field_count)
    }
    table_structs, reject_reasons = {}, []
    for table, schema in schemas.items():
        matches_table = F.col("table_name") == table
        raw_values = dict(zip(schema.names, map(F.col, fields)))
        values = [
            parse_text(raw_values[f.name], f.dataType).alias(f.name) for f in schema
        ]
        table_structs[table] = F.when(matches_table, F.struct(*values))
        non_string_columns = [
            f.name for f in schema if not isinstance(f.dataType, StringType)
        ]
        cast_failed = any_of(
            raw_values[name].isNotNull() & F.col(table)[name].isNull()
            for name in non_string_columns
        )
        reason = F.when(F.size("_fields") != len(schema), "field_count").when(
            cast_failed, "field_type"
        )
        reject_reasons.append(F.when(matches_table, reason))
    decoded = with_non_inlined_columns(
        lines, {"_fields": decode_line(F.col("line_text"))}
    )
    parsed = with_non_inlined_columns(decoded, fields).withColumns(table_structs)
    return parsed.withColumn(REJECT_REASON, F.coalesce(*reject_reasons)).drop(
        "_fields", *fields
    )


def _is_full_copy_header(line: Column) -> Column:
    columns = _parse_header_columns(line)
    has_valid_names = F.forall(columns, lambda name: name.rlike(_COLUMN_NAME_PATTERN))
    return (
        line.startswith("COPY ")
        & has_valid_names
        & (F.array_distinct(columns) == columns)
    )


def _parse_header_columns(line: Column) -> Column:
    return F.split(F.regexp_extract(line, _FULL_COPY_HEADER_PATTERN, 2), ", ")


def _extract_block_lines(script: DataFrame, block_marker: Column) -> DataFrame:
    """Return the data lines inside COPY blocks, with each block's label as ``table_name``.

    ``block_marker`` is the label on a header line, an empty string on a terminator, otherwise null.
    """
    marked = script.withColumn("_opens", block_marker)
    boundaries = marked.where(F.col("_opens").isNotNull()).select("line_no", "_opens")
    boundary_rows = (
        boundaries.orderBy("line_no").limit(MAX_SHARED_BOUNDARIES + 1).collect()
    )
    if len(boundary_rows) <= MAX_SHARED_BOUNDARIES:
        block_index = bucket_index(
            F.col("line_no"), [row.line_no for row in boundary_rows], "bigint"
        )
        tables = array_literal(
            [_NO_TABLE, *(row["_opens"] for row in boundary_rows)], "array<string>"
        )
        labeled = with_non_inlined_columns(
            marked, {"table_name": F.get(tables, block_index)}
        )
    else:
        single_group = marked.withColumn("_script", F.lit(0))
        hot_keys = HotKeys(single_group, "_script")
        labeled = with_running_aggregates(
            single_group, hot_keys, ["line_no"], table_name=last_before("_opens")
        )
    is_data_line = F.col("_opens").isNull() & (F.col("table_name") != _NO_TABLE)
    return labeled.where(is_data_line).select("line_no", "line_text", "table_name")


def _parse_header_table(line: Column) -> Column:
    """Return the table name for a COPY header, an empty string for a terminator, otherwise null."""
    is_header = line.startswith(_COPY_HEADER_PREFIX) & line.rlike(
        _PUBLIC_COPY_HEADER_PATTERN
    )
    return F.when(
        is_header, F.regexp_extract(line, _PUBLIC_COPY_HEADER_PATTERN, 1)
    ).when(line == _COPY_TERMINATOR, _NO_TABLE)
