"""Table constraint validation. ``check_`` functions return violations; an empty result passes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from castlake.functions.conversion import (
    cast_to_varchar,
    is_plain_decimal,
    exceeds_max_length,
    parse_text,
)
from castlake.functions.scalar import any_of, concat_matching_names
from castlake.operators.relational import (
    count_rows,
    group_count,
    prepend_literal_columns,
    repeat_rows,
    union_all,
)
from castlake.operators.skew import HotKeys, Key, key_columns, skew_join
from castlake.schema import ColumnSpec, TableSpec

FAILED_COLUMNS = "failed_columns"


class ConstraintViolation(ValueError):
    """Raised when a batch is rejected. ``failures`` counts the violations by ``(column, rule)``."""

    def __init__(self, table: str, failures: Mapping[tuple[str, str], int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{rule}({column}): {n}" for (column, rule), n in failures.items()
        )
        super().__init__(f"rows for {table} violate {details}")


def check_not_null(df: DataFrame, columns: Key) -> DataFrame:
    """Return each row once per checked column that is null, with ``column_name`` prepended."""
    checks = {name: F.col(name).isNull() for name in key_columns(columns)}
    names = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in checks.items()))
    )
    return df.where(any_of(checks.values())).select(
        F.explode(names).alias("column_name"), "*"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    return group_count(df.where(F.col(column).isNotNull()), column).where(
        F.col("row_count") > 1
    )


def check_primary_key(df: DataFrame, columns: Key) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its ``row_count``."""
    has_null = any_of(F.col(name).isNull() for name in key_columns(columns))
    return group_count(df, columns).where(has_null | (F.col("row_count") > 1))


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return orphan rows: child rows whose non-null ``column`` matches no parent ``key``."""
    parent_keys = parent.select(F.col(key).alias(column))
    return skew_join(
        child.where(F.col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def check_range(df: DataFrame, column: str, low: Any, high: Any) -> DataFrame:
    """Return the rows outside an inclusive range. Nulls pass the check."""
    return df.where(~F.col(column).between(low, high))


def check_type_bounds(
    df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Return ``column_name`` and ``raw_value`` for each value that overflows its declared type.

    Excess trailing spaces and non-numeric strings don't count as overflows.
    """
    violations = []
    for column in _present_columns(df, spec):
        text = F.col(column.name).cast("string")
        if column.max_length is not None:
            overflows = exceeds_max_length(text, column.max_length)
        elif isinstance(column.type, DecimalType):
            is_string = isinstance(df.schema[column.name].dataType, StringType)
            is_numeric = is_plain_decimal(text) if is_string else text.isNotNull()
            overflows = is_numeric & F.col(column.name).try_cast(column.type).isNull()
        else:
            continue
        violation = F.struct(
            F.lit(column.name).alias("column_name"), text.alias("raw_value")
        )
        violations.append(F.when(overflows, violation))
    violation_array = F.array(*violations).cast(
        "array<struct<column_name:string,raw_value:string>>"
    )
    return df.select(*id_cols, F.inline(violation_array)).where(
        F.col("column_name").isNotNull()
    )


def cast_to_schema(
    df: DataFrame, spec: TableSpec, subset: Sequence[str] | None = None
) -> DataFrame:
    """Cast the declared columns, or a ``subset`` of them, to their types; others pass through.

    A value that fails the cast becomes null, and its column is listed in ``failed_columns``.
    """
    columns = [
        c for c in _present_columns(df, spec) if subset is None or c.name in subset
    ]
    typed = {c.name: F.col(f"_typed_{c.name}") for c in columns}
    converted = df.withColumns(
        {f"_typed_{c.name}": _convert(c, df.schema[c.name].dataType) for c in columns}
    )
    cast_failed = {
        name: F.col(name).isNotNull() & value.isNull() for name, value in typed.items()
    }
    return converted.select(
        *(typed.get(name, F.col(name)).alias(name) for name in df.columns),
        concat_matching_names(cast_failed).alias(FAILED_COLUMNS),
    )


def look_up_parents(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    value_col: str | None = None,
) -> DataFrame:
    """Left join each foreign key to its parent, adding the parent's ``value_col`` (default: key).

    Use :func:`parent_value` to access the result.
    """
    joined = df
    for column in spec.foreign_keys:
        table, key = column.parent
        if table not in parents:
            raise ValueError(
                f"{spec.name}.{column.name} can't be checked without {table}"
            )
        parent_lookup = parents[table].select(
            F.col(key).alias(column.name),
            F.col(value_col or key).alias(_parent_column_name(column)),
        )
        joined = HotKeys(df, column.name).join(joined, parent_lookup, "left")
    return joined


def parent_value(column: ColumnSpec) -> Column:
    """Return the value :func:`look_up_parents` added for a foreign key, or null if unmatched."""
    return F.col(_parent_column_name(column))


def flag_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``failed_column`` and ``failed_rule`` for each row's first violation; null if valid.

    Columns are checked in schema order. The rules are ``not_null``, ``max_length`` and ``range``,
    plus ``type`` after :func:`cast_to_schema` and ``foreign_key`` after :func:`look_up_parents`.
    """
    checks = [
        (cond, column.name, rule)
        for column in _present_columns(df, spec)
        for rule, cond in _violation_conditions(column, df.columns).items()
    ]
    null_string = F.lit(None).cast("string")
    return df.withColumns(
        {
            "failed_column": F.coalesce(
                *(F.when(cond, name) for cond, name, _ in checks), null_string
            ),
            "failed_rule": F.coalesce(
                *(F.when(cond, rule) for cond, _, rule in checks), null_string
            ),
        }
    )


def expand_duplicates(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Repeat each flagged distinct row ``row_count`` times; duplicates violate the primary key."""
    duplicates = repeat_rows(
        flagged.where(F.col("row_count") > 1), F.col("row_count") - 1, "_copy"
    )
    failed = duplicates.fillna(
        {"failed_column": ",".join(spec.key), "failed_rule": "primary_key"}
    )
    return union_all([flagged, failed]).drop("row_count", "_copy")


def count_violations(
    batch: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count a batch's violations as a ``row_count`` per ``failed_column`` and ``failed_rule``.

    Each row is counted under its first violation. In addition, ``primary_key`` counts keys that are
    duplicated or contain a null, and ``already_stored`` counts keys already in ``existing``.
    """
    flagged = flag_violations(look_up_parents(batch, spec, parents or {}), spec)
    invalid_rows = flagged.where(F.col("failed_rule").isNotNull())
    counts = [group_count(invalid_rows, ["failed_column", "failed_rule"])]
    if spec.key:
        key = list(spec.key)
        key_violations = {"primary_key": check_primary_key(batch, key)}
        if existing is not None:
            batch_keys = batch.select(key).distinct()
            key_violations["already_stored"] = existing.join(
                batch_keys, key, "left_semi"
            )
        counts += [
            prepend_literal_columns(
                count_rows(rows), failed_column=",".join(key), failed_rule=rule
            )
            for rule, rows in key_violations.items()
        ]
    return union_all(counts).where(F.col("row_count") > 0)


def enforce_constraints(
    batch: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the batch's declared columns, or raise if it can't be appended to ``existing``."""
    failures = count_violations(batch, spec, existing, parents).collect()
    if failures:
        raise ConstraintViolation(
            spec.name, {(col, rule): n for col, rule, n in sorted(failures)}
        )
    return batch.select(*spec.names)


def _present_columns(df: DataFrame, spec: TableSpec) -> list[ColumnSpec]:
    return [column for column in spec.columns if column.name in df.columns]


def _convert(column: ColumnSpec, source_type: DataType) -> Column:
    raw_value = F.col(column.name)
    is_string = isinstance(source_type, StringType)
    value = (
        parse_text(raw_value, column.type)
        if is_string
        else raw_value.try_cast(column.type)
    )
    return (
        value
        if column.max_length is None
        else cast_to_varchar(value, column.max_length)
    )


def _parent_column_name(column: ColumnSpec) -> str:
    return f"_parent_{column.name}"


def _violation_conditions(
    column: ColumnSpec, available_cols: Sequence[str]
) -> dict[str, Column]:
    value, conditions = F.col(column.name), {}
    if FAILED_COLUMNS in available_cols:
        conditions["type"] = (
            F.find_in_set(F.lit(column.name), F.col(FAILED_COLUMNS)) > 0
        )
    if column.required:
        conditions["not_null"] = value.isNull()
    if column.max_length is not None:
        conditions["max_length"] = F.length(value) > column.max_length
    if column.between:
        conditions["range"] = ~value.between(*column.between)
    if _parent_column_name(column) in available_cols:
        conditions["foreign_key"] = value.isNotNull() & parent_value(column).isNull()
    return conditions
