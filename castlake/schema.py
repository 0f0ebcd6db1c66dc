"""Table specifications: column types and the constraints that Parquet cannot enforce."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import DataType, StructField, StructType


class ForeignKeyTarget(NamedTuple):
    """The table and column referenced by a foreign key."""

    table: str
    column: str


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``max_length`` is in code points and ``between`` is inclusive."""

    name: str
    type: DataType
    description: str = ""
    required: bool = False
    max_length: int | None = None
    between: tuple[int, int] | None = None
    parent: ForeignKeyTarget | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If ``serial`` is set, its single key column is generated on insert."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    serial: bool = False
    description: str = ""

    def __post_init__(self):
        if not set(self.key) <= set(self.names):
            raise ValueError(
                f"the key of {self.name} names a column that it doesn't have"
            )
        if self.serial and len(self.key) != 1:
            raise ValueError(f"the serial key of {self.name} must be a single column")

    def __getitem__(self, name: str) -> ColumnSpec:
        return {column.name: column for column in self.columns}[name]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.names if name not in self.key]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def descriptions(self) -> dict[str, str]:
        return {column.name: column.description for column in self.columns}

    @property
    def schema(self) -> StructType:
        """The Spark schema, with the descriptions as column comments."""
        return StructType(
            [
                StructField(
                    column.name, column.type, metadata={"comment": column.description}
                )
                for column in self.columns
            ]
        )


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels whose foreign keys reference only earlier levels."""
    pending, resolved, levels = list(specs), set(), []
    while pending:
        level = [
            s
            for s in pending
            if all(c.parent.table in resolved for c in s.foreign_keys)
        ]
        if not level:
            names = sorted(spec.name for spec in pending)
            raise ValueError(f"the parents of {names} are missing or form a cycle")
        levels.append(level)
        resolved.update(spec.name for spec in level)
        pending = [spec for spec in pending if spec not in level]
    return levels
