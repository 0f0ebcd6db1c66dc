"""A directory of Parquet tables with atomic overwrites and appends."""

from __future__ import annotations

import copy
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlake.operators.skew import HotKeys
from castlake.runtime.folders import Folder
from castlake.runtime.sizing import estimate_partition_count
from castlake.sources.buckets import BucketSpec, KeyedTable
from castlake.sources.commits import CommitLog
from castlake.sources.tables import MissingTableError


@dataclass(frozen=True)
class _TableVersion:
    """Table metadata as of one commit. ``replaced_at`` is the version of the last overwrite.

    ``buckets`` holds the bucket column and bucket count of the first directory, if it is bucketed.
    """

    number: int
    replaced_at: int
    schema: dict
    folders: Sequence[str]
    notes: Mapping[str, Any]
    tag: str | None
    buckets: tuple[str, int] | None = None


_NO_VERSION = _TableVersion(0, 1, StructType().jsonValue(), (), {}, None)


class Warehouse:
    """Tables under one path, each with a single writer.

    Writes are atomic and may read from their target table. A write can include metadata
    (``notes``), such as the table description, which is committed together with the data.
    """

    def __init__(self, spark: SparkSession, path: str, tag: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tag = tag
        self._pinned: Mapping[str, int] = {}

    def layer(self, name: str) -> Warehouse:
        """Return a separate warehouse rooted at a subdirectory."""
        return Warehouse(self.spark, self.folder.child(name).path, self._tag)

    def tagged(self, tag: str | None) -> Warehouse:
        """Return a view for one run, which writes each table at most once.

        ``tag`` is an idempotency key: a write is skipped if the table's last tagged write used the
        same tag. Retrying an interrupted run therefore completes it without duplicating data.
        """
        return Warehouse(self.spark, self.folder.path, tag)

    def as_of(self, versions: Mapping[str, int]) -> Warehouse:
        """Return a view for time travel reads, with the named tables pinned to ``versions``."""
        view = copy.copy(self)
        view._pinned = versions
        return view

    def tables(self) -> list[str]:
        return [name for name in self.folder.names() if self.exists(name)]

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the table version, which is its number of committed writes."""
        return self._current(name).number

    def replaced_at(self, name: str) -> int:
        """Return the version since which the table has been append-only."""
        return self._current(name).replaced_at

    def notes(self, name: str) -> Mapping[str, Any]:
        return self._current(name).notes

    def buckets(self, name: str) -> BucketSpec | None:
        bucketing = self._current(name).buckets
        return BucketSpec(*bucketing) if bucketing else None

    def has_written(self, name: str) -> bool:
        """Return whether the run with this warehouse's tag has already written the table."""
        return self._is_done(self._current(name))

    def read(self, name: str) -> DataFrame:
        current = self._current(name)
        if not current.number:
            raise MissingTableError(f"{self.folder.path} has no table {name!r}")
        reader = self.spark.read.schema(StructType.fromJson(current.schema))
        return reader.parquet(*map(self._log(name).path, current.folders))

    def read_by(
        self, name: str, key: str, hot_keys: HotKeys | None = None
    ) -> KeyedTable:
        """Read a table for joins on ``key``, avoiding a shuffle of rows already bucketed by it.

        The remaining rows are sampled to detect hot keys unless ``hot_keys`` is provided.
        """

        def with_bucket_spec(
            buckets: BucketSpec, df: DataFrame
        ) -> tuple[DataFrame, BucketSpec]:
            if hot_keys is None:
                return df, buckets.sparing_hot_keys(df)
            return df, BucketSpec(key, buckets.count, hot_keys)

        current = self._current(name)
        buckets = BucketSpec(*current.buckets) if current.buckets else None
        if buckets is None or buckets.column != key:
            df = self.read(name)
            buckets = BucketSpec(key, estimate_partition_count(df))
            return KeyedTable(buckets, [with_bucket_spec(buckets, df)])
        schema = StructType.fromJson(current.schema)
        bucketed_path, *unbucketed_paths = map(self._log(name).path, current.folders)
        parts = [(buckets.read(Folder(self.spark, bucketed_path), schema), buckets)]
        if unbucketed_paths:
            df = self.spark.read.schema(schema).parquet(*unbucketed_paths)
            parts.append(with_bucket_spec(buckets, df))
        return KeyedTable(buckets, parts)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        buckets: BucketSpec | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the table with ``df``, optionally bucketed, and replace all its ``notes``."""
        current = self._current(name)
        if self._is_done(current):
            return
        bucketed, unbucketed = buckets.split(df) if buckets else (None, df)
        folders = []
        with ExitStack() as stack:
            if bucketed is not None:
                folders.append(stack.enter_context(self._log(name).staging()))
                buckets.write(bucketed, folders[-1])
            if unbucketed is not None:
                folders.append(stack.enter_context(self._log(name).staging()))
                unbucketed.write.parquet(folders[-1].path)
        next_version = current.number + 1
        schema = df.schema.jsonValue()
        tag = self._tag or current.tag
        folder_names = [folder.name for folder in folders]
        bucketing = (buckets.column, buckets.count) if buckets else None
        self._commit(
            name,
            _TableVersion(
                next_version, next_version, schema, folder_names, notes, tag, bucketing
            ),
        )

    def append(self, name: str, df: DataFrame, **notes: Any) -> None:
        """Append rows and merge ``notes``, creating the table if needed. Writes only new rows."""
        current = self._current(name)
        observation = Observation()
        if self._is_done(current):
            return
        schema = _merge_schemas(current.schema, df.schema)
        tag = self._tag or current.tag
        with self._log(name).staging() as folder:
            df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(
                folder.path
            )
        folders = [*current.folders, folder.name]
        if current.number and not observation.get["rows"]:
            folder.remove()
            folders = current.folders
        if (folders, schema, tag) != (current.folders, current.schema, current.tag):
            next_version = current.number + 1
            notes = {**current.notes, **notes}
            replaced_at = current.replaced_at
            bucketing = current.buckets
            self._commit(
                name,
                _TableVersion(
                    next_version, replaced_at, schema, folders, notes, tag, bucketing
                ),
            )

    def expire(self, name: str, keep: int) -> list[str]:
        """Expire old snapshots, retaining the current one and the last ``keep`` overwritten ones.

        Must not run while a job is writing to the table. Expired data written by this process is
        deleted. Older data is only listed, for its owner to delete.
        """
        log = self._log(name)
        version = self._current(name)
        retained_folders = set(version.folders)
        for _ in range(keep):
            version = self.as_of({name: version.replaced_at - 1})._current(name)
            retained_folders.update(version.folders)
        return log.retain(retained_folders)

    def _commit(self, name: str, version: _TableVersion) -> None:
        self._log(name).commit(asdict(version))

    def _current(self, name: str) -> _TableVersion:
        log = self._log(name)
        record = (
            log.record(self._pinned[name]) if name in self._pinned else log.latest()
        )
        return _TableVersion(**record) if record else _NO_VERSION

    def _is_done(self, current: _TableVersion) -> bool:
        return self._tag is not None and current.tag == self._tag

    def _log(self, name: str) -> CommitLog:
        if not name or name.startswith(".") or "/" in name:
            raise ValueError(f"{name!r} can't be the name of a table")
        return CommitLog(self.folder.child(name))


def _merge_schemas(stored_schema: dict, incoming_schema: StructType) -> dict:
    """Add any new columns to the stored schema. Existing column types can't change."""
    fields = {field.name: field for field in StructType.fromJson(stored_schema)}
    for field in incoming_schema:
        stored_field = fields.setdefault(field.name, field)
        if stored_field.dataType.simpleString() != field.dataType.simpleString():
            raise TypeError(
                f"{field.simpleString()} is stored as {stored_field.simpleString()}"
            )
    return StructType(list(fields.values())).jsonValue()
