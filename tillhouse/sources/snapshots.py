"""Versioned table storage for job inputs and outputs.

An *export* is a folder with one ``<table>.parquet`` per table. A job's *target* is a folder like::

    data/<table>/<id>/...        immutable Parquet folders
    versions/00000001.json       manifest listing each table's folders in that version

A job writes new folders and then commits a single manifest. Readers use the latest version, so all
of a job's tables become visible atomically and a failed job needs no rollback. A target supports
only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from itertools import count
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.files import Location
from tillhouse.model import SCHEMAS
from tillhouse.operators.sizes import is_small
from tillhouse.scratch import new_scratch_path
from tillhouse.session import map_concurrently

_log = logging.getLogger(__name__)

_PERIOD_COLUMN = "in_period"
# Tiered compaction: this many appended folders at one level are merged into one at the next level.
MERGE_EVERY = 16


class Table(NamedTuple):
    """A table's schema and data folders, keyed by partition value or write id."""

    schema: str
    folders: dict[str, str]


@dataclass
class Snapshot:
    """A consistent set of tables. ``snapshot["products"]`` reads one with its declared schema.

    ``files`` holds the paths of non-table artifacts, such as documents and models, and ``notes``
    holds job state that persists between runs.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _opened: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.folder} has no table {name!r}.")
        return self._read(self.tables[name])

    def read_unshared(self, name: str, other: "Snapshot") -> DataFrame:
        """Read only the folders of a table that the ``other`` snapshot does not reference."""
        schema, folders = self.tables[name]
        other_paths = set(other.tables[name].folders.values())
        unshared = {
            key: path for key, path in folders.items() if path not in other_paths
        }
        return self._read(Table(schema, unshared))

    def list_files(self, *names: str) -> DataFrame:
        """List the tables' files as ``path, length, modificationTime``; skip missing folders."""
        folders = (
            path for name in names for path in self.tables[name].folders.values()
        )
        existing = [path for path in folders if Location(self.spark, path).exists()]
        return self.spark.read.load(
            existing, "binaryFile", recursiveFileLookup=True
        ).drop("content")

    def _read(self, table: Table) -> DataFrame:
        if not table.folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        # Reuse the DataFrame to avoid listing the table's files on every read.
        paths = tuple(table.folders.values())
        if paths not in self._opened:
            self._opened[paths] = self.spark.read.schema(table.schema).parquet(*paths)
        return self._opened[paths]


class Draft(Snapshot):
    """The next version of a target, visible only to its writer until :meth:`commit`."""

    def inherit(self, base: Snapshot) -> None:
        """Inherit every table from ``base`` that has not been written in this target."""
        local_tables = {
            name: table
            for name, table in self.tables.items()
            if not table.folders
            or any(
                path.startswith(f"{self.folder}/") for path in table.folders.values()
            )
        }
        self.tables = self.tables | base.tables | local_tables

    def new_path(self, name: str) -> str:
        """Return a unique data path inside the target."""
        return f"{self.folder}/data/{name}/{uuid4().hex}"

    def new_file(self, name: str, suffix: str = "") -> str:
        """Register a document or model in this version and return its output path."""
        self.files[name] = self.new_path(name) + suffix
        return self.files[name]

    def write(self, **frames: DataFrame) -> None:
        """Overwrite the given tables."""
        self.tables.update(self._store(frames))

    def append(self, **frames: DataFrame) -> dict[str, DataFrame]:
        """Append rows to tables and return the written rows.

        Small appends are compacted periodically, so a table's folder count and write amplification
        grow only logarithmically with the number of appends.
        """
        appended = self._store(frames, label="appended-0")
        for name, table in appended.items():
            existing_folders = self._merge_appended(name) if name in self else {}
            self.tables[name] = Table(table.schema, existing_folders | table.folders)
        return {name: self._read(table) for name, table in appended.items()}

    def write_periods(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        only: Collection[str] | None = None,
    ) -> None:
        """Overwrite a partitioned table, or just the partitions listed in ``only``."""
        path = self.new_path(name)
        # Rebalance so each partition's file count depends on its size, not on the number of tasks.
        partitioned = df.withColumn(_PERIOD_COLUMN, partition_expr)
        partitioned = (
            partitioned
            if is_small(df)
            else partitioned.hint("rebalance", _PERIOD_COLUMN)
        )
        partitioned.write.partitionBy(_PERIOD_COLUMN).parquet(path)
        written = {
            folder.removeprefix(f"{_PERIOD_COLUMN}="): f"{path}/{folder}"
            for folder in Location(self.spark, path).names()
        }
        unchanged = {}
        if only is not None:
            if unexpected := written.keys() - set(only):
                raise ValueError(
                    f"Rows for {name} lie outside the given periods: {sorted(unexpected)}"
                )
            unchanged = {
                key: folder
                for key, folder in self.periods(name).items()
                if key not in only
            }
        self.tables[name] = Table(_schema_ddl(df), unchanged | written)

    def periods(self, name: str) -> dict[str, str]:
        """Return a table's folders by partition value, or an empty dict before its first write."""
        return self.tables[name].folders if name in self else {}

    def read_periods(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing any other folders."""
        schema, folders = self.tables[name]
        return self._read(
            Table(
                schema,
                {key: path for key, path in folders.items() if key in partitions},
            )
        )

    def merge_periods(
        self,
        name: str,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column,
        touched: Collection[str],
    ) -> None:
        """Overwrite the ``touched`` partitions of a table with ``merge(existing, changes)``.

        No other partition is read or written, so cost scales with the changes, not the history.
        """
        existing = (
            self.read_periods(name, touched) if name in self else changes.limit(0)
        )
        self.write_periods(name, merge(existing, changes), partition_expr, only=touched)

    def commit(self) -> Snapshot:
        """Atomically make all pending writes visible to readers."""
        manifest = {"tables": self.tables, "files": self.files, "notes": self.notes}
        temp_file = Location(self.spark, f"{self.folder}/versions/_{uuid4().hex}")
        temp_file.write_text(json.dumps(manifest, indent=1))
        temp_file.rename_to(_version_file(self.spark, self.folder, self.version))
        _log.info("Published version %d of %s.", self.version, self.folder)
        return Snapshot(
            self.spark, self.folder, self.version, self.tables, self.files, self.notes
        )

    def _store(
        self, frames: dict[str, DataFrame], label: str = "written"
    ) -> dict[str, Table]:
        def write_table(name: str) -> Table:
            path = self.new_path(name)
            frames[name].write.parquet(path)
            return Table(
                _schema_ddl(frames[name]), {f"{label}/{path.rpartition('/')[2]}": path}
            )

        return dict(zip(frames, map_concurrently(self.spark, write_table, frames)))

    def _merge_appended(self, name: str) -> dict[str, str]:
        """Compact each full level of appends into the next level and return the table's folders."""
        schema, folders = self.tables[name]
        for level in count():
            to_compact = {
                key: path
                for key, path in folders.items()
                if key.startswith(f"appended-{level}/")
            }
            if len(to_compact) < MERGE_EVERY:
                return folders
            df = self._read(Table(schema, to_compact))
            # Sort by the key column so that selective lookups benefit from data skipping.
            compacted = self._store(
                {name: df.orderBy(df.columns[0])}, f"appended-{level + 1}"
            )
            unchanged = {
                key: path for key, path in folders.items() if key not in to_compact
            }
            folders = unchanged | compacted[name].folders


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def list_periods(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the sorted, distinct, non-null partition values (periods or buckets) in ``df``."""
    return sorted(
        row[0] for row in df.select(partition_expr).distinct().dropna().collect()
    )


def _version_file(spark: SparkSession, folder: str, version: int) -> Location:
    return Location(spark, f"{folder}/versions/{version:08d}.json")


def read_published(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Read the given or latest version of a target. It has no tables before the first commit."""
    location = Location(spark, folder)
    folder = str(location)
    if version is None:
        names = (location / "versions").names()
        version = max((int(name.removesuffix(".json")) for name in names), default=0)
    if version == 0:
        return Snapshot(spark, folder)
    manifest = json.loads(_version_file(spark, folder, version).read_text())
    tables = {name: Table(*table) for name, table in manifest["tables"].items()}
    return Snapshot(
        spark, folder, version, tables, manifest["files"], manifest["notes"]
    )


def read_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Read a snapshot from an export folder or from the target of an earlier job."""
    snapshot = read_published(spark, folder, version)
    for name, schema in SCHEMAS.items():
        exported = Table(schema, {"export": f"{snapshot.folder}/{name}.parquet"})
        snapshot.tables.setdefault(name, exported)
    return snapshot


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in a target's ``data`` folders that its latest version does not reference.

    Erased rows remain readable until the target's owner deletes these paths. Deleting them is safe
    when no job is writing to the target and no other target was built on an earlier version.
    """
    latest = read_published(spark, folder)
    referenced = {
        path for table in latest.tables.values() for path in table.folders.values()
    }
    referenced.update(latest.files.values())
    referenced_parents = {path.rpartition("/")[0] for path in referenced}

    def list_dir(parent: str) -> list[str]:
        return [f"{parent}/{name}" for name in Location(spark, parent).names()]

    roots = (
        [latest.folder, *list_dir(f"{latest.folder}/refresh")] if latest.version else []
    )
    write_paths = (
        path
        for root in roots
        for table in list_dir(f"{root}/data")
        for path in list_dir(table)
    )
    candidates = (
        part
        for path in write_paths
        for part in (list_dir(path) if path in referenced_parents else [path])
    )
    return [path for path in candidates if path not in referenced]


def open_draft(
    spark: SparkSession, target: str | None, base: Snapshot | None = None
) -> Draft:
    """Open a draft of a target's next version, based on ``base`` or its latest version.

    Tables from ``base`` are referenced, not copied. Without a target, the draft is written to
    scratch space and lasts for the lifetime of the application.
    """
    latest = read_published(spark, target or new_scratch_path(spark))
    base = base or latest
    contents = dict(base.tables), dict(base.files), dict(base.notes)
    return Draft(spark, latest.folder, latest.version + 1, *contents)


def publish(target: str | None, **frames: DataFrame) -> DataFrame:
    """Overwrite the given tables in a single commit and read back the first one."""
    first_name = next(iter(frames))
    draft = open_draft(frames[first_name].sparkSession, target)
    draft.write(**frames)
    return draft.commit()[first_name]
