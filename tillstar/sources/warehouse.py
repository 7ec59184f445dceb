"""A warehouse of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data and cannot update two tables
atomically. Instead, a job first *stages* its rows in folders that are invisible to readers, then
*commits* by writing one small manifest that lists the current folders of each table::

    _commits/0000000007.json
    dim_users/write=20240115T020000-5f2c9a1e/part-....parquet
    sales_mart/write=20240115T021000-07bd33c4/sale_year=2023/sale_month=11/part-....parquet

A job that stops before committing leaves the tables unchanged. Files are never deleted, so running
queries are unaffected. Only one application may write to a warehouse at a time, and only one job
may write to a given table at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import re
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.screens import semi_join_keys
from tillstar.sources.storage import StoragePath, ScratchFolder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FOLDER_COUNT_THRESHOLD = 64
# Hexadecimal keys dominate the star schema's size, and Spark's default codec compresses them poorly.
COMPRESSION = "zstd"

_COMMIT_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def partition_name(**values: object) -> str:
    """Build a partition path from numeric or date values, e.g. ``sale_year=2023/sale_month=7``."""
    return "/".join(
        f"{column}={NULL_PARTITION if value is None else value}"
        for column, value in values.items()
    )


def collect_partitions(rows: DataFrame, *columns: str) -> frozenset[str]:
    """Collect the distinct partition names of ``rows`` to the driver."""
    values = rows.select(
        *(F.col(column).cast("string") for column in columns)
    ).distinct()
    return frozenset(partition_name(**row.asDict()) for row in values.collect())


def _get_folder_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _matches_folder_or_partition(folder: str, names: Collection[str]) -> bool:
    """Return whether ``names`` contains the folder or its partition."""
    return folder in names or _get_folder_partition(folder) in names


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose rows can be read and validated but are not yet in the table."""

    table: str
    rows: DataFrame
    folders: tuple[str, ...]
    partition_by: tuple[str, ...]
    replaces: frozenset[str] | None = None
    """The partitions or folders to overwrite; None overwrites the whole table."""
    marks: Mapping[str, str] = field(default_factory=dict)
    """Progress markers committed atomically with the rows."""

    @property
    def partitions(self) -> frozenset[str]:
        """The partitions that received rows."""
        return frozenset(map(_get_folder_partition, self.folders))

    def plus(self, other: StagedWrite) -> StagedWrite:
        """Combine this write and another staged for the same table into a single change."""
        rows = self.rows.unionByName(other.rows)
        return replace(self, rows=rows, folders=self.folders + other.folders)


@dataclass(frozen=True)
class CreateView:
    """Defines ``table`` as a view. The Spark SQL query references other tables as ``{name}``."""

    table: str
    query: str


@dataclass(frozen=True)
class DropTable:
    """Drops ``table`` if it exists, without deleting its data files."""

    table: str


TableChange = StagedWrite | CreateView | DropTable


class Warehouse:
    """Manages the tables under ``root``. If no root is given, uses scratch space for a dry run."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root) if root else ScratchFolder(spark)
        self._commits = self.root / "_commits"
        self._pinned: dict | None = None
        self._last_seen = {"version": 0, "tables": {}, "marks": {}}

    def snapshot(self) -> Warehouse:
        """Return a read-only snapshot of the current version for consistent multi-table reads."""
        snapshot = copy.copy(self)
        snapshot._pinned = self._state()
        return snapshot

    def exists(self) -> bool:
        """Return whether the warehouse has any commits."""
        return self._commits.exists()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._state()["version"]

    def tables(self) -> list[str]:
        return sorted(self._state()["tables"])

    def partitions(self, table: str) -> frozenset[str]:
        """Return the table's partitions, or an empty set if the table does not exist."""
        entry = self._state()["tables"].get(table, {"folders": ()})
        return frozenset(map(_get_folder_partition, entry["folders"]))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> frozenset[str]:
        """Return the table's folders, optionally filtered to ``partitions``.

        Folder names can be passed to ``read`` in place of partition names.
        """
        all_folders = self._state()["tables"][table]["folders"]
        return frozenset(
            name
            for name in all_folders
            if partitions is None or _matches_folder_or_partition(name, partitions)
        )

    def marks(self) -> dict[str, str]:
        """Return the progress markers that jobs have committed with their tables."""
        return dict(self._state()["marks"])

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        like: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current version of a table, optionally pruned to ``partitions``.

        If the table does not exist and ``like`` provides a schema, return an empty DataFrame.
        """
        snapshot = self.snapshot()
        entry = snapshot._state()["tables"].get(table)
        if entry is None:
            if like is None:
                raise LookupError(f"no table {table} in {self.root.uri}")
            return self.empty(like)
        if "query" in entry:
            source_tables = set(re.findall(r"(?<!\{)\{(\w+)\}", entry["query"]))
            return self.spark.sql(
                entry["query"], **{name: snapshot.read(name) for name in source_tables}
            )
        folders = entry["folders"]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _matches_folder_or_partition(folder, partitions)
            ]
        return self._scan(table, StructType.fromJson(entry["schema"]), folders)

    def folders_holding(self, table: str, keys: DataFrame) -> frozenset[str]:
        """Return the folders of an unpartitioned table that contain any of ``keys``.

        These can be read and overwritten like partitions. Only the key columns are scanned.
        """
        entry = self._state()["tables"][table]
        schema = StructType.fromJson(entry["schema"]).add("write", "string")
        rows = self._scan(table, schema, entry["folders"])
        return collect_partitions(semi_join_keys(rows, keys), "write")

    def stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        in_order: bool = False,
    ) -> StagedWrite:
        """Stage a full overwrite of the table.

        Partitioned writes are rebalanced so that small partitions get one file and large ones are
        split across tasks. Set ``in_order`` to skip this if the rows are roughly sorted by partition.
        """
        write_folder = (
            f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        target = self.root / f"{table}/{write_folder}"
        if partition_by:
            balanced_rows = rows if in_order else rows.hint("rebalance", *partition_by)
            balanced_rows.write.partitionBy(*partition_by).parquet(
                target.uri, compression=COMPRESSION
            )
            written_partitions = target.glob(
                "/".join(f"{column}=*" for column in partition_by)
            )
            folders = tuple(
                f"{write_folder}/{partition}" for partition in written_partitions
            )
        else:
            rows.write.parquet(target.uri, compression=COMPRESSION)
            folders = (write_folder,)
        staged_rows = self._scan(table, rows.schema, [write_folder] if folders else [])
        return StagedWrite(table, staged_rows, folders, tuple(partition_by))

    def stage_append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedWrite:
        """Stage an append to the table."""
        return self.stage_partitions(table, rows, partition_by, ())

    def stage_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        partitions: Collection[str],
    ) -> StagedWrite:
        """Stage an overwrite of ``partitions``, preserving all other partitions."""
        return replace(
            self.stage(table, rows, partition_by), replaces=frozenset(partitions)
        )

    def commit(
        self, *changes: TableChange, marks: Mapping[str, str] | None = None
    ) -> None:
        """Atomically commit staged changes and progress markers."""
        if self._pinned is not None:
            raise ValueError("a snapshot is read-only")
        with _COMMIT_LOCK:
            state = {key: copy.copy(value) for key, value in self._state().items()}
            for change in changes:
                _apply_change(change, state)
            state["marks"].update(marks or {})
            state["version"] += 1
            self._commit_file(state["version"]).create(json.dumps(state))
        tables = [change.table for change in changes]
        log.info(
            "committed %s as version %d of %s", tables, state["version"], self.root.uri
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its committed rows."""
        staged = self.stage(table, rows, partition_by)
        self.commit(staged)
        return staged.rows

    def compact(self, table: str, min_folders: int = FOLDER_COUNT_THRESHOLD) -> None:
        """Compact partitions that appends have fragmented into at least ``min_folders`` folders."""
        entry = self._state()["tables"].get(table, {"folders": ()})
        folder_counts = Counter(map(_get_folder_partition, entry["folders"]))
        fragmented = [
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        ]
        if fragmented:
            rows = self.read(table, fragmented)
            partition_by = entry["partition_by"]
            rows_to_write = rows if partition_by else rows.hint("rebalance")
            self.commit(
                self.stage_partitions(table, rows_to_write, partition_by, fragmented)
            )

    def unused_folders(self) -> list[str]:
        """List the folders that no table currently references, for retention cleanup by the caller.

        This includes folders staged by running jobs, so only old ones are safe to delete.
        """
        referenced_paths = {
            f"{table}/{folder}"
            for table, entry in self._state()["tables"].items()
            for folder in entry["folders"]
        }
        partition_depths = {
            "/".join(path.split("/")[:2]): path.count("/") - 1
            for path in referenced_paths
        }
        stored_paths = (
            path
            for write_folder in self.root.glob("*/write=*")
            for path in self.root.glob(
                write_folder + "/*=*" * partition_depths.get(write_folder, 0)
            )
        )
        return [
            f"{self.root.uri}/{path}"
            for path in stored_paths
            if path not in referenced_paths
        ]

    def register_views(self, tables: Sequence[str] | None = None) -> None:
        """Register ``tables`` (default: all) as temporary views for use in ``spark.sql``."""
        snapshot = self.snapshot()
        for table in tables or snapshot.tables():
            snapshot.read(table).createOrReplaceTempView(table)

    def empty(self, schema: StructType | str) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins to it are eliminated."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _state(self) -> dict:
        if self._pinned is not None:
            return self._pinned
        state = self._last_seen
        # Commit versions are contiguous, so an exponential search finds the latest one.
        version, step = state["version"], 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > state["version"]:
            self._last_seen = state = json.loads(self._commit_file(version).read_text())
        return state

    def _commit_file(self, version: int) -> StoragePath:
        return self._commits / f"{version:010d}.json"

    def _scan(
        self, table: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return self.empty(schema)
        base_path = f"{self.root.uri}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )


def _apply_change(change: TableChange, state: dict) -> None:
    tables = state["tables"]
    if isinstance(change, DropTable):
        tables.pop(change.table, None)
    elif isinstance(change, CreateView):
        tables[change.table] = {"query": change.query, "folders": []}
    else:
        tables[change.table] = _build_table_entry(change, tables.get(change.table))
        state["marks"].update(change.marks)


def _build_table_entry(change: StagedWrite, entry: dict | None) -> dict:
    """Build the table's manifest entry with ``change`` applied."""
    retained_folders = []
    if entry and change.replaces is not None:
        if tuple(entry["partition_by"]) != change.partition_by:
            raise ValueError(
                f"{change.table} is partitioned by {entry['partition_by']}"
            )
        stored_columns = _column_signatures(StructType.fromJson(entry["schema"]))
        if stored_columns != _column_signatures(change.rows.schema):
            raise ValueError(f"{change.table} has the columns {stored_columns}")
        retained_folders = [
            folder
            for folder in entry["folders"]
            if not _matches_folder_or_partition(folder, change.replaces)
        ]
    return {
        "schema": change.rows.schema.jsonValue(),
        "partition_by": change.partition_by,
        "folders": [*retained_folders, *change.folders],
    }


def _column_signatures(schema: StructType) -> list[str]:
    return sorted(field.simpleString() for field in schema)
