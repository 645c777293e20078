"""A warehouse of named Parquet tables with atomic, multi-table commits.

Spark's overwrite mode deletes a table before writing and cannot update two tables atomically. Instead,
each write goes to a new folder, and a small versioned manifest lists the current folders::

    <root>/_versions/<table>/write=<id>/part-*.parquet
    <root>/_manifests/live/000000000042.json

Readers never see a partial transaction, and a failed job leaves the last committed state intact.
Data from earlier runs is never deleted; `unused_folders` lists what a retention policy may remove.
One writing application and any number of readers are supported. Readers without this library use the
views and fixed paths from `plans.consumers`.
"""

from __future__ import annotations

import dataclasses
import json
import threading
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from patronlake.operators.frames import create_literal_df
from patronlake.operators.joins import anti_join
from patronlake.session import apply_partition_size_defaults, run_concurrently
from patronlake.sources import files
from patronlake.sources.scratch import create_scratch_folder

LIVE = "live"

# Upserts are stored separately and merged on read. At this many pending upserts, they are compacted
# into one, or into the base table if they have reached this fraction of its row count.
MOST_PENDING_UPSERTS = 8
MAX_PENDING_FRACTION = 0.05

# Once appends grow a table to this many folders, the smaller half of them is compacted into one.
MOST_FOLDERS = 16

# Parquet v2 delta-encodes IDs. A codec configured on the session takes precedence.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "v2",
}

_CLOSED = "closed"
_COMMIT_LOCK = threading.Lock()

# Data folders created by this process, which are the only ones it may delete.
_OWN_FOLDERS: set[str] = set()


class MissingTableError(LookupError):
    """Raised when a required table has not been built."""


class ConcurrentChangeError(RuntimeError):
    """Raised on commit when another job has concurrently modified the same table."""


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """Manifest entry for one table. Folder paths are relative to the table's base path."""

    schema: dict
    folders: list[str]
    partitioned: bool = False
    keys: list[str] = dataclasses.field(default_factory=list)
    upserts: list[str] = dataclasses.field(default_factory=list)
    clustered_by: str | None = None


class Snapshot:
    """A point-in-time view of a warehouse's tables and job progress markers (`marks`)."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: dict[str, StoredTable],
        marks: dict,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table. The DataFrame remains valid even if the table is later replaced."""
        if name not in self:
            raise MissingTableError(
                f"The warehouse at {self.warehouse.root} has no table {name}. Run a refresh first."
            )
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        base_df = self._scan(name, table.folders, schema, table.partitioned)
        if not table.upserts:
            return base_df
        upserts_df = (
            self._last_upserts(name).filter(~col("_deleted")).select(*schema.names)
        )
        return anti_join(
            base_df, self._scan(name, table.upserts, schema), table.keys
        ).unionByName(upserts_df)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it does not exist."""
        return self.read(name) if name in self else like.limit(0)

    def _last_upserts(self, name: str) -> DataFrame:
        """Return the latest pending upsert for each key, including its `_deleted` tombstone flag."""
        table = self.tables[name]
        schema = (
            StructType.fromJson(table.schema)
            .add("_deleted", "boolean")
            .add("_upsert_no", "integer")
        )
        upserts_df = self._scan(name, table.upserts, schema)
        if len(table.upserts) == 1:
            return upserts_df
        latest = max_by(struct(*upserts_df.drop(*table.keys).columns), "_upsert_no")
        return (
            upserts_df.groupBy(*table.keys)
            .agg(latest.alias("_last"))
            .select(*table.keys, "_last.*")
        )

    def _scan(
        self,
        name: str,
        folders: list[str],
        schema: StructType,
        partitioned: bool = False,
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema.toNullable())
        base_path = self.warehouse.versions_of(name)
        reader = self.spark.read.schema(schema)
        paths = [f"{base_path}/{folder}" for folder in folders]
        if partitioned:
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(*schema.names)
            )
        return reader.parquet(*paths)


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads within the transaction see its uncommitted writes."""

    def replace(
        self, name: str, rows: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage.

        With `cluster_by`, data is range-partitioned and sorted by that column, so a lookup reads one file.
        """
        if cluster_by:
            rows = rows.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), [self._write(name, rows)], clustered_by=cluster_by
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows`, creating the table if needed, and return only those rows as read back from storage."""
        if name not in self:
            return self.replace(name, rows)
        if self.tables[name].upserts:
            self.compact(name)
        elif (
            len(self.tables[name].folders) >= MOST_FOLDERS
            and not self.tables[name].partitioned
        ):
            self._fold_small_folders(name)
        table = self.tables[name]
        rows = self._conforming(name, rows)
        folder = self._write(name, rows)
        self.tables[name] = dataclasses.replace(table, folders=[*table.folders, folder])
        return self._scan(name, [folder], rows.schema)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delete_if: str | None = None,
    ) -> DataFrame:
        """Upsert one row per key, using null-safe key matching. Only the input rows are written.

        `delete_if` names an extra boolean column that flags keys for deletion. Returns the input
        rows as read back from storage, without that column.
        """
        is_deleted = coalesce(delete_if, lit(False)) if delete_if else lit(False)
        data_df = rows.drop(delete_if) if delete_if else rows
        if name not in self:
            if not delete_if:
                return self.replace(name, rows)
            self.tables[name] = StoredTable(data_df.schema.jsonValue(), [])
        pending_upserts = self.tables[name].upserts
        if pending_upserts and self.tables[name].keys != list(keys):
            raise ValueError(
                f"{name} is keyed by {self.tables[name].keys}, not by {keys}."
            )
        if len(pending_upserts) >= MOST_PENDING_UPSERTS:
            self._merge_upserts(name)
        table = self.tables[name]
        data_df = self._conforming(name, data_df)
        upsert_no = lit(len(table.upserts))
        changelog_df = rows.select(
            *data_df.columns,
            is_deleted.alias("_deleted"),
            upsert_no.alias("_upsert_no"),
        )
        folder = self._write(name, changelog_df)
        self.tables[name] = dataclasses.replace(
            table, keys=list(keys), upserts=[*table.upserts, folder]
        )
        return self._scan(name, [folder], data_df.schema)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_col: str, values: Sequence
    ) -> DataFrame:
        """Overwrite the partitions for `values` with `rows`, leaving other partitions unchanged.

        Values must be dates or plain words. A partition with no input rows is cleared. Returns `rows` as stored.
        """
        folder = self._write(name, rows, partition_col)
        target_partitions = {f"{partition_col}={value}" for value in values}
        entries = files.list_names(
            self.spark, f"{self.warehouse.versions_of(name)}/{folder}"
        )
        written_partitions = [
            partition
            for partition in entries
            if partition.startswith(f"{partition_col}=")
        ]
        if unexpected := set(written_partitions) - target_partitions:
            raise ValueError(
                f"Rows for {name} fall outside the partitions to replace: {sorted(unexpected)}."
            )
        existing_paths = (
            self.tables[name].folders
            if name in self and self.tables[name].partitioned
            else []
        )
        retained_paths = [
            path
            for path in existing_paths
            if path.rpartition("/")[2] not in target_partitions
        ]
        new_paths = [f"{folder}/{partition}" for partition in written_partitions]
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), retained_paths + new_paths, partitioned=True
        )
        return self._scan(name, new_paths, rows.schema, partitioned=True)

    def compact(self, name: str, cluster_by: str | None = None) -> None:
        """Rewrite a table into one folder, clustered by the given or existing column, otherwise sorted by key."""
        df, table = self.read(name), self.tables[name]
        if not table.partitioned:
            df = df.sortWithinPartitions(*table.keys) if table.keys else df
            self.replace(name, df, cluster_by or table.clustered_by)

    def copy_to_fixed_path(self, name: str) -> None:
        """Export the table's current rows to `<root>/<name>`. The previous export becomes an unused folder."""
        base_path = self.warehouse.versions_of(name)
        target_path = f"{self.warehouse.root}/{name}"
        df = self.read(name)
        sort_col = self.tables[name].clustered_by
        staging_folder = self._write(
            name, df.sortWithinPartitions(sort_col) if sort_col else df
        )
        backup_path = f"{base_path}/write=w{uuid4().hex}"
        files.replace_folder(
            self.spark, f"{base_path}/{staging_folder}", target_path, backup_path
        )
        _OWN_FOLDERS.add(backup_path if target_path in _OWN_FOLDERS else target_path)

    def _fold_small_folders(self, name: str) -> None:
        """Compact the smallest folders by row count, since compressed size is a poor proxy for rewrite cost."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        counts = run_concurrently(
            self.spark,
            (self._scan(name, [folder], schema).count for folder in table.folders),
        )
        by_size = [
            folder for _, folder in sorted(zip(counts, table.folders, strict=True))
        ]
        small_folders = by_size[: len(by_size) // 2 + 1]
        large_folders = by_size[len(by_size) // 2 + 1 :]
        compacted_folder = self._write(name, self._scan(name, small_folders, schema))
        self.tables[name] = dataclasses.replace(
            table, folders=[*large_folders, compacted_folder]
        )

    def _merge_upserts(self, name: str) -> None:
        table = self.tables[name]
        pending_df = self._last_upserts(name)
        base_df = self._scan(name, table.folders, StructType.fromJson(table.schema))
        if pending_df.count() >= MAX_PENDING_FRACTION * base_df.count():
            self.compact(name)
        else:
            folder = self._write(name, pending_df.withColumn("_upsert_no", lit(0)))
            self.tables[name] = dataclasses.replace(table, upserts=[folder])

    def _conforming(self, name: str, rows: DataFrame) -> DataFrame:
        table = self.tables[name]
        if table.partitioned:
            raise ValueError(f"{name} is partitioned; replace its partitions instead.")
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table.schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, but the new rows have {dict(rows.dtypes)}."
            )
        return rows.select(*expected_dtypes)

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"write=w{uuid4().hex}"
        _OWN_FOLDERS.add(f"{self.warehouse.versions_of(name)}/{folder}")
        options = (
            {}
            if self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            else _PARQUET_WRITE_OPTIONS
        )
        writer = rows.write.options(**options).partitionBy(*partition_by)
        writer.parquet(f"{self.warehouse.versions_of(name)}/{folder}")
        return folder


class Warehouse:
    """One area (table namespace) of the warehouse at `root`. Defaults to the live area that consumers read."""

    def __init__(self, spark: SparkSession, root: str, area: str = LIVE):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.area_name = area
        self._known_version = 0
        apply_partition_size_defaults(spark)

    def area(self, name: str) -> Warehouse:
        """Return an isolated area under the same root, such as a draft."""
        return Warehouse(self.spark, self.root, name)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def replace(
        self, name: str, rows: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` in its own transaction and return them as read back from storage."""
        with self.change() as txn:
            return txn.replace(name, rows, cluster_by)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and markers if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(self, base.version, dict(base.tables), dict(base.marks))
        yield txn
        changed_tables = {
            name: table
            for name, table in txn.tables.items()
            if table != base.tables.get(name)
        }
        changed_marks = {
            name: mark
            for name, mark in txn.marks.items()
            if mark != base.marks.get(name)
        }
        if not changed_tables and not changed_marks:
            return
        with _COMMIT_LOCK:
            current = self.snapshot()
            if conflicts := [
                name
                for name in changed_tables
                if current.tables.get(name) != base.tables.get(name)
            ]:
                raise ConcurrentChangeError(
                    f"Another job changed {', '.join(conflicts)} meanwhile."
                )
            tables = {
                name: dataclasses.asdict(table)
                for name, table in (current.tables | changed_tables).items()
            }
            manifest = json.dumps(
                {"tables": tables, "marks": current.marks | changed_marks}
            )
            files.create_text(
                self.spark, self._manifest_path(current.version + 1), manifest
            )

    def draft(self, label: str) -> Warehouse:
        """Return the open draft area with this label, or a new one if there is none."""
        drafts = (self.area(f"draft-{label}-{attempt}") for attempt in count(1))
        return next(draft for draft in drafts if _CLOSED not in draft.snapshot().marks)

    def release(self, draft: Warehouse) -> None:
        """Atomically publish a draft's tables and markers to this area, then close the draft. No data is copied."""
        if draft.root != self.root:
            raise ValueError("A draft can only be released within its own warehouse.")
        draft_snapshot = draft.snapshot()
        with self.change() as txn:
            txn.tables.update(draft_snapshot.tables)
            txn.marks.update(
                {
                    name: mark
                    for name, mark in draft_snapshot.marks.items()
                    if name != _CLOSED
                }
            )
        draft.close()

    def close(self) -> None:
        """Close this draft so that later runs do not resume it. It remains readable."""
        with self.change() as txn:
            txn.marks[_CLOSED] = True

    def unused_folders(self) -> list[str]:
        """List data folders no open area references. Includes uncommitted writes, so call while no job is writing."""
        referenced_paths = {
            f"{name}/{folder.partition('/')[0]}"
            for area in self.open_areas()
            for name, table in area.tables.items()
            for folder in table.folders + table.upserts
        }
        existing_paths = (
            f"{name}/{folder}"
            for name in files.list_names(self.spark, self.versions_of(""))
            for folder in files.list_names(self.spark, self.versions_of(name))
            if folder.startswith("write=")
        )
        return [
            self.versions_of(path)
            for path in existing_paths
            if path not in referenced_paths
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete unused folders written by this process, leaving those from other runs in place."""
        for folder in _OWN_FOLDERS.intersection(self.unused_folders()):
            fs, path = files.hadoop_path(self.spark, folder)
            fs.delete(path, True)
            _OWN_FOLDERS.discard(folder)

    def open_areas(self) -> list[Snapshot]:
        """Return the latest snapshot of each area under this root, excluding closed drafts."""
        snapshots = (
            self.area(name).snapshot()
            for name in files.list_names(self.spark, f"{self.root}/_manifests")
        )
        return [snapshot for snapshot in snapshots if _CLOSED not in snapshot.marks]

    def versions_of(self, name: str) -> str:
        """Return the base path containing all of a table's data folders."""
        return f"{self.root}/_versions/{name}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{self.area_name}/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        known, step = self._known_version, 1
        while not is_missing(known + step):
            known, step = known + step, step * 2
        latest = known + bisect_left(
            range(known + 1, known + step), True, key=is_missing
        )
        self._known_version = latest
        return latest


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at `root`, or by default an empty temporary one for the application's lifetime."""
    return Warehouse(spark, root or create_scratch_folder(spark, "warehouse"))
