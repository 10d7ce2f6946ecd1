"""Plain Parquet output tables that remain readable if a job is interrupted.

Nothing is overwritten: every write goes to a new folder and is committed once Spark writes its
``_SUCCESS`` marker there. Each table supports one writer at a time.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from picturemill.operators.grouping import attach, first_per_group, empty_dataframe
from picturemill.scratch import run_concurrently
from picturemill.sources import filesystem

DELETED_COLUMN = "is_deleted"
PARTITION_BYTES = 64 * 1024 * 1024
# Write amplification limit: snapshot bytes rewritten per byte of changes, beyond an allowance of two partitions.
REWRITE_RATIO = 8
_KEYS_FILE, _NOTE_FILE = "_KEYS", "_NOTE"
_PARTITION_COLUMN = "key_part"


def _numbers(location: str, label: str) -> list[int]:
    """Return the numbers of the ``label=<number>`` folders in descending order."""
    matches = (
        re.fullmatch(rf"{label}=(\d+)", name)
        for name in filesystem.list_children(location)
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


class StoredTable:
    """A table that is fully replaced on each write, stored as ``version=<n>`` folders."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify(spark, location)

    def versions(self) -> Iterator[str]:
        """Return the folders of the committed versions, newest first."""
        folders = (
            f"{self.location}/version={version}"
            for version in _numbers(self.location, "version")
        )
        return (folder for folder in folders if filesystem.exists(f"{folder}/_SUCCESS"))

    def current(self) -> str | None:
        return next(self.versions(), None)

    def read(self, schema: str | None = None) -> DataFrame:
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"no complete version of {self.location}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(filesystem.escape_glob(folder))

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), note: object = None
    ) -> DataFrame:
        """Write ``rows`` as the next version, with ``note`` as optional JSON metadata, and read them back."""
        version = max(_numbers(self.location, "version"), default=0) + 1
        folder = f"{self.location}/version={version}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if note is not None:
            filesystem.write_marker(f"{folder}/{_NOTE_FILE}", json.dumps(note).encode())
            writer = writer.mode("append")
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(
            filesystem.escape_glob(folder)
        )


def store(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``location`` and return what was written."""
    return StoredTable(rows.sparkSession, location).write(rows)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each under its name in ``folder``."""
    writes = [
        functools.partial(store, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(next(iter(tables.values())).sparkSession, *writes))
    )


class BatchLog:
    """A table appended to in numbered batches. Rewriting a batch replaces it, so replays are idempotent."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = filesystem.qualify(spark, location)
        self.schema = schema

    def part(self, batch_id: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/batch={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return self.part(batch_id).write(rows)

    def last_batch(self, before: float = float("inf")) -> int:
        """Return the highest committed batch ID below ``before``, or -1 if there is none."""
        batch_ids = (
            batch_id
            for batch_id in _numbers(self.location, "batch")
            if batch_id < before
        )
        return next(
            (batch_id for batch_id in batch_ids if self.part(batch_id).current()), -1
        )

    def folders(self, after: int = -1, before: float = float("inf")) -> list[str]:
        batch_ids = (
            batch_id
            for batch_id in _numbers(self.location, "batch")
            if after < batch_id < before
        )
        return [
            folder
            for batch_id in batch_ids
            if (folder := self.part(batch_id).current())
        ]

    def read(
        self, after: int = -1, before: float = float("inf"), numbered: bool = False
    ) -> DataFrame:
        """Read the committed batches between the exclusive bounds, with a ``batch`` column if ``numbered``."""
        return self.read_folders(self.folders(after, before), numbered)

    def read_folders(self, folders: Sequence[str], numbered: bool = False) -> DataFrame:
        schema = f"{self.schema}, batch bigint, version bigint"
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", self.location)
            df = reader.parquet(*map(filesystem.escape_glob, folders))
        else:
            df = empty_dataframe(self.spark, schema)
        return df.drop("version") if numbered else df.drop("batch", "version")


class _Snapshot(NamedTuple):
    """Manifest of a keyed table as of one batch: the folder and size of each non-empty partition."""

    batch: int
    n_parts: int
    parts: dict[int, tuple[str, int]]


class _ChangeSet(NamedTuple):
    """The latest change per key in the batch range ``(after, batch]``."""

    after: int
    batch: int
    folder: str
    is_condensed: bool


class KeyedTable:
    """A merge-on-read table that accepts upserts and deletes in numbered batches.

    A batch writes only its changed rows. Every ``snapshot_every`` batches they are compacted into a snapshot, so a
    reader merges one snapshot with a bounded number of change sets.

    A snapshot is hash-partitioned on the first key into partitions of about ``part_bytes``, and repartitioned whenever
    the table doubles in size. A lookup reads only the partitions of its keys, and compaction rewrites only those that
    changed; for the others, the new snapshot references the folders of earlier snapshots.

    A few changes scattered over many partitions do not justify rewriting them. Instead, the changes are compacted into
    one change set, along with earlier ones of similar size, until they are large enough. Write volume therefore scales
    with the size of the changes rather than of the table, and the number of extra change sets grows logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        part_bytes: int | None = None,
    ):
        self.location = filesystem.qualify(spark, location)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.part_bytes = part_bytes or PARTITION_BYTES
        self._snapshots = BatchLog(spark, f"{location}/snapshots", schema)
        self._changes = BatchLog(
            spark,
            f"{location}/changes",
            f"{schema}, {DELETED_COLUMN} boolean, {_PARTITION_COLUMN} bigint",
        )

    def next_batch(self, before: float = float("inf")) -> int:
        """Return the ID following the last committed batch, considering only batches below ``before``."""
        return (
            max(self._snapshots.last_batch(before), self._changes.last_batch(before))
            + 1
        )

    def read(
        self, before: float = float("inf"), near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as it was before the given batch, so a replayed batch does not see its own writes.

        If given, ``near`` must contain the first key column; only the partitions holding its values are read.
        """
        snapshot = self._snapshot(before)
        return self._combine(
            snapshot, before, None if near is None else self._parts_of(near, snapshot)
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have one row per key. Rows with ``is_deleted`` set delete their key."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        snapshot = self._snapshot(before=batch_id)
        if snapshot.batch < 0:
            filesystem.write_marker(
                f"{self.location}/{_KEYS_FILE}", json.dumps(self.keys).encode()
            )
            self._fold(
                changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN),
                _Snapshot(batch_id, 1, {}),
            )
            return
        self._changes.write(changes_df, batch_id)
        pending = self._change_sets(snapshot, batch_id + 1)
        if (
            batch_id
            - next((cs.batch for cs in pending if cs.is_condensed), snapshot.batch)
            >= self.snapshot_every
        ):
            self._tidy(snapshot, pending)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Upsert ``new_df`` and delete the keys that appear only in ``old_df``."""
        changes_df = new_df.withColumn(DELETED_COLUMN, lit(False)).join(
            old_df.select(self.keys), self.keys, "full"
        )
        self.merge(changes_df.fillna({DELETED_COLUMN: True}), batch_id)

    def folders_in_use(self) -> list[str]:
        """List the folders a reader or a replay of the last batch may need. A retention policy can expire the rest."""
        folders = set()
        for before in (self.next_batch() - 1, float("inf")):
            snapshot = self._snapshot(before)
            folders.update(
                f"{self._snapshots.location}/{folder}"
                for folder, _ in snapshot.parts.values()
            )
            folders.update(self._snapshots.folders(snapshot.batch - 1))
            folders.update(cs.folder for cs in self._change_sets(snapshot, before))
        return sorted(folders)

    def _change_sets(self, snapshot: _Snapshot, before: float) -> list[_ChangeSet]:
        """List the change sets since ``snapshot``, newest first, excluding any compacted into a later one."""
        change_sets = []
        for batch_id in _numbers(self._changes.location, "batch"):
            if snapshot.batch < batch_id < before and (
                folder := self._changes.part(batch_id).current()
            ):
                metadata = _read_json(f"{folder}/{_NOTE_FILE}")
                change_sets.append(
                    _ChangeSet(
                        metadata["after"] if metadata else batch_id - 1,
                        batch_id,
                        folder,
                        bool(metadata),
                    )
                )
                before = change_sets[-1].after + 1
        return change_sets

    def _read_changes(self, change_sets: Sequence[_ChangeSet]) -> DataFrame:
        return self._changes.read_folders(
            [cs.folder for cs in change_sets], numbered=True
        )

    def _tidy(self, snapshot: _Snapshot, pending: Sequence[_ChangeSet]) -> None:
        """Compact changes into a snapshot if large relative to the affected partitions, else into one change set."""
        batch_id = pending[0].batch
        sizes = [filesystem.folder_size(cs.folder) for cs in pending]
        changed = self._parts_of(self._read_changes(pending), snapshot)
        unchanged = (
            {}
            if changed is None
            else {
                part: entry
                for part, entry in snapshot.parts.items()
                if part not in changed
            }
        )
        rewrite_bytes = sum(
            size for part, (_, size) in snapshot.parts.items() if part not in unchanged
        )
        # A snapshot from an earlier attempt at this batch would hide the replay's changes, so it has to be replaced.
        if (
            rewrite_bytes <= 2 * self.part_bytes + REWRITE_RATIO * sum(sizes)
            or self._snapshots.part(batch_id).current()
        ):
            self._fold(
                self._combine(snapshot, batch_id + 1, changed),
                _Snapshot(batch_id, snapshot.n_parts, unchanged),
            )
            return
        oversized_indices = (
            i
            for i, cs in enumerate(pending)
            if cs.is_condensed and sizes[i] > 2 * sum(sizes[:i])
        )
        to_compact = pending[: next(oversized_indices, None)]
        latest_df = first_per_group(
            self._read_changes(to_compact), self.keys, [desc("batch")]
        ).drop("batch")
        self._changes.part(batch_id).write(
            self._by_part(latest_df, snapshot), note={"after": to_compact[-1].after}
        )

    def _snapshot(self, before: float) -> _Snapshot:
        batch_id = self._snapshots.last_batch(before)
        if batch_id < 0:
            return _Snapshot(batch_id, 1, {})
        folder = self._snapshots.part(batch_id).current()
        metadata = _read_json(f"{folder}/{_NOTE_FILE}") or {"n_parts": 1, "kept": {}}
        written_paths = {
            part: f"{folder}/{_PARTITION_COLUMN}={part}"
            for part in _numbers(folder, _PARTITION_COLUMN)
        }
        parts = {int(part): tuple(entry) for part, entry in metadata["kept"].items()}
        for part, path in (
            written_paths if metadata["n_parts"] > 1 else {0: folder}
        ).items():
            parts[part] = path.removeprefix(
                f"{self._snapshots.location}/"
            ), filesystem.folder_size(path)
        return _Snapshot(batch_id, metadata["n_parts"], parts)

    def _fold(self, rows: DataFrame, retained: _Snapshot) -> None:
        self._write_snapshot(rows, retained)
        snapshot = self._snapshot(before=retained.batch + 1)
        target_n_parts = (
            sum(size for _, size in snapshot.parts.values()) // self.part_bytes
        )
        if target_n_parts >= 2 * snapshot.n_parts:
            self._write_snapshot(
                self._combine(snapshot, retained.batch + 1),
                _Snapshot(retained.batch, target_n_parts, {}),
            )

    def _write_snapshot(self, rows: DataFrame, retained: _Snapshot) -> None:
        """Write a snapshot that reuses the partitions of ``retained`` and stores ``rows`` in the others."""
        if retained.n_parts == 1:
            self._snapshots.write(rows, retained.batch)
            return
        metadata = {
            "n_parts": retained.n_parts,
            "kept": retained.parts,
            "schema": self._snapshots.schema,
        }
        self._snapshots.part(retained.batch).write(
            self._by_part(rows, retained), [_PARTITION_COLUMN], metadata
        )

    def _by_part(self, rows: DataFrame, snapshot: _Snapshot) -> DataFrame:
        # Rebalancing assigns a small partition to one task and splits a skewed one across many.
        rebalanced_df = rows.withColumn(
            _PARTITION_COLUMN, expr(self._part(snapshot))
        ).hint("rebalance", _PARTITION_COLUMN)
        return rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *self.keys)

    def _part(self, snapshot: _Snapshot) -> str:
        key = StructType.fromDDL(self._snapshots.schema)[self.keys[0]]
        return f"pmod(xxhash64(CAST(`{key.name}` AS {key.dataType.simpleString()})), {snapshot.n_parts})"

    def _parts_of(self, rows: DataFrame, snapshot: _Snapshot) -> set[int] | None:
        """Return the partition IDs that ``rows`` hash to, or None for all partitions."""
        if snapshot.n_parts == 1:
            return None
        parts = {
            part
            for (part,) in rows.selectExpr(self._part(snapshot)).distinct().collect()
        }
        return parts if len(parts) < snapshot.n_parts else None

    def _combine(
        self, snapshot: _Snapshot, before: float, parts: set[int] | None = None
    ) -> DataFrame:
        log = self._snapshots
        pending = self._change_sets(snapshot, before)
        folders = (
            folder
            for part, (folder, _) in snapshot.parts.items()
            if parts is None or part in parts
        )
        paths = [
            filesystem.escape_glob(f"{log.location}/{folder}") for folder in folders
        ]
        snapshot_df = (
            log.spark.read.schema(log.schema).parquet(*paths)
            if paths
            else empty_dataframe(log.spark, log.schema)
        )
        if not pending:
            return snapshot_df
        changes_df = self._read_changes(pending)
        if parts is not None:
            in_clause = f"IN ({', '.join(map(str, [-1, *parts]))})"
            # Compacted change sets store the partition ID and are sorted by it, so scans skip other partitions' pages.
            changes_df = changes_df.filter(
                f"({_PARTITION_COLUMN} IS NULL OR {_PARTITION_COLUMN} {in_clause}) AND {self._part(snapshot)} {in_clause}"
            )
        upserts_df = first_per_group(changes_df, self.keys, [desc("batch")]).filter(
            ~col(DELETED_COLUMN)
        )
        unchanged_df = attach(
            snapshot_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(upserts_df.select(snapshot_df.columns))


def _read_json(location: str) -> object:
    """Parse a JSON file, or return None if it does not exist."""
    return (
        json.loads(filesystem.read_file(*filesystem.resolve(location)))
        if filesystem.exists(location)
        else None
    )


def read_stored(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of the ``StoredTable``, ``BatchLog`` or ``KeyedTable`` at ``location``."""
    location = filesystem.qualify(spark, location)
    keys = _read_json(f"{location}/{_KEYS_FILE}")
    log = BatchLog(spark, f"{location}/snapshots" if keys else location, schema="")
    if log.last_batch() < 0:
        return StoredTable(spark, location).read()
    latest_batch = log.part(log.last_batch())
    metadata = _read_json(f"{latest_batch.current()}/{_NOTE_FILE}")
    schema = metadata["schema"] if metadata else latest_batch.read().schema.toDDL()
    return (
        KeyedTable(spark, location, schema, keys)
        if keys
        else BatchLog(spark, location, schema)
    ).read()
