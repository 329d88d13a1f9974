"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, so each job writes to its own staging folder and then publishes
a numbered JSON manifest listing the folders that make up each table. Readers start from the latest
manifest, so they see all of a job's output or none of it. Concurrency control is optimistic: if two
jobs modify the same snapshot, the second finds its commit number taken and fails with a conflict.
Like a streaming checkpoint, this requires a file system with atomic rename.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from orderloom.errors import CommitConflict
from orderloom.operators.dedup import latest_per_key, prefilter_by_keys
from orderloom.operators.ranges import cluster_by_range, build_range_filter
from orderloom.runtime import create_literal_df, union_all
from orderloom.sources.files import StagingPath, Location
from orderloom.sources.parquet import ROWS_PER_FILE, WriteResult, write_table
from orderloom.sources.tables import Table

MAX_PARTS = 12
# A part small enough to fit in one file is only sorted within its files, not range-partitioned.
MAX_UNCLUSTERED_ROWS = ROWS_PER_FILE
_MAX_BROADCAST_KEYS = 1_000_000
# Group commits into subfolders to keep directory listings small when finding the latest commit.
COMMITS_PER_FOLDER = 1000


@dataclass(frozen=True)
class StoredTable(Table):
    """A table stored as appended parts, so that a job writes only the rows it changes.

    If ``key`` is set, appends are upserts: a row supersedes rows with the same key in earlier
    parts. The key must be unique within a part.
    ``clustered_by`` is a non-null integer column derived from the lookup key. Parts are sorted by
    it so that lookups can skip irrelevant files. Set ``read_whole`` for a table that is always
    fully scanned; it is only sorted within its files, which avoids a shuffle.
    ``compact`` is passed to ``write_table``.
    """

    key: str | None = None
    clustered_by: str | None = None
    read_whole: bool = False
    compact: bool = False

    @property
    def order(self) -> list[str]:
        """The columns that parts are sorted by, if any."""
        if not self.clustered_by:
            return []
        return list(dict.fromkeys([self.clustered_by, self.key or self.clustered_by]))


class Part(TypedDict):
    """One data folder of a table: its path relative to the store root and its row count."""

    path: str
    rows: int


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of the tables and metadata as of one commit.

    ``state`` carries over to later commits, whereas ``entry`` describes only this commit.
    """

    root: Location
    number: int
    parts: dict[str, list[Part]]
    state: dict[str, Any]
    entry: dict[str, Any]

    def read(self, table: StoredTable) -> DataFrame:
        """Read the current rows of a table."""
        return _read_current_rows(self.root, table, self.parts.get(table.name, []))

    def row_count(self, table: StoredTable) -> Column:
        """Return the current row count, scanning the table only if its parts may share keys."""
        parts = self.parts.get(table.name, [])
        if table.key is None or len(parts) < 2:
            return lit(sum(part["rows"] for part in parts)).cast("bigint")
        return self.read(table).agg(count("*")).scalar()

    def read_in_order(self, table: StoredTable, *columns: str) -> DataFrame:
        """Read the key and ``columns`` of the current rows, sorted by key.

        Sorting and deduplication share a single shuffle. Each key has at most one row per part.
        """
        parts = self.parts.get(table.name, [])
        stored_df = _read_parts_with_index(self.root, table, parts).select(
            table.key, *columns, "_part"
        )
        return _deduplicate_by_latest_part(
            stored_df.repartitionByRange(table.key), table, parts
        ).orderBy(table.key)

    def read_for(self, table: StoredTable, rows: DataFrame, *columns: str) -> DataFrame:
        """Read the key and ``columns`` of a superset of the current rows with a key in ``rows``."""
        parts = self.parts.get(table.name, [])
        stored_df = _read_parts_with_index(self.root, table, parts)
        prefiltered_df = prefilter_by_keys(
            stored_df, rows, table.key, table.clustered_by
        )
        return _deduplicate_by_latest_part(
            prefiltered_df.select(table.key, *columns, "_part"), table, parts
        )


class Transaction:
    """Writes staged on top of a snapshot, invisible to readers until committed."""

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self.state = dict(base.state)
        self.entry: dict[str, Any] = {}
        self._parts = dict(base.parts)
        self._drafts: list[StagingPath] = []

    def new_folder(self, subfolder: str, prefix: str | None = None) -> Location:
        """Return a new staging folder in ``<root>/<subfolder>`` that is deleted on rollback."""
        staging = StagingPath(
            self.base.root / subfolder, prefix or f"{self.base.number + 1:06d}"
        )
        self._drafts.append(staging)
        return staging.location

    def append(
        self,
        table: StoredTable,
        rows: DataFrame,
        *metrics: Column,
        expected_rows: int = 0,
    ) -> WriteResult:
        """Append ``rows`` to the table as a new part.

        A large part of a clustered table is written twice, unless the ``expected_rows`` hint
        identifies it as large up front.
        """
        existing_parts = self._parts.get(table.name, [])
        result = self._write(
            table, existing_parts, rows, *metrics, expected_rows=expected_rows
        )
        if len(self._parts[table.name]) > MAX_PARTS:
            self._fold_newest_parts(table)
        return result

    def replace(
        self,
        table: StoredTable,
        rows: DataFrame,
        *metrics: Column,
        expected_rows: int = 0,
    ) -> WriteResult:
        """Overwrite the table with ``rows``. Files from earlier snapshots are retained."""
        return self._write(table, [], rows, *metrics, expected_rows=expected_rows)

    def preview(self) -> Snapshot:
        """Return the snapshot that readers would see if the transaction committed now."""
        snapshot_fields = dict(self._parts), dict(self.state), dict(self.entry)
        return Snapshot(self.base.root, self.base.number + 1, *snapshot_fields)

    def discard(self) -> None:
        """Delete the staging folders created by this transaction."""
        for staging in self._drafts:
            staging.discard()

    @contextmanager
    def discarded_on_failure(self) -> Iterator[None]:
        """Call ``discard`` if the block raises."""
        try:
            yield
        except BaseException:
            self.discard()
            raise

    def _write(
        self,
        table: StoredTable,
        retained_parts: list[Part],
        rows: DataFrame,
        *metrics: Column,
        expected_rows: int = 0,
    ) -> WriteResult:
        rows, sort_cols = table.conform(rows), table.order
        folder = self.new_folder(table.name)
        write = partial(write_table, compact=table.compact)
        use_clustering = bool(sort_cols) and not table.read_whole
        cluster_up_front = use_clustering and expected_rows > MAX_UNCLUSTERED_ROWS
        if sort_cols:
            rows = (
                cluster_by_range(rows, *sort_cols)
                if cluster_up_front
                else rows.sortWithinPartitions(sort_cols)
            )
        result = write(rows, folder, *metrics)
        if (
            use_clustering
            and not cluster_up_front
            and result.count > MAX_UNCLUSTERED_ROWS
        ):
            # Range partitioning samples its input, so use the written files to avoid recomputation.
            clustered_result = write(
                cluster_by_range(result.rows, *sort_cols), self.new_folder(table.name)
            )
            next(
                staging for staging in self._drafts if staging.location == folder
            ).discard()
            result = replace(clustered_result, metrics=result.metrics)
        part = Part(path=f"{table.name}/{result.folder.name}", rows=result.count)
        self._parts[table.name] = (
            [*retained_parts, part] if result.count else retained_parts
        )
        return result

    def _fold_newest_parts(self, table: StoredTable) -> None:
        """Compact the newest parts into one, skipping older parts that are much larger."""
        parts = self._parts[table.name]
        start = len(parts) - 2
        while start and parts[start - 1]["rows"] <= 2 * sum(
            p["rows"] for p in parts[start:]
        ):
            start -= 1
        self._write(
            table,
            parts[:start],
            _read_current_rows(self.base.root, table, parts[start:]),
        )


class Store:
    """A folder of tables that are updated atomically through a shared commit log."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self._commits = root / "commits"

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot at a commit (default: latest), or an empty one if none exist."""
        if number is None:
            number = self._last_number()
        if not number:
            return Snapshot(self.root, 0, parts={}, state={}, entry={})
        return Snapshot(self.root, number, **self._file(number).read_json())

    def entries(self, table: Table) -> DataFrame:
        """Return one row for each commit whose entry has a record under the table's name."""
        commits_df = self._commits.scan_json(
            f"entry struct<{table.name} struct<{table.ddl}>>"
        )
        return commits_df.filter(f"entry.{table.name} IS NOT NULL").select(
            f"entry.{table.name}.*"
        )

    @contextmanager
    def transaction(
        self,
        base: Snapshot | None = None,
        finish: Callable[[Transaction], None] = lambda transaction: None,
    ) -> Iterator[Transaction]:
        """Commit the block's writes atomically, rolling back on an error or a write conflict.

        Concurrent commits that only add an entry do not conflict: the transaction retries with the
        next commit number. ``finish`` is a pre-commit hook called before each attempt, for entries
        that depend on the previous one.
        """
        transaction = Transaction(base or self.snapshot())
        with transaction.discarded_on_failure():
            yield transaction
        while not self._try_commit(transaction, finish):
            latest = self.snapshot()
            if (latest.parts, latest.state) != (
                transaction.base.parts,
                transaction.base.state,
            ):
                transaction.discard()
                raise CommitConflict(
                    f"another run has changed {self.root.path} in the meantime"
                )
            transaction.base = latest

    def _try_commit(
        self, transaction: Transaction, finish: Callable[[Transaction], None]
    ) -> bool:
        staging = StagingPath(self._commits, ".draft")
        with transaction.discarded_on_failure():
            finish(transaction)
            commit = transaction.preview()
            manifest = {
                "parts": commit.parts,
                "state": commit.state,
                "entry": commit.entry,
            }
            staging.location.write_json(manifest)
            self._folder_of(commit.number).make_folder()
        # A rename that raises may still have succeeded, so the data files must not be deleted.
        if staging.location.move_to(self._file(commit.number)):
            return True
        staging.discard()
        return False

    def _last_number(self) -> int:
        if not (folder := self._commits.last_match("[0-9]*")):
            return 0
        # A folder is named after its first commit and created just before it, so it may be empty.
        latest_file = folder.last_match("[0-9]*.json")
        return (
            int(latest_file.name.removesuffix(".json"))
            if latest_file
            else int(folder.name) - 1
        )

    def _folder_of(self, number: int) -> Location:
        return self._commits / f"{number - (number - 1) % COMMITS_PER_FOLDER:012d}"

    def _file(self, number: int) -> Location:
        return self._folder_of(number) / f"{number:012d}.json"


def _read_parts(root: Location, table: StoredTable, parts: list[Part]) -> DataFrame:
    if not parts:
        return create_literal_df(root.spark, table.ddl)
    return root.spark.read.schema(table.ddl).parquet(
        *[(root / p["path"]).path for p in parts]
    )


def _read_parts_with_index(
    root: Location, table: StoredTable, parts: list[Part]
) -> DataFrame:
    part_dfs = [_read_parts(root, table, [part]) for part in parts] or [
        _read_parts(root, table, [])
    ]
    return union_all(
        df.withColumn("_part", lit(index)) for index, df in enumerate(part_dfs)
    )


def _deduplicate_by_latest_part(
    indexed_df: DataFrame, table: StoredTable, parts: list[Part]
) -> DataFrame:
    deduplicated_df = (
        latest_per_key(indexed_df, table.key, "_part") if len(parts) > 1 else indexed_df
    )
    return deduplicated_df.drop("_part")


def _read_current_rows(
    root: Location, table: StoredTable, parts: list[Part]
) -> DataFrame:
    if table.key is None or len(parts) < 2:
        return _read_parts(root, table, parts)
    # The oldest part is usually by far the largest, so it is only anti-joined with the newer keys.
    # This avoids a shuffle if the keys can be broadcast, which their exact count predicts better
    # than file sizes do. Otherwise, only the ranges that overlap those keys are shuffled.
    base_df = _read_parts(root, table, parts[:1])
    updates_df = _read_parts_with_index(root, table, parts[1:])
    updated_keys_df = updates_df.select(table.key)
    if sum(part["rows"] for part in parts[1:]) <= _MAX_BROADCAST_KEYS:
        unchanged_df = base_df.join(updated_keys_df, table.key, "left_anti")
    else:
        in_range = (
            build_range_filter(updates_df, table.clustered_by)
            if table.clustered_by
            else lit(True)
        )
        unmatched_df = base_df.filter(in_range).join(
            updated_keys_df.hint("merge"), table.key, "left_anti"
        )
        unchanged_df = base_df.filter(~in_range).unionByName(unmatched_df)
    return unchanged_df.unionByName(
        _deduplicate_by_latest_part(updates_df, table, parts[1:])
    ).select(table.columns)
