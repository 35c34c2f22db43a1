"""Versioned Parquet tables that support atomic rewrites.

Spark's overwrite mode deletes before it writes, so a crash loses data and a job cannot read the
table it is overwriting. Here, every write goes to a new directory, and a numbered manifest lists
the directories that make up the table. A change is committed by writing the next manifest.

A running job deletes its own superseded writes after a retention period that lets readers finish.
Data left by earlier runs is never deleted, but can be listed with :func:`unused_folders`.
"""

import json
import posixpath
import time
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import DAY
from millrace.schemas import STRING, columns
from millrace.sources.tables import Batch, FolderTable, empty_dataframe

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each key hash takes eight bytes.
_MAX_BROADCAST_HASHES = 4_000_000


class ConcurrentRewriteError(RuntimeError):
    """Raised when another job has already replaced the directories being rewritten."""


class Folder(NamedTuple):
    """A directory of the data files produced by one write to one partition."""

    path: str
    n_files: int
    n_bytes: int

    def partition_value(self, column: str) -> str | None:
        """Parse a partition column's string value from the path, returning None for null."""
        value = dict(part.split("=", 1) for part in self.path.split("/"))[column]
        return None if value == _NULL_PARTITION else unquote(value)


class _Version(NamedTuple):
    number: int
    schema: StructType | None
    folders: list[Folder]
    # Writer ID -> last committed batch number.
    last_batches: dict[str, int]
    needs_combining: bool = False


class VersionedTable(FolderTable):
    """A table with atomic commits. Use :meth:`read` rather than reading its path directly."""

    # Whether a key can span directories, so reads require the subclass's merge logic.
    needs_combining = False
    # Retention period for superseded files. Reads that run longer may find their files deleted.
    keep_replaced_seconds = DAY

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema)
        # Directory written by this instance -> time first seen as superseded, or None if active.
        self._own_writes: dict[str, float | None] = {}

    def exists(self) -> bool:
        return not self.storage.is_file() and self.storage.exists(_version_file(1))

    def create(self) -> Self:
        if not self.exists():
            self._commit([], [], None)
        return self

    def stored_schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"the table {self.path} does not exist")
        derived = self.derived_columns()
        return StructType([field for field in self.schema if field.name not in derived])

    def folders(self) -> list[Folder]:
        """Return the directories in the current version, oldest first."""
        return self._latest().folders

    def former_folders(self) -> list[Folder]:
        """Return the directories that still exist but were superseded or never committed."""
        on_disk = {
            folder
            for folder in self._folders_of("")
            if folder.path.startswith("write_id=")
        }
        return sorted(on_disk - set(self.folders()))

    def read(self, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only ``folders``. Later writes are not visible."""
        return self.scan(self.folders() if folders is None else folders).to(self.schema)

    def read_as_stored(self) -> DataFrame:
        """Read the table with the schema in its latest manifest, regardless of its class."""
        latest = self._latest()
        if latest.needs_combining:
            raise ValueError(
                f"{self.path} is a merge table; read it by its class or layout"
            )
        return VersionedTable(self.spark, self.path, latest.schema).read(latest.folders)

    def scan(self, folders: Sequence[Folder]) -> DataFrame:
        """Return a raw file scan of ``folders`` that exposes Spark's ``_metadata`` column."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(columns(self.schema, write_id=STRING))
        paths = (self.storage.locate(folder.path) for folder in folders)
        return reader.option("basePath", self.path).parquet(*paths)

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return self.replace([], df, batch)

    def replace(
        self,
        folders: Sequence[Folder],
        df: DataFrame,
        batch: Batch | None = None,
        *,
        keep_layout: bool = False,
    ) -> bool:
        """Replace ``folders`` with ``df``, or return False if the batch is already committed.

        Concurrent appends are preserved. With ``keep_layout``, the rows are not shuffled again,
        so each task writes its own files.
        """
        if batch and batch.number <= self._latest().last_batches.get(batch.writer, -1):
            return False
        write_dir = self.storage.new_folder("write_id=")
        self._write(self._conform(df) if keep_layout else self._arrange(df), write_dir)
        self._commit(folders, self._folders_of(write_dir), batch)
        self._own_writes[write_dir] = None
        self._remove_replaced_writes()
        return True

    def _remove_replaced_writes(self) -> None:
        active_dirs = {folder.path.partition("/")[0] for folder in self.folders()}
        for write_dir in self._own_writes.keys() - active_dirs:
            if self._own_writes[write_dir] is None:
                self._own_writes[write_dir] = time.monotonic()
            elif (
                time.monotonic() - self._own_writes[write_dir]
                >= self.keep_replaced_seconds
            ):
                del self._own_writes[write_dir]
                self.storage.remove_own(write_dir)

    def _folders_of(self, write_dir: str) -> list[Folder]:
        file_sizes = defaultdict(list)
        for file in self.storage.data_files(write_dir):
            file_sizes[posixpath.dirname(posixpath.join(write_dir, file.path))].append(
                file.n_bytes
            )
        return [
            Folder(path, len(sizes), sum(sizes))
            for path, sizes in sorted(file_sizes.items())
        ]

    def _commit(
        self, removed: Sequence[Folder], added: list[Folder], batch: Batch | None
    ) -> None:
        to_remove = set(removed)
        batch_entry = {batch.writer: batch.number} if batch else {}
        while True:
            latest = self._latest()
            if not to_remove.issubset(latest.folders):
                raise ConcurrentRewriteError(self.path)
            manifest = {
                "schema": self.schema.jsonValue(),
                "folders": [
                    folder for folder in latest.folders if folder not in to_remove
                ]
                + added,
                "last_batches": latest.last_batches | batch_entry,
                "needs_combining": self.needs_combining,
            }
            try:
                self.storage.create_text(
                    _version_file(latest.number + 1), json.dumps(manifest)
                )
                return
            except FileExistsError:
                continue

    def _latest(self) -> _Version:
        version = self._latest_number()
        if version == 0:
            return _Version(0, None, [], {})
        manifest = json.loads(self.storage.read_text(_version_file(version)))
        schema = StructType.fromJson(manifest["schema"])
        if (
            self.schema is not None
            and schema.simpleString() != self.schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds another kind of table: {schema.simpleString()}"
            )
        folders = [Folder(*folder) for folder in manifest["folders"]]
        return _Version(
            version,
            schema,
            folders,
            manifest["last_batches"],
            manifest["needs_combining"],
        )

    def _latest_number(self) -> int:
        # Versions are contiguous from 1, so a binary search avoids listing months of manifests.
        low, high = 0, 1
        while self.storage.exists(_version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.storage.exists(_version_file(mid)):
                low = mid
            else:
                high = mid
        return low


class MergeTable(VersionedTable):
    """A merge-on-read table that upserts each batch using the logic in :meth:`combine`.

    Each batch is written to its own directory. An older directory is compacted with it only once
    the newer ones add up to its size, so write cost scales with the batch rather than the table.
    """

    needs_combining = True
    # Merge key columns. Rows with different keys are merged independently.
    keys: Sequence[str]

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge existing and new rows. The operation must be commutative and associative."""

    def read(self, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read the merged table. Rows in the oldest directory skip the merge unless updated."""
        folders = self.folders() if folders is None else folders
        if len(folders) < 2:
            return super().read(folders)
        base_df, updates_df = super().read(folders[:1]), super().read(folders[1:])
        if updates_df.count() > _MAX_BROADCAST_HASHES:
            return self.combine(base_df.union(updates_df)).to(self.schema)
        key_hash = F.xxhash64(*self.keys)
        changed_keys = F.broadcast(updates_df.select(key_hash.alias("changed")))
        matched_df, unmatched_df = (
            base_df.join(changed_keys, key_hash == F.col("changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.union(
            self.combine(matched_df.union(updates_df)).to(self.schema)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return self.merge(df, batch)

    def merge(self, df: DataFrame, batch: Batch | None = None) -> bool:
        """Upsert rows, or return False if the batch is already committed."""
        to_compact = self._due_for_rewrite(self.folders())
        union_df = self._conform(df).unionByName(super().read(to_compact))
        return self.replace(to_compact, self.combine(union_df), batch)

    def _due_for_rewrite(self, folders: list[Folder]) -> list[Folder]:
        for index, folder in enumerate(folders):
            newer_bytes = sum(newer.n_bytes for newer in folders[index + 1 :])
            if folder.n_bytes <= newer_bytes:
                return folders[index:]
        return []


def read_table(table: VersionedTable) -> DataFrame:
    """Read a versioned table's current snapshot, to preview it or export it as plain Parquet."""
    if not table.exists():
        raise FileNotFoundError(f"{table.path} is not a versioned table")
    return table.read_as_stored() if table.schema is None else table.read()


def unused_folders(table: VersionedTable) -> list[str]:
    """List superseded and uncommitted directories, which are safe to delete while no job runs."""
    if not table.exists():
        raise FileNotFoundError(f"{table.path} is not a versioned table")
    return [table.storage.locate(folder.path) for folder in table.former_folders()]


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"
