"""Named, versioned Parquet tables shared between jobs.

Every write goes to a new folder, ``<root>/<table>/_data/write_id=<id>``, and becomes visible when the table's next
manifest in ``_versions`` lists it. Nothing is overwritten, so readers never see a partial write, a failed job leaves
the table unchanged, and a table can be rewritten from its own rows. Concurrency is optimistic: if two writers start
from the same version, one commits and the other fails. Reading a table's folder as plain Parquet also fails, rather
than mixing versions.
"""

from __future__ import annotations

import copy
import re
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyward.functions.text import quoted
from tallyward.paths import HadoopPath
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.in_place import write_partitioned
from tallyward.plans.lineage import staged

_WRITE_ID = "write_id"
_MANIFEST_FILE = "contents.json"
_NOTICE = b"This folder holds several versions of a table. Read it through tallyward's Store or its sql command.\n"
# Session config keys with this prefix record which store backs each registered view.
_VIEW_CONFIG_PREFIX = "tallyward.view."


class MissingTableError(LookupError):
    """Raised when the store has no committed table with the given name."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to a table between this job's read and write."""


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Lists one folder per write, or per partition of a write."""

    schema: StructType
    partition_by: str | None
    order_by: Sequence[str] = ()
    folders: list[str] = field(default_factory=list)
    note: str | None = None

    @property
    def writes(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders}


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._own_writes: dict[str, dict[str, HadoopPath]] = {}
        self._pins: dict[str, int] = {}

    def pinned(self, *names: str) -> Store:
        """Return a snapshot with the given tables pinned at their current versions, for read-modify-write jobs.

        The snapshot sees only its own changes to those tables, and fails to write one that another writer has changed.
        """
        snapshot = copy.copy(self)
        snapshot._pins = {name: self.version(name) for name in names}
        return snapshot

    def version(self, name: str) -> int:
        """Return a table's commit count. Versions are contiguous, so an exponential search finds the latest."""
        if name in self._pins:
            return self._pins[name]

        def is_unused(version: int) -> bool:
            return not self._version_folder(name, version).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def has(self, name: str) -> bool:
        return self.version(name) > 0

    def tables(self) -> list[str]:
        """List the names of all committed tables."""
        return [
            name
            for name in self.root.names("*")
            if _is_valid_table_name(name) and self.has(name)
        ]

    def columns(self, name: str) -> list[str]:
        return self._contents(name).schema.names

    def note(self, name: str) -> str | None:
        """Return the last note passed to :meth:`append` since the table was published, if the table exists."""
        return self._contents(name).note if self.has(name) else None

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all or selected columns of a table's current version, with its published types and any sort order."""
        manifest = self._contents(name)
        data_dir = str(self._data_folder(name))
        if manifest.folders:
            reader = self.spark.read.schema(manifest.schema).option(
                "basePath", data_dir
            )
            rows = reader.parquet(
                *(f"{data_dir}/{folder}" for folder in manifest.folders)
            )
        else:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name)
                for column in manifest.schema
            )
            rows = self.spark.range(0).select(*null_columns)
        # The optimizer eliminates this sort when it feeds an aggregation or a join.
        rows = rows.orderBy(*manifest.order_by) if manifest.order_by else rows
        return rows.select(*map(quoted, columns or manifest.schema.names))

    def register(self, *names: str) -> None:
        """Register the given tables (default: all) as temp views. Commits in this session refresh the views."""
        for name in names or self.tables():
            self.read(name).createOrReplaceTempView(name)
            self.spark.conf.set(_VIEW_CONFIG_PREFIX + name, str(self.root))

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        order_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Create a table, or replace its data and schema. Reads return the rows sorted by ``order_by``.

        Without ``rebalance`` there is no shuffle, and each task writes a file to every partition it has rows for.
        """
        manifest = _Manifest(rows.schema, partition_by, order_by)
        self._write(name, self.version(name), manifest, rows, rebalance=rebalance)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.publish, name, rows) for name, rows in tables.items()),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        note: str | None = None,
    ) -> None:
        """Append rows to a table, creating it if needed. Columns missing from either side are read as null."""
        version, manifest = self._to_extend(name, rows, partition_by)
        self._write(name, version, replace(manifest, note=note or manifest.note), rows)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, rebalance: bool = True
    ) -> None:
        """Like :meth:`append`, but overwrite the partitions present in ``rows``. Other partitions keep their files."""
        self._write(
            name,
            *self._to_extend(name, rows, partition_by),
            rows,
            in_place=True,
            rebalance=rebalance,
        )

    def upsert(
        self, name: str, rows: DataFrame, keys: Sequence[str], partition_by: str
    ) -> None:
        """Insert or overwrite one row per key, rewriting only the partitions present in ``rows``.

        A key must always map to the same non-null partition value. Key comparison is null-safe.
        """
        snapshot = self.pinned(name)
        # Use the store's session: a stream's session has AQE disabled and could not split a large partition on write.
        with staged(rows, "changes", reader=self.spark) as changes:
            merged = changes
            if snapshot.has(name):
                affected_partitions = [
                    row[0] for row in changes.select(partition_by).distinct().collect()
                ]
                existing = snapshot.read(name).filter(
                    col(partition_by).isin(affected_partitions)
                )
                join_condition = [
                    existing[key].eqNullSafe(changes[key]) for key in keys
                ]
                merged = existing.join(
                    changes, join_condition, "left_anti"
                ).unionByName(changes)
            snapshot.replace_partitions(name, merged, partition_by)

    def compact(self, name: str) -> None:
        """Rewrite a table in a single write to compact the small files left by repeated appends."""
        snapshot = self.pinned(name)
        snapshot._write(
            name,
            snapshot.version(name),
            replace(snapshot._contents(name), folders=[]),
            snapshot.read(name),
        )

    def superseded(self, name: str) -> list[str]:
        """List the folders of replaced or uncommitted writes, which can be expired while no job is writing."""
        data_dir = self._data_folder(name)
        live_writes = self._contents(name).writes
        return [
            f"{data_dir}/{write}"
            for write in data_dir.names(f"{_WRITE_ID}=*")
            if write not in live_writes
        ]

    def _folder(self, name: str) -> HadoopPath:
        if not _is_valid_table_name(name):
            raise ValueError(
                f"{name!r} is no table name: use letters, digits and underscores"
            )
        return self.root / name

    def _data_folder(self, name: str) -> HadoopPath:
        return self._folder(name) / "_data"

    def _version_folder(self, name: str, version: int) -> HadoopPath:
        return self._folder(name) / f"_versions/{version}"

    def _contents(self, name: str, version: int | None = None) -> _Manifest:
        payload = (
            self._version_folder(name, version or self.version(name)) / _MANIFEST_FILE
        ).read_json()
        if payload is None:
            reason = "has no such table" if self.root.exists() else "does not exist"
            raise MissingTableError(
                f"cannot read table '{name}': the store {self.root} {reason}"
            )
        return _Manifest(
            **payload["table"]
            | {"schema": StructType.fromJson(payload["table"]["schema"])}
        )

    def _to_extend(
        self, name: str, rows: DataFrame, partition_by: str | None
    ) -> tuple[int, _Manifest]:
        """Return a table's current version and its manifest, with the schema of ``rows`` merged in."""
        if not (version := self.version(name)):
            return 0, _Manifest(rows.schema, partition_by)
        manifest = self._contents(name, version)
        if manifest.partition_by != partition_by:
            raise ValueError(
                f"table '{name}' is partitioned by {manifest.partition_by}, not by {partition_by}"
            )
        return version, replace(
            manifest, schema=_merge_schemas(manifest.schema, rows.schema)
        )

    def _write(
        self,
        name: str,
        version: int,
        manifest: _Manifest,
        rows: DataFrame,
        in_place: bool = False,
        rebalance: bool = True,
    ) -> None:
        """Write ``rows``, add their folders to ``manifest`` and commit it as ``version + 1``."""
        write_id = f"{_WRITE_ID}=w{uuid.uuid4().hex}"
        folder = (self._data_folder(name) / write_id).make_new_folder()
        if partition_col := manifest.partition_by:
            if rebalance:
                # Rebalancing merges small partitions and splits large ones, producing evenly sized files.
                rows.hint("rebalance", partition_col).write.parquet(
                    str(folder), "append", partition_col
                )
            else:
                write_partitioned(rows, str(folder), partition_col)
            new_folders = [
                f"{write_id}/{partition}"
                for partition in folder.names(f"{partition_col}=*")
            ]
        else:
            rows.write.parquet(str(folder), mode="append")
            new_folders = [write_id]
        replaced_partitions = set(map(basename, new_folders)) if in_place else ()
        retained_folders = [
            path
            for path in manifest.folders
            if basename(path) not in replaced_partitions
        ]
        manifest = replace(manifest, folders=retained_folders + new_folders)

        # Queries may still be reading the previous version, so retain its folders until the next commit.
        own_writes = self._own_writes.setdefault(name, {})
        expired_ids = (
            own_writes.keys()
            - manifest.writes
            - (self._contents(name, version).writes if version else set())
        )
        payload = {
            "write": write_id,
            "table": vars(manifest) | {"schema": manifest.schema.jsonValue()},
        }
        if not self._version_folder(name, version + 1).claim(_MANIFEST_FILE, payload):
            folder.remove()
            raise ConcurrentWriteError(
                f"another job changed table '{name}' of {self.root}; run this one again"
            )
        own_writes[write_id] = folder
        self._after_commit(name, version + 1)
        for expired_id in expired_ids:
            own_writes.pop(expired_id).remove()

    def _after_commit(self, name: str, version: int) -> None:
        if name in self._pins:
            self._pins[name] = version
        if version == 1:
            (self._folder(name) / "README.txt").write_bytes(_NOTICE)
        if self.spark.conf.get(_VIEW_CONFIG_PREFIX + name, None) == str(self.root):
            self.register(name)


def _is_valid_table_name(name: str) -> bool:
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in other:
        stored_type = stored_types.get(column.name.lower())
        if stored_type not in (None, column.dataType.simpleString()):
            raise TypeError(
                f"column {column.name!r} is stored as {stored_type} and cannot change its type"
            )
    return StructType(
        [
            *schema,
            *(column for column in other if column.name.lower() not in stored_types),
        ]
    )
