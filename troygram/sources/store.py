"""A versioned table store with atomic commits across all tables under one root.

Spark writes every change to a new folder, ``<root>/<table>/<write id>``. Readers resolve each
table's folders from the latest manifest in ``<root>/_published``, which a job writes last. An
interrupted job therefore leaves no visible changes and is safe to rerun, and a job can read the
table it is replacing. Files are never overwritten or deleted. Each root supports a single writer
at a time; a job fails to publish if another has published since it started.

A correction writes only the changed rows, as a *patch*. Patches are merged on read to return the
latest row per key, and :meth:`Store.compact` merges them into the base files.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troygram.runtime import fits_broadcast, materialize
from troygram.sources.files import FileSystem
from troygram.sources.formats import WRITE_OPTIONS
from troygram.sources.patches import (
    PATCH_FIELDS,
    apply_patches,
    repartition_by_series,
    split_by_change_range,
)
from troygram.sources.tables import empty_table

BY_YEAR = "year(price_date)"
DAY_KEYS = ("symbol", "price_date")

_PUBLISHED = "_published"
_PART = "part"

# Maps each folder, relative to the root, to its partition value (None for unpartitioned tables).
Folders = dict[str, int | None]
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A Parquet table in a store.

    ``partition_by`` is a low-cardinality SQL expression with non-null integer values, such as the
    year. It lets a change read only the affected partitions. For patched tables, it must be derived
    from the keys. Append-only and fully overwritten tables do not need it.
    """

    name: str
    partition_by: str | None = None

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partition values of the rows, or None (all) if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        return {
            row[0] for row in rows.selectExpr(self.partition_by).distinct().collect()
        }


@dataclass(frozen=True)
class _Entry:
    """The manifest entry for one table."""

    table: Table
    schema: StructType
    folders: Folders = field(default_factory=dict)
    patches: Folders = field(default_factory=dict)
    keys: Sequence[str] = ()
    n_patches: int = 0

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> "_Entry":
        table = Table(entry["table"]["name"], entry["table"]["partition_by"])
        return cls(
            **entry | {"table": table, "schema": StructType.fromJson(entry["schema"])}
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {"schema": self.schema.jsonValue()}


class Store:
    """The latest published snapshot under ``root``, plus this instance's unpublished changes.

    Write methods read back and return the rows they wrote, so downstream steps start from files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self.version = self._newest_version()
        manifest = {}
        if self.version:
            manifest = json.loads(self._files.read_text(self._listing(self.version)))
        self.notes: dict[str, Any] = manifest.get("notes", {})
        entries = map(_Entry.from_json, manifest.get("tables", []))
        self._entries = {entry.table.name: entry for entry in entries}

    def tables(self) -> dict[str, Table]:
        """Return the store's tables, keyed by name."""
        return {name: entry.table for name, entry in self._entries.items()}

    def has(self, table: Table) -> bool:
        return table.name in self._entries

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's base and patch folders, optionally limited to ``partitions``."""
        entry = self._entry(table)
        return self._paths(entry.folders | entry.patches, partitions)

    def unlisted_folders(self, table: Table) -> list[str]:
        """Return the table's orphaned folders from superseded or interrupted runs, for cleanup."""
        referenced = set(self.folders(table))
        table_path = f"{self.root}/{table.name}"
        orphaned = []
        for write_path in (
            f"{table_path}/{name}" for name in self._files.list_names(table_path)
        ):
            part_paths = [
                f"{write_path}/{name}" for name in self._partition_names(write_path)
            ]
            candidates = (
                part_paths if referenced.intersection(part_paths) else [write_path]
            )
            orphaned += [folder for folder in candidates if folder not in referenced]
        return orphaned

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        key_filter: RowFilter = lambda rows: rows,
    ) -> DataFrame:
        """Read the table, or the given partitions, using its stored schema.

        ``key_filter`` filters rows by key before patches are applied and before any shuffle.
        """
        entry = self._entry(table)
        patched = {
            part
            for part in entry.patches.values()
            if _matches_partitions(part, partitions)
        }
        unpatched = {
            name: part for name, part in entry.folders.items() if part not in patched
        }
        rows = key_filter(self._load(self._paths(unpatched, partitions), entry.schema))
        if patched:
            stored = key_filter(
                self._load(self._paths(entry.folders, patched), entry.schema)
            )
            paths = self._paths(entry.patches, patched)
            patches = self._load(paths, StructType([*entry.schema, *PATCH_FIELDS]))
            rows = rows.unionByName(
                apply_patches(
                    stored,
                    key_filter(patches),
                    entry.keys,
                    are_few=fits_broadcast(patches),
                )
            )
        return rows.select(*(f"`{name}`" for name in entry.schema.names))

    def read_matching(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read the stored rows whose keys appear in ``rows``, which should be file-backed."""
        candidates = self.read_near(table, rows, keys)
        matching = candidates.join(rows.select(*keys), list(keys), "semi")
        return matching.select(*(f"`{name}`" for name in candidates.columns))

    def read_near(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read a superset of :meth:`read_matching`, keeping rows only a shuffle could exclude."""
        split = split_by_change_range(rows, keys)
        return self.read(
            table, table.partitions_of(rows), lambda stored: split(stored)[0]
        )

    def patched_since(self, table: Table, version: int) -> DataFrame:
        """Read the patch rows written after ``version`` was published, including deletes."""
        entry = self._entry(table)
        newer = {
            name: part
            for name, part in entry.patches.items()
            if _parse_version(name) > version
        }
        return self._load(self._paths(newer), entry.schema)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows written to an unpatched table after ``version`` was published."""
        entry = self._entry(table)
        newer = {
            name: part
            for name, part in entry.folders.items()
            if _parse_version(name) > version
        }
        return self._load(self._paths(newer), entry.schema)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows. Columns missing from either the stored or the new rows are read as null."""
        if self.has(table) and self._entry(table).patches:
            return self.upsert(table, rows, self._entry(table).keys)
        return self.replace(table, rows, partitions=())

    def append_new(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append only the rows whose keys are not already in the table.

        The first key should increase over time, because its range lets the scan skip older files.
        """
        if self.has(table):
            min_key, max_key = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing = self.read(table).where(F.col(keys[0]).between(min_key, max_key))
            rows = rows.join(existing, list(keys), "left_anti").select(*rows.columns)
        return self.append(table, rows)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only the given partitions.

        Rows that belong to other partitions are appended to those partitions.
        """
        return self._record(
            table, rows.schema, self._write(table, rows), replaced=partitions
        )

    def replace_partitions(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        written = self._write(table, rows)
        return self._record(table, rows.schema, written, replaced=set(written.values()))

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Combine new rows with matching stored rows using ``reduce``, and upsert the result.

        ``reduce`` must return one row per key and accept its own output as input.
        """
        if not self.has(table):
            return self.replace(table, reduce(rows))
        updates = materialize(reduce(rows), "merge")
        stored = self.read_near(table, updates, keys).withColumn(
            "_is_new", F.lit(False)
        )
        # Reuse a single shuffle for both key matching and the reduction.
        combined = repartition_by_series(
            stored.unionByName(updates.withColumn("_is_new", F.lit(True))), keys
        )
        combined = combined.withColumn(
            "_is_new", F.max("_is_new").over(Window.partitionBy(*keys))
        )
        return self.upsert(
            table, reduce(combined.where("_is_new").drop("_is_new")), keys
        )

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert rows, which must be unique on ``keys``. ``deleted`` flags the rows to delete."""
        if not self.has(table):
            return self.replace(
                table, rows if deleted is None else rows.where(~deleted)
            )
        entry = self._widened(table, rows.schema)
        patch_columns = F.lit(entry.n_patches), (
            F.lit(False) if deleted is None else deleted
        )
        written = self._write(
            table, rows.withColumns(dict(zip(PATCH_FIELDS.names, patch_columns)))
        )
        self._entries[table.name] = replace(
            entry,
            patches=entry.patches | written,
            keys=keys,
            n_patches=entry.n_patches + 1,
        )
        return self._load(self._paths(written), rows.schema)

    def compact(self, table: Table) -> bool:
        """Rewrite partitions that have patches or multiple writes into evenly sized files.

        Return whether any partition was compacted.
        """
        entry = self._entry(table)
        n_writes = Counter(entry.folders.values())
        fragmented = {part for part, n in n_writes.items() if n > 1}.union(
            entry.patches.values()
        )
        if not fragmented:
            return False
        rows = self.read(table, fragmented).withColumn(
            _PART, F.expr(table.partition_by or "0")
        )
        rebalanced = (
            rows.hint("rebalance", _PART)
            if table.partition_by
            else rows.hint("rebalance")
        )
        self.replace(table, rebalanced.drop(_PART), fragmented)
        return True

    def publish(self, **notes: Any) -> None:
        """Commit all changes atomically. ``notes`` are saved in the manifest for later runs."""
        self.notes.update(notes)
        tables = [entry.to_json() for entry in self._entries.values()]
        manifest = json.dumps({"notes": self.notes, "tables": tables})
        self._files.write_new_text(self._listing(self.version + 1), manifest)
        self.version += 1

    def _listing(self, version: int) -> str:
        return f"{self.root}/{_PUBLISHED}/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._listing(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _entry(self, table: Table) -> _Entry:
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table.name}")
        return self._entries[table.name]

    def _widened(self, table: Table, schema: StructType) -> _Entry:
        """Return the table's manifest entry with any new columns merged into its schema."""
        entry = self._entry(table)
        if entry.table != table:
            raise ValueError(f"{self.root} holds {entry.table}, not {table}")
        fields = {
            column.name: column for column in [*entry.schema, *schema.toNullable()]
        }
        return replace(entry, schema=StructType(list(fields.values())))

    def _paths(
        self, folders: Folders, partitions: Collection[int] | None = None
    ) -> list[str]:
        return [
            f"{self.root}/{folder}"
            for folder, partition in folders.items()
            if _matches_partitions(partition, partitions)
        ]

    def _partition_names(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.list_names(folder)
            if name.startswith(f"{_PART}=")
        ]

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.load(paths, "parquet", schema)

    def _write(self, table: Table, rows: DataFrame) -> Folders:
        """Write the rows to a new, uniquely named folder."""
        folder = f"{table.name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        if table.partition_by is None:
            rows.write.parquet(path, **WRITE_OPTIONS["parquet"])
            return {folder: None}
        with_partition = rows.withColumn(_PART, F.expr(table.partition_by))
        with_partition.write.parquet(
            path, partitionBy=_PART, **WRITE_OPTIONS["parquet"]
        )
        return {
            f"{folder}/{name}": int(name.removeprefix(f"{_PART}="))
            for name in self._partition_names(path)
        }

    def _record(
        self,
        table: Table,
        schema: StructType,
        written: Folders,
        replaced: Collection[int | None] | None,
    ) -> DataFrame:
        """Register the written folders, superseding the ``replaced`` partitions (all if None)."""

        def drop_replaced(folders: Folders) -> Folders:
            return {
                name: part for name, part in folders.items() if part not in replaced
            }

        entry = _Entry(table, schema.toNullable(), written)
        if replaced is not None and self.has(table):
            entry = self._widened(table, schema)
            folders = drop_replaced(entry.folders) | written
            entry = replace(
                entry, folders=folders, patches=drop_replaced(entry.patches)
            )
        self._entries[table.name] = entry
        return self._load(self._paths(written), schema)


def _matches_partitions(
    partition: int | None, partitions: Collection[int | None] | None
) -> bool:
    return partitions is None or partition in partitions


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])
