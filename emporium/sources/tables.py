"""Parquet tables that switch to new data in one step.

``<table>/batch=<id>/...`` holds data, written once and never changed.  ``<table>/_versions/<n>.json`` names the
folders that make up each partition of the table's n-th version.  An update writes the partitions that it changes
into a new batch and then publishes the next version by renaming one small file, so

* a reader sees the table wholly before an update or wholly after it,
* a job killed at any moment loses nothing: a batch that no version names is never read, and the next run writes anew,
* partitions without changes keep their files.

A table has one writer at a time.  Folders of earlier versions stay, for readers still using them and for
:meth:`StoredTable.changes_since`; :meth:`StoredTable.unused_folders` lists them for a storage clean-up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.sources.files import hadoop_path, many_partitions, path_exists, read_small_file, remove_own_folder, subfolders

#: The month of the drop that a row's newest version came with.  It only places the row: a drop's rows and the ones
#: they replace lie in few partitions.  A row that differs in nothing else counts as unchanged.
LANDED = "landed_month"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: So many ids are sent to every task, some 40 MB; rows then stay in the tasks that read them.
FEW_IDS = 1_000_000


def landed_month(run_date: str = "run_date") -> Column:
    return F.substring(run_date, 1, 7).alias(LANDED)


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """NULL keys match NULL keys."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits that differ when any of ``columns`` does; NULLs count."""
    values = [value for c in columns for value in (F.isnull(df[c]), df[c])]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def _partition(partition_by: str | None, value: str | None) -> str:
    """The name of the partition that holds ``value``."""
    return f"{partition_by}={NULL_PARTITION if value is None else value}" if partition_by else ""


class Version(NamedTuple):
    """``folders`` is keyed by partition (``date_key=2018-01-01``), or has the one key '' if there are none."""

    number: int
    schema: StructType
    partition_by: str | None
    folders: dict[str, list[str]]
    notes: dict[str, str]


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self, number: int | None = None) -> Version | None:
        """A version of the table, the current one by default; None if nothing was ever published."""
        if number is None:
            if not path_exists(self.spark, f"{self.path}/_versions"):
                return None
            fs, folder = hadoop_path(self.spark, f"{self.path}/_versions")
            names = [status.getPath().getName() for status in fs.listStatus(folder)]
            numbers = [int(name[:-5]) for name in names if name.endswith(".json")]
            if not numbers:
                return None
            number = max(numbers)
        found = json.loads(read_small_file(self.spark, f"{self.path}/_versions/{number}.json"))
        return Version(number, StructType.fromJson(found["schema"]), found["partition_by"], found["folders"], found["notes"])

    def publish(self, version: Version) -> None:
        """Make ``version`` the current one; the rename is what readers see."""
        fs, folder = hadoop_path(self.spark, f"{self.path}/_versions")
        fs.mkdirs(folder)
        _, written = hadoop_path(self.spark, f"{self.path}/_versions/{version.number}-{uuid.uuid4().hex[:12]}.new")
        _, final = hadoop_path(self.spark, f"{self.path}/_versions/{version.number}.json")
        text = json.dumps(version._asdict() | {"schema": version.schema.jsonValue()})
        out = fs.create(written, False)
        out.write(bytearray(text.encode()))
        out.close()
        if fs.exists(final) or not fs.rename(written, final):
            raise RuntimeError(f"{self.path}: version {version.number} was published by another writer")

    def read(self, version: Version | None = None, partitions: Collection[str] | None = None) -> DataFrame:
        """The rows of a version (the current one by default), or of some of its partitions."""
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        folders = [f for name, found in version.folders.items() if partitions is None or name in partitions for f in found]
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        reader = self.spark.read.schema(version.schema).option("basePath", self.path)
        with many_partitions(self.spark):
            found = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return found.select(*version.schema.fieldNames())

    def _write(self, rows: DataFrame, partition_by: str | None, grouped: bool = False) -> dict[str, list[str]]:
        """Write ``rows`` into a new batch; returns its folder per partition.

        ``grouped`` rows of a partition already lie in few tasks, and are written without a shuffle.
        """
        batch = f"batch=b{uuid.uuid4().hex[:12]}"
        if partition_by is None:
            rows.hint("rebalance").write.parquet(f"{self.path}/{batch}")
            return {"": [batch]}
        # Adaptive execution splits partitions that a busy day would make large.
        with many_partitions(self.spark):
            placed = rows if grouped else rows.hint("rebalance", partition_by)
            placed.write.partitionBy(partition_by).parquet(f"{self.path}/{batch}")
        return {name: [f"{batch}/{name}"] for name in subfolders(self.spark, f"{self.path}/{batch}")}

    def _switch(
        self, old: Version | None, schema: StructType, partition_by: str | None, folders: dict[str, list[str]], notes: dict[str, str]
    ) -> None:
        if old is None or (folders, notes) != (old.folders, old.notes):
            self.publish(Version(old.number + 1 if old else 1, schema, partition_by, folders, notes))

    def replace(self, rows: DataFrame, partition_by: str | None = None, notes: dict[str, str] | None = None) -> int:
        """Make the table hold exactly ``rows``; returns how many it lacked, or held too many of.

        Nothing is written if the table has these rows already.
        """
        old = self.version()
        changed = None
        if old is not None:
            stored = self.read(old)
            changed = rows.exceptAll(stored).count() or stored.exceptAll(rows).count()
        folders = old.folders if changed == 0 else self._write(rows, partition_by)
        self._switch(old, rows.schema, partition_by, folders, notes or {})
        return self.read().count() if changed is None else changed

    def append(
        self, rows: DataFrame, partition_by: str | None = None, notes: dict[str, str] | None = None, grouped: bool = False
    ) -> None:
        """Add ``rows``, repeats included.  Columns that the table lacks are added to it.

        Notes stay as they are unless new ones are given.
        """
        old = self.version()
        written = self._write(rows, partition_by, grouped)
        schema, folders = rows.schema, written
        if old is not None:
            known = {field.name for field in old.schema}
            schema = StructType([*old.schema, *(field for field in rows.schema if field.name not in known)])
            folders = {name: old.folders.get(name, []) + written.get(name, []) for name in [*old.folders, *written]}
        self._switch(old, schema, partition_by, folders, notes or (old.notes if old else {}))

    def remove(self, ids: DataFrame) -> int:
        """Delete the rows that agree with a row of ``ids`` in all its columns; returns how many.

        Only the partitions that hold such rows are written anew; ids that name whole partitions drop them unread.
        ``ids`` is read three times.
        """
        old = self.version()
        if old is None:
            return 0
        few = ids.count() <= FEW_IDS
        ids = F.broadcast(ids) if few else ids
        stored = self.read(old)
        place = F.col(old.partition_by).cast("string") if old.partition_by else F.lit(None).cast("string")
        found = stored.join(ids, same_keys(stored, ids, ids.columns), "left_semi").groupBy(place.alias("place")).count().collect()
        if not found:
            return 0
        touched = {_partition(old.partition_by, row["place"]) for row in found}
        written = {}
        if ids.columns != [old.partition_by]:
            before = self.read(old, touched)
            rest = before.join(ids, same_keys(before, ids, ids.columns), "left_anti")
            written = self._write(rest, old.partition_by, grouped=few)
        folders = {name: folders for name, folders in old.folders.items() if name not in touched} | written
        self._switch(old, old.schema, old.partition_by, folders, old.notes)
        return sum(row["count"] for row in found)

    def note(self, notes: dict[str, str]) -> None:
        """Give the table other notes; its rows stay."""
        old = self.version()
        self._switch(old, old.schema, old.partition_by, old.folders, notes)

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        notes: dict[str, str] | None = None,
        complete: bool = False,
        within: DataFrame | None = None,
    ) -> int:
        """Replace the rows whose key is in ``source``, insert new keys, keep all others; returns the rows changed.

        ``source`` has one row per key and is read once.  If it is ``complete``, keys that it lacks are deleted;
        ``within`` names the only keys that this, and ``source``, is about.  Only partitions that hold a changed row, or
        the row it replaces, are written; a row that moves to another partition leaves no copy behind.
        """
        old = self.version()
        if old is None:
            self._switch(None, source.schema, partition_by, self._write(source, partition_by), notes or {})
            return self.read().count()
        columns = source.columns
        compared = [c for c in columns if c != LANDED]
        place = F.col(partition_by).cast("string") if partition_by else F.lit(None).cast("string")
        stored = self.read(old)
        if within is not None:
            stored = stored.join(within, same_keys(stored, within, keys), "left_semi")
        stored = stored.select(*keys, row_digest(stored, compared).alias("_stored"), place.alias("_from"))
        given = source.withColumn("_given", F.lit(True))
        joined = given.join(stored, same_keys(given, stored, keys), "full" if complete else "left").where(
            F.col("_given").isNull() | ~row_digest(given, compared).eqNullSafe(F.col("_stored"))
        )
        own = f"{self.path}/_changes-{uuid.uuid4().hex[:12]}"
        values = [F.coalesce(given[c], stored[c]).alias(c) if c in keys else given[c] for c in columns]
        joined.select(*values, "_given", "_from", F.col("_stored").isNotNull().alias("_replaces")).write.parquet(own)
        changes = self.spark.read.parquet(own)
        changed = changes.count()
        folders = old.folders
        if changed:
            places = changes.where("_given").select(place.alias("place")).union(changes.where("_replaces").select("_from"))
            # At most all partitions of the table.
            touched = {_partition(partition_by, row["place"]) for row in places.distinct().collect()}
            before = self.read(old, touched)
            kept = before.join(changes, same_keys(before, changes, keys), "left_anti")
            written = self._write(kept.unionByName(changes.where("_given").select(*columns)), partition_by)
            folders = {name: found for name, found in old.folders.items() if name not in touched} | written
        self._switch(old, source.schema, partition_by, folders, notes or {})
        remove_own_folder(self.spark, own)
        return changed

    def changes_since(self, number: int) -> DataFrame:
        """The rows that are new or differ from version ``number``; only folders that changed are read."""
        old, new = self.version(number), self.version()
        names = [name for name in {**old.folders, **new.folders} if old.folders.get(name) != new.folders.get(name)]
        return self.read(new, names).drop(LANDED).subtract(self.read(old, names).drop(LANDED))

    def unused_folders(self) -> list[str]:
        """Batches, or partitions of them, that the current version doesn't use."""
        version = self.version()
        used = {folder for found in version.folders.values() for folder in found} if version else set()
        unused = []
        for batch in subfolders(self.spark, self.path):
            inner = [f"{batch}/{name}" for name in subfolders(self.spark, f"{self.path}/{batch}")] or [batch]
            unused += [f"{self.path}/{folder}" for folder in inner if folder not in used]
        return unused
