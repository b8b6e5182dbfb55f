"""The lake's tables under names, for SQL and BI tools.

:func:`name_tables` gives every stored table of a lake a name in the databases ``silver`` and ``gold`` of the
session's catalog.  With a metastore the names outlast the session; without one, a session calls it first, knowing
nothing but the lake's folder.  Calling it again after a refresh moves the names to the new versions.

A named table is an external table whose partitions point at the folders of the version that was current, so queries
list and read only the partitions they need.  It is built under a second name and then takes over the first, so
nobody reads half of an update by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from emporium.sources.files import hadoop_path, path_exists
from emporium.sources.lake import Lake
from emporium.sources.tables import NULL_PARTITION, StoredTable, Version

DATABASES = ("silver", "gold")
#: Table property with the folder and number of the version that a name stands for.
VERSION_PROPERTY = "lake.version"
PARTITIONS_AT_ONCE = 500


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _named_version(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name} ({_quoted(VERSION_PROPERTY)})").first()
    return found["value"] if found else None


def _create(spark: SparkSession, name: str, table: StoredTable, version: Version, stamp: str) -> None:
    """An external table over the folders of ``version``."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in version.schema.fields)
    folder = table.path if version.partition_by else f"{table.path}/{version.folders[''][0]}"
    partitioned = f"PARTITIONED BY (`{version.partition_by}`)" if version.partition_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION {_quoted(folder)} "
        f"TBLPROPERTIES ({_quoted(VERSION_PROPERTY)} = {_quoted(stamp)})"
    )
    if not version.partition_by:
        return
    parts = []
    for partition, (folder,) in version.folders.items():  # upserted tables have one folder per partition
        value = partition.split("=", 1)[1]
        value = "NULL" if value == NULL_PARTITION else _quoted(value)
        parts.append(f"PARTITION (`{version.partition_by}` = {value}) LOCATION {_quoted(f'{table.path}/{folder}')}")
    for i in range(0, len(parts), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(parts[i : i + PARTITIONS_AT_ONCE]))


def name_tables(spark: SparkSession, lake_root: str) -> list[tuple[str, str]]:
    """Name the current version of every silver and gold table of a lake; returns (database, table) pairs."""
    lake = Lake(spark, lake_root)
    named = []
    for database in DATABASES:
        folder = f"{lake.root}/{database}"
        if not path_exists(spark, folder):
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quoted(folder)}")
        fs, path = hadoop_path(spark, folder)
        for name in sorted(status.getPath().getName() for status in fs.listStatus(path)):
            table = lake.table(database, name)
            version = table.version()
            if version is None:
                continue
            stamp = f"{table.path} {version.number}"
            if _named_version(spark, f"{database}.`{name}`") != stamp:
                _create_as(spark, database, name, table, version, stamp)
            named.append((database, name))
    return named


def _create_as(spark: SparkSession, database: str, name: str, table: StoredTable, version: Version, stamp: str) -> None:
    """Only names are dropped here; the tables are external, so their files stay."""
    new = f"{database}.`{name}__new`"
    spark.sql(f"DROP TABLE IF EXISTS {new}")
    _create(spark, new, table, version, stamp)
    spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
    spark.sql(f"ALTER TABLE {new} RENAME TO {database}.`{name}`")
