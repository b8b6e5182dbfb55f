"""The ingest manifest: one row per landed file version already in bronze.

A file version is its entity, path, size and modification time.  The
manifest is appended only after the data of its files is written; a
missing manifest is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from emporium.sources.lake import Lake

#: Layer and name of the manifest in a lake.
MANIFEST = ("meta", "bronze_manifest")
MANIFEST_SCHEMA = StructType(
    [
        StructField("entity", StringType(), True),
        StructField("source_file", StringType(), True),
        StructField("file_size", LongType(), True),
        StructField("file_mod_time", TimestampType(), True),
        StructField("run_date", StringType(), True),
        StructField("ingested_at", TimestampType(), True),
    ]
)
FINGERPRINT = ["entity", "source_file", "file_size", "file_mod_time"]


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    table = lake.table(*MANIFEST)
    version = table.version()
    return table.read(version) if version else spark.createDataFrame([], MANIFEST_SCHEMA)


def unrecorded(inventory: DataFrame, manifest: DataFrame) -> DataFrame:
    """Inventory rows whose file version the manifest does not hold."""
    return inventory.join(manifest.select(*FINGERPRINT).distinct(), FINGERPRINT, "left_anti")


def append_manifest(lake: Lake, rows: DataFrame) -> None:
    lake.table(*MANIFEST).append(rows.select(*MANIFEST_SCHEMA.fieldNames()))
