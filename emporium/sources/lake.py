"""Layout of the lake: one folder per layer, one table per folder.

Tables are addressed by path, so the lake works without a metastore; see
:mod:`emporium.sources.catalog` for tables by name.
The lake root is an argument; :func:`default_lake_root` derives a fresh one
from the cluster's shared checkpoint folder (``spark.checkpoint.dir``) when
a job is run without one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.sources.files import path_exists
from emporium.sources.tables import StoredTable


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir on the session or pass a lake root"
        )
    return found.rstrip("/")


def default_lake_root(spark: SparkSession, label: str = "lake") -> str:
    """A new, empty lake folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/emporium-{label}-{uuid.uuid4().hex[:12]}"


class Lake:
    """Tables under ``root/<layer>/<table>``.

    All but the quarantine, a plain Parquet folder, are :class:`StoredTable`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def table(self, layer: str, table: str) -> StoredTable:
        return StoredTable(self.spark, self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """An appended table."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, table))
