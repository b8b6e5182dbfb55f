"""Bronze tables read from a folder of Parquet tables.

A folder of raw tables holds one ``<raw_table>.parquet`` per entity (for
example ``order_headers.parquet``), each with every business column as text
plus the lineage columns: the bronze layer as landed.  The same interface is
offered by :class:`emporium.sources.bronze.BronzeStore` for bronze written by
the ingest job, so silver jobs run on either.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from emporium.entities import ENTITIES
from emporium.sources.files import hadoop_path, path_exists


class RawTables:
    """Raw (bronze-shaped) tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Any table of the folder by its file name stem."""
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def entity(self, name: str) -> DataFrame | None:
        """The bronze rows of an entity, by its landing name (``orders``);
        None when the folder has no such table.  Other read errors raise."""
        path = f"{self.root}/{ENTITIES[name].raw_table}.parquet"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def state(self, name: str) -> str:
        """Changes whenever the files of an entity do."""
        fs, path = hadoop_path(self.spark, f"{self.root}/{ENTITIES[name].raw_table}.parquet")
        files, found = [], fs.listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()
