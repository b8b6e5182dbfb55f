"""Bronze: every landed record as text, with lineage, partitioned by run.

Rows are appended, one step per load; nothing else changes them but the
erasure of persons and the withdrawal of drops.  Beside the lineage columns each row keeps the size and
modification time of its file, so that a load can tell the versions of a file
that was replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.entities import LINEAGE_COLUMNS
from emporium.sources.lake import Lake

FILE_COLUMNS = ("file_size", "file_mod_time")


class BronzeStore:
    """Bronze tables of a lake; ``entity(name)`` is None for an entity never loaded."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def entity(self, name: str) -> DataFrame | None:
        """Business columns as landed, then the lineage columns."""
        table = self.lake.table("bronze", name)
        version = table.version()
        if version is None:
            return None
        rows = table.read(version)
        business = [c for c in rows.columns if c not in (*LINEAGE_COLUMNS, *FILE_COLUMNS)]
        return rows.select(*business, *LINEAGE_COLUMNS)

    def state(self, name: str) -> str:
        """Changes whenever the rows of an entity do."""
        table = self.lake.table("bronze", name)
        return f"{table.path} {table.version().number}"


def append_bronze(lake: Lake, entity: str, rows: DataFrame, grouped: bool = False) -> None:
    """Append rows (business columns plus lineage) to their run partitions; rows read from landing files are ``grouped``."""
    lake.table("bronze", entity).append(rows, "run_date", grouped=grouped)


def written_file_versions(lake: Lake, entity: str, run_dates: Sequence[str]) -> DataFrame | None:
    """The file versions in bronze (source_file, file_size, file_mod_time), reading only
    these columns of the given runs."""
    table = lake.table("bronze", entity)
    if table.version() is None or not run_dates:
        return None
    return table.read().where(F.col("run_date").isin(list(run_dates))).select("source_file", *FILE_COLUMNS).distinct()
