"""Landing files: the CSV drops, one folder per run date.

Layout: ``<landing_root>/<run_date>/<entity>_NN.csv``.  Listing uses the
``binaryFile`` source with only path, size and modification time selected,
so file contents are never read while taking the inventory.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.entities import ENTITIES, LINEAGE_COLUMNS
from emporium.sources.files import hadoop_path

FILE_PATTERN = r"^(.*)_[0-9]+\.csv$"
#: Bytes above which a file is first searched for fields that span lines, to let several tasks read it.
LARGE_FILE = 64 << 20


class LandingError(RuntimeError):
    """A landing folder is incomplete or a file cannot be loaded as it is."""


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark reports file paths (scheme included, no trailing slash)."""
    fs, p = hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def _runs_glob(landing_root: str, run_dates: Sequence[str] | None) -> str:
    if not run_dates:
        return f"{landing_root}/*/*.csv"
    if len(run_dates) == 1:
        return f"{landing_root}/{run_dates[0]}/*.csv"
    return f"{landing_root}/{{{','.join(run_dates)}}}/*.csv"


def landing_inventory(
    spark: SparkSession,
    landing_root: str,
    run_dates: Sequence[str] | None = None,
    source_root: str | None = None,
) -> DataFrame:
    """One row per landed CSV file: entity, source_file, path, file_size,
    file_mod_time and run_date (the name of its folder).

    ``source_file`` is the path below ``source_root`` when given, else the
    full path.  Zero-byte files are not listed by the ``binaryFile`` source
    and so count as missing.
    """
    root = qualified(spark, landing_root)
    files = (
        spark.read.format("binaryFile")
        .load(_runs_glob(root, run_dates))
        .select("path", F.col("length").alias("file_size"), F.col("modificationTime").alias("file_mod_time"))
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    strip = qualified(spark, source_root) if source_root else ""
    source_file = F.expr(f"substring(path, {len(strip) + 1})") if strip else F.col("path")
    return files.select(
        F.regexp_extract(name, FILE_PATTERN, 1).alias("entity"),
        source_file.alias("source_file"),
        "path",
        "file_size",
        "file_mod_time",
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("run_date"),
    )


def check_complete(
    inventory: DataFrame,
    required: Sequence[str] | Mapping[str, Collection[str]] = (),
    known: Sequence[str] = tuple(ENTITIES),
) -> None:
    """Raise :class:`LandingError` before anything is written when a run
    folder lacks a file of a ``required`` entity, or holds a CSV file that
    names no known entity.

    Drops usually carry only the entities that changed, so nothing is
    required by default; pass the entities that every run needs, or those of
    each run by its date.
    Collects one row per (run_date, entity) present: a handful per run.
    """
    present = inventory.select("run_date", "entity").distinct().collect()
    by_run: dict[str, set[str]] = {}
    for r in present:
        by_run.setdefault(r["run_date"], set()).add(r["entity"])
    by_date = isinstance(required, Mapping)
    for run in required if by_date else ():
        by_run.setdefault(run, set())
    for run, found in sorted(by_run.items()):
        unknown = sorted(found - set(known))
        if unknown:
            raise LandingError(f"run {run}: files of unknown entities {unknown}")
        missing = sorted(set(required.get(run, ()) if by_date else required) - found)
        if missing:
            raise LandingError(f"run {run}: no file (or an empty file) for {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; inner spaces stay.

    Names that collide after normalisation, or with a lineage column, are
    rejected rather than silently merged.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: set[str] = set()
    for n in names:
        if n in seen or n in LINEAGE_COLUMNS:
            raise LandingError(f"header {n!r} repeats or collides with a lineage column")
        seen.add(n)
    return df.toDF(*names)


def _norm_path(path: str) -> str:
    """file:/x, file:///x and file://x name the same local file."""
    return re.sub(r"^file:/+", "file:///", path)


def files_of_whole_lines(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Those of ``paths`` in which every line is a record of its own, so that they can be cut at any line end.

    A line that leaves a quote open continues on the next one.  Files with carriage returns or lines of blanks count
    as not cuttable, because what these mean depends on the rest of the file.
    """
    field = '(?:"[^"]*+"|[^",]*+)'
    line, text = F.col("value"), F.replace("value", F.lit('""'), F.lit(""))
    whole = text.rlike(f"^{field}(?:,{field})*+$") & ~line.contains("\r") & ((line == "") | (F.trim(line) != ""))
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(F.col("_metadata.file_path").alias("path"), whole.alias("whole"))
    found = {_norm_path(r["path"]) for r in lines.groupBy("path").agg(F.every("whole").alias("whole")).where("whole").collect()}
    return {path for path in paths if _norm_path(path) in found}


def read_csv_text(
    spark: SparkSession,
    sizes: Mapping[str, int],
    line_sep: str | None = None,
    schema: StructType | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV files with a header, every column as text, and the file of each row as ``_path``.

    ``sizes`` has the bytes of each file by its path.  Quoted fields may span lines and a doubled quote is a literal
    quote; an empty field is NULL.  Every file's header must equal ``schema``, or else the first one's, because CSV
    columns are matched by position.  Many files are read in parallel.  One file is read by one task, but a large one
    by many if no field in it spans lines.
    """
    large = [path for path, size in sizes.items() if size > LARGE_FILE]
    cut = files_of_whole_lines(spark, large) if large and not line_sep else set()
    frames = []
    for multi_line, paths in ((True, [path for path in sizes if path not in cut]), (False, sorted(cut))):
        if not paths:
            continue
        reader = (
            spark.read.option("header", True)
            .option("multiLine", multi_line)
            .option("quote", '"')
            .option("escape", '"')
            .option("enforceSchema", False)
            .option("mode", mode)
        )
        if line_sep:
            reader = reader.option("lineSep", line_sep)
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.csv(paths)
        schema = rows.schema
        frames.append(rows.select("*", F.col("_metadata.file_path").alias("_path")))
    return reduce(DataFrame.union, frames)
