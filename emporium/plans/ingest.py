"""Incremental ingest of landing CSV files into bronze.

A run lists the landing folders, keeps the file versions the manifest does
not hold, reads each entity's new files in one CSV scan, appends them to
bronze with lineage columns and only then appends the manifest.  Repeating
a run writes nothing.  A file version is a path with a size and a
modification time, which bronze keeps with every row.  So a version already
written to bronze but not recorded (a load that stopped between the two
writes) is recognised and recorded without being written again, and a file
that was replaced is loaded again, also by one with an earlier time.

The three steps are separate functions (:func:`plan_ingest`,
:func:`load_files`, :func:`record_files`) so callers can run, retry or
inspect them one at a time; :func:`ingest` runs all three.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emporium.entities import ENTITIES
from emporium.sources.bronze import FILE_COLUMNS, BronzeStore, append_bronze, written_file_versions
from emporium.sources.lake import Lake
from emporium.sources.landing import check_complete, landing_inventory, normalize_headers, read_csv_text
from emporium.sources.manifest import MANIFEST_SCHEMA, append_manifest, read_manifest, unrecorded

REPORT_SCHEMA = "entity string, source_file string, run_date string, row_count bigint"


@dataclass
class IngestPlan:
    """What one ingest run will do; file lists are metadata, one row per file."""

    ingested_at: _dt.datetime
    to_load: list[Row] = field(default_factory=list)
    to_record: list[Row] = field(default_factory=list)

    @property
    def empty(self) -> bool:
        return not self.to_load and not self.to_record


def _now() -> _dt.datetime:
    # millisecond precision, like file modification times
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def plan_ingest(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    run_dates: Sequence[str] | None = None,
    source_root: str | None = None,
    entities: Sequence[str] = tuple(ENTITIES),
    required: Sequence[str] | Mapping[str, Collection[str]] = (),
) -> IngestPlan:
    """List the runs, check the files (every ``required`` entity present, for
    all runs or by run, and no unknown entity) and split the unrecorded file versions into those to
    load and those only to record."""
    inventory = landing_inventory(spark, landing_root, run_dates, source_root)
    check_complete(inventory, required, entities)
    todo = unrecorded(inventory.where(F.col("entity").isin(list(entities))), read_manifest(spark, lake)).collect()
    plan = IngestPlan(ingested_at=_now())
    by_entity: dict[str, list[Row]] = {}
    for r in todo:
        by_entity.setdefault(r["entity"], []).append(r)
    for entity, rows in sorted(by_entity.items()):
        written = written_file_versions(lake, entity, sorted({r["run_date"] for r in rows}))
        seen = set() if written is None else {tuple(w) for w in written.collect()}
        for r in sorted(rows, key=lambda x: x["source_file"]):
            known = (r["source_file"], r["file_size"], r["file_mod_time"]) in seen
            (plan.to_record if known else plan.to_load).append(r)
    return plan


def _norm_path(c):
    # file:/x, file:///x and file://x name the same local file
    return F.regexp_replace(c, r"^file:/+", "file:///")


def load_files(spark: SparkSession, lake: Lake, plan: IngestPlan, line_sep: str | None = None) -> None:
    """Append every file of ``plan.to_load`` to bronze, one scan per entity."""
    by_entity: dict[str, list[Row]] = {}
    for r in plan.to_load:
        by_entity.setdefault(r["entity"], []).append(r)
    schema = "_path string, source_file string, run_date string, file_size long, file_mod_time timestamp"
    for entity, rows in sorted(by_entity.items()):
        files = spark.createDataFrame([(r["path"], *(r[c] for c in ("source_file", "run_date", *FILE_COLUMNS))) for r in rows], schema)
        files = files.withColumn("_path", _norm_path(F.col("_path")))
        raw = read_csv_text(spark, {r["path"]: r["file_size"] for r in rows}, line_sep)
        data = normalize_headers(raw.drop("_path"))
        business = data.columns
        data = raw.toDF(*business, "_path").withColumn("_path", _norm_path(F.col("_path")))
        # One row per file; without a shuffle the rows of a large file stay spread over many tasks.
        stamped = data.join(F.broadcast(files), "_path").select(
            *business,
            F.lit(plan.ingested_at).cast("timestamp").alias("ingested_at"),
            "source_file",
            "run_date",
            *FILE_COLUMNS,
        )
        append_bronze(lake, entity, stamped, grouped=True)


def record_files(spark: SparkSession, lake: Lake, plan: IngestPlan) -> None:
    """Append the manifest rows of every file the plan loaded or found written."""
    rows = plan.to_load + plan.to_record
    if not rows:
        return
    data = [
        (r["entity"], r["source_file"], r["file_size"], r["file_mod_time"], r["run_date"], plan.ingested_at)
        for r in rows
    ]
    append_manifest(lake, spark.createDataFrame(data, MANIFEST_SCHEMA))


def ingest(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    run_dates: Sequence[str] | None = None,
    source_root: str | None = None,
    line_sep: str | None = None,
    required: Sequence[str] | Mapping[str, Collection[str]] = (),
) -> IngestPlan:
    """Load the unseen files of the given runs (all runs when None)."""
    plan = plan_ingest(spark, landing_root, lake, run_dates, source_root, required=required)
    if plan.to_load:
        load_files(spark, lake, plan, line_sep)
    record_files(spark, lake, plan)
    return plan


def loaded_files(lake: Lake) -> DataFrame:
    """One row per file in bronze: entity, source_file, run_date, row_count."""
    spark = lake.spark
    store = BronzeStore(lake)
    frames = []
    for name in ENTITIES:
        df = store.entity(name)
        if df is None:
            continue
        frames.append(
            df.groupBy("source_file", "run_date")
            .agg(F.count("*").alias("row_count"))
            .select(F.lit(name).alias("entity"), "source_file", "run_date", "row_count")
        )
    if not frames:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_dates_of(spark: SparkSession, landing_root: str) -> list[str]:
    """The run folders present under ``landing_root``, ascending."""
    inv = landing_inventory(spark, landing_root)
    return sorted(r[0] for r in inv.select("run_date").distinct().collect())
