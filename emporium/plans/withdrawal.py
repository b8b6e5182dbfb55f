"""Take back faulty drops after they were loaded, as if they had never arrived.

Bronze and the manifest lose the rows of these drops, so a corrected file counts as new when it lands.  Silver and gold
are then brought in line with what is left: a key whose newest version was withdrawn returns to the newest one that
remains, and a key without rows goes, with all that was derived from it.  Only partitions with changes are rewritten.

Each table switches in one step, and a run that was stopped is finished by running it again.  When a corrected drop
lands later, refresh silver whole: an incremental refresh takes only drops newer than the newest it has seen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.entities import ENTITIES
from emporium.plans.gold import DEFAULT_AS_OF, GOLD_KEYS, GOLD_TABLES
from emporium.plans.refresh import gold_refresh, is_current, note_as_current, silver_refresh
from emporium.plans.silver import TABLE_NAMES, TRANSFORMS, StoredSilver, silver_keys, write_silver
from emporium.sources.bronze import BronzeStore, append_bronze
from emporium.sources.lake import Lake, default_lake_root
from emporium.sources.manifest import MANIFEST, append_manifest
from emporium.sources.raw import RawTables
from emporium.sources.tables import FEW_IDS, LANDED, StoredTable, Version, row_digest, same_keys

JUNE_2018 = tuple(f"2018-06-{day:02}" for day in range(1, 31))


def _return_to_older_versions(lake: Lake, entity: str, run_dates: Sequence[str]) -> None:
    """Bring a silver table in line with bronze without the drops of ``run_dates``."""
    bronze = BronzeStore(lake)
    withdrawn = F.coalesce(F.col("run_date").isin(list(run_dates)), F.lit(False))
    left = bronze.entity(entity).where(~withdrawn)
    if not is_current(lake, entity):
        write_silver(lake, entity, left, complete=True)
        return
    # Only keys with a withdrawn row can change.
    keys, table = silver_keys(entity), lake.table("silver", TABLE_NAMES[entity])
    touched = bronze.entity(entity).where(withdrawn).select(*keys).distinct().checkpoint()
    count = touched.count()
    if not count:
        return
    touched = F.broadcast(touched) if count <= FEW_IDS else touched
    notes = table.version().notes | {"newest_drop": left.agg(F.max("run_date")).first()[0] or ""}
    versions = left.join(touched, same_keys(left, touched, keys), "left_semi")
    table.upsert(TRANSFORMS[entity](versions), keys, LANDED, notes, complete=True, within=touched)


def withdraw_drops(lake: Lake, run_dates: Sequence[str], as_of: str | _dt.datetime = DEFAULT_AS_OF) -> None:
    """Withdraw the drops of ``run_dates`` from every table of the lake."""
    silver = StoredSilver(lake)
    refreshed = [entity for entity in ENTITIES if TABLE_NAMES[entity] in silver.versions]
    for entity in refreshed:
        _return_to_older_versions(lake, entity, run_dates)
    gold_refresh(lake.spark, lake, StoredSilver(lake), as_of=as_of, complete=True)
    # Bronze comes last: as long as it has the drops, a run that was stopped finds the same keys again.
    drops = lake.spark.createDataFrame([(run,) for run in run_dates], "run_date string")
    for entity in ENTITIES:
        lake.table("bronze", entity).remove(drops)
    lake.table(*MANIFEST).remove(drops)
    note_as_current(lake, refreshed, as_of)


def lake_tables(lake: Lake) -> dict[tuple[str, str], tuple[StoredTable, tuple[str, ...]]]:
    """The lake's tables by layer and name, bronze under the names of the raw tables; silver and gold with their keys."""
    tables = {("bronze", entity.raw_table): (lake.table("bronze", name), ()) for name, entity in ENTITIES.items()}
    tables[MANIFEST] = (lake.table(*MANIFEST), ())
    tables |= {("silver", TABLE_NAMES[name]): (lake.table("silver", TABLE_NAMES[name]), silver_keys(name)) for name in ENTITIES}
    tables |= {("gold", name): (lake.table("gold", name), GOLD_KEYS.get(name, ("date_key",))) for name in GOLD_TABLES}
    return {name: found for name, found in tables.items() if found[0].version()}


def changed_rows(table: StoredTable, keys: Sequence[str], before: Version) -> int:
    """Keys that the table had ``before`` and still has, of which another column changed."""
    if table.version().number == before.number:
        return 0
    columns = [field.name for field in before.schema if field.name not in (*keys, LANDED)]
    old, new = (rows.select(*keys, row_digest(rows, columns).alias("digest")) for rows in (table.read(before), table.read()))
    return old.join(new, same_keys(old, new, keys) & (old["digest"] != new["digest"])).count()


def withdraw_drops_job(
    spark: SparkSession, root: str, run_dates: Sequence[str] = JUNE_2018, lake_root: str | None = None
) -> DataFrame:
    """Load a lake from the raw tables, withdraw drops from it, and report each table's rows before and after."""
    lake, raw = Lake(spark, lake_root or default_lake_root(spark, "withdrawal")), RawTables(spark, root)
    for entity in ENTITIES:
        append_bronze(lake, entity, raw.entity(entity))
    append_manifest(lake, raw.table("bronze_manifest"))
    silver_refresh(spark, lake, BronzeStore(lake))
    gold_refresh(spark, lake, StoredSilver(lake))

    before = {name: table.version() for name, (table, _) in lake_tables(lake).items()}
    withdraw_drops(lake, run_dates)
    rows = [
        (*name, table.read(before[name]).count(), table.read().count(), changed_rows(table, keys, before[name]) if keys else 0)
        for name, (table, keys) in lake_tables(lake).items()
    ]
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_before bigint, rows_after bigint, changed_rows bigint"
    )
