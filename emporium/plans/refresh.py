"""Layer refreshes: silver from bronze, gold from silver, and the whole chain.

Every refresh is idempotent: a rerun on the same input writes nothing.  Each
table switches to its new rows in one step, so a refresh that was killed is
simply started again.  A failure in one layer raises and stops the later
layers.

A silver table notes the newest drop it took in, and a gold table the
versions of the silver tables it was built from, together with the data.  The
incremental refreshes start from these notes, so nothing is skipped or
applied twice wherever the last run stopped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.entities import SILVER_ENTITIES
from emporium.operators.calendar import DEFAULT_END, DEFAULT_START
from emporium.plans import gold as gold_plans
from emporium.plans.gold import DEFAULT_AS_OF, GOLD_TABLES, Gold, StoredGold, write_gold
from emporium.plans.reports import REPORTS, run_reports
from emporium.plans.silver import TABLE_NAMES, Silver, StoredSilver, origin_note, write_silver
from emporium.sources.bronze import BronzeStore
from emporium.sources.catalog import name_tables
from emporium.sources.lake import Lake, default_lake_root
from emporium.sources.raw import RawTables

COUNTS_SCHEMA = "table_name string, row_count bigint"

#: The silver tables that each gold table is built from.
GOLD_SOURCES = {
    "dim_date": (),
    "dim_product": ("products",),
    "dim_customer": ("customers", "geolocation"),
    "dim_seller": ("sellers", "geolocation"),
    "fact_sales": ("order_items", "orders"),
    "fact_logistics": ("orders",),
}


def _counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    rows = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    ]
    if not rows:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), rows)


def silver_refresh(
    spark: SparkSession, lake: Lake, bronze, entities: Sequence[str] = SILVER_ENTITIES
) -> dict[str, DataFrame]:
    """Upsert every silver table from ``bronze``; entities without bronze are skipped.

    So are tables whose last update took in the same bronze rows, as after a refresh that was killed.

    Returns the tables of these entities as read back, by silver table name.
    """
    for entity in entities:
        raw = bronze.entity(entity)
        if raw is not None:
            state = getattr(bronze, "state", None)
            write_silver(lake, entity, raw, source=state(entity) if state else None)
    stored = StoredSilver(lake)
    return {TABLE_NAMES[e]: stored.table(e) for e in entities if TABLE_NAMES[e] in stored.versions}


class _NewerDrops:
    """Bronze rows of drops later than the newest one silver took in."""

    def __init__(self, bronze, newest: dict[str, str]):
        self.bronze, self.newest = bronze, newest

    def entity(self, name: str):
        raw = self.bronze.entity(name)
        if raw is None:
            return None
        last = self.newest.get(name)
        return raw if last is None else raw.where(F.col("run_date") > F.lit(last))


class DropsUntil:
    """Bronze as it was after the drop ``until``."""

    def __init__(self, bronze, until: str):
        self.bronze, self.until = bronze, until

    def entity(self, name: str):
        raw = self.bronze.entity(name)
        return None if raw is None else raw.where(F.col("run_date") <= F.lit(self.until))

    def state(self, name: str) -> str:
        return f"{self.bronze.state(name)} until {self.until}"


def silver_incremental_refresh(
    spark: SparkSession, lake: Lake, bronze, entities: Sequence[str] = SILVER_ENTITIES
) -> dict[str, DataFrame]:
    """Upsert only the drops newer than those that each table already took in."""
    newest = {e: v.notes["newest_drop"] for e in entities if (v := StoredSilver(lake).versions.get(TABLE_NAMES[e]))}
    return silver_refresh(spark, lake, _NewerDrops(bronze, newest), entities)


def built_from(name: str, silver: Silver, as_of: str | _dt.datetime) -> dict[str, str]:
    """What a gold table notes about its origin; empty for silver that isn't stored."""
    if not isinstance(silver, StoredSilver):
        return {}
    notes = {source: str(silver.versions[source].number) for source in GOLD_SOURCES[name]}
    return notes | ({"as_of": str(as_of)} if name == "fact_logistics" else {})


def gold_refresh(
    spark: SparkSession,
    lake: Lake,
    silver: Silver,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    calendar: tuple[str, str] = (DEFAULT_START, DEFAULT_END),
    complete: bool = False,
) -> dict[str, DataFrame]:
    """Replace the calendar, upsert the dimensions and facts, and return the tables as read back.

    Rows that silver no longer gives stay, unless it is ``complete``.
    """
    gold = Gold(silver, spark, as_of=as_of, calendar=calendar)
    for name in GOLD_TABLES:
        write_gold(lake, name, getattr(gold, name), built_from(name, silver, as_of), complete)
    stored = StoredGold(lake)
    return {name: getattr(stored, name) for name in GOLD_TABLES}


def is_current(lake: Lake, entity: str) -> bool:
    """Whether the silver table of an entity notes that it took in bronze as it is now."""
    version = lake.table("silver", TABLE_NAMES[entity]).version()
    return version is not None and origin_note(BronzeStore(lake).state(entity)).items() <= version.notes.items()


def refresh_if_stale(lake: Lake, entities: Iterable[str], as_of: str | _dt.datetime = DEFAULT_AS_OF) -> None:
    """Bring the silver tables of ``entities``, and gold, in line with bronze, unless their notes say that they are."""
    bronze = BronzeStore(lake)
    for entity in entities:
        if not is_current(lake, entity):
            write_silver(lake, entity, bronze.entity(entity), complete=True, source=bronze.state(entity))
    silver = StoredSilver(lake)
    built = {name: lake.table("gold", name).version() for name in GOLD_TABLES}
    if any(version is None or version.notes != built_from(name, silver, as_of) for name, version in built.items()):
        gold_refresh(lake.spark, lake, silver, as_of=as_of, complete=True)


def note_as_current(lake: Lake, entities: Iterable[str], as_of: str | _dt.datetime = DEFAULT_AS_OF) -> None:
    """Note that the silver tables of ``entities``, and gold, agree with bronze as it is now."""
    bronze = BronzeStore(lake)
    for entity in entities:
        table = lake.table("silver", TABLE_NAMES[entity])
        table.note(table.version().notes | origin_note(bronze.state(entity)))
    silver = StoredSilver(lake)
    for name in GOLD_TABLES:
        lake.table("gold", name).note(built_from(name, silver, as_of))


def _changed_gold(lake: Lake, silver: StoredSilver, name: str, since: dict[str, str], as_of: str | _dt.datetime) -> DataFrame:
    """The rows of a gold table that a change in silver since the noted versions can have touched."""

    def changed(table: str) -> DataFrame:
        return lake.table("silver", table).changes_since(int(since[table]))

    def living_at_changed_prefixes(people: DataFrame, table: str, key: str, prefix: str) -> DataFrame:
        ids = changed(table).select(key)
        moved = changed("geolocation").select(F.col("geolocation_zip_code_prefix").alias(prefix))
        ids = ids.union(people.join(moved, prefix, "left_semi").select(key)).distinct()
        return people.join(ids, key, "left_semi")

    if name == "dim_product":
        return gold_plans.dim_product(changed("products"))
    if name == "dim_customer":
        people = living_at_changed_prefixes(silver.customers, "customers", "customer_id", "customer_zip_code_prefix")
        return gold_plans.dim_customer(people, silver.geolocation)
    if name == "dim_seller":
        people = living_at_changed_prefixes(silver.sellers, "sellers", "seller_id", "seller_zip_code_prefix")
        return gold_plans.dim_seller(people, silver.geolocation)
    if name == "fact_sales":
        # A line changes with its order, and appears with whichever of the two lands last.
        touched = changed("orders").select("order_id").union(changed("order_items").select("order_id")).distinct()
        return gold_plans.fact_sales(
            silver.order_items.join(touched, "order_id", "left_semi"), silver.orders.join(touched, "order_id", "left_semi")
        )
    return gold_plans.fact_logistics(changed("orders"), as_of)


def gold_incremental_refresh(
    spark: SparkSession, lake: Lake, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> dict[str, int]:
    """Carry into gold only what changed in silver since gold was last built; returns the changed rows per table.

    The result equals :func:`gold_refresh` over the same silver tables.  A table that was never built from stored
    silver, or for another instant, is refreshed whole.
    """
    silver = StoredSilver(lake)
    gold = Gold(silver, spark, as_of=as_of)
    changed = {}
    for name in GOLD_TABLES:
        version = lake.table("gold", name).version()
        notes = built_from(name, silver, as_of)
        if version and version.notes == notes:
            changed[name] = 0
            continue
        known = version is not None and set(version.notes) == set(notes) and version.notes.get("as_of") == notes.get("as_of")
        rows = _changed_gold(lake, silver, name, version.notes, as_of) if known and GOLD_SOURCES[name] else getattr(gold, name)
        changed[name] = write_gold(lake, name, rows, notes)
    return changed


def silver_refresh_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Refresh the eight silver tables from the raw tables; return their row counts."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "silver"))
    return _counts(spark, silver_refresh(spark, lake, RawTables(spark, root)))


def lake_counts(lake: Lake) -> DataFrame:
    """The rows of every silver and gold table: layer, table_name, row_count."""
    silver = StoredSilver(lake)
    tables = [("silver", name, lake.table("silver", name).read(version)) for name, version in silver.versions.items()]
    tables += [("gold", name, lake.table("gold", name).read()) for name in GOLD_TABLES]
    counts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, df in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def silver_incremental_refresh_job(
    spark: SparkSession, root: str, cutoff: str = "2018-01-01", lake_root: str | None = None
) -> DataFrame:
    """Build silver from the drops up to ``cutoff``, then take in only the
    later drops; return the row counts of the final tables."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "silver"))
    raw = RawTables(spark, root)
    silver_refresh(spark, lake, DropsUntil(raw, cutoff))
    return _counts(spark, silver_incremental_refresh(spark, lake, raw))


def gold_refresh_job(
    spark: SparkSession, root: str, lake_root: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Write silver from the raw tables, then refresh gold; return gold row counts."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "gold"))
    silver_refresh(spark, lake, RawTables(spark, root))
    return _counts(spark, gold_refresh(spark, lake, StoredSilver(lake), as_of=as_of))


def gold_incremental_refresh_job(
    spark: SparkSession, root: str, cutoff: str = "2018-01-01", lake_root: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Build silver and gold from the drops up to ``cutoff``, then carry only the later drops' changes into both.

    Returns the row count of every gold table and how many of its rows changed.
    """
    lake = Lake(spark, lake_root or default_lake_root(spark, "gold"))
    raw = RawTables(spark, root)
    silver_refresh(spark, lake, DropsUntil(raw, cutoff))
    gold_refresh(spark, lake, StoredSilver(lake), as_of=as_of)
    silver_incremental_refresh(spark, lake, raw)
    changed = gold_incremental_refresh(spark, lake, as_of)
    counts = _counts(spark, {name: lake.table("gold", name).read() for name in GOLD_TABLES})
    rows = F.create_map(*[F.lit(x) for item in changed.items() for x in item])
    return counts.withColumn("changed_rows", rows[F.col("table_name")].cast("bigint"))


def lakehouse_catalog_job(
    spark: SparkSession, root: str, lake_root: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh silver and gold, then count every table by name in a session that knows only the lake's folder."""
    lake_root = lake_root or default_lake_root(spark, "catalog")
    lake = Lake(spark, lake_root)
    silver_refresh(spark, lake, RawTables(spark, root))
    gold_refresh(spark, lake, StoredSilver(lake), as_of=as_of)
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    counts = [
        f"SELECT '{database}' AS database_name, '{table}' AS table_name, count(*) AS row_count FROM {database}.{table}"
        for database, table in name_tables(later, lake_root)
    ]
    return later.sql(" UNION ALL ".join(counts))


class _GoldWithOrders:
    def __init__(self, gold: dict[str, DataFrame], orders: DataFrame):
        self.__dict__.update(gold)
        self.orders = orders


def lakehouse_refresh(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    source_root: str | None = None,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Landing to bronze, silver, gold and the five reports, in that order.

    Returns one row per report with its row count.
    """
    from emporium.plans.ingest import ingest, run_dates_of

    ingest(spark, landing_root, lake, run_dates_of(spark, landing_root), source_root)
    bronze = BronzeStore(lake)
    silver_refresh(spark, lake, bronze)
    stored_silver = StoredSilver(lake)
    gold = gold_refresh(spark, lake, stored_silver, as_of=as_of)
    reports = run_reports(_GoldWithOrders(gold, stored_silver.orders))
    rows = [
        reports[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name in REPORTS
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)
