"""The past of customers, sellers and products: every version with its period of validity.

The current-state dimensions overwrite what a key was before.  Here each drop's state of a key (the version that silver
would pick from that drop alone) is compared with the one before, and successive equal states form one version.
The history is one stored table per dimension, with all attributes.  A newer drop closes a key's current version
and opens the next, so loading drop by drop gives the same table as loading everything at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.entities import ENTITIES, LINEAGE_COLUMNS
from emporium.operators.versions import newest_version
from emporium.sources.lake import Lake, default_lake_root
from emporium.sources.raw import RawTables
from emporium.sources.tables import same_keys

#: Dimension name to the landed entity.
DIMENSIONS = {"customer": "customers", "seller": "sellers", "product": "products"}


def states(bronze: DataFrame, key: str) -> DataFrame:
    """One row per key and drop: the key, valid_from (the drop), and the attributes."""
    attributes = [c for c in bronze.columns if c not in (key, *LINEAGE_COLUMNS)]
    per_drop = newest_version(bronze, [key, "run_date"], ["ingested_at"], [*attributes, "source_file"])
    return per_drop.select(key, F.col("run_date").alias("valid_from"), *attributes)


def versions(found: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Number the versions among ``found`` (key, valid_from, attributes): equal neighbours become one.

    A key's rows are as many as the drops it landed in, however large a share of all keys one drop sends.
    """
    in_time = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*attributes)
    first = F.row_number().over(in_time) == 1
    changed = found.withColumn("_before", F.lag(state).over(in_time)).withColumn("_first", first)
    changed = changed.where(F.col("_first") | ~state.eqNullSafe(F.col("_before")))
    names = F.concat_ws(",", *[F.when(~F.col(a).eqNullSafe(F.col("_before")[a]), F.lit(a)) for a in attributes])
    valid_to = F.lead("valid_from").over(in_time)
    return changed.select(
        key,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.when(~F.col("_first"), names).alias("changed_columns"),
        *attributes,
    )


def update_history(lake: Lake, dimension: str, bronze: DataFrame) -> int:
    """Take the drops that the dimension's history lacks into it; returns how many of its rows changed.

    Only the keys of these drops are read from the history.  Drops need to come in order of their run dates.
    """
    entity = ENTITIES[DIMENSIONS[dimension]]
    key, attributes = entity.keys[0], [c for c in entity.columns if c != entity.keys[0]]
    table = lake.table("history", dimension)
    known = table.version()
    if known:
        bronze = bronze.where(F.col("run_date") > known.notes["newest_drop"])
    newest_drop = bronze.agg(F.max("run_date")).first()[0]
    if newest_drop is None and known:
        return 0
    new = states(bronze, key)
    if known:
        stored = table.read(known)
        touched = stored.join(new.select(key).distinct().alias("new"), same_keys(stored, new, [key]), "left_semi")
        new = touched.select(key, "valid_from", *attributes).unionByName(new)
    return table.upsert(versions(new, key, attributes), [key, "version"], notes={"newest_drop": newest_drop or ""})


def history(lake: Lake) -> DataFrame:
    """All versions of all dimensions, without their attributes."""
    frames = []
    for dimension, name in DIMENSIONS.items():
        rows = lake.table("history", dimension).read()
        frames.append(
            rows.select(
                F.lit(dimension).alias("dimension"), F.col(ENTITIES[name].keys[0]).alias("key_value"),
                "version", "valid_from", "valid_to", "is_current", "changed_columns",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def dimension_history_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Every version of customers, sellers and products with the drops between which it held."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "history"))
    raw = RawTables(spark, root)
    for dimension, name in DIMENSIONS.items():
        update_history(lake, dimension, raw.entity(name))
    return history(lake)


def _history_sql(dimension: str, table: str, key: str, attributes: list[str]) -> str:
    columns = ", ".join(attributes)
    ties = ", ".join(f"{a} ASC NULLS FIRST" for a in attributes)
    names = ", ".join(f"CASE WHEN {a} IS DISTINCT FROM before.{a} THEN '{a}' END" for a in attributes)
    return f"""
SELECT '{dimension}' AS dimension, key_value, version, valid_from,
       lead(valid_from) OVER k AS valid_to, lead(valid_from) OVER k IS NULL AS is_current, changed_columns
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY key_value ORDER BY valid_from) AS INTEGER) AS version FROM (
    SELECT {key} AS key_value, run_date AS valid_from,
           CASE WHEN row_number() OVER w > 1 THEN concat_ws(',', {names}) END AS changed_columns,
           before IS NULL OR {{{", ".join(f"'{a}': {a}" for a in attributes)}}} IS DISTINCT FROM before AS opens
    FROM (
      SELECT *, lag({{{", ".join(f"'{a}': {a}" for a in attributes)}}}) OVER (PARTITION BY {key} ORDER BY run_date) AS before
      FROM (SELECT {key}, run_date, {columns} FROM {table}
            QUALIFY row_number() OVER (PARTITION BY {key}, run_date ORDER BY ingested_at DESC NULLS LAST, {ties}) = 1)
    ) WINDOW w AS (PARTITION BY {key} ORDER BY run_date)
  ) WHERE opens
) WINDOW k AS (PARTITION BY key_value ORDER BY valid_from)
"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_history_sql(d, ENTITIES[n].raw_table, ENTITIES[n].keys[0], list(ENTITIES[n].columns[1:]))})"
    for d, n in DIMENSIONS.items()
)
