"""Data quality over bronze and silver: duplicates, version conflicts,
parse failures, quarantine, referential integrity, late landings, status
history and the ingest bookkeeping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.entities import BY_RAW_TABLE, ENTITIES, LINEAGE_COLUMNS
from emporium.functions.parsing import is_unparsable, parse_time_date
from emporium.operators.versions import oldest_version
from emporium.plans.silver import SILVER_CTES, Silver, _coord_sql, _int_sql, money_sql, time_sql
from emporium.sources.lake import Lake, default_lake_root
from emporium.sources.raw import RawTables

# Raw tables in report order.
RAW_TABLES = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "customers",
    "sellers",
    "geolocation",
    "category_names",
)

# The typed raw columns and the kind of text each must hold.
CHECKED_COLUMNS = {
    "order_headers": [
        ("order_purchase_timestamp", "time"),
        ("order_approved_at", "time"),
        ("order_delivered_carrier_date", "time"),
        ("order_delivered_customer_date", "time"),
        ("order_estimated_delivery_date", "time"),
    ],
    "order_items": [("shipping_limit_date", "time"), ("price", "money"), ("freight_value", "money")],
    "order_payments": [("payment_installments", "integer"), ("payment_value", "money")],
    "order_reviews": [
        ("review_score", "integer"),
        ("review_creation_date", "time"),
        ("review_answer_timestamp", "time"),
    ],
    "products": [
        ("product_name_lenght", "integer"),
        ("product_description_lenght", "integer"),
        ("product_photos_qty", "integer"),
        ("product_weight_g", "integer"),
        ("product_length_cm", "integer"),
        ("product_height_cm", "integer"),
        ("product_width_cm", "integer"),
    ],
    "customers": [],
    "sellers": [],
    "geolocation": [("geolocation_lat", "coordinate"), ("geolocation_lng", "coordinate")],
}


def _keys(table: str) -> tuple[str, ...]:
    return BY_RAW_TABLE[table].keys


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the values of ``columns``: 32 bytes that stand for them when rows are compared."""
    exact = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes if c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256))


def duplicate_profile(table: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct rows ignoring ingest time, distinct keys.

    Digests are counted instead of whole rows, so that memory and shuffles don't grow with the length of texts.
    """
    content = [c for c in df.columns if c != "ingested_at"]
    digests = df.select(
        _digest(df, df.columns).alias("row"), _digest(df, content).alias("content"), _digest(df, _keys(table)).alias("key")
    )
    return digests.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row").alias("distinct_rows"),
        F.count_distinct("content").alias("distinct_content"),
        F.count_distinct("key").alias("distinct_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def bronze_duplicate_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats, re-ingested copies and repeated keys per bronze table."""
    return _union([duplicate_profile(t, df) for t, df in raw.items()])


def version_conflicts(table: str, df: DataFrame) -> DataFrame:
    """Keys, keys with several contents, keys whose newest drop disagrees."""
    keys = list(_keys(table))
    content = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    content_struct = F.struct(*[c for c in content if c not in keys]).alias("_content")
    per_drop = (
        df.select(*keys, "run_date", content_struct)
        .distinct()
        .groupBy(*keys, "run_date")
        .agg(F.count("*").alias("_n"))
    )
    newest = per_drop.groupBy(*keys).agg(F.max_by("_n", "run_date").alias("_newest_n"))
    versions = df.select(*keys, content_struct).distinct().groupBy(*keys).agg(F.count("*").alias("_v"))
    per_key = versions.join(newest, [versions[k].eqNullSafe(newest[k]) for k in keys]).select(
        "_v", "_newest_n"
    )
    return per_key.agg(
        F.count("*").alias("keys"),
        F.count(F.when(F.col("_v") >= 2, 1)).alias("multi_version_keys"),
        F.count(F.when(F.col("_newest_n") >= 2, 1)).alias("same_drop_conflicts"),
    ).select(F.lit(table).alias("table_name"), "*")


def key_version_conflicts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table, keys with differing versions."""
    return _union([version_conflicts(t, df) for t, df in raw.items()])


def parse_failures(table: str, df: DataFrame) -> DataFrame | None:
    checked = CHECKED_COLUMNS.get(table, [])
    if not checked:
        return None
    aggs = [F.count("*").alias("row_count")]
    for col, kind in checked:
        aggs.append(F.count(F.when(F.col(col).isNull(), 1)).alias(f"n_{col}"))
        aggs.append(F.count(F.when(is_unparsable(kind, col), 1)).alias(f"b_{col}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.col(f"n_{col}").alias("null_count"),
                     F.col(f"b_{col}").alias("bad_count"))
            for col, _ in checked
        ]
    )
    return one.select(F.lit(table).alias("table_name"), "row_count", F.inline(rows)).select(
        "table_name", "column_name", "row_count", "null_count", "bad_count"
    )


def raw_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL and unparsable values per typed raw column; every row counts."""
    frames = [f for f in (parse_failures(t, df) for t, df in raw.items()) if f is not None]
    return _union(frames)


def bad_values(table: str, df: DataFrame) -> DataFrame | None:
    """One row per raw row and failing column, with the bad text and its origin."""
    checked = CHECKED_COLUMNS.get(table, [])
    if not checked:
        return None
    first = df.columns[0]
    failing = F.array(
        *[
            F.when(is_unparsable(kind, col), F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value")))
            for col, kind in checked
        ]
    )
    found = F.filter(failing, lambda x: x.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(first).alias("key_value"),
        "run_date",
        "source_file",
        F.explode(found).alias("_bad"),
    ).select("table_name", "_bad.column_name", "key_value", "_bad.raw_value", "run_date", "source_file")


def quarantine_bad_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every unparsable raw value with its table, column, key and origin."""
    frames = [f for f in (bad_values(t, df) for t, df in raw.items()) if f is not None]
    return _union(frames)


RELATIONS = (
    ("items_orders", "order_items", "order_id", "orders", "order_id"),
    ("items_products", "order_items", "product_id", "products", "product_id"),
    ("items_sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("payments_orders", "order_payments", "order_id", "orders", "order_id"),
    ("reviews_orders", "order_reviews", "order_id", "orders", "order_id"),
    ("orders_customers", "orders", "customer_id", "customers", "customer_id"),
)


def referential_integrity(silver: Silver) -> DataFrame:
    """Child rows whose reference matches no parent key (NULL counts as orphan)."""
    frames = []
    for name, child, ref, parent, key in RELATIONS:
        c = silver.table(child).select(F.col(ref).alias("_ref"))
        p = silver.table(parent).select(F.col(key).alias("_ref")).distinct().withColumn("_hit", F.lit(True))
        joined = c.join(p, "_ref", "left")
        frames.append(
            joined.agg(
                F.count("*").alias("child_rows"), F.count(F.when(F.col("_hit").isNull(), 1)).alias("orphan_rows")
            ).select(F.lit(name).alias("relation"), "child_rows", "orphan_rows")
        )
    return _union(frames)


def late_arriving_orders(order_headers: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per drop, orders first landed then and those landed over 30 days after purchase."""
    first = oldest_version(order_headers, ["order_id"])
    lag = F.datediff(F.to_date("run_date"), parse_time_date("order_purchase_timestamp"))
    f = first.select("run_date", lag.alias("_lag"))
    return f.groupBy("run_date").agg(
        F.count("*").alias("first_seen"),
        F.count(F.when(F.col("_lag") > late_after_days, 1)).alias("late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def order_status_history(order_headers: DataFrame) -> DataFrame:
    """The sequence of status changes of every order over its landed versions."""
    tie = [c for c in order_headers.columns if c not in ("order_id", "run_date", "ingested_at")]
    w = Window.partitionBy("order_id").orderBy(
        "run_date", "ingested_at", *[F.col(c).asc_nulls_first() for c in tie]
    )
    v = order_headers.withColumn("_prev", F.lag("order_status").over(w)).withColumn(
        "_i", F.row_number().over(w)
    )
    changed = v.where((F.col("_i") == 1) | ~F.col("order_status").eqNullSafe(F.col("_prev")))
    w2 = Window.partitionBy("order_id").orderBy("_i")
    return changed.select(
        "order_id",
        F.row_number().over(w2).cast("int").alias("change_no"),
        "order_status",
        "run_date",
    )


# Manifest names of the raw tables.
MANIFEST_ENTITY = {e.raw_table: e.name for e in ENTITIES.values()}


def unrecorded_bronze_files(raw: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Files present in bronze whose path no manifest row holds."""
    recorded = manifest.select("source_file").distinct()
    frames = []
    for table, df in raw.items():
        files = df.groupBy("source_file").agg(
            F.min("run_date").alias("run_date"),
            F.count("*").alias("bronze_rows"),
            F.count_distinct("ingested_at").alias("writes"),
        )
        frames.append(files.select("source_file", F.lit(MANIFEST_ENTITY[table]).alias("entity"), "run_date",
                                   "bronze_rows", "writes"))
    return _union(frames).join(recorded, "source_file", "left_anti")


def ingest_work_list(landing_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed file versions (entity, path, size, time) the manifest does not hold."""
    fingerprint = ["entity", "source_file", "file_size", "file_mod_time"]
    m = manifest.select(*fingerprint).distinct()
    return landing_files.join(m, fingerprint, "left_anti").select(
        "source_file", "entity", "file_size", "file_mod_time", "run_date"
    )


def _raw(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    r = RawTables(spark, root)
    return {t: r.table(t) for t in tables}


def bronze_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate profile of every raw table."""
    return bronze_duplicate_audit(_raw(spark, root))


def key_version_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Version conflicts of every raw table."""
    return key_version_conflicts(_raw(spark, root))


def raw_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse failure counts of every typed raw column."""
    return raw_parse_failures(_raw(spark, root, [t for t in RAW_TABLES if t != "category_names"]))


def quarantine_bad_rows_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write the unparsable raw values to a quarantine table and return it."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "quarantine"))
    bad = quarantine_bad_rows(_raw(spark, root, [t for t in RAW_TABLES if t != "category_names"]))
    path = lake.path("meta", "quarantine")
    bad.write.mode("append").partitionBy("table_name").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def referential_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references between silver tables, from raw tables."""
    return referential_integrity(Silver.from_raw(spark, root))


def late_arriving_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders first landed over 30 days after purchase, per drop."""
    return late_arriving_orders(RawTables(spark, root).table("order_headers"))


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Status change history of every order from its landed versions."""
    return order_status_history(RawTables(spark, root).table("order_headers"))


def unrecorded_bronze_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze files that the manifest never recorded."""
    r = RawTables(spark, root)
    return unrecorded_bronze_files(_raw(spark, root), r.table("bronze_manifest"))


def ingest_work_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed file versions not yet in the manifest."""
    r = RawTables(spark, root)
    return ingest_work_list(r.table("landing_files"), r.table("bronze_manifest"))


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
def _key_list(table: str) -> str:
    return ", ".join(BY_RAW_TABLE[table].keys)


def _content_cols(table: str) -> str:
    return ", ".join(BY_RAW_TABLE[table].columns)


BRONZE_DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_content_cols(t)}, run_date, source_file FROM {t})) AS distinct_content,
  (SELECT count(*) FROM (SELECT DISTINCT {_key_list(t)} FROM {t})) AS distinct_keys"""
    for t in RAW_TABLES
)

KEY_VERSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS keys, count(CASE WHEN v >= 2 THEN 1 END) AS multi_version_keys,
  count(CASE WHEN nv >= 2 THEN 1 END) AS same_drop_conflicts
FROM (SELECT {_key_list(t)}, count(DISTINCT c) AS v,
        count(DISTINCT CASE WHEN run_date = newest THEN c END) AS nv
      FROM (SELECT {_key_list(t)}, run_date, max(run_date) OVER (PARTITION BY {_key_list(t)}) AS newest,
              to_json(struct_pack({_content_cols(t)})) AS c FROM {t})
      GROUP BY {_key_list(t)})"""
    for t in RAW_TABLES
)

_SQL_CHECK = {"time": time_sql, "integer": _int_sql, "money": money_sql, "coordinate": _coord_sql}

RAW_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
  count(CASE WHEN {c} IS NULL THEN 1 END) AS null_count,
  count(CASE WHEN {c} IS NOT NULL AND {_SQL_CHECK[k](c)} IS NULL THEN 1 END) AS bad_count FROM {t}"""
    for t, cols in CHECKED_COLUMNS.items()
    for c, k in cols
)

QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {BY_RAW_TABLE[t].columns[0]} AS key_value,
  {c} AS raw_value, run_date, source_file FROM {t} WHERE {c} IS NOT NULL AND {_SQL_CHECK[k](c)} IS NULL"""
    for t, cols in CHECKED_COLUMNS.items()
    for c, k in cols
)

REFERENTIAL_INTEGRITY_SQL = f"""WITH {SILVER_CTES}
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS relation, count(*) AS child_rows,
  count(CASE WHEN x.{ref} IS NULL OR x.{ref} NOT IN (SELECT {key} FROM silver_{parent} WHERE {key} IS NOT NULL)
        THEN 1 END) AS orphan_rows
FROM silver_{child} x"""
    for name, child, ref, parent, key in RELATIONS
)

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT run_date, count(*) AS first_seen, count(CASE WHEN lag > 30 THEN 1 END) AS late,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT run_date, date_diff('day', CAST({time_sql('order_purchase_timestamp')} AS DATE), CAST(run_date AS DATE)) AS lag
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_date, ingested_at,
              customer_id NULLS FIRST, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST,
              order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
              order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST,
              source_file NULLS FIRST) AS rn FROM order_headers)
      WHERE rn = 1)
GROUP BY 1"""

ORDER_STATUS_HISTORY_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY i) AS INTEGER) AS change_no, order_status, run_date
FROM (SELECT *, lag(order_status) OVER w AS prev, row_number() OVER w AS i FROM order_headers
      WINDOW w AS (PARTITION BY order_id ORDER BY run_date, ingested_at, customer_id NULLS FIRST, order_status NULLS FIRST,
        order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
        order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST, source_file NULLS FIRST))
WHERE i = 1 OR order_status IS DISTINCT FROM prev"""

UNRECORDED_BRONZE_FILES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT source_file, '{MANIFEST_ENTITY[t]}' AS entity, min(run_date) AS run_date, count(*) AS bronze_rows,
  count(DISTINCT ingested_at) AS writes FROM {t} GROUP BY source_file"""
    for t in RAW_TABLES
) + ") WHERE source_file NOT IN (SELECT source_file FROM bronze_manifest WHERE source_file IS NOT NULL)"

INGEST_WORK_LIST_SQL = """
SELECT source_file, entity, file_size, file_mod_time, run_date FROM landing_files l
WHERE NOT EXISTS (SELECT 1 FROM bronze_manifest m WHERE m.entity = l.entity AND m.source_file = l.source_file
                  AND m.file_size = l.file_size AND m.file_mod_time = l.file_mod_time)"""
