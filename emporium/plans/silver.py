"""Silver: the typed current state, one row per key.

Each transform takes the bronze rows of one entity (all of its history),
keeps the newest version of every key (see
:mod:`emporium.operators.versions`) and types the text with the strict
parsers of :mod:`emporium.functions.parsing`.  Typing after choosing the
version means the tie-break compares the raw text.  Each row also names the
month it landed in, which partitions the stored tables.

:class:`Silver` builds all tables lazily from any bronze source; the
``*_job`` functions write them with a keyed upsert and return what was
written.
"""

from __future__ import annotations

import hashlib
import inspect
import sys
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.entities import ENTITIES, SILVER_ENTITIES
from emporium.functions import parsing, rules
from emporium.functions.parsing import (
    parse_coordinate,
    parse_int,
    parse_money,
    parse_time,
    parse_time_date,
)
from emporium.operators import versions
from emporium.operators.versions import first_by_ordering, newest_version
from emporium.sources.lake import Lake, default_lake_root
from emporium.sources.raw import RawTables
from emporium.sources.tables import LANDED, landed_month


def _newest(bronze: DataFrame, entity: str) -> DataFrame:
    e = ENTITIES[entity]
    tie = [c for c in bronze.columns if c not in e.keys and c not in ("run_date", "ingested_at")]
    # business columns first, in file order, then any lineage left
    tie = [c for c in e.columns if c in tie] + [c for c in tie if c not in e.columns]
    return newest_version(bronze, e.keys, tie_columns=tie)


def orders(bronze: DataFrame) -> DataFrame:
    """Typed orders with delivery day counts and the on-time flag."""
    o = _newest(bronze, "orders")
    purchase_date = parse_time_date("order_purchase_timestamp")
    delivered_date = parse_time_date("order_delivered_customer_date")
    estimated_date = parse_time_date("order_estimated_delivery_date")
    return o.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_time("order_purchase_timestamp").alias("purchase_ts"),
        parse_time("order_approved_at").alias("approved_ts"),
        parse_time("order_delivered_carrier_date").alias("shipped_ts"),
        parse_time("order_delivered_customer_date").alias("delivered_ts"),
        parse_time("order_estimated_delivery_date").alias("estimated_ts"),
        rules.day_count(purchase_date, delivered_date).alias("lead_time_days"),
        rules.day_count(estimated_date, delivered_date).alias("delay_days"),
        rules.is_on_time(
            parse_time("order_delivered_customer_date"), parse_time("order_estimated_delivery_date")
        ).alias("is_on_time_delivery"),
        purchase_date.alias("order_purchase_date"),
        landed_month(),
    )


def order_items(bronze: DataFrame) -> DataFrame:
    """Typed order lines; lines of unknown orders are kept."""
    i = _newest(bronze, "order_items")
    return i.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_ts"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
        landed_month(),
    )


def order_payments(bronze: DataFrame) -> DataFrame:
    """Typed payments with the instalment flag."""
    p = _newest(bronze, "order_payments")
    installments = parse_int("payment_installments")
    return p.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        installments.alias("payment_installments"),
        parse_money("payment_value").alias("payment_value"),
        rules.is_installment(installments).alias("is_installment"),
        landed_month(),
    )


def order_reviews(bronze: DataFrame) -> DataFrame:
    """Typed reviews with sentiment from the score and the comment flag."""
    r = _newest(bronze, "order_reviews")
    score = parse_int("review_score")
    return r.select(
        "review_id",
        "order_id",
        score.alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_time("review_creation_date").alias("created_at"),
        parse_time("review_answer_timestamp").alias("answered_at"),
        rules.sentiment(score).alias("sentiment"),
        rules.has_comment("review_comment_message").alias("has_comment"),
        landed_month(),
    )


def products(bronze: DataFrame) -> DataFrame:
    """Typed products; missing measures default to 0, with volume and weight class."""
    p = _newest(bronze, "products")
    weight = parse_int("product_weight_g")
    length = F.coalesce(parse_int("product_length_cm"), F.lit(0))
    height = F.coalesce(parse_int("product_height_cm"), F.lit(0))
    width = F.coalesce(parse_int("product_width_cm"), F.lit(0))
    return p.select(
        "product_id",
        "product_category_name",
        parse_int("product_name_lenght").alias("product_name_lenght"),
        parse_int("product_description_lenght").alias("product_description_lenght"),
        parse_int("product_photos_qty").alias("product_photos_qty"),
        F.coalesce(weight, F.lit(0)).alias("weight_g"),
        length.alias("length_cm"),
        height.alias("height_cm"),
        width.alias("width_cm"),
        rules.volume_cm3(length, height, width).alias("volume_cm3"),
        rules.weight_class(weight).alias("weight_class"),
        landed_month(),
    )


def geolocation(bronze: DataFrame) -> DataFrame:
    """One representative point per zip prefix, from the prefix's newest drop.

    Among the rows of the newest drop, rows with both coordinates win, then
    the smallest (lat, lng, city, state), numbers compared numerically and
    NULL first.  Points off the map are kept.
    """
    g = bronze.select(
        "geolocation_zip_code_prefix",
        "run_date",
        parse_coordinate("geolocation_lat").alias("lat"),
        parse_coordinate("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    ordering = [
        F.col("run_date").desc_nulls_last(),
        (F.col("lat").isNull() | F.col("lng").isNull()).asc(),
        F.col("lat").asc_nulls_first(),
        F.col("lng").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
    ]
    return first_by_ordering(g, ["geolocation_zip_code_prefix"], ordering).select(
        "geolocation_zip_code_prefix", "lat", "lng", "city", "state", landed_month()
    )


def customers(bronze: DataFrame) -> DataFrame:
    """The newest version of each customer, every column passed through."""
    return _newest(bronze, "customers").select(*bronze.columns, landed_month())


def sellers(bronze: DataFrame) -> DataFrame:
    """The newest version of each seller, every column passed through."""
    return _newest(bronze, "sellers").select(*bronze.columns, landed_month())


def category_names(bronze: DataFrame) -> DataFrame:
    """One English name per Portuguese category name."""
    return _newest(bronze, "product_category_name_translation").select(
        "product_category_name", "product_category_name_english", landed_month()
    )


TRANSFORMS = {
    "orders": orders,
    "order_items": order_items,
    "order_payments": order_payments,
    "order_reviews": order_reviews,
    "products": products,
    "geolocation": geolocation,
    "customers": customers,
    "sellers": sellers,
    "product_category_name_translation": category_names,
}

# Silver table names differ from entity names only for the translation.
TABLE_NAMES = {e: e for e in TRANSFORMS}
TABLE_NAMES["product_category_name_translation"] = "category_names"


def silver_keys(entity: str) -> tuple[str, ...]:
    return ENTITIES[entity].keys


class Silver:
    """All silver tables, built lazily from a bronze source.

    ``bronze`` is anything with an ``entity(name)`` method returning the
    bronze rows of an entity, or None when it has none.
    """

    def __init__(self, bronze):
        self.bronze = bronze

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> "Silver":
        return cls(RawTables(spark, root))

    def table(self, entity: str) -> DataFrame | None:
        raw = self.bronze.entity(entity)
        return None if raw is None else TRANSFORMS[entity](raw).drop(LANDED)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def category_names(self) -> DataFrame:
        return self.table("product_category_name_translation")


class StoredSilver(Silver):
    """Silver tables as written in a lake, all as of the moment this object was made."""

    def __init__(self, lake: Lake):
        self.lake = lake
        found = {name: lake.table("silver", name).version() for name in TABLE_NAMES.values()}
        self.versions = {name: version for name, version in found.items() if version}

    def table(self, entity: str) -> DataFrame | None:
        name = TABLE_NAMES[entity]
        if name not in self.versions:
            return None
        return self.lake.table("silver", name).read(self.versions[name]).drop(LANDED)


@cache
def _rules() -> str:
    """Changes with the code that makes silver rows, so that tables are refreshed after it changed."""
    code = [inspect.getsource(module) for module in (sys.modules[__name__], rules, parsing, versions)]
    return hashlib.sha256("".join(code).encode()).hexdigest()


def origin_note(source: str) -> dict[str, str]:
    """What a silver table notes about the bronze rows that it took in; ``source`` names their state."""
    return {"source": f"{source} {_rules()}"}


def write_silver(lake: Lake, entity: str, bronze: DataFrame, complete: bool = False, source: str | None = None) -> int:
    """Upsert the newest versions among ``bronze`` into a silver table; returns how many rows changed.

    The newest drop taken in is noted with the table.  If ``bronze`` is ``complete``, keys that it lacks are deleted.
    ``source`` names the state of the bronze rows; if the table's last update took in the same, nothing is read.
    """
    table = lake.table("silver", TABLE_NAMES[entity])
    version = table.version()
    origin = origin_note(source) if source else {}
    if origin and not complete and version and version.notes.get("source") == origin["source"]:
        return 0
    newest_drop = bronze.agg(F.max("run_date")).first()[0]
    if newest_drop is None and version and not complete:
        return 0
    notes = {"newest_drop": newest_drop or ""} | origin
    return table.upsert(TRANSFORMS[entity](bronze), silver_keys(entity), LANDED, notes, complete)


def _silver_job(spark: SparkSession, root: str, entity: str, lake_root: str | None) -> DataFrame:
    lake = Lake(spark, lake_root or default_lake_root(spark, "silver"))
    write_silver(lake, entity, RawTables(spark, root).entity(entity))
    return StoredSilver(lake).table(entity)


def silver_orders_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Type the landed order versions and upsert the newest per order into silver."""
    return _silver_job(spark, root, "orders", lake_root)


def silver_order_items_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Type the landed order lines and upsert the newest per line into silver."""
    return _silver_job(spark, root, "order_items", lake_root)


def silver_order_payments_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Type the landed payments and upsert the newest per payment into silver."""
    return _silver_job(spark, root, "order_payments", lake_root)


def silver_order_reviews_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Type the landed reviews and upsert the newest per review into silver."""
    return _silver_job(spark, root, "order_reviews", lake_root)


def silver_products_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Type the landed products and upsert the newest per product into silver."""
    return _silver_job(spark, root, "products", lake_root)


def silver_geolocation_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Reduce geolocation points to one per zip prefix and upsert into silver."""
    return _silver_job(spark, root, "geolocation", lake_root)


def silver_customers_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Upsert the newest version of each customer into silver."""
    return _silver_job(spark, root, "customers", lake_root)


def silver_sellers_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Upsert the newest version of each seller into silver."""
    return _silver_job(spark, root, "sellers", lake_root)


def silver_category_names_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Carry the category translation into silver, one row per Portuguese name."""
    return _silver_job(spark, root, "product_category_name_translation", lake_root)


__all__ = ["Silver", "StoredSilver", "TRANSFORMS", "SILVER_ENTITIES", "write_silver"]


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their names.  Each statement states what the matching job returns.

TIME_TEXT_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def time_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {TIME_TEXT_SQL}) THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def _int_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def money_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END)"


def _coord_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END)"


def newest_sql(table: str, keys: list[str], ties: list[str]) -> str:
    order = ", ".join(["run_date DESC", "ingested_at DESC"] + [f"CAST({c} AS VARCHAR) ASC NULLS FIRST" for c in ties])
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1)"
    )


def _ties(entity: str) -> list[str]:
    e = ENTITIES[entity]
    return [c for c in e.columns if c not in e.keys] + ["source_file"]


SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
  {time_sql('order_purchase_timestamp')} AS purchase_ts,
  {time_sql('order_approved_at')} AS approved_ts,
  {time_sql('order_delivered_carrier_date')} AS shipped_ts,
  {time_sql('order_delivered_customer_date')} AS delivered_ts,
  {time_sql('order_estimated_delivery_date')} AS estimated_ts,
  CAST(date_diff('day', CAST({time_sql('order_purchase_timestamp')} AS DATE),
                 CAST({time_sql('order_delivered_customer_date')} AS DATE)) AS INTEGER) AS lead_time_days,
  CAST(date_diff('day', CAST({time_sql('order_estimated_delivery_date')} AS DATE),
                 CAST({time_sql('order_delivered_customer_date')} AS DATE)) AS INTEGER) AS delay_days,
  coalesce({time_sql('order_delivered_customer_date')} <= {time_sql('order_estimated_delivery_date')}, false)
    AS is_on_time_delivery,
  CAST({time_sql('order_purchase_timestamp')} AS DATE) AS order_purchase_date
FROM {newest_sql('order_headers', ['order_id'], _ties('orders'))}
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
  {time_sql('shipping_limit_date')} AS shipping_limit_ts,
  {money_sql('price')} AS price,
  {money_sql('freight_value')} AS freight_value
FROM {newest_sql('order_items', ['order_id', 'order_item_id'], _ties('order_items'))}
"""

SILVER_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type,
  {_int_sql('payment_installments')} AS payment_installments,
  {money_sql('payment_value')} AS payment_value,
  {_int_sql('payment_installments')} > 1 AS is_installment
FROM {newest_sql('order_payments', ['order_id', 'payment_sequential'], _ties('order_payments'))}
"""

SILVER_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, {_int_sql('review_score')} AS review_score,
  review_comment_title, review_comment_message,
  {time_sql('review_creation_date')} AS created_at,
  {time_sql('review_answer_timestamp')} AS answered_at,
  CASE WHEN {_int_sql('review_score')} >= 4 THEN 'Positive'
       WHEN {_int_sql('review_score')} = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment,
  length(review_comment_message) > 1 AS has_comment
FROM {newest_sql('order_reviews', ['review_id'], _ties('order_reviews'))}
"""

SILVER_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name,
  {_int_sql('product_name_lenght')} AS product_name_lenght,
  {_int_sql('product_description_lenght')} AS product_description_lenght,
  {_int_sql('product_photos_qty')} AS product_photos_qty,
  coalesce({_int_sql('product_weight_g')}, 0) AS weight_g,
  coalesce({_int_sql('product_length_cm')}, 0) AS length_cm,
  coalesce({_int_sql('product_height_cm')}, 0) AS height_cm,
  coalesce({_int_sql('product_width_cm')}, 0) AS width_cm,
  CAST(coalesce({_int_sql('product_length_cm')}, 0) AS BIGINT) * coalesce({_int_sql('product_height_cm')}, 0)
    * coalesce({_int_sql('product_width_cm')}, 0) AS volume_cm3,
  CASE WHEN {_int_sql('product_weight_g')} < 2000 THEN 'Light'
       WHEN {_int_sql('product_weight_g')} < 10000 THEN 'Medium' ELSE 'Heavy' END AS weight_class
FROM {newest_sql('products', ['product_id'], _ties('products'))}
"""

SILVER_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, lat, lng, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY run_date DESC,
    (lat IS NULL OR lng IS NULL) ASC, lat ASC NULLS FIRST, lng ASC NULLS FIRST,
    city ASC NULLS FIRST, state ASC NULLS FIRST) AS _rn
  FROM (SELECT geolocation_zip_code_prefix, run_date, {_coord_sql('geolocation_lat')} AS lat,
          {_coord_sql('geolocation_lng')} AS lng, geolocation_city AS city, geolocation_state AS state
        FROM geolocation)
) WHERE _rn = 1
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  run_date, ingested_at, source_file
FROM {newest_sql('customers', ['customer_id'], _ties('customers'))}
"""

SILVER_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, run_date, ingested_at, source_file
FROM {newest_sql('sellers', ['seller_id'], _ties('sellers'))}
"""

SILVER_CATEGORY_NAMES_SQL = f"""
SELECT product_category_name, product_category_name_english
FROM {newest_sql('category_names', ['product_category_name'], _ties('product_category_name_translation'))}
"""

# Silver tables as CTEs, for reference SQL of later layers.
SILVER_CTES = f"""
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_order_payments AS ({SILVER_ORDER_PAYMENTS_SQL}),
silver_order_reviews AS ({SILVER_ORDER_REVIEWS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_geolocation AS ({SILVER_GEOLOCATION_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_sellers AS ({SILVER_SELLERS_SQL}),
silver_category_names AS ({SILVER_CATEGORY_NAMES_SQL})
"""
