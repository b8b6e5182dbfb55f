"""Gold: the star schema of sales and logistics.

* ``dim_date``      -- the calendar, rebuilt whole on every refresh
* ``dim_product``   -- products with measures, volume and weight class
* ``dim_customer``  -- customers with the coordinates of their zip prefix
* ``dim_seller``    -- sellers with the coordinates of their zip prefix
* ``fact_sales``    -- one row per order line of a known order
* ``fact_logistics``-- one row per order, with delivery status as of an instant

Dimension keys are the natural ids.  Facts are partitioned by purchase date.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import rules
from emporium.operators.calendar import DEFAULT_END, DEFAULT_START, date_spine
from emporium.plans.silver import SILVER_CTES, Silver
from emporium.sources.lake import Lake, default_lake_root

DEFAULT_AS_OF = "2019-01-01 00:00:00"


def dim_date(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Calendar parts of every day: Sunday is day 1, weekends are days 1 and 7,
    the holiday season is November and December."""
    d = F.col("date_key")
    return date_spine(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.month(d).isin(11, 12).alias("is_holiday_season"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("product_key"),
        F.col("product_category_name").alias("category"),
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
        "volume_cm3",
        "weight_class",
    )


def _with_coordinates(people: DataFrame, prefix_col: str, geo: DataFrame) -> DataFrame:
    # exact text match; a NULL prefix matches nothing.  The geolocation side
    # has one row per prefix, so the join never multiplies people.
    g = geo.select(
        F.col("geolocation_zip_code_prefix").alias("_geo_prefix"),
        F.col("lat").alias("_lat"),
        F.col("lng").alias("_lng"),
    )
    return people.join(g, people[prefix_col] == g["_geo_prefix"], "left")


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    joined = _with_coordinates(customers, "customer_zip_code_prefix", geolocation)
    return joined.select(
        F.col("customer_id").alias("customer_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.col("_lat").alias("customer_lat"),
        F.col("_lng").alias("customer_lng"),
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    joined = _with_coordinates(sellers, "seller_zip_code_prefix", geolocation)
    return joined.select(
        F.col("seller_id").alias("seller_key"),
        "seller_city",
        "seller_state",
        F.col("_lat").alias("seller_lat"),
        F.col("_lng").alias("seller_lng"),
    )


def fact_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of known orders with sales, freight and total amounts."""
    o = orders.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        F.col("order_purchase_date").alias("date_key"),
        "order_status",
    )
    i = order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return i.join(o, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "customer_key",
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        "date_key",
        F.col("price").alias("sales_amount"),
        F.col("freight_value").alias("freight_amount"),
        (F.col("price") + F.col("freight_value")).alias("total_amount"),
        "order_status",
        rules.is_high_ticket("price").alias("is_high_ticket"),
    )


def fact_logistics(orders: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per order with day counts, delivery status as of ``as_of`` and speed class."""
    return orders.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        F.col("order_purchase_date").alias("date_key"),
        "purchase_ts",
        "approved_ts",
        "delivered_ts",
        "estimated_ts",
        "lead_time_days",
        "delay_days",
        rules.delivery_status(
            "order_status", "delay_days", "estimated_ts", rules.as_of_literal(as_of)
        ).alias("delivery_status_detail"),
        rules.speed_class("lead_time_days").alias("speed_class"),
    )


class Gold:
    """All gold tables, built lazily from a :class:`Silver`."""

    def __init__(
        self,
        silver: Silver,
        spark: SparkSession,
        as_of: str | _dt.datetime = DEFAULT_AS_OF,
        calendar: tuple[str, str] = (DEFAULT_START, DEFAULT_END),
    ):
        self.silver = silver
        self.spark = spark
        self.as_of = as_of
        self.calendar = calendar

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str, **kw) -> "Gold":
        return cls(Silver.from_raw(spark, root), spark, **kw)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.silver.products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.silver.customers, self.silver.geolocation)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.silver.sellers, self.silver.geolocation)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver.order_items, self.silver.orders)

    @cached_property
    def fact_logistics(self) -> DataFrame:
        return fact_logistics(self.silver.orders, self.as_of)


GOLD_KEYS = {
    "dim_product": ("product_key",),
    "dim_customer": ("customer_key",),
    "dim_seller": ("seller_key",),
    "fact_sales": ("order_id", "order_item_id"),
    "fact_logistics": ("order_id",),
}
FACTS = ("fact_sales", "fact_logistics")
GOLD_TABLES = ("dim_date", "dim_product", "dim_customer", "dim_seller", "fact_sales", "fact_logistics")


def write_gold(lake: Lake, name: str, df: DataFrame, notes: dict[str, str] | None = None, complete: bool = False) -> int:
    """Write one gold table: the calendar is replaced whole, the rest upserted by key; returns the rows changed.

    If ``df`` is ``complete``, keys that it lacks are deleted.
    """
    table = lake.table("gold", name)
    if name == "dim_date":
        return table.replace(df, notes=notes)
    return table.upsert(df, GOLD_KEYS[name], "date_key" if name in FACTS else None, notes, complete)


class StoredGold:
    """Gold tables as written in a lake, as attributes."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def __getattr__(self, name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return self.lake.table("gold", name).read()
        raise AttributeError(name)


def _gold_job(spark: SparkSession, root: str, name: str, lake_root: str | None, as_of: str) -> DataFrame:
    lake = Lake(spark, lake_root or default_lake_root(spark, "gold"))
    write_gold(lake, name, getattr(Gold.from_raw(spark, root, as_of=as_of), name))
    return getattr(StoredGold(lake), name)


def dim_product_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the product dimension (upserted by product_key)."""
    return _gold_job(spark, root, "dim_product", lake_root, DEFAULT_AS_OF)


def dim_customer_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the customer dimension with zip prefix coordinates."""
    return _gold_job(spark, root, "dim_customer", lake_root, DEFAULT_AS_OF)


def dim_seller_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the seller dimension with zip prefix coordinates."""
    return _gold_job(spark, root, "dim_seller", lake_root, DEFAULT_AS_OF)


def fact_sales_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build and upsert the item-level sales fact, partitioned by purchase month."""
    return _gold_job(spark, root, "fact_sales", lake_root, DEFAULT_AS_OF)


def fact_logistics_job(
    spark: SparkSession, root: str, lake_root: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Build and upsert the order-level logistics fact as of ``as_of``."""
    return _gold_job(spark, root, "fact_logistics", lake_root, as_of)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.

GOLD_CTES = f"""{SILVER_CTES},
dim_date AS (
  SELECT d AS date_key, year(d) AS year, month(d) AS month, day(d) AS day, quarter(d) AS quarter,
    dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
    month(d) IN (11, 12) AS is_holiday_season
  FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
dim_product AS (
  SELECT product_id AS product_key, product_category_name AS category, weight_g, length_cm, height_cm,
    width_cm, volume_cm3, weight_class FROM silver_products
),
dim_customer AS (
  SELECT c.customer_id AS customer_key, c.customer_unique_id, c.customer_city, c.customer_state,
    g.lat AS customer_lat, g.lng AS customer_lng
  FROM silver_customers c LEFT JOIN silver_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
),
dim_seller AS (
  SELECT s.seller_id AS seller_key, s.seller_city, s.seller_state, g.lat AS seller_lat, g.lng AS seller_lng
  FROM silver_sellers s LEFT JOIN silver_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
),
fact_sales AS (
  SELECT o.order_id, i.order_item_id, o.customer_id AS customer_key, i.product_id AS product_key,
    i.seller_id AS seller_key, o.order_purchase_date AS date_key, i.price AS sales_amount,
    i.freight_value AS freight_amount, i.price + i.freight_value AS total_amount, o.order_status,
    coalesce(i.price > 500, false) AS is_high_ticket
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
),
fact_logistics AS (
  SELECT order_id, customer_id AS customer_key, order_purchase_date AS date_key, purchase_ts, approved_ts,
    delivered_ts, estimated_ts, lead_time_days, delay_days,
    CASE WHEN order_status = 'canceled' THEN 'Canceled'
         WHEN order_status = 'delivered' THEN CASE WHEN delay_days > 0 THEN 'Delivered Late' ELSE 'Delivered OnTime' END
         WHEN estimated_ts < TIMESTAMP '2019-01-01 00:00:00' THEN 'Delayed In Transit'
         ELSE 'In Transit OnTime' END AS delivery_status_detail,
    CASE WHEN lead_time_days <= 2 THEN 'Flash (<48h)' WHEN lead_time_days <= 7 THEN 'Standard (1w)'
         ELSE 'Slow (>1w)' END AS speed_class
  FROM silver_orders
)
"""

DIM_PRODUCT_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customer"
DIM_SELLER_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_seller"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"
FACT_LOGISTICS_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_logistics"
