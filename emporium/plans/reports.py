"""The five business reports over the star schema.

Each report takes gold DataFrames (stored tables or an unmaterialised plan)
and returns a DataFrame; the ``*_job`` functions build gold from a folder of
raw tables first.  The calendar has a fixed number of rows, so it is
broadcast explicitly; every other join is left to adaptive execution, which
broadcasts a side only after measuring it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.rules import round_half_up_mean
from emporium.plans.gold import DEFAULT_AS_OF, GOLD_CTES, Gold

DELIVERY_SLA_SINCE = "2017-01-01"
TOP_CATEGORIES_K = 10
WEEKEND_PREMIUM_K = 20


def monthly_revenue(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue (freight and canceled orders included) and distinct orders per
    purchase month, newest month first; revenue as ``1,234,567.80`` text."""
    joined = fact_sales.join(F.broadcast(dim_date), "date_key")
    return (
        joined.groupBy("year", "month", "quarter")
        .agg(
            F.format_number(F.sum("total_amount"), 2).alias("total_revenue_brl"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def delivery_sla(fact_logistics: DataFrame, since: str = DELIVERY_SLA_SINCE) -> DataFrame:
    """Orders and mean positive delay (half up, one decimal) per delivery
    status and speed class, for purchases on or after ``since``."""
    f = fact_logistics.where(F.col("date_key") >= F.lit(since).cast("date"))
    late = F.when(F.col("delay_days") > 0, F.col("delay_days"))
    agg = f.groupBy("delivery_status_detail", "speed_class").agg(
        F.count("*").alias("order_count"),
        F.sum(late).alias("_late_sum"),
        F.count(late).alias("_late_n"),
    )
    return agg.select(
        "delivery_status_detail",
        "speed_class",
        "order_count",
        round_half_up_mean(F.col("_late_sum"), F.col("_late_n"), 1).alias("avg_delay_days"),
    ).orderBy(F.col("order_count").desc(), "delivery_status_detail", "speed_class")


def _category_ranking(lines: DataFrame, k: int) -> DataFrame:
    agg = lines.groupBy("category").agg(
        F.sum("sales_amount").alias("gmv"),
        F.round(F.sum("sales_amount") / F.count("sales_amount"), 2).cast("double").alias("avg_ticket"),
    )
    return agg.orderBy(F.col("gmv").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(k)


def top_categories(fact_sales: DataFrame, dim_product: DataFrame, k: int = TOP_CATEGORIES_K) -> DataFrame:
    """The ``k`` categories with the largest merchandise value (freight excluded),
    with the mean item price; NULL is a category."""
    lines = fact_sales.join(dim_product.select("product_key", "category"), "product_key")
    return _category_ranking(lines, k)


def top_categories_english(
    fact_sales: DataFrame,
    dim_product: DataFrame,
    category_names: DataFrame,
    k: int = TOP_CATEGORIES_K,
) -> DataFrame:
    """As :func:`top_categories`, under the English category names where known."""
    names = category_names.select(
        F.col("product_category_name").alias("_pt"), F.col("product_category_name_english").alias("_en")
    )
    products = dim_product.select("product_key", "category")
    products = products.join(names, products["category"] == names["_pt"], "left").select(
        "product_key", F.when(F.col("_pt").isNotNull(), F.col("_en")).otherwise(F.col("category")).alias("category")
    )
    lines = fact_sales.join(products, "product_key")
    return _category_ranking(lines, k)


def revenue_by_state(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct orders and revenue per customer state, largest revenue first
    (ordered by the number, not by its text)."""
    lines = fact_sales.join(dim_customer.select("customer_key", "customer_state"), "customer_key")
    agg = lines.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("num_orders"),
        F.sum("total_amount").alias("_revenue"),
    )
    return agg.orderBy(F.col("_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()).select(
        "customer_state", "num_orders", F.format_number("_revenue", 2).alias("total_revenue")
    )


def weekend_premium(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    orders: DataFrame,
    k: int = WEEKEND_PREMIUM_K,
) -> DataFrame:
    """The ``k`` largest high-ticket lines bought on a weekend, with the
    customer's city and the weekday; an order may appear more than once."""
    days = dim_date.where("is_weekend").select("date_key", "day_name")
    lines = (
        fact_sales.where("is_high_ticket")
        .join(F.broadcast(days), "date_key")
        .join(dim_customer.select("customer_key", "customer_city"), "customer_key")
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    return (
        lines.orderBy(F.col("total_amount").desc_nulls_last(), "order_id", "order_item_id")
        .limit(k)
        .select("order_id", "customer_city", "total_amount", "day_name")
    )


class NamedGold:
    """The gold tables and silver orders under their names in the session's catalog, as attributes."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, name: str) -> DataFrame:
        return self.spark.table(f"silver.{name}" if name == "orders" else f"gold.{name}")


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue report over the star schema built from raw tables."""
    g = Gold.from_raw(spark, root)
    return monthly_revenue(g.fact_sales, g.dim_date)


def delivery_sla_job(spark: SparkSession, root: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delivery SLA report over the logistics fact built from raw tables."""
    return delivery_sla(Gold.from_raw(spark, root, as_of=as_of).fact_logistics)


def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten categories by merchandise value, from raw tables."""
    g = Gold.from_raw(spark, root)
    return top_categories(g.fact_sales, g.dim_product)


def top_categories_english_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten categories under their English names, from raw tables."""
    g = Gold.from_raw(spark, root)
    return top_categories_english(g.fact_sales, g.dim_product, g.silver.category_names)


def revenue_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer state, from raw tables."""
    g = Gold.from_raw(spark, root)
    return revenue_by_state(g.fact_sales, g.dim_customer)


def weekend_premium_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest weekend high-ticket lines, from raw tables."""
    g = Gold.from_raw(spark, root)
    return weekend_premium(g.fact_sales, g.dim_date, g.dim_customer, g.silver.orders)


REPORTS = ("monthly_revenue", "delivery_sla", "top_categories", "revenue_by_state", "weekend_premium")


def run_reports(gold) -> dict[str, DataFrame]:
    """The five reports over any gold source (lazy plan or stored tables)."""
    return {
        "monthly_revenue": monthly_revenue(gold.fact_sales, gold.dim_date),
        "delivery_sla": delivery_sla(gold.fact_logistics),
        "top_categories": top_categories(gold.fact_sales, gold.dim_product),
        "revenue_by_state": revenue_by_state(gold.fact_sales, gold.dim_customer),
        "weekend_premium": weekend_premium(gold.fact_sales, gold.dim_date, gold.dim_customer, gold.orders),
    }


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
MONTHLY_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT d.year, d.month, d.quarter, format('{{:,.2f}}', sum(f.total_amount)) AS total_revenue_brl,
  count(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3 ORDER BY 1 DESC, 2 DESC"""

DELIVERY_SLA_SQL = f"""WITH {GOLD_CTES}
SELECT delivery_status_detail, speed_class, count(*) AS order_count,
  CASE WHEN count(CASE WHEN delay_days > 0 THEN 1 END) > 0 THEN
    floor((20 * sum(CASE WHEN delay_days > 0 THEN delay_days END) + count(CASE WHEN delay_days > 0 THEN 1 END))
          / (2 * count(CASE WHEN delay_days > 0 THEN 1 END))) / 10.0 END AS avg_delay_days
FROM fact_logistics WHERE date_key >= DATE '2017-01-01'
GROUP BY 1, 2 ORDER BY 3 DESC"""

TOP_CATEGORIES_SQL = f"""WITH {GOLD_CTES}
SELECT p.category, sum(f.sales_amount) AS gmv, round(avg(f.sales_amount), 2) AS avg_ticket
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_ENGLISH_SQL = f"""WITH {GOLD_CTES}
SELECT CASE WHEN n.product_category_name IS NOT NULL THEN n.product_category_name_english ELSE p.category END
    AS category,
  sum(f.sales_amount) AS gmv, round(avg(f.sales_amount), 2) AS avg_ticket
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN silver_category_names n ON p.category = n.product_category_name
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 10"""

REVENUE_BY_STATE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, num_orders, format('{{:,.2f}}', revenue) AS total_revenue FROM (
  SELECT c.customer_state, count(DISTINCT f.order_id) AS num_orders, sum(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1)
ORDER BY revenue DESC NULLS LAST, customer_state"""

WEEKEND_PREMIUM_SQL = f"""WITH {GOLD_CTES}
SELECT f.order_id, c.customer_city, f.total_amount, d.day_name
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE f.is_high_ticket AND d.is_weekend AND f.order_id IN (SELECT order_id FROM silver_orders)
ORDER BY f.total_amount DESC NULLS LAST, f.order_id, f.order_item_id LIMIT 20"""
