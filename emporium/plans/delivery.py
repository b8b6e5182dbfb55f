"""Delivery analytics: funnel timings, shipping limits, lead-time
percentiles, lanes, distances and the seller scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.rules import DELIVERED_LATE
from emporium.plans.gold import DEFAULT_AS_OF, GOLD_CTES, Gold

EARTH_RADIUS_KM = 6371.0
PERCENTILE_ACCURACY = 10000


def hours_between(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(3.6e9)


def order_funnel_timings(orders: DataFrame) -> DataFrame:
    """Mean hours from purchase to approval, approval to carrier and carrier
    to customer, per purchase month; negative spans are kept."""
    o = orders.where(F.col("order_purchase_date").isNotNull())
    return o.groupBy(
        F.year("order_purchase_date").alias("year"), F.month("order_purchase_date").alias("month")
    ).agg(
        F.count("*").alias("orders"),
        F.avg(hours_between("purchase_ts", "approved_ts")).alias("avg_approve_hours"),
        F.avg(hours_between("approved_ts", "shipped_ts")).alias("avg_handover_hours"),
        F.avg(hours_between("shipped_ts", "delivered_ts")).alias("avg_transit_hours"),
    )


def shipping_limit_breaches(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, lines handed to the carrier after their shipping limit."""
    o = orders.where(F.col("shipped_ts").isNotNull()).select("order_id", "shipped_ts")
    lines = order_items.select("order_id", "seller_id", "shipping_limit_ts").join(o, "order_id")
    agg = lines.groupBy("seller_id").agg(
        F.count("*").alias("items"),
        F.count(F.when(F.col("shipped_ts") > F.col("shipping_limit_ts"), 1)).alias("breaches"),
    )
    return agg.withColumn("breach_share", F.col("breaches") / F.col("items"))


def approx_delivery_time_percentiles(
    fact_logistics: DataFrame, dim_customer: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per customer state."""
    f = fact_logistics.where(F.col("lead_time_days").isNotNull()).select("customer_key", "lead_time_days")
    lines = f.join(dim_customer.select("customer_key", "customer_state"), "customer_key")
    agg = lines.groupBy("customer_state").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("lead_time_days", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "customer_state",
        "orders",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


def _lines_with_parties(fact_sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    s = dim_seller.select("seller_key", "seller_state", "seller_lat", "seller_lng")
    c = dim_customer.select("customer_key", "customer_state", "customer_lat", "customer_lng")
    return fact_sales.join(s, "seller_key").join(c, "customer_key")


def delivery_lane_performance(
    fact_sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame, fact_logistics: DataFrame
) -> DataFrame:
    """Lead time and late share per lane from seller state to customer state;
    an order counts once in each lane its lines use."""
    lanes = (
        _lines_with_parties(fact_sales, dim_seller, dim_customer)
        .select("seller_state", "customer_state", "order_id")
        .distinct()
    )
    lg = fact_logistics.select("order_id", "lead_time_days", "delivery_status_detail")
    lo = lanes.join(lg, "order_id")
    return lo.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("orders"),
        F.count("lead_time_days").alias("delivered"),
        F.avg("lead_time_days").alias("avg_lead_days"),
        F.avg(F.when(F.col("delivery_status_detail") == DELIVERED_LATE, 1.0).otherwise(0.0)).alias("late_share"),
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(fact_sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Great-circle distance from seller to customer per pair of states."""
    lines = _lines_with_parties(fact_sales, dim_seller, dim_customer)
    known = F.col("seller_lat").isNotNull() & F.col("seller_lng").isNotNull()
    known = known & F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()
    d = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    return (
        lines.where(known)
        .withColumn("_d", d)
        .groupBy("seller_state", "customer_state")
        .agg(F.count("*").alias("items"), F.avg("_d").alias("avg_distance_km"), F.max("_d").alias("max_distance_km"))
    )


def seller_scorecard(fact_sales: DataFrame, fact_logistics: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Lines, orders, merchandise value, late orders and mean review score per seller."""
    base = fact_sales.groupBy("seller_key").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("gmv"),
    )
    seller_orders = fact_sales.select("seller_key", "order_id").distinct()
    late_ids = fact_logistics.where(F.col("delivery_status_detail") == DELIVERED_LATE).select("order_id")
    late = (
        seller_orders.join(late_ids, "order_id", "left_semi")
        .groupBy("seller_key")
        .agg(F.count("*").alias("late_orders"))
    )
    reviews = order_reviews.select("review_id", "order_id", "review_score")
    scores = (
        seller_orders.join(reviews, "order_id")
        .select("seller_key", "review_id", "review_score")
        .distinct()
        .groupBy("seller_key")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    out = base.join(late, "seller_key", "left").join(scores, "seller_key", "left")
    return out.select(
        "seller_key", "items", "orders", "gmv",
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"), "avg_review_score",
    )


def order_funnel_timings_job(spark: SparkSession, root: str) -> DataFrame:
    """Funnel timings per purchase month, from raw tables."""
    return order_funnel_timings(Gold.from_raw(spark, root).silver.orders)


def shipping_limit_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    """Shipping limit breaches per seller, from raw tables."""
    s = Gold.from_raw(spark, root).silver
    return shipping_limit_breaches(s.order_items, s.orders)


def approx_delivery_time_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lead-time percentiles per customer state, from raw tables."""
    g = Gold.from_raw(spark, root)
    return approx_delivery_time_percentiles(g.fact_logistics, g.dim_customer)


def delivery_lane_performance_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lead time and late share per seller-to-customer lane, from raw tables."""
    g = Gold.from_raw(spark, root, as_of=as_of)
    return delivery_lane_performance(g.fact_sales, g.dim_seller, g.dim_customer, g.fact_logistics)


def seller_customer_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """Seller to customer distances per pair of states, from raw tables."""
    g = Gold.from_raw(spark, root)
    return seller_customer_distance(g.fact_sales, g.dim_seller, g.dim_customer)


def seller_scorecard_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scorecard of every seller, from raw tables."""
    g = Gold.from_raw(spark, root, as_of=as_of)
    return seller_scorecard(g.fact_sales, g.fact_logistics, g.silver.order_reviews)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
ORDER_FUNNEL_TIMINGS_SQL = f"""WITH {GOLD_CTES}
SELECT year(order_purchase_date) AS year, month(order_purchase_date) AS month, count(*) AS orders,
  avg(epoch(approved_ts - purchase_ts) / 3600.0) AS avg_approve_hours,
  avg(epoch(shipped_ts - approved_ts) / 3600.0) AS avg_handover_hours,
  avg(epoch(delivered_ts - shipped_ts) / 3600.0) AS avg_transit_hours
FROM silver_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2"""

SHIPPING_LIMIT_BREACHES_SQL = f"""WITH {GOLD_CTES}
SELECT i.seller_id, count(*) AS items, count(CASE WHEN o.shipped_ts > i.shipping_limit_ts THEN 1 END) AS breaches,
  CAST(count(CASE WHEN o.shipped_ts > i.shipping_limit_ts THEN 1 END) AS DOUBLE) / count(*) AS breach_share
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE o.shipped_ts IS NOT NULL GROUP BY 1"""

DELIVERY_LANE_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
l AS (SELECT DISTINCT s.seller_state, c.customer_state, f.order_id FROM fact_sales f
      JOIN dim_seller s ON f.seller_key = s.seller_key JOIN dim_customer c ON f.customer_key = c.customer_key)
SELECT l.seller_state, l.customer_state, count(*) AS orders, count(g.lead_time_days) AS delivered,
  avg(g.lead_time_days) AS avg_lead_days,
  avg(CASE WHEN g.delivery_status_detail = 'Delivered Late' THEN 1.0 ELSE 0.0 END) AS late_share
FROM l JOIN fact_logistics g ON l.order_id = g.order_id GROUP BY 1, 2"""

SELLER_SCORECARD_SQL = f"""WITH {GOLD_CTES},
so AS (SELECT DISTINCT seller_key, order_id FROM fact_sales),
late AS (SELECT so.seller_key, count(*) AS late_orders FROM so JOIN fact_logistics g ON so.order_id = g.order_id
         WHERE g.delivery_status_detail = 'Delivered Late' GROUP BY 1),
rv AS (SELECT seller_key, avg(review_score) AS avg_review_score FROM
         (SELECT DISTINCT so.seller_key, r.review_id, r.review_score FROM so JOIN silver_order_reviews r ON so.order_id = r.order_id)
       GROUP BY 1)
SELECT f.seller_key, count(*) AS items, count(DISTINCT f.order_id) AS orders, sum(f.sales_amount) AS gmv,
  coalesce(any_value(late.late_orders), 0) AS late_orders, any_value(rv.avg_review_score) AS avg_review_score
FROM fact_sales f LEFT JOIN late ON f.seller_key = late.seller_key LEFT JOIN rv ON f.seller_key = rv.seller_key
GROUP BY 1"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""WITH {GOLD_CTES},
l AS (SELECT s.seller_state, c.customer_state,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(c.customer_lat - s.seller_lat) / 2), 2)
          + cos(radians(s.seller_lat)) * cos(radians(c.customer_lat))
            * pow(sin(radians(c.customer_lng - s.seller_lng) / 2), 2)))) AS d
      FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key JOIN dim_customer c ON f.customer_key = c.customer_key
      WHERE s.seller_lat IS NOT NULL AND s.seller_lng IS NOT NULL AND c.customer_lat IS NOT NULL AND c.customer_lng IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS items, avg(d) AS avg_distance_km, max(d) AS max_distance_km FROM l GROUP BY 1, 2"""
