"""Sales analytics over the star schema: time series, baskets, categories,
sellers and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.calendar import months_between_rows
from emporium.operators.ranking import running_total
from emporium.plans.gold import GOLD_CTES, Gold

PAIR_MIN_ORDERS = 2
TOP_SELLERS_PER_CATEGORY = 3
TOP_PRODUCTS = 20


def daily_revenue_running_total(fact_sales: DataFrame) -> DataFrame:
    """Revenue per purchase day and its running total since the first day."""
    daily = (
        fact_sales.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    out = running_total(daily, "date_key", "revenue", F.year("date_key"))
    return out.select("date_key", "revenue", F.col("running_total").cast("decimal(38,2)").alias("running_total"))


def monthly_revenue_growth(fact_sales: DataFrame) -> DataFrame:
    """Monthly revenue, the previous month's and the relative growth; months
    without sales inside the range are present with revenue 0."""
    monthly = (
        fact_sales.where(F.col("date_key").isNotNull())
        .groupBy(F.trunc("date_key", "month").alias("month_start"))
        .agg(F.sum("total_amount").alias("_rev"))
    )
    months = months_between_rows(monthly, "month_start")
    full = months.join(monthly, "month_start", "left").select(
        "month_start", F.coalesce("_rev", F.lit(0)).cast("decimal(29,2)").alias("revenue")
    )
    prev = full.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prev_revenue")
    )
    out = full.join(prev, "month_start", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return out.select("month_start", "revenue", "prev_revenue", growth.alias("growth"))


def holiday_season_uplift(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean daily revenue in November-December against the rest of each year,
    counting only days with at least one line."""
    days = (
        fact_sales.join(F.broadcast(dim_date.select("date_key", "year", "is_holiday_season")), "date_key")
        .groupBy("date_key", "year", "is_holiday_season")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    s = F.col("is_holiday_season")
    agg = days.groupBy("year").agg(
        F.count(F.when(s, 1)).alias("season_days"),
        F.count(F.when(~s, 1)).alias("other_days"),
        F.sum(F.when(s, F.col("_rev"))).alias("_season_rev"),
        F.sum(F.when(~s, F.col("_rev"))).alias("_other_rev"),
    )
    season = F.when(F.col("season_days") > 0, F.col("_season_rev").cast("double") / F.col("season_days"))
    other = F.when(F.col("other_days") > 0, F.col("_other_rev").cast("double") / F.col("other_days"))
    agg = agg.select("year", "season_days", "other_days", season.alias("season_daily_revenue"),
                     other.alias("other_daily_revenue"))
    uplift = F.when(
        F.col("other_daily_revenue") != 0, F.col("season_daily_revenue") / F.col("other_daily_revenue") - 1
    )
    return agg.withColumn("uplift", uplift)


def weekend_vs_weekday_sales(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, orders, revenue and mean item price on weekends and weekdays, per year."""
    lines = fact_sales.join(F.broadcast(dim_date.select("date_key", "year", "is_weekend")), "date_key")
    return lines.groupBy("year", "is_weekend").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.col("sales_amount").cast("double")).alias("avg_item_price"),
    )


def category_monthly_sales(fact_sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, distinct orders and merchandise value per category and month."""
    lines = fact_sales.join(dim_product.select("product_key", "category"), "product_key").join(
        F.broadcast(dim_date.select("date_key", "year", "month")), "date_key"
    )
    return lines.groupBy("category", "year", "month").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("gmv"),
    )


def basket_size_distribution(fact_sales: DataFrame) -> DataFrame:
    """How many orders have each number of lines, with their mean distinct products."""
    per_order = fact_sales.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_distinct("product_key").alias("_products")
    )
    return per_order.groupBy("lines").agg(
        F.count("*").alias("orders"), F.avg("_products").cast("double").alias("avg_distinct_products")
    )


def product_pair_affinity(fact_sales: DataFrame, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Unordered pairs of products bought together in at least ``min_orders`` orders.

    Products in fewer than ``min_orders`` orders cannot be part of a pair
    that qualifies, so they are removed before the pairs are formed, and
    orders left with a single product add nothing.  The pairs come from a
    self-join on the order, which adaptive execution splits when one order
    is very large.
    """
    bought = fact_sales.where(F.col("product_key").isNotNull()).select("order_id", "product_key").distinct()
    popular = bought.groupBy("product_key").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_orders)
    kept = bought.join(popular.select("product_key"), "product_key", "left_semi")
    multi = kept.groupBy("order_id").agg(F.count("*").alias("_k")).where(F.col("_k") >= 2)
    kept = kept.join(multi.select("order_id"), "order_id", "left_semi")
    a = kept.select("order_id", F.col("product_key").alias("product_a"))
    b = kept.select("order_id", F.col("product_key").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


def top_sellers_by_category(
    fact_sales: DataFrame, dim_product: DataFrame, k: int = TOP_SELLERS_PER_CATEGORY
) -> DataFrame:
    """The ``k`` sellers with the largest merchandise value in every category."""
    lines = fact_sales.join(dim_product.select("product_key", "category"), "product_key")
    gmv = lines.groupBy("category", "seller_key").agg(F.sum("sales_amount").alias("gmv"))
    w = Window.partitionBy("category").orderBy(F.col("gmv").desc_nulls_last(), F.col("seller_key").asc_nulls_last())
    ranked = gmv.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "seller_key", "gmv")


def seller_state_revenue(fact_sales: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Active sellers, orders, merchandise value and freight per seller state."""
    lines = fact_sales.join(dim_seller.select("seller_key", "seller_state"), "seller_key")
    return lines.groupBy("seller_state").agg(
        F.count_distinct("seller_key").alias("sellers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("gmv"),
        F.sum("freight_amount").alias("freight"),
    )


def freight_by_weight_class(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean price and freight per weight class, and freight relative to price."""
    lines = fact_sales.join(dim_product.select("product_key", "weight_class"), "product_key")
    both = F.col("sales_amount").isNotNull() & F.col("freight_amount").isNotNull()
    agg = lines.groupBy("weight_class").agg(
        F.count("*").alias("items"),
        F.avg(F.col("sales_amount").cast("double")).alias("avg_price"),
        F.avg(F.col("freight_amount").cast("double")).alias("avg_freight"),
        F.sum(F.when(both, F.col("freight_amount"))).alias("_f"),
        F.sum(F.when(both, F.col("sales_amount"))).alias("_s"),
    )
    ratio = F.when(F.col("_s") != 0, F.col("_f").cast("double") / F.col("_s").cast("double"))
    return agg.select("weight_class", "items", "avg_price", "avg_freight", ratio.alias("freight_ratio"))


def freight_share_by_state(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Freight as a share of what customers pay, per customer state."""
    lines = fact_sales.join(dim_customer.select("customer_key", "customer_state"), "customer_key")
    agg = lines.groupBy("customer_state").agg(
        F.count("*").alias("items"),
        F.sum("freight_amount").alias("freight"),
        F.sum("total_amount").alias("total"),
    )
    share = F.when(F.col("total") != 0, F.col("freight").cast("double") / F.col("total").cast("double"))
    return agg.withColumn("freight_share", share)


def approx_top_products(fact_sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the most lines.

    Counting is map-side combined per product, so the shuffle carries one
    row per product and partition, and the ranking is a bounded top-k; the
    counts are exact, which is within any heavy-hitter error bound.
    """
    counts = fact_sales.groupBy("product_key").agg(F.count("*").alias("est_items"))
    return counts.orderBy(F.col("est_items").desc(), F.col("product_key").asc_nulls_last()).limit(k)


def daily_revenue_running_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per purchase day with its running total, from raw tables."""
    return daily_revenue_running_total(Gold.from_raw(spark, root).fact_sales)


def monthly_revenue_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with month-over-month growth, from raw tables."""
    return monthly_revenue_growth(Gold.from_raw(spark, root).fact_sales)


def holiday_season_uplift_job(spark: SparkSession, root: str) -> DataFrame:
    """Holiday season daily revenue against the rest of the year, from raw tables."""
    g = Gold.from_raw(spark, root)
    return holiday_season_uplift(g.fact_sales, g.dim_date)


def weekend_vs_weekday_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday sales per year, from raw tables."""
    g = Gold.from_raw(spark, root)
    return weekend_vs_weekday_sales(g.fact_sales, g.dim_date)


def category_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales series per category, from raw tables."""
    g = Gold.from_raw(spark, root)
    return category_monthly_sales(g.fact_sales, g.dim_product, g.dim_date)


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per basket size, from raw tables."""
    return basket_size_distribution(Gold.from_raw(spark, root).fact_sales)


def product_pair_affinity_job(spark: SparkSession, root: str, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Products bought together in at least two orders, from raw tables."""
    return product_pair_affinity(Gold.from_raw(spark, root).fact_sales, min_orders)


def top_sellers_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Top three sellers per category by merchandise value, from raw tables."""
    g = Gold.from_raw(spark, root)
    return top_sellers_by_category(g.fact_sales, g.dim_product)


def seller_state_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Sellers, orders, value and freight per seller state, from raw tables."""
    g = Gold.from_raw(spark, root)
    return seller_state_revenue(g.fact_sales, g.dim_seller)


def freight_by_weight_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Freight against price per weight class, from raw tables."""
    g = Gold.from_raw(spark, root)
    return freight_by_weight_class(g.fact_sales, g.dim_product)


def freight_share_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Freight share of customer payments per state, from raw tables."""
    g = Gold.from_raw(spark, root)
    return freight_share_by_state(g.fact_sales, g.dim_customer)


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most lines, from raw tables."""
    return approx_top_products(Gold.from_raw(spark, root).fact_sales)


def category_copurchase_edges(fact_sales: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-NULL categories of sold lines) and weighted edges: for
    a != b, the number of distinct orders holding lines of both."""
    cats = (
        fact_sales.select("order_id", "product_key")
        .join(dim_product.select("product_key", "category"), "product_key")
        .where(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )
    nodes = cats.select(F.col("category").alias("node")).distinct()
    a = cats.select("order_id", F.col("category").alias("src"))
    b = cats.select("order_id", F.col("category").alias("dst"))
    edges = (
        a.join(b, "order_id")
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    return nodes, edges


def category_copurchase_pagerank(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """PageRank of categories in the graph of categories bought together."""
    from emporium.operators.graph import pagerank

    nodes, edges = category_copurchase_edges(fact_sales, dim_product)
    return pagerank(nodes, edges).select(F.col("node").alias("category"), "rank")


def category_copurchase_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """Category centrality in the co-purchase graph, from raw tables."""
    g = Gold.from_raw(spark, root)
    return category_copurchase_pagerank(g.fact_sales, g.dim_product)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""WITH {GOLD_CTES},
daily AS (SELECT date_key, sum(total_amount) AS revenue FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1)
SELECT date_key, revenue, sum(coalesce(revenue, 0)) OVER (ORDER BY date_key) AS running_total FROM daily"""

HOLIDAY_SEASON_UPLIFT_SQL = f"""WITH {GOLD_CTES},
days AS (SELECT f.date_key, d.year, d.is_holiday_season AS s, sum(f.total_amount) AS rev
         FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3),
y AS (SELECT year, count(CASE WHEN s THEN 1 END) AS season_days, count(CASE WHEN NOT s THEN 1 END) AS other_days,
        CAST(sum(CASE WHEN s THEN rev END) AS DOUBLE) / nullif(count(CASE WHEN s THEN 1 END), 0) AS season_daily_revenue,
        CAST(sum(CASE WHEN NOT s THEN rev END) AS DOUBLE) / nullif(count(CASE WHEN NOT s THEN 1 END), 0)
          AS other_daily_revenue
      FROM days GROUP BY 1)
SELECT *, season_daily_revenue / nullif(other_daily_revenue, 0) - 1 AS uplift FROM y"""

WEEKEND_VS_WEEKDAY_SALES_SQL = f"""WITH {GOLD_CTES}
SELECT d.year, d.is_weekend, count(*) AS items, count(DISTINCT f.order_id) AS orders, sum(f.total_amount) AS revenue,
  avg(f.sales_amount) AS avg_item_price
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2"""

CATEGORY_MONTHLY_SALES_SQL = f"""WITH {GOLD_CTES}
SELECT p.category, d.year, d.month, count(*) AS items, count(DISTINCT f.order_id) AS orders, sum(f.sales_amount) AS gmv
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {GOLD_CTES},
o AS (SELECT order_id, count(*) AS lines, count(DISTINCT product_key) AS p FROM fact_sales GROUP BY 1)
SELECT lines, count(*) AS orders, avg(p) AS avg_distinct_products FROM o GROUP BY 1"""

PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {GOLD_CTES},
b AS (SELECT DISTINCT order_id, product_key FROM fact_sales WHERE product_key IS NOT NULL)
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key
GROUP BY 1, 2 HAVING count(*) >= 2"""

TOP_SELLERS_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES},
g AS (SELECT p.category, f.seller_key, sum(f.sales_amount) AS gmv
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY gmv DESC NULLS LAST, seller_key ASC NULLS LAST) AS rank
      FROM g)
SELECT category, CAST(rank AS INTEGER) AS rank, seller_key, gmv FROM r WHERE rank <= 3"""

SELLER_STATE_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT s.seller_state, count(DISTINCT f.seller_key) AS sellers, count(DISTINCT f.order_id) AS orders,
  sum(f.sales_amount) AS gmv, sum(f.freight_amount) AS freight
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key GROUP BY 1"""

FREIGHT_SHARE_BY_STATE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, items, freight, total, CAST(freight AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS freight_share
FROM (SELECT c.customer_state, count(*) AS items, sum(f.freight_amount) AS freight, sum(f.total_amount) AS total
      FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1)"""

MONTHLY_REVENUE_GROWTH_SQL = f"""WITH {GOLD_CTES},
m AS (SELECT date_trunc('month', date_key) AS month_start, sum(total_amount) AS rev FROM fact_sales
      WHERE date_key IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m),
f AS (SELECT s.month_start, CAST(coalesce(m.rev, 0) AS DECIMAL(29,2)) AS revenue FROM s LEFT JOIN m ON s.month_start = m.month_start)
SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev_revenue,
  CAST(revenue - lag(revenue) OVER (ORDER BY month_start) AS DOUBLE)
    / nullif(CAST(lag(revenue) OVER (ORDER BY month_start) AS DOUBLE), 0) AS growth
FROM f"""

FREIGHT_BY_WEIGHT_CLASS_SQL = f"""WITH {GOLD_CTES}
SELECT p.weight_class, count(*) AS items, avg(CAST(f.sales_amount AS DOUBLE)) AS avg_price,
  avg(CAST(f.freight_amount AS DOUBLE)) AS avg_freight,
  CAST(sum(CASE WHEN f.sales_amount IS NOT NULL AND f.freight_amount IS NOT NULL THEN f.freight_amount END) AS DOUBLE)
    / nullif(CAST(sum(CASE WHEN f.sales_amount IS NOT NULL AND f.freight_amount IS NOT NULL THEN f.sales_amount END)
             AS DOUBLE), 0) AS freight_ratio
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1"""
