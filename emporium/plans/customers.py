"""Customer analytics: repeat buyers, cohorts, RFM scores and approximate
distinct buyers.  A person is a ``customer_unique_id``; one person can hold
several ``customer_id`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ranking import quantile_score, smaller_counts
from emporium.plans.gold import GOLD_CTES, Gold

RFM_AS_OF = "2019-01-01"


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers with the buying person."""
    c = customers.select("customer_id", "customer_unique_id")
    return orders.join(c, "customer_id")


def _order_totals(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.groupBy("order_id").agg(F.sum("total_amount").alias("_order_total"))


def _person_summary(orders: DataFrame, customers: DataFrame, fact_sales: DataFrame) -> DataFrame:
    po = person_orders(orders, customers).join(_order_totals(fact_sales), "order_id", "left")
    return po.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchase_ts").alias("first_purchase"),
        F.max("purchase_ts").alias("last_purchase"),
        F.max("order_purchase_date").alias("_last_date"),
        F.sum("_order_total").cast("decimal(29,2)").alias("total_spent"),
    )


def repeat_customers(orders: DataFrame, customers: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Persons with at least two distinct orders, their first and last
    purchase and total spent."""
    s = _person_summary(orders, customers, fact_sales).where(F.col("orders") >= 2)
    return s.select("customer_unique_id", "orders", "first_purchase", "last_purchase", "total_spent")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons of each first-purchase month who buy again N months later."""
    po = person_orders(orders.where(F.col("purchase_ts").isNotNull()), customers).select(
        "customer_unique_id", F.trunc("order_purchase_date", "month").alias("_month")
    )
    active = po.distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    since = (
        (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("customers"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "customers", "cohort_size")


def rfm_segments(
    orders: DataFrame, customers: DataFrame, fact_sales: DataFrame, as_of: str = RFM_AS_OF
) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every buying person.

    A score is 1 + floor(5 * persons with a strictly smaller value / persons),
    so ties share a score; recency is reversed so recent buyers score high.
    """
    buyers = (
        person_orders(orders.where(F.col("purchase_ts").isNotNull()), customers)
        .select("customer_unique_id")
        .distinct()
    )
    s = _person_summary(orders, customers, fact_sales).join(buyers, "customer_unique_id", "left_semi")
    base = s.select(
        "customer_unique_id",
        F.datediff(F.lit(as_of).cast("date"), "_last_date").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce("total_spent", F.lit(0)).cast("decimal(29,2)").alias("monetary"),
    )
    # written once to the shared checkpoint folder: the three rank counts
    # below read it instead of recomputing the person summary
    base = base.checkpoint()
    scored = (
        base.join(smaller_counts(base, "recency_days", "_r_smaller").withColumnRenamed("_rows", "_n"), "recency_days")
        .join(smaller_counts(base, "frequency", "_f_smaller").drop("_rows"), "frequency")
        .join(smaller_counts(base, "monetary", "_m_smaller").drop("_rows"), "monetary")
    )
    r = (F.lit(6) - quantile_score(F.col("_r_smaller"), F.col("_n"))).cast("int")
    f = quantile_score(F.col("_f_smaller"), F.col("_n"))
    m = quantile_score(F.col("_m_smaller"), F.col("_n"))
    out = scored.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    return out.withColumn("segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))


def approx_distinct_customers_monthly(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct persons and orders per purchase month."""
    po = person_orders(orders.where(F.col("purchase_ts").isNotNull()), customers)
    return po.groupBy(
        F.year("order_purchase_date").alias("year"), F.month("order_purchase_date").alias("month")
    ).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_persons"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
    )


def repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Persons who ordered more than once, from raw tables."""
    g = Gold.from_raw(spark, root)
    return repeat_customers(g.silver.orders, g.silver.customers, g.fact_sales)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly purchase cohorts and their return, from raw tables."""
    g = Gold.from_raw(spark, root)
    return cohort_retention(g.silver.orders, g.silver.customers)


def rfm_segments_job(spark: SparkSession, root: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """RFM quintile segments of every buying person, from raw tables."""
    g = Gold.from_raw(spark, root)
    return rfm_segments(g.silver.orders, g.silver.customers, g.fact_sales, as_of)


def approx_distinct_customers_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers and orders per month, from raw tables."""
    g = Gold.from_raw(spark, root)
    return approx_distinct_customers_monthly(g.silver.orders, g.silver.customers)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
REPEAT_CUSTOMERS_SQL = f"""WITH {GOLD_CTES},
t AS (SELECT order_id, sum(total_amount) AS tot FROM fact_sales GROUP BY 1),
po AS (SELECT c.customer_unique_id, o.order_id, o.purchase_ts, t.tot
       FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id LEFT JOIN t ON o.order_id = t.order_id)
SELECT customer_unique_id, count(DISTINCT order_id) AS orders, min(purchase_ts) AS first_purchase,
  max(purchase_ts) AS last_purchase, sum(tot) AS total_spent
FROM po GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"""

COHORT_RETENTION_SQL = f"""WITH {GOLD_CTES},
a AS (SELECT DISTINCT c.customer_unique_id AS p, date_trunc('month', o.order_purchase_date) AS m
      FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id WHERE o.purchase_ts IS NOT NULL),
f AS (SELECT p, min(m) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
  CAST((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month) AS INTEGER) AS months_since,
  count(*) AS customers, any_value(z.cohort_size) AS cohort_size
FROM a JOIN f USING (p) JOIN z USING (cohort_month) GROUP BY 1, 2"""

RFM_SEGMENTS_SQL = f"""WITH {GOLD_CTES},
t AS (SELECT order_id, sum(total_amount) AS tot FROM fact_sales GROUP BY 1),
po AS (SELECT c.customer_unique_id AS p, o.order_id, o.purchase_ts, o.order_purchase_date, t.tot
       FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id LEFT JOIN t ON o.order_id = t.order_id),
b AS (SELECT p, CAST(date_diff('day', max(order_purchase_date), DATE '2019-01-01') AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS frequency, CAST(coalesce(sum(tot), 0) AS DECIMAL(29,2)) AS monetary
      FROM po GROUP BY 1 HAVING count(purchase_ts) > 0),
s AS (SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY recency_days) - 1 AS rs, rank() OVER (ORDER BY frequency) - 1 AS fs,
        rank() OVER (ORDER BY monetary) - 1 AS ms FROM b)
SELECT p AS customer_unique_id, recency_days, frequency, monetary,
  CAST(6 - (1 + floor(5 * rs / n)) AS INTEGER) AS r_score, CAST(1 + floor(5 * fs / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * ms / n) AS INTEGER) AS m_score,
  CAST(6 - (1 + floor(5 * rs / n)) AS INTEGER) || CAST(1 + floor(5 * fs / n) AS INTEGER)
    || CAST(1 + floor(5 * ms / n) AS INTEGER) AS segment
FROM s"""
