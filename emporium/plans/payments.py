"""Payment analytics: monthly mix, instalment profile and reconciliation
of payments against order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.silver import SILVER_CTES, Silver


def payment_mix_monthly(order_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, orders and paid value per purchase month and payment type."""
    o = orders.where(F.col("order_purchase_date").isNotNull()).select("order_id", "order_purchase_date")
    p = order_payments.join(o, "order_id")
    return p.groupBy(
        F.year("order_purchase_date").alias("year"),
        F.month("order_purchase_date").alias("month"),
        "payment_type",
    ).agg(
        F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"),
    )


def installment_profile(order_payments: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    """Card payments per number of instalments: count, mean value and share of card value."""
    card = order_payments.where(F.col("payment_type") == payment_type)
    agg = card.groupBy("payment_installments").agg(
        F.count("*").alias("payments"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
        F.sum("payment_value").alias("_value"),
    )
    # one row per instalment count: the window spans a handful of rows
    total = F.sum("_value").over(Window.partitionBy(F.lit(1)))
    share = F.when(total != 0, F.col("_value").cast("double") / total.cast("double"))
    return agg.select(
        F.col("payment_installments").cast("int"), "payments", "avg_value", share.alias("value_share")
    )


def payment_reconciliation(orders: DataFrame, order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight."""
    items = order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    paid = order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    t = orders.select("order_id").join(items, "order_id", "left").join(paid, "order_id", "left")
    i, p = F.col("items_total"), F.col("paid_total")
    differs = (i.isNull() & p.isNotNull()) | (i.isNotNull() & p.isNull()) | (i != p)
    return t.where(differs).select("order_id", "items_total", "paid_total", (p - i).alias("difference"))


def payment_mix_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment mix per month and type, from raw tables."""
    s = Silver.from_raw(spark, root)
    return payment_mix_monthly(s.order_payments, s.orders)


def installment_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit card instalment profile, from raw tables."""
    return installment_profile(Silver.from_raw(spark, root).order_payments)


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments do not add up, from raw tables."""
    s = Silver.from_raw(spark, root)
    return payment_reconciliation(s.orders, s.order_items, s.order_payments)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
PAYMENT_MIX_MONTHLY_SQL = f"""WITH {SILVER_CTES}
SELECT year(o.order_purchase_date) AS year, month(o.order_purchase_date) AS month, p.payment_type,
  count(*) AS payments, count(DISTINCT p.order_id) AS orders, sum(p.payment_value) AS value
FROM silver_order_payments p JOIN silver_orders o ON p.order_id = o.order_id
WHERE o.order_purchase_date IS NOT NULL GROUP BY 1, 2, 3"""

INSTALLMENT_PROFILE_SQL = f"""WITH {SILVER_CTES},
g AS (SELECT payment_installments, count(*) AS payments, avg(payment_value) AS avg_value, sum(payment_value) AS v
      FROM silver_order_payments WHERE payment_type = 'credit_card' GROUP BY 1)
SELECT payment_installments, payments, avg_value, CAST(v AS DOUBLE) / nullif(sum(v) OVER (), 0) AS value_share FROM g"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {SILVER_CTES},
i AS (SELECT order_id, sum(price + freight_value) AS items_total FROM silver_order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid_total FROM silver_order_payments GROUP BY 1)
SELECT o.order_id, i.items_total, p.paid_total, p.paid_total - i.items_total AS difference
FROM silver_orders o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE i.items_total IS DISTINCT FROM p.paid_total"""
