"""How each month's reported revenue changed from drop to drop.

A figure published after an earlier drop can differ from today's: orders land late, lines are sent again with
another price, purchase dates are corrected.  Rebuilding the sales fact as of every drop would cost as many refreshes.
Instead each order is followed through the drops in which something of it landed.  What it counted for before leaves
its month, what it counts for now enters its month, and the months add these amounts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.entities import ENTITIES
from emporium.functions.parsing import parse_money, parse_time_date
from emporium.operators.versions import newest_version
from emporium.plans.silver import money_sql, newest_sql, time_sql
from emporium.sources.raw import RawTables


def _per_drop(bronze: DataFrame, entity: str) -> DataFrame:
    """The newest version of each key within each drop."""
    keys, columns = ENTITIES[entity].keys, ENTITIES[entity].columns
    return newest_version(bronze, [*keys, "run_date"], ["ingested_at"], [c for c in columns if c not in keys] + ["source_file"])


def revenue_restatements(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per drop and purchase month whose revenue or orders the drop changed."""
    line = Window.partitionBy("order_id", "order_item_id").orderBy("run_date")
    amount = F.coalesce(parse_money("price") + parse_money("freight_value"), F.lit(0).cast("decimal(19,2)"))
    lines = (
        _per_drop(order_items, "order_items")
        .select("order_id", "order_item_id", "run_date", amount.alias("amount"))
        .withColumn("before", F.lag("amount").over(line))
        .groupBy("order_id", "run_date")
        .agg(
            F.sum(F.col("amount") - F.coalesce("before", F.lit(0).cast("decimal(19,2)"))).alias("gained"),
            F.count(F.when(F.col("before").isNull(), 1)).alias("new_lines"),
        )
    )
    month = F.trunc(parse_time_date("order_purchase_timestamp"), "month")
    headers = _per_drop(order_headers, "orders").select("order_id", "run_date", F.struct(month.alias("month")).alias("header"))

    order = Window.partitionBy("order_id").orderBy("run_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # An order counts in its month once it has a header and a line.
    counted = F.when(F.sum("new_lines").over(so_far) > 0, F.last("header", ignorenulls=True).over(so_far)["month"])
    followed = (
        lines.join(headers, ["order_id", "run_date"], "full")
        .select(
            "order_id",
            "run_date",
            counted.alias("month"),
            F.coalesce(F.sum("gained").over(so_far), F.lit(0)).cast("decimal(29,2)").alias("revenue"),
        )
        .withColumn("old", F.lag(F.struct("month", "revenue")).over(order))
    )

    def move(month: str, amount: Column, orders: int) -> Column:
        return F.struct(F.col(month).alias("purchase_month"), amount.alias("amount"), F.lit(orders).alias("orders"))

    moves = F.array(move("month", F.col("revenue"), 1), move("old.month", -F.col("old.revenue"), -1))
    changes = (
        followed.select("run_date", F.inline(moves))
        .where("purchase_month is not null")
        .groupBy("run_date", "purchase_month")
        .agg(F.sum("amount").alias("revenue_change"), F.sum("orders").alias("orders_change"))
        .where("revenue_change <> 0 or orders_change <> 0")
    )
    # At most one row per drop in a month's window.
    until = Window.partitionBy("purchase_month").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "run_date",
        "purchase_month",
        F.sum("revenue_change").over(until).cast("decimal(29,2)").alias("revenue"),
        F.sum("orders_change").over(until).alias("orders"),
        F.col("revenue_change").cast("decimal(30,2)").alias("revenue_change"),
    )


def revenue_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Every drop's changes to the revenue of earlier and current months, from raw tables."""
    raw = RawTables(spark, root)
    return revenue_restatements(raw.table("order_headers"), raw.table("order_items"))


def _as_of_each_drop(table: str, entity: str) -> str:
    """SQL for the newest version of each key among the rows up to each drop."""
    keys = ENTITIES[entity].keys
    rows = f"(SELECT drops.run_date AS as_of, landed.* FROM {table} landed JOIN drops ON landed.run_date <= drops.run_date)"
    return newest_sql(rows, ["as_of", *keys], [c for c in ENTITIES[entity].columns if c not in keys])


# Rebuilds the fact as of every drop.
REVENUE_RESTATEMENTS_SQL = f"""
WITH drops AS (SELECT run_date FROM order_headers UNION SELECT run_date FROM order_items),
headers AS (
  SELECT as_of, order_id, date_trunc('month', CAST({time_sql('order_purchase_timestamp')} AS DATE)) AS purchase_month
  FROM {_as_of_each_drop('order_headers', 'orders')}
),
lines AS (
  SELECT as_of, order_id, {money_sql('price')} + {money_sql('freight_value')} AS total_amount
  FROM {_as_of_each_drop('order_items', 'order_items')}
),
figures AS (
  SELECT as_of, purchase_month, coalesce(sum(total_amount), 0) AS revenue, count(DISTINCT order_id) AS orders
  FROM lines JOIN headers USING (as_of, order_id) WHERE purchase_month IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT drops.run_date, m.purchase_month, coalesce(revenue, 0) AS revenue, coalesce(orders, 0) AS orders
  FROM drops CROSS JOIN (SELECT DISTINCT purchase_month FROM figures) m
  LEFT JOIN figures f ON f.as_of = drops.run_date AND f.purchase_month = m.purchase_month
)
SELECT run_date, CAST(purchase_month AS DATE) AS purchase_month, revenue, orders, revenue_change FROM (
  SELECT *, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change, orders - coalesce(lag(orders) OVER w, 0) AS orders_change
  FROM months WINDOW w AS (PARTITION BY purchase_month ORDER BY run_date)
) WHERE revenue_change <> 0 OR orders_change <> 0
"""
