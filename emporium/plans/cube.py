"""Sales with subtotals over every combination of period, category, customer state and seller state.

Distinct orders don't add up over finer levels, and counting them at each of 24 levels would multiply the lines by as
many.  But an order has one purchase date and one customer.  So the lines are first reduced to one row per order for each
of the four choices of the columns that can differ within an order; from there on orders are counted like lines, and
the six choices of period and customer state are formed from sums that are small already.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.gold import GOLD_CTES, Gold

DIMENSIONS = ("year", "month", "category", "customer_state", "seller_state")
PERIODS = ((), ("year",), ("year", "month"))


def _sums(orders: Column) -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        orders.alias("orders"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
    ]


def _grouped(name: str) -> Column:
    """Whether a row of grouping sets is grouped by the column, which tells its NULLs from subtotals."""
    return (F.grouping(name) == 0).alias(f"by_{name}")


def sales_cube(lines: DataFrame) -> DataFrame:
    """``lines`` has order_id, the dimensions, sales_amount and total_amount; returns one row per level and combination."""
    amounts = lines.select(
        "order_id", *DIMENSIONS, F.lit(1).alias("lines"), F.col("sales_amount").alias("gmv"), F.col("total_amount").alias("revenue")
    )
    of_order = ["order_id", "year", "month", "customer_state"]
    within = [[*of_order, *c, *s] for c, s in product(([], ["category"]), ([], ["seller_state"]))]
    orders = amounts.groupingSets(within, *of_order, "category", "seller_state").agg(
        _grouped("category"), _grouped("seller_state"), *_sums(F.lit(1))
    )
    cell = ["by_category", "by_seller_state", "category", "seller_state"]
    across = [[*cell, *p, *s] for p, s in product(PERIODS, ([], ["customer_state"]))]
    cube = orders.groupingSets(across, *cell, "year", "month", "customer_state").agg(
        _grouped("year"), _grouped("month"), _grouped("customer_state"), *_sums(F.sum("orders"))
    )
    level = F.concat_ws(",", *[F.when(F.col(f"by_{name}"), name) for name in DIMENSIONS])
    return cube.select(level.alias("level"), *DIMENSIONS, "lines", "orders", "gmv", "revenue")


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales cube over the star schema built from raw tables."""
    gold = Gold.from_raw(spark, root)
    lines = (
        gold.fact_sales.join(F.broadcast(gold.dim_date.select("date_key", "year", "month")), "date_key")
        .join(gold.dim_product.select("product_key", "category"), "product_key")
        .join(gold.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .join(gold.dim_seller.select("seller_key", "seller_state"), "seller_key")
    )
    return sales_cube(lines)


_LEVELS = [
    [*period, *chosen]
    for period in PERIODS
    for chosen in (
        [name for name, used in zip(DIMENSIONS[2:], mask) if used] for mask in product((False, True), repeat=3)
    )
]
SALES_CUBE_SQL = f"""
WITH {GOLD_CTES}
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in DIMENSIONS)}) AS level,
       {", ".join(DIMENSIONS)}, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(sales_amount) AS gmv, sum(total_amount) AS revenue
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
     JOIN dim_customer USING (customer_key) JOIN dim_seller USING (seller_key)
GROUP BY GROUPING SETS ({", ".join("(" + ", ".join(level) + ")" for level in _LEVELS)})
"""
