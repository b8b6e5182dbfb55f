"""Sales with the category and states known when they were sold.

Reports on the current dimensions restate the past whenever a product changes its category or a customer moves.  Here
each line takes these attributes from the version of its product, customer and seller that held on the day of the
purchase.  A key that landed only after the purchase gives its first version, which stands for the time before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.entities import ENTITIES
from emporium.plans.gold import GOLD_CTES, Gold
from emporium.plans.history import states, versions
from emporium.sources.raw import RawTables

#: Column of the result to the landed entity, its attribute, and the fact's key.
ATTRIBUTES = {
    "category": ("products", "product_category_name", "product_key"),
    "customer_state": ("customers", "customer_state", "customer_key"),
    "seller_state": ("sellers", "seller_state", "seller_key"),
}
#: Lines without a date count as sold before every drop.
NO_DATE = "0000-00-00"


def periods(bronze: DataFrame, key: str, attribute: str) -> DataFrame:
    """One row per key and period in which ``attribute`` kept its value: key, opens, closes, known, latest.

    Periods of a key follow each other without gaps; the first has opens NULL and the last closes NULL.
    """
    found = versions(states(bronze, key).select(key, "valid_from", attribute), key, [attribute])
    whole = Window.partitionBy(key).orderBy("version").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return found.select(
        F.col(key).alias("key"),
        F.when(F.col("version") > 1, F.col("valid_from")).alias("opens"),
        F.col("valid_to").alias("closes"),
        F.col(attribute).alias("known"),
        F.last(attribute).over(whole).alias("latest"),
    )


def sales_as_sold(fact_sales: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """The lines of ``fact_sales`` with their attributes as sold; ``bronze`` holds products, customers and sellers."""
    lines = fact_sales.withColumn("day", F.coalesce(F.col("date_key").cast("string"), F.lit(NO_DATE)))
    restated = F.lit(False)
    for name, (entity, attribute, key) in ATTRIBUTES.items():
        p = periods(bronze[entity], ENTITIES[entity].keys[0], attribute)
        held = (p["opens"].isNull() | (lines["day"] >= p["opens"])) & (p["closes"].isNull() | (lines["day"] < p["closes"]))
        lines = lines.join(p, (lines[key] == p["key"]) & held, "left").withColumn(name, F.col("known"))
        lines = lines.withColumn(f"{name}_now", F.col("latest")).drop("key", "opens", "closes", "known", "latest")
        restated = restated | ~F.col(name).eqNullSafe(F.col(f"{name}_now"))
    return lines.select(
        "order_id", "order_item_id", "date_key", *ATTRIBUTES, "sales_amount", "total_amount", restated.alias("is_restated")
    )


def sales_as_sold_job(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with its category and states as sold, and whether they have changed since."""
    raw = RawTables(spark, root)
    return sales_as_sold(Gold.from_raw(spark, root).fact_sales, {e: raw.entity(e) for e, _, _ in ATTRIBUTES.values()})


def _as_sold_sql(name: str, entity: str, attribute: str, fact_key: str) -> str:
    key, table = ENTITIES[entity].keys[0], ENTITIES[entity].raw_table
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in ENTITIES[entity].columns if c != key)
    return f"""{name}_states AS (
  SELECT {key} AS key, run_date, {attribute} AS known FROM {table}
  QUALIFY row_number() OVER (PARTITION BY {key}, run_date ORDER BY ingested_at DESC NULLS LAST, {ties}) = 1
),
{name}_sold AS (
  SELECT f.order_id, f.order_item_id, s.known, last_value(s.known) OVER (
           PARTITION BY f.order_id, f.order_item_id ORDER BY s.run_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest
  FROM fact_sales f JOIN {name}_states s ON f.{fact_key} = s.key
  QUALIFY row_number() OVER (PARTITION BY f.order_id, f.order_item_id
    ORDER BY CASE WHEN s.run_date <= CAST(f.date_key AS VARCHAR) THEN s.run_date END DESC NULLS LAST, s.run_date) = 1
)"""


SALES_AS_SOLD_SQL = f"""WITH {GOLD_CTES},
{", ".join(_as_sold_sql(name, *source) for name, source in ATTRIBUTES.items())}
SELECT f.order_id, f.order_item_id, f.date_key, {", ".join(f"{n}_sold.known AS {n}" for n in ATTRIBUTES)},
  f.sales_amount, f.total_amount, {" OR ".join(f"{n}_sold.known IS DISTINCT FROM {n}_sold.latest" for n in ATTRIBUTES)} AS is_restated
FROM fact_sales f
{" ".join(f"LEFT JOIN {n}_sold ON {n}_sold.order_id = f.order_id AND {n}_sold.order_item_id IS NOT DISTINCT FROM f.order_item_id" for n in ATTRIBUTES)}
"""
