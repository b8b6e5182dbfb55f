"""Physical layout jobs for the gold facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.zorder import file_ranges, zorder
from emporium.plans.gold import Gold
from emporium.sources.lake import Lake, default_lake_root

SALES_ORDER = ("product_key", "customer_key")
LOGISTICS_ORDER = ("customer_key",)


def cluster_table(spark: SparkSession, df: DataFrame, path: str, columns, files: int) -> DataFrame:
    """Write ``df`` z-ordered on ``columns`` into ``files`` files; return per-file key ranges."""
    zorder(df, columns, files).write.mode("overwrite").parquet(path)
    return file_ranges(spark.read.schema(df.schema).parquet(path), columns)


def zorder_cluster(spark: SparkSession, gold: Gold, lake: Lake, files: int = 8) -> DataFrame:
    """Rewrite fact_sales clustered by product and customer, and fact_logistics
    by customer; return, per written file, its rows and key ranges."""
    sales = cluster_table(spark, gold.fact_sales, lake.path("gold", "fact_sales_zorder"), SALES_ORDER, files)
    logistics = cluster_table(
        spark, gold.fact_logistics, lake.path("gold", "fact_logistics_zorder"), LOGISTICS_ORDER, files
    )
    frames = [
        sales.select(
            F.lit("fact_sales").alias("table_name"), "file", "rows",
            "min_product_key", "max_product_key", "min_customer_key", "max_customer_key",
        ),
        logistics.select(
            F.lit("fact_logistics").alias("table_name"), "file", "rows",
            F.lit(None).cast("string").alias("min_product_key"), F.lit(None).cast("string").alias("max_product_key"),
            "min_customer_key", "max_customer_key",
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def zorder_cluster_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Z-order the two facts built from raw tables; return the file key ranges."""
    lake = Lake(spark, lake_root or default_lake_root(spark, "layout"))
    return zorder_cluster(spark, Gold.from_raw(spark, root), lake)
