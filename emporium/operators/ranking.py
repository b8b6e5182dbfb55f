"""Running totals and rank counts without a single-partition window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into
one task.  These operators split the order into buckets, work inside each
bucket with a partitioned window, and carry the totals of earlier buckets
in from a small table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    bucket: Column,
    out_col: str = "running_total",
) -> DataFrame:
    """Add the sum of ``value_col`` (NULL as 0) over all rows up to and
    including each row, in ``order_col`` order.

    ``df`` has one row per ``order_col`` value.  ``bucket`` must be a
    function of ``order_col`` that does not decrease with it (the year of a
    date, for example); the totals of earlier buckets are carried in.
    """
    v = F.coalesce(F.col(value_col), F.lit(0))
    with_bucket = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = with_bucket.withColumn("_local", F.sum(v).over(inside))
    totals = with_bucket.groupBy("_bucket").agg(F.sum(v).alias("_bucket_total"))
    # one row per bucket: the window over it is small by construction
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, F.col("_local") + F.col("_offset"))
        .drop("_bucket", "_local", "_offset")
    )


def _bucket_expr(value: Column, bounds: list[float]) -> Column:
    expr = F.lit(0)
    for b in bounds:
        expr = expr + (value > F.lit(b)).cast("int")
    return expr


def smaller_counts(
    df: DataFrame,
    value_col: str,
    out_col: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per distinct ``value_col`` (non-NULL numeric): how many rows
    of ``df`` have a strictly smaller value (``out_col``), and the total row
    count (``_rows``).

    Equal values are first collapsed with a map-side combined count, so a
    value shared by many rows costs one row.  The distinct values are split
    into ``buckets`` ranges at approximate quantiles (a list of ``buckets``
    numbers on the driver); inside a range a partitioned window counts the
    smaller values exactly.
    """
    hist = df.groupBy(value_col).agg(F.count("*").alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    as_double = hist.select(F.col(value_col).cast("double").alias("_v"))
    bounds = sorted(set(as_double.approxQuantile("_v", probs, 0.001))) if buckets > 1 else []
    b = _bucket_expr(F.col(value_col).cast("double"), bounds)
    hist = hist.withColumn("_bucket", b)
    before_in = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_inside", F.coalesce(F.sum("_n").over(before_in), F.lit(0)))
    totals = hist.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(everything).alias("_rows"),
    )
    return hist.join(F.broadcast(offsets), "_bucket").select(
        value_col, (F.col("_inside") + F.col("_offset")).alias(out_col), "_rows"
    )


def with_smaller_count(
    df: DataFrame,
    value_col: str,
    out_col: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add to each row of ``df`` the count of rows with a strictly smaller
    ``value_col``, and the total row count as ``_rows``."""
    return df.join(smaller_counts(df, value_col, out_col, buckets), value_col)


def quantile_score(smaller: Column, rows: Column, parts: int = 5) -> Column:
    """1 + floor(parts * smaller / rows): ties share a score."""
    return (F.lit(1) + F.floor(F.lit(parts) * smaller / rows)).cast("int")
