"""Z-order clustering: rewrite a table so rows close in several keys share files.

Each key is first mapped to an order-preserving bucket number: the table is
range-partitioned on that key alone (Spark samples the boundaries) and the
partition index is the bucket.  The bucket numbers' bits are interleaved
into one z-value, and the table is written range-partitioned and sorted on
it.  Files then cover narrow ranges of every key, so Parquet min/max
statistics let readers skip files for a filter on any of them.  Keys stay
as they are (hashing would destroy the ranges).  With one key this is a
plain range sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 10


def range_bucket(df: DataFrame, column: str, name: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``name``: the index of ``column``'s sampled value range, 0 .. 2**bits - 1."""
    return df.repartitionByRange(1 << bits, F.col(column).asc_nulls_first()).withColumn(
        name, F.spark_partition_id().cast("long")
    )


def interleave(buckets: Sequence[Column], bits: int = BUCKET_BITS) -> Column:
    """Interleave the low ``bits`` bits of each bucket number into one long."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for bit in range(bits):
        for i, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * n + i))
    return z


def zorder(df: DataFrame, columns: Sequence[str], files: int, bits: int = BUCKET_BITS) -> DataFrame:
    """``df`` laid out in ``files`` partitions by the z-value of ``columns``."""
    out = df
    names = []
    for i, c in enumerate(columns):
        name = f"_zb{i}"
        out = range_bucket(out, c, name, bits)
        names.append(name)
    z = interleave([F.col(n) for n in names], bits) if len(names) > 1 else F.col(names[0])
    out = out.withColumn("_z", z)
    return out.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z", *names)


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file of a Parquet table: rows and the min and max of each column."""
    aggs = [F.count("*").alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)
