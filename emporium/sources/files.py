"""Small steps on the file system that holds the lake, through Spark's own file system classes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the ``name=value`` folders under ``path``."""
    fs, p = hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(name for name in names if "=" in name)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Settings for tables of many small partitions, whose cost is opening files and listing folders.

    Writes keep all cores busy instead of joining little data into one task, and folders are listed by a few
    tasks per core instead of one each.
    """
    cores = spark.sparkContext.defaultParallelism
    wanted = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
