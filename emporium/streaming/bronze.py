"""Landing CSV files ingested into bronze as file streams.

One stream per entity watches ``<landing>/*/<entity>_*.csv``.  The stream
carries only the names of new files; each micro-batch reads its files like any
other load, so that a large file is shared by many tasks.  The rows get the
lineage columns (run date from the folder name, the ingest time of the
micro-batch, the path below ``source_root``) and are appended to a stored table
partitioned by ``run_date``.  The table notes the micro-batch together with its
rows, and the source's checkpoint keeps which files belong to it, so every
record is loaded exactly once across stops and restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from emporium.entities import ENTITIES, LINEAGE_COLUMNS
from emporium.sources.landing import qualified, read_csv_text
from emporium.sources.tables import StoredTable

#: What a stream of whole files consists of.
FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def entity_csv_schema(entity: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in ENTITIES[entity].columns])


def start_bronze_stream(
    spark: SparkSession,
    landing_root: str,
    entity: str,
    bronze_root: str,
    checkpoint_root: str,
    source_root: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the file stream of one entity into ``<bronze_root>/<entity>``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFileAge", "36500d")  # late files with an old date are read too
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Without the column "content" no file is opened here.
    files = reader.load(f"{qualified(spark, landing_root)}/*/{entity}_*.csv").select("path", "length")
    root = qualified(spark, source_root) if source_root else None
    writer = files.writeStream.option("checkpointLocation", f"{checkpoint_root}/{entity}").foreachBatch(
        lambda batch, number: load_batch(batch, number, entity, f"{bronze_root}/{entity}", root)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_batch(batch: DataFrame, number: int, entity: str, table_path: str, source_root: str | None) -> None:
    """Append the files of one micro-batch (path, length), unless the table has taken it in already."""
    table = StoredTable(batch.sparkSession, table_path)
    version = table.version()
    if version and int(version.notes["batch"]) >= number:
        return
    sizes = {r["path"]: r["length"] for r in batch.collect()}
    if not sizes:
        return
    path = F.col("_path")
    source_file = path
    if source_root:
        local_path = F.regexp_replace(path, r"^file:/+", "/")
        root = "/" + source_root[len("file:"):].lstrip("/") if source_root.startswith("file:") else source_root
        source_file = F.when(local_path.startswith(root), F.substring(local_path, len(root) + 1, 1 << 20)).otherwise(path)
    rows = read_csv_text(batch.sparkSession, sizes, schema=entity_csv_schema(entity), mode="PERMISSIVE").select(
        *ENTITIES[entity].columns,
        F.current_timestamp().alias("ingested_at"),
        source_file.alias("source_file"),
        F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1).alias("run_date"),
    )
    table.append(rows, "run_date", {"batch": str(number)}, grouped=True)


def read_stream_bronze(spark: SparkSession, bronze_root: str, entity: str) -> DataFrame:
    """The rows loaded so far; none if no file has landed."""
    table = StoredTable(spark, f"{bronze_root}/{entity}")
    version = table.version()
    if version is None:
        lineage = [StructField("ingested_at", TimestampType()), StructField("source_file", StringType()), StructField("run_date", StringType())]
        return spark.createDataFrame([], StructType(entity_csv_schema(entity).fields + lineage))
    return table.read(version).select(*ENTITIES[entity].columns, *LINEAGE_COLUMNS)


def streamed_files(spark: SparkSession, bronze_root: str, entities=tuple(ENTITIES)) -> DataFrame:
    """One row per file in the streamed bronze: entity, source_file, run_date, row_count."""
    frames = [
        read_stream_bronze(spark, bronze_root, e)
        .groupBy("source_file", "run_date")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(e).alias("entity"), "source_file", "run_date", "row_count")
        for e in entities
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
