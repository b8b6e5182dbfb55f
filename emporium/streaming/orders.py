"""Order versions read as a stream.

Two checkpointed streams over order versions (rows shaped like the bronze
``orders`` table, arriving as Parquet files):

* :func:`start_orders_upsert` keeps silver orders current.  Each
  micro-batch keeps its newest version per order, merges it with the
  current raw version of the same orders (kept in a keyed table next to
  silver), and upserts the winners, typed, into silver orders.  Because
  the merge applies the same newest-version rule as the batch job, the
  result does not depend on batch sizes or on where the stream was stopped.
* :func:`start_first_landings` keeps, per order, its first landed version;
  :func:`daily_orders` counts orders per purchase day from it, late
  landings included.

Every batch is an idempotent keyed upsert, so a batch replayed after a
restart from the checkpoint changes nothing: nothing is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from emporium.entities import ORDERS
from emporium.functions.parsing import parse_time_date
from emporium.operators.versions import newest_version, oldest_version
from emporium.plans import silver
from emporium.sources.lake import Lake
from emporium.sources.tables import LANDED, landed_month, same_keys

# Older files than this, compared with the newest one seen, are skipped; late drops must not be.
MAX_FILE_AGE = "36500d"

ORDER_VERSION_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ORDERS.columns]
    + [
        StructField("run_date", StringType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
)


def read_order_versions(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of order versions; files are taken oldest first."""
    reader = spark.readStream.schema(ORDER_VERSION_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _merge_versions(lake: Lake, table: str, batch: DataFrame, pick) -> DataFrame:
    """Keep in a table of the stream's state, per order, the version that ``pick`` chooses; returns those of the batch."""
    state = lake.table("stream", table)
    mine = pick(batch, ["order_id"])
    if state.version():
        stored = state.read().select(*batch.columns)
        known = stored.join(mine.select("order_id"), same_keys(stored, mine, ["order_id"]), "left_semi")
        mine = pick(known.unionByName(mine), ["order_id"])
    mine = mine.checkpoint()
    state.upsert(mine.select("*", landed_month()), ["order_id"], LANDED)
    return mine


def upsert_order_batch(lake: Lake, batch: DataFrame) -> None:
    """Apply one batch of order versions to silver orders."""
    winners = _merge_versions(lake, "order_versions", batch, newest_version)
    lake.table("silver", "orders").upsert(silver.orders(winners), ["order_id"], LANDED)


def start_orders_upsert(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps silver orders current."""
    stream = read_order_versions(spark, source_dir, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _epoch: upsert_order_batch(lake, df)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_silver_orders(lake: Lake) -> DataFrame:
    """Silver orders as kept by the stream."""
    return lake.table("silver", "orders").read().drop(LANDED)


def record_first_landings(lake: Lake, batch: DataFrame) -> None:
    """Apply one batch to the table of first landed versions per order."""
    _merge_versions(lake, "first_landings", batch, oldest_version)


def start_first_landings(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that records each order's first landed version."""
    stream = read_order_versions(spark, source_dir, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _epoch: record_first_landings(lake, df)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_orders(lake: Lake) -> DataFrame:
    """Orders per purchase day, each on the date of its first landed version."""
    first = lake.table("stream", "first_landings").read()
    return first.groupBy(parse_time_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count("*").alias("orders")
    )
