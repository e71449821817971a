"""Streams whose outputs are merged by ``seq`` when read: packs and transfer orders.

Requests may arrive late or out of order.  Each micro-batch appends rows tagged
with its batch id, and readers take the minimum that the rule asks for: the
lowest passing request of an order number, the nearest closing request of a
pack.  A minimum does not depend on the order of arrival, and rows that a
re-run batch writes again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerlens.operators.orders import ingest_transfer_orders, order_reason
from ledgerlens.operators.packs import ADD_TO_PACK, RUN_ALONE, assign_packs
from ledgerlens.schemas import STEP_REQUESTS, TRANSFER_ORDER_REQUESTS
from ledgerlens.streaming import trigger_options

BATCH = "batch_id"


def _append(df: DataFrame, path: str, batch_id: int, part: str) -> None:
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH, part).parquet(path)


def _stored(schema: StructType, part: str) -> StructType:
    return StructType([*schema.fields, StructField(part, BooleanType(), True), StructField(BATCH, LongType(), True)])


# ------------------------------------------------------------------ packs

OPEN = "still_open"
PACKED = StructType([*STEP_REQUESTS.fields, StructField("pack_id", LongType(), True)])


def start_assign_packs(
    requests: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit each request with its pack_id, and again when a late request changes it.

    Every batch takes up the requests that still wait for a closing request,
    and the stored packs that a new request of their session can reach: those
    from its lowest new ``seq`` to the first that ends at or after its highest.
    When requests arrive in order there are none of the latter, and file
    statistics skip the older batches."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = STEP_REQUESTS.fieldNames()
        pending = batch.select(*names)
        sessions = pending.groupBy("session_id").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
        lowest = pending.agg(F.min("seq")).first()[0]
        if batch_id > 0:
            table = spark.read.schema(_stored(PACKED, OPEN)).parquet(out_path).where(F.col(BATCH) < batch_id)
            waiting = F.col(OPEN) & (F.col(BATCH) == batch_id - 1)
            later = ~F.col(OPEN) & (F.col("pack_id") >= F.lit(lowest)) & (F.col("pack_mode") != RUN_ALONE)
            packed = table.where(later).join(sessions, "session_id").where(F.col("pack_id") >= F.col("low"))
            ends = packed.where(F.col("pack_id") >= F.col("high")).groupBy("session_id").agg(F.min("pack_id").alias("last"))
            reached = packed.join(ends, "session_id", "left").where("last is null or pack_id <= last").select(*names)
            pending = table.where(waiting).select(*names).unionByName(reached).unionByName(pending).distinct()
        still_open = (F.col("pack_mode") == ADD_TO_PACK) & F.col("pack_id").isNull()
        _append(assign_packs(pending).withColumn(OPEN, F.coalesce(still_open, F.lit(False))), out_path, batch_id, OPEN)

    return (
        requests.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def streamed_packs(spark: SparkSession, out_path: str) -> DataFrame:
    """Every request seen so far with its pack_id (null while open).

    A late closing request can only bring a pack's end nearer, so the lowest
    pack_id written for a request is the current one."""
    table = spark.read.schema(_stored(PACKED, OPEN)).parquet(out_path)
    last = table.agg(F.max(BATCH)).scalar()
    current = table.where(~F.col(OPEN)).unionByName(table.where(F.col(OPEN) & (F.col(BATCH) == last)))
    return current.groupBy(*STEP_REQUESTS.fieldNames()).agg(F.min("pack_id").alias("pack_id"))


# ------------------------------------------------------------------ orders

REFUSED = "refused"


def start_transfer_orders(
    requests: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Check each request's fields and append it, refused ones in a folder of their own.

    No batch reads what earlier ones wrote: which of several passing requests
    keeps an order number is settled by ``seq`` when the orders are read."""

    def step(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select(*TRANSFER_ORDER_REQUESTS.fieldNames(), order_reason().isNotNull().alias(REFUSED))
        _append(checked, out_path, batch_id, REFUSED)

    return (
        requests.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def _order_requests(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(_stored(TRANSFER_ORDER_REQUESTS, REFUSED)).parquet(out_path)


def streamed_orders(spark: SparkSession, out_path: str) -> DataFrame:
    """Orders accepted so far: the lowest passing ``seq`` of each order number."""
    passed = _order_requests(spark, out_path).where(~F.col(REFUSED)).drop(BATCH, REFUSED)
    return ingest_transfer_orders(None, passed.dropDuplicates(["seq"]))[0]


def streamed_order_rejects(spark: SparkSession, out_path: str) -> DataFrame:
    """Requests refused so far, for their fields or as duplicates of a lower ``seq``."""
    seen = _order_requests(spark, out_path).drop(BATCH, REFUSED)
    return ingest_transfer_orders(None, seen.dropDuplicates(["seq"]))[1]
