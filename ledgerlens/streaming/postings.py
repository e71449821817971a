"""Streams of postings: routing into folders, running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.money import BALANCE
from ledgerlens.operators.ledger import ACCOUNT_KEY, route_postings
from ledgerlens.streaming import trigger_options


def start_route_postings(
    postings: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every posting, all columns, under ``out_path/route=<route>``.

    The file sink is exactly-once across restarts."""
    return (
        route_postings(postings)
        .writeStream.format("parquet")
        .partitionBy("route")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_balances(
    postings: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a running balance per (account_no, chapter).

    A streaming de-duplication on posting_id drops redeliveries across
    batches (its state holds every id seen; use the RocksDB state store at
    scale).  The aggregate runs in update mode; each batch appends the
    balances it changed, tagged with the batch id, to ``changes_path``."""
    unique = (
        postings.where(F.col("chapter").isNotNull())
        .select("posting_id", "account_no", "chapter", "amount")
        .dropDuplicates(["posting_id"])
    )
    balances = unique.groupBy(*ACCOUNT_KEY).agg(F.sum("amount").alias("balance"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes_path)

    return (
        balances.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def current_balances(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest balance per key: the one written by the highest batch."""
    changes = spark.read.parquet(changes_path)
    return changes.groupBy(*ACCOUNT_KEY).agg(
        F.coalesce(F.max_by("balance", "batch_id"), F.lit(0)).cast(BALANCE).alias("balance")
    )
