"""Writers.  Every writer targets a folder that does not exist yet and fails
if it does, so a job never overwrites (and thereby deletes) existing data."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, rebalance: bool = True) -> str:
    """Write ``df`` as Parquet into the new folder ``path``.

    With ``partition_by``, ``rebalance`` and adaptive execution on, the rows are first
    rebalanced on those columns: each output folder's rows are gathered into
    few tasks and a large folder is split into tasks of the advisory
    partition size, so the number of files follows the data instead of
    (tasks x folders).  Without adaptive execution a rebalance would be a
    plain hash repartition that sends each whole folder to one task, so the
    rows are then written as they are partitioned.  Few folders need no rebalance."""
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if partition_by and rebalance and adaptive:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_quoted_csv(lines: DataFrame, path: str, order_by: list[str]) -> str:
    """One headerless CSV file, every field quoted, rows in ``order_by`` order.

    Only for bounded outputs such as a report with one row per symbol: the
    rows are gathered into a single partition to produce a single file."""
    (
        lines.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("errorifexists")
        .option("quoteAll", True)
        .option("header", False)
        .csv(path)
    )
    return path


def append_dump(dump: DataFrame, log_path: str) -> DataFrame:
    """Append ``dump`` to the log in ``log_path``, under a ``dump`` name of its
    own, and return it as written; earlier dumps stay as they are."""
    spark, name = dump.sparkSession, f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    path = f"{log_path}/dump={name}"
    dump.write.mode("errorifexists").parquet(path)
    return spark.read.schema(dump.schema).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of the text files in ``path``, numbered in file order.

    ``monotonically_increasing_id`` grows with partition index and position,
    so it follows file order; the numbering window is over a bounded file."""
    raw = spark.read.text(path).withColumn("__pos", F.monotonically_increasing_id())
    return raw.select(
        F.row_number().over(Window.orderBy("__pos")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
