"""Follow money onward: which parties it may have reached through later payments, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.payments import is_client
from ledgerlens.session import new_run_dir

ARRIVALS = "party_id long, reached_on date, step int"


def trace_onward(starts: DataFrame, payments: DataFrame) -> DataFrame:
    """``party_id, reached_on, direct`` of every client that money reaches.

    ``starts`` are payments that reach their receivers whoever paid them.  Any of
    ``payments`` passes money on when its payer was reached on its value date or
    earlier; those of one day may follow each other in any order.  A null date
    passes nothing on.

    Only clients that were reached earlier than known before are followed
    further, so a step costs what it changes.  There are as many steps as the
    longest chain has payments; each is stored in the shared folder."""
    spark, folder = payments.sparkSession, new_run_dir(payments.sparkSession, "trace_onward")
    dated = F.col("value_date").isNotNull()
    payments.where(is_client("payer_id") & is_client("receiver_id") & dated & (F.col("payer_id") != F.col("receiver_id"))).groupBy(
        "payer_id", "receiver_id", "value_date"
    ).agg(F.lit(1).alias("one")).drop("one").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    first = starts.where(is_client("receiver_id") & dated).groupBy(F.col("receiver_id").alias("party_id")).agg(F.min("value_date").alias("reached_on"))
    arrivals, step = f"{folder}/arrivals", 0
    first.write.parquet(f"{arrivals}/step=0")
    seen = lambda: spark.read.schema(ARRIVALS).parquet(arrivals)
    while seen().where(F.col("step") == step).limit(1).count():
        latest = seen().where(F.col("step") == step)
        passed = latest.join(links, F.col("party_id") == F.col("payer_id")).where("value_date >= reached_on")
        found = passed.groupBy(F.col("receiver_id").alias("party_id")).agg(F.min("value_date").alias("reached_on"))
        known = seen().groupBy("party_id").agg(F.min("reached_on").alias("known"))
        better = found.join(known, "party_id", "left").where("known is null or reached_on < known").drop("known")
        step += 1
        better.write.parquet(f"{arrivals}/step={step}")
    return seen().groupBy("party_id").agg(F.min("reached_on").alias("reached_on"), (F.min("step") == 0).alias("direct"))
