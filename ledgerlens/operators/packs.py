"""Workflow step packs: grouping a request log by its pack-mode markers.

Within a session, in ``seq`` order, a mode-0 request runs alone and a mode-2
request closes a pack (both get ``pack_id`` = their own seq); a mode-1
request joins the next mode-2 request of its session, or stays open
(``pack_id`` null) when none follows.

Set-wise: each request looks ahead to the next mode-2 request of its session,
block by block (see functions.scans), so a huge session is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import DOCUMENT_KEY_WIDTH, padded_key
from ledgerlens.functions.scans import DEFAULT_BLOCK, next_flagged
from ledgerlens.functions.times import wall_clock_micros

RUN_ALONE, ADD_TO_PACK, ADD_AND_RUN = 0, 1, 2


def assign_packs(requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``pack_id`` to every request (all input columns kept)."""
    mode = F.col("pack_mode")
    ahead = next_flagged(requests, ["session_id"], "seq", mode == ADD_AND_RUN, "__next_close", block_size)
    pack_id = F.when(mode.isin(RUN_ALONE, ADD_AND_RUN), F.col("seq")).when(mode == ADD_TO_PACK, F.col("__next_close"))
    return ahead.select(*requests.columns, pack_id.alias("pack_id"))


def check_requests(packed: DataFrame, operations: DataFrame) -> DataFrame:
    """Add ``failed``: no operation has the request's payment (as a padded
    document key) and document kind."""
    known = (
        operations.select(F.col("document_key").alias("__key"), F.col("doc_kind"))
        .distinct()
        .withColumn("__found", F.lit(True))
    )
    return (
        packed.withColumn("__key", padded_key("payment_id", DOCUMENT_KEY_WIDTH))
        .join(known, ["__key", "doc_kind"], "left")
        .withColumn("failed", F.col("__found").isNull())
        .drop("__key", "__found")
    )


def pack_outcomes(packed: DataFrame, operations: DataFrame) -> DataFrame:
    """Per closed pack: request_count, error_count and first_error
    ('no_operation:<payment_id>' of the lowest-seq failing request)."""
    checked = check_requests(packed.where(F.col("pack_id").isNotNull()), operations)
    failed = F.col("failed")
    first = F.min_by(F.when(failed, F.col("payment_id")), F.when(failed, F.col("seq")))
    return checked.groupBy("pack_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum(failed.cast("long")).alias("error_count"),
        first.alias("__first"),
    ).select(
        "pack_id",
        "request_count",
        "error_count",
        F.when(F.col("__first").isNotNull(), F.concat(F.lit("no_operation:"), F.col("__first").cast("string"))).alias(
            "first_error"
        ),
    )


def pack_summary_by_session(packed: DataFrame) -> DataFrame:
    """Per session: closed packs, requests in them, requests left open."""
    per_pack = packed.groupBy("session_id", "pack_id").agg(F.count(F.lit(1)).alias("n"))
    has_pack = F.col("pack_id").isNotNull()
    return per_pack.groupBy("session_id").agg(
        F.count("pack_id").alias("closed_packs"),
        F.coalesce(F.sum(F.when(has_pack, F.col("n"))), F.lit(0)).cast("long").alias("packed_requests"),
        F.coalesce(F.sum(F.when(~has_pack, F.col("n"))), F.lit(0)).cast("long").alias("open_requests"),
    )


def pack_latency(packed: DataFrame) -> DataFrame:
    """Per closed pack: its session, request count, first request time, the
    closing request's time and the wait between them in seconds.  Finds slow
    or stuck workflow sessions; a partial aggregate, so huge packs are
    combined map-side."""
    closed = packed.where(F.col("pack_id").isNotNull())
    out = closed.groupBy("pack_id").agg(
        F.first("session_id").alias("session_id"),
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max_by("requested_at", "seq").alias("closed_at"),
    )
    # wall-clock difference, the same in every session time zone
    waited = wall_clock_micros("closed_at") - wall_clock_micros("first_requested_at")
    return out.withColumn("wait_seconds", F.floor(waited / F.lit(1_000_000)).cast("long"))
