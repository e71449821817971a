"""Structured Streaming versions of the jobs.

Every ``start_*`` function takes a streaming DataFrame (see
``ledgerlens.sources.read_stream``), output and checkpoint folders on shared
storage, and a trigger, and returns the started ``StreamingQuery``.  Each
has a reader that builds the current result from what the query wrote.

Restart safety comes from two mechanisms:

* file sinks (append) are exactly-once: the sink's own log records which
  files belong to committed batches;
* ``foreachBatch`` writers append rows tagged with the batch id; a batch that
  is re-run after a failure writes identical rows again, and every reader
  collapses such repeats, so the result is the same.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def trigger_options(trigger: dict | None) -> dict:
    """Default to draining what is available and stopping."""
    return trigger or {"availableNow": True}


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an availableNow trigger."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
