"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

# The number of steps grows with the logarithm of the graph, so this is never near.
MOST_STEPS = 200


def components(edges: DataFrame, most_steps: int = MOST_STEPS) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b) but the roots; a root is its component's smallest node.

    Steps link the larger and the smaller neighbours of nodes to the smallest one,
    by turns, until neither changes a link.  Links lead from the larger node to the
    smaller, so one direction of each is enough.  Minima are aggregated before they
    are shuffled and joined back, so a node with very many neighbours is no single
    group.  Every step is one join and is stored in the shared folder, which cuts the
    lineage.  Null nodes and self-links are ignored.  Raises if ``most_steps`` were
    not enough, rather than return components in pieces.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "components")

    def stored(frame: DataFrame, step: int) -> tuple[DataFrame, dict]:
        state = Observation()
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        frame.observe(state, F.count("*").alias("links"), digest.alias("digest")).write.parquet(path := f"{folder}/{step}")
        return spark.read.schema("a long, b long").parquet(path).where("a is not null and b is not null"), state.get

    smaller_last = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, state = stored(smaller_last.where("a <> b").distinct(), 0)
    unchanged = 0
    for step in range(1, most_steps + 1):
        now, after = stored(_raised(now) if step % 2 else _shortened(now), step)
        unchanged = unchanged + 1 if after == state else 0
        if unchanged == 2:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
    raise RuntimeError(f"components are not complete after {most_steps} steps")


def _raised(links: DataFrame) -> DataFrame:
    """The links (a, b), a > b, with each node's larger neighbours linked to its smallest one."""
    smaller = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), "m")
    return links.join(smaller, "b", "left").select("a", F.coalesce("m", "b").alias("b"))


def _shortened(links: DataFrame) -> DataFrame:
    """The links (a, b), a > b, with each node and its smaller neighbours linked to its smallest one."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    turned = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
    return links.join(least, "a").select(turned.alias("a"), F.col("m").alias("b")).distinct()


def grouped_members(edges: DataFrame) -> DataFrame:
    """``node, root, size`` for every node of ``edges`` (a, b), roots included."""
    found = components(edges)
    roots = found.select(F.col("root").alias("node"), "root").distinct()
    members = found.unionByName(roots)
    return members.join(members.groupBy("root").agg(F.count("*").alias("size")), "root").select("node", "root", "size")
