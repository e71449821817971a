"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  In each of several independent
trees, a document starts at the root and is passed on to one or two children,
named by the minwise token of a coordinate that the node selects.  Similar
documents tend to take the same paths, others part after a step or two.

1. Documents with equal sets are one item from here on.
2. Items that meet in a node are compared by 128-bit sketches.  An item close
   to an earlier one (a leader) is represented by it, within a batch before
   the shuffle and within a node after it, so a large group of copies costs
   one comparison per item, not one per pair.  Nodes that stay crowded, as
   those of pages from one template do, are not compared: their items are
   joined as they are, for step 4 to part them.
3. Items connected by these candidate links form clusters, which contain every
   true component.  Inside a cluster the links are confirmed on full sets:
   first every item against the cluster's root, then the items without such a
   link against the whole cluster, in blocks of bounded size.
4. A cluster with many such items branches again before that.  Of two similar sets, each has a
   common shingle among its first few, in whatever order all sets are sorted.
   With the cluster's common shingles last, pages that share only their
   template have none there and part, while true links stay inside a branch.
5. Components of the confirmed links are the duplicates.

The probability that a pair at the threshold never meets is below 1e-5 with
the default twelve trees of depth three.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, slices, text_bytes, word_table
from ledgerlens.operators.components import components
from ledgerlens.session import new_run_dir

COORDINATES, TREES, DEPTH, SECOND_CHILD = 128, 12, 3, 0.25
#: Sketch similarities: from CANDIDATE two items are linked for confirmation, from COVERED one stands for the other.
#: Jaccard distances add up along a path at most, so what is within 0.2 of a covered item is within 0.5 of its leader.
CANDIDATE, COVERED = 0.45, 0.7
BLOCK = 1_000  # items of a cluster that are compared in one task
CROWDED = 5_000  # items of a node from which on they are joined without a comparison
#: A shingle in over one of this many items of a cluster is common; so a cluster has at most this many times the shingles of a mean item.
COMMON = 20
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 63-bit shingle hashes of all texts, text by text in ascending order, and where each text begins.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    table = word_table(texts, lower=True)
    at, hashes = table.windows(size)
    doc = table.doc[at]
    short = [i for i, n in enumerate(np.diff(table.first).tolist()) if 0 < n < size]
    whole = [xxhash.xxh3_64_intdigest(b" ".join(table.words(table.first[i], table.first[i + 1]))) for i in short]
    doc, hashes = np.concatenate([doc, np.array(short, np.int64)]), np.concatenate([hashes, np.array(whole, np.uint64)]) >> np.uint64(1)
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 63-bit digest of each text's set."""
    raw = memoryview(hashes.tobytes())
    return np.array([xxhash.xxh3_64_intdigest(raw[8 * a : 8 * b]) >> 1 for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)], np.int64)


def _minwise(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Minwise tokens of non-empty sets, one row per set."""
    out = np.empty((len(first) - 1, COORDINATES), np.uint64)
    for i in range(COORDINATES):
        out[:, i] = np.minimum.reduceat((hashes ^ _RANDOM[1, i]) * _RANDOM[0, i], first[:-1])
    return out


def _paths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each item reaches at full depth, over all trees: (item, node)."""
    n = len(tokens)
    item = np.tile(np.arange(n), TREES)
    node = mix(np.repeat(np.arange(1, TREES + 1, dtype=np.uint64), n))
    for _ in range(DEPTH):
        second = (mix(node + np.uint64(1)) >> np.uint64(11)).astype(float) < SECOND_CHILD * 2**53
        item, node = np.concatenate([item, item[second]]), np.concatenate([node, mix(node[second])])
        chosen = (mix(node ^ _RANDOM[0, 0]) % np.uint64(COORDINATES)).astype(np.int64)
        node = mix(node * _RANDOM[0, 1] + mix(tokens[item, chosen]) + chosen.astype(np.uint64))
    return item, node


def _sketches(tokens: np.ndarray) -> np.ndarray:
    """One bit of every minwise token, as two 64-bit numbers per item."""
    bits = (mix(tokens) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.uint64)


def spanning_links(links: np.ndarray) -> np.ndarray:
    """The links that connect something new; the others add nothing to the components."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = np.zeros(len(links), bool)
    for i, (a, b) in enumerate(links.tolist()):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept[i] = True
    return links[kept]


def link_in_nodes(node: np.ndarray, item: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate links inside each node, and the rows that stand for the others.

    Rows must be ordered by node.  Of any two linked items, one is compared
    with the leader that stands for the other.  Only links that connect
    something new are returned, so there are fewer of them than rows.
    """
    begins = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.zeros(0, np.int64)
    ends = np.append(begins[1:], len(node))
    leads = np.ones(len(node), bool)
    component = np.arange(len(node))
    links = []
    for begin, end in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist(), strict=True):
        left = np.arange(begin, end)
        while len(left) > 1:
            lead, left = left[0], left[1:]
            differ = np.bitwise_count(sketch[left] ^ sketch[lead]).sum(axis=1, dtype=np.int64)
            similarity = 1 - 2 * differ / COORDINATES
            near = left[similarity >= CANDIDATE]
            reached, at = np.unique(component[near], return_index=True)
            new = reached != component[lead]
            if new.any():
                links.append(np.column_stack([item[near[at[new]]], np.full(new.sum(), item[lead])]))
                inside = component[begin:end]
                inside[np.isin(inside, reached[new])] = component[lead]
            covered = similarity >= COVERED
            leads[left[covered]] = False
            left = left[~covered]
    links = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
    return spanning_links(links), leads


#: One table holds all that a pass over the texts finds: documents (id, set id, shingles), nodes (node, set id, sketch), links (two set ids).
_ROW = "kind byte, x long, y long, s0 long, s1 long"
_DOC, _NODE, _LINK = range(3)


def _rows(kind: int, x, y, s0=None, s1=None) -> pa.RecordBatch:
    none = pa.nulls(len(y), pa.int64())
    signed = lambda c: c if isinstance(c, pa.Array) else pa.array(np.ascontiguousarray(c).view(np.int64))
    columns = [pa.array(np.full(len(y), kind, np.int8)), signed(x), signed(y), none if s0 is None else signed(s0), none if s1 is None else signed(s1)]
    return pa.RecordBatch.from_arrays(columns, ["kind", "x", "y", "s0", "s1"])


def _map_nodes(size: int):
    """Texts to rows of documents, nodes and links; a batch links its own items first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(text_bytes(batch), size)
            ids = _set_ids(hashes, first)
            yield _rows(_DOC, batch.column("doc_id"), ids, np.diff(first))
            filled = np.flatnonzero(np.diff(first))
            _, one_each = np.unique(ids[filled], return_index=True)
            filled = np.sort(filled[one_each])
            if not len(filled):
                continue
            begins = first[filled]
            picked = np.concatenate([hashes[a:b] for a, b in zip(begins.tolist(), first[filled + 1].tolist(), strict=True)])
            starts = np.append(0, np.cumsum(first[filled + 1] - begins))
            tokens = _minwise(picked, starts)
            row, node = _paths(tokens)
            order = np.argsort(node, kind="stable")
            row, node = row[order], node[order]
            sketch = _sketches(tokens)[row]
            links, leads = link_in_nodes(node, ids[filled][row], sketch)
            yield _rows(_NODE, node[leads], ids[filled][row][leads], sketch[leads, 0], sketch[leads, 1])
            yield _rows(_LINK, links[:, 0], links[:, 1])

    return run


def _link_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each node; rows come ordered by node, and a node may span batches."""
    rest = np.zeros((0, 4), np.int64)

    def links_of(rows: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        links, leads = link_in_nodes(rows[:, 0], rows[:, 1], np.ascontiguousarray(rows[:, 2:]).view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0], pa.int64()), pa.array(links[:, 1], pa.int64())], ["a", "b"]), leads

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy() for c in batch.columns])
        rows = np.concatenate([rest, rows])
        found, leads = links_of(rows)
        yield found
        rest = rows[leads & (rows[:, 0] == rows[-1, 0])]  # the open node goes on with its leaders


def candidate_links(found: DataFrame) -> DataFrame:
    """``a, b``: set ids that met in a node and have similar sketches."""
    nodes = found.where(F.col("kind") == _NODE).select(F.col("x").alias("node"), F.col("y").alias("item"), "s0", "s1")
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("item").alias("first")).where(F.col("n") > CROWDED)
    crowded = _stored(sizes.select("node", "first"), "crowded_nodes")  # its size then decides how it is joined
    joined = nodes.join(crowded, "node").where("item <> first").select(F.col("item").alias("a"), F.col("first").alias("b"))
    rest = nodes.join(crowded, "node", "left_anti")
    met = rest.repartition("node").sortWithinPartitions("node").mapInArrow(_link_nodes, "a long, b long")
    return met.unionAll(joined).unionAll(found.where(F.col("kind") == _LINK).select(F.col("x").alias("a"), F.col("y").alias("b")))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to the shared folder and read back."""
    frame.write.parquet(path := new_run_dir(frame.sparkSession, name))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _confirm(threshold: int):
    """Links between the queries and the targets of one block, as far as they connect something new."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        is_query = rows["query"].to_numpy()
        values, ends = (x.to_numpy() for x in (rows["shingles"].chunk(0).values, rows["shingles"].chunk(0).offsets))
        sizes, items, lone = np.diff(ends), rows["item"].to_numpy(), rows["lone"].to_numpy()
        order = np.argsort(values, kind="stable")
        order = order[~np.repeat(is_query, sizes)[order]]
        shingles, holder = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]

        # Items that the cluster's root reaches are one component, called -1.
        component = np.where(lone, items, -1)
        links = []
        for i in np.flatnonzero(is_query).tolist():
            own = values[ends[i] : ends[i + 1]]
            begin, end = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
            hits = np.repeat(begin - np.cumsum(end - begin) + end - begin, end - begin) + np.arange((end - begin).sum())
            both = np.bincount(holder[hits], minlength=len(sizes))
            similar = (both > 0) & (100 * both >= threshold * (sizes + sizes[i] - both)) & (component != component[i])
            reached, at = np.unique(component[similar], return_index=True)
            links += [(int(items[i]), int(j)) for j in items[similar][at]]
            component[np.isin(component, reached) | (component == component[i])] = min(component[i], *reached) if len(reached) else component[i]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return run


def confirmed_links(members: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: true links that connect each component inside each cluster.

    ``members`` has ``cluster, item, shingles``; the cluster's name is one of
    its items, the root.  Clusters with over ``BLOCK`` items that their root
    does not reach branch as long as that at least halves them.
    """
    links, members = [], members.withColumn("before", F.lit(None).cast("long"))
    while True:
        judged = _against_roots(members, threshold)
        links.append(judged.where("not lone and item <> cluster").select(F.col("item").alias("a"), F.col("cluster").alias("b")))
        sizes = judged.groupBy("cluster", "before").agg(F.count_if("lone").alias("n_lone"), F.count("*").alias("n")).where("n_lone > 0 and n > 2")
        branches = (F.col("n_lone") > BLOCK) & (F.col("before").isNull() | (2 * F.col("n") <= F.col("before")))
        links.append(_links_in_blocks(judged, sizes.where(~branches), threshold))
        large = _stored(sizes.where(branches).select("cluster", "n"), "large_clusters")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, links)
        members = branched_clusters(judged.join(large, "cluster").select("cluster", "n", "item", "shingles"), threshold)


def _against_roots(members: DataFrame, threshold: int) -> DataFrame:
    """``members`` with ``lone``: whether an item is not similar to its cluster's root."""
    root = members.where("item = cluster").select("cluster", F.col("shingles").alias("root"))
    both = F.size(F.array_intersect("shingles", "root"))
    lone = 100 * both < threshold * (F.size("shingles") + F.size("root") - both)
    return _stored(members.join(root, "cluster").select("cluster", "before", "item", "shingles", lone.alias("lone")), "judged_members")


def _links_in_blocks(judged: DataFrame, sizes: DataFrame, threshold: int) -> DataFrame:
    """Links of the items that their root does not reach: those items, in blocks, against all items, in blocks."""
    blocks = sizes.select("cluster", F.ceil(F.col("n_lone") / BLOCK).cast("int").alias("rows"), F.ceil(F.col("n") / BLOCK).cast("int").alias("columns"))
    rest = judged.join(blocks, "cluster")
    own = lambda n: F.pmod(F.xxhash64("item"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = ("item", "lone", "shingles")
    queries = rest.where("lone").select("cluster", own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("query"), *row)
    targets = rest.select("cluster", every("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("query"), *row)
    return queries.unionAll(targets).groupBy("cluster", "i", "j").applyInArrow(_confirm(threshold), "a long, b long")


def branched_clusters(members: DataFrame, threshold: int) -> DataFrame:
    """``cluster, before, item, shingles``: the clusters (cluster, n, item, shingles) in parts that no true link leaves.

    Two sets that overlap by ``threshold`` percent share one of their first
    ``100 - threshold`` percent of shingles, rounded down, plus one.  Items are
    joined if they share one of these.  Items that share none are linked with
    nothing and left out.  ``before`` is the size of the cluster they come from.
    """
    held = members.select("cluster", "n", F.explode("shingles").alias("shingle")).groupBy("cluster", "n", "shingle").count()
    common = held.where(F.col("count") * COMMON > F.col("n")).groupBy("cluster").agg(F.collect_list("shingle").alias("common"))
    last = F.coalesce("common", F.array().cast("array<long>"))
    ordered = F.concat(F.array_except("shingles", last), F.array_intersect("shingles", last))
    leading = F.slice(ordered, 1, F.floor((100 - threshold) * F.size("shingles") / 100).cast("int") + 1)
    firsts = _stored(members.join(common, "cluster", "left").select("cluster", "item", F.explode(leading).alias("shingle")), "first_shingles")

    shared = firsts.groupBy("cluster", "shingle").agg(F.min("item").alias("b"), F.max("item").alias("last")).where("b < last")
    links = firsts.join(shared, ["cluster", "shingle"]).where("item > b").select(F.col("item").alias("a"), "b")
    parts = _with_roots(components(links)).withColumnRenamed("root", "part")
    return members.join(parts, "item").select(F.col("part").alias("cluster"), F.col("n").alias("before"), "item", "shingles")


def _with_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``cluster, item, shingles`` of the documents that stand for the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(text_bytes(batch), size)
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            same = pa.array(_set_ids(hashes, first) == batch.column("item").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("item"), sets], ["cluster", "item", "shingles"]).filter(same)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(members, "doc_id").select("cluster", "item", "text").mapInArrow(run, "cluster long, item long, shingles array<long>")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their sets of ``size``-word shingles (A-Z
    lower-cased) overlap by at least ``threshold`` percent of their union;
    ``component_id`` is the smallest id reachable over links, and the document
    of that id is kept.  Texts without words and null texts have empty sets,
    are linked with nothing and kept.  Texts that only rows with a null id
    have link nothing, and such rows are not kept; repeated rows are reported each; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    source.mapInArrow(_map_nodes(size), _ROW).write.parquet(path := new_run_dir(spark, "chosen_paths"))
    found = spark.read.schema(_ROW).parquet(path)
    rows = found.where(F.col("kind") == _DOC).select(F.col("x").alias("doc_id"), F.col("y").alias("item"), F.col("s0").alias("n_shingles"))
    items = rows.where("n_shingles > 0").groupBy("item").agg(F.min("doc_id").alias("first_id"))

    clusters = _with_roots(components(candidate_links(found))).join(items.where("first_id is not null"), "item")
    names = clusters.groupBy("root").agg(F.min("item").alias("cluster"))  # of the items whose text can be found by an id
    members = clusters.join(names, "root").select("cluster", "item", F.col("first_id").alias("doc_id"))
    linked = components(confirmed_links(_with_sets(source, members, size), threshold)).withColumnRenamed("node", "item")

    named = items.join(linked, "item", "left").select("item", "first_id", F.coalesce("root", "item").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "root").select("item", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(labels, "item", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")
    )


def _with_roots(found: DataFrame) -> DataFrame:
    """``item, root`` with a row for the roots too."""
    return found.select(F.col("node").alias("item"), "root").unionAll(found.select(F.col("root").alias("item"), "root").distinct())


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns.

    Rows with a null id are compared too, as if their ids followed all others;
    of those with the same text one can stay.  Rows that repeat a kept id all stay.
    """
    own = max(docs.columns, key=len) + "_"  # longer than any column of the input
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = docs.withColumn(own, F.coalesce(F.col("doc_id").cast("long"), last))
    gone = near_duplicates(named.select(F.col(own).alias("doc_id"), "text"), size, threshold).where("not kept").select(F.col("doc_id").alias(own))
    rows = named.where("doc_id is not null").unionAll(named.where("doc_id is null").dropDuplicates([own]))
    return rows.join(gone, own, "left_anti").select(docs.columns)
