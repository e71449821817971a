"""Point-in-time attribute lookups: category as of a date, SWIFT notes.

Both are answered for whole tables at once.  The category lookup is a
stabbing query over a segment tree of days: each history row is cut into the
canonical day blocks of its validity range, the best recording moment per
block is kept by partial aggregates, and each probe date is equi-joined to
its ancestor blocks.  Work is linear in history rows plus probes, with no
comparison of every probe against every history row of an object and no
per-object window, so a heavily-historied object is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.keys import OBJECT_KEY_WIDTH, padded_key
from ledgerlens.functions.scans import running_count
from ledgerlens.session import ensure_checkpoint_dir

GENERAL_FLAG = "X"
PARTY_OBJECT_TYPE = 3
PAYMENT_OBJECT_TYPE = 501
SWIFT_NOTE_KINDS = (150, 151)
PROBE_KEY = ["object_type", "object_key", "group_id", "as_of"]
MAX_DATE = dt.date(9999, 12, 31)


def recording_moment(sys_date="sys_date", sys_time="sys_time") -> Column:
    """Seconds since 1970 of sys_date plus the time of day of sys_time (whose
    own date part is meaningless); a null time counts as midnight."""
    t = F.col(sys_time)
    tod = F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))
    return F.unix_date(F.col(sys_date)).cast("long") * 86400 + F.coalesce(tod, F.lit(0)).cast("long")


def category_candidates(categories: DataFrame) -> DataFrame:
    """General history rows that can ever qualify, with their recording moment."""
    return categories.where(
        (F.col("general_flag") == GENERAL_FLAG)
        & F.col("valid_from").isNotNull()
        & F.col("valid_to").isNotNull()
        & F.col("sys_date").isNotNull()
    ).select(
        "object_type",
        "object_key",
        "group_id",
        "valid_from",
        "valid_to",
        "attr_id",
        recording_moment().alias("moment"),
    )


OBJECT_KEY = ["object_type", "object_key", "group_id"]

# Dates are numbered in days from 0001-01-01; 2**22 days reach past
# 9999-12-31.  A block of the tree has 16 children, and a level is named by the
# bits that a day number loses there, so 6 levels cover every date.
DAY_ZERO = dt.date(1, 1, 1)
UNIX_DAY_ZERO = (dt.date(1970, 1, 1) - DAY_ZERO).days
LAST_DAY = 2**22 - 1
LEVEL_BITS = 4
TREE_LEVELS = tuple(range(0, 24, LEVEL_BITS))
NODE_KEY = ["level", "node"]


def day_number(date: Column) -> Column:
    """Days since 0001-01-01 (proleptic Gregorian, as Spark counts)."""
    return F.unix_date(date).cast("long") + F.lit(UNIX_DAY_ZERO)


def covering_blocks(df: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row per canonical block of the day range [first_day, last_day]
    of each row, as columns ``level`` and ``node``: block (l, k) spans days
    k * 2**l .. (k+1) * 2**l - 1.

    The blocks are disjoint and their union is the range, so a day inside
    the range lies in exactly one of them.  A block is canonical when it
    lies inside the range and its parent does not.  The blocks inside the
    range at one level are consecutive, and those whose parent is inside too
    lie in their middle, so a run at either end remains: at most 15 blocks
    each.  An empty range (first > last) gives none."""
    first_inside = "shiftright({a} + shiftleft(1L, {l}) - 1, {l})"
    last_inside = "shiftright({b} + 1, {l}) - 1"

    def bound(template: str, level: str) -> Column:
        return F.expr(template.format(a=first_day, b=last_day, l=level))

    def run(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    ranged = df.withColumn("level", F.explode(F.array(*map(F.lit, TREE_LEVELS)))).withColumns(
        {
            "__lo": bound(first_inside, "level"),
            "__hi": bound(last_inside, "level"),
            "__covered_from": F.shiftleft(bound(first_inside, f"(level + {LEVEL_BITS})"), LEVEL_BITS),
            "__covered_to": F.shiftleft(bound(last_inside, f"(level + {LEVEL_BITS})") + 1, LEVEL_BITS) - 1,
        }
    )
    lo, hi, covered_from, covered_to = (F.col(c) for c in ("__lo", "__hi", "__covered_from", "__covered_to"))
    ends = F.concat(run(lo, covered_from - 1), run(covered_to + 1, hi))
    return (
        ranged.where(lo <= hi)
        .withColumn("node", F.explode(F.when(covered_from <= covered_to, ends).otherwise(run(lo, hi))))
        .drop("__lo", "__hi", "__covered_from", "__covered_to")
    )


def ancestor_blocks(day: Column) -> Column:
    """The blocks holding ``day``, one per level."""
    return F.array(
        *[F.struct(F.lit(level).alias("level"), F.shiftright(day, level).alias("node")) for level in TREE_LEVELS]
    )


def block_leaders(categories: DataFrame, objects: DataFrame | None = None, key: list[str] = OBJECT_KEY) -> DataFrame:
    """Per object and block: among the history rows that have this block as
    one of their canonical blocks, the latest recording ``moment``, how many
    rows share it (``n``) and the largest ``attr_id`` among them.  A row
    covering a day is counted in exactly one ancestor block of that day, so
    combining the leaders of a day's ancestors sees every covering row once.
    ``objects`` optionally limits the history to those objects first.  ``key``
    are the columns that tell the objects apart.

    Each candidate row is cut into its canonical blocks, so the work is
    linear in the history; both aggregates are partial, so an object with a
    huge history is combined map-side before any shuffle."""
    candidates = category_candidates(categories)
    if objects is not None:
        candidates = candidates.join(objects, key, "left_semi")
    days = candidates.select(
        *key,
        "moment",
        "attr_id",
        day_number(F.col("valid_from")).alias("__first"),
        # no day follows the last date, so open rows can end with a whole block
        F.when(F.col("valid_to") == MAX_DATE, F.lit(LAST_DAY)).otherwise(day_number(F.col("valid_to"))).alias("__last"),
    )
    rows = covering_blocks(days, "__first", "__last")
    per_moment = rows.groupBy(*key, *NODE_KEY, "moment").agg(
        F.count(F.lit(1)).alias("n"), F.max("attr_id").alias("attr_id")
    )
    return per_moment.groupBy(*key, *NODE_KEY).agg(
        F.max("moment").alias("moment"),
        F.max_by("n", "moment").alias("n"),
        F.max_by("attr_id", "moment").alias("attr_id"),
    )


def resolve_categories(
    probes: DataFrame, categories: DataFrame, only_probed: bool = False, fixed: dict[str, int] | None = None
) -> DataFrame:
    """Category of each distinct probe (object_type, object_key, group_id, as_of).

    Returns the probes with ``winners`` (rows at the latest recording moment;
    null when no candidate) and ``category``: the single winner's attr_id
    (null if that is null), 0 when there is no candidate or a tie.

    A candidate matches type, key and group, and ``valid_from <= as_of <=
    valid_to``.  Ties are counted on raw rows, so identical repeated history
    rows tie.  Probes are de-duplicated first, so repeated input rows cannot
    look like ties.

    This is a stabbing query over a segment tree of days, built from
    DataFrame operations: every history row is split into its canonical
    blocks (``block_leaders`` keeps the best moment per block), and a probe
    date meets exactly one block of each row that covers it among its 6
    ancestor blocks.  The probe side is an equi-join on (object, level,
    node), never a comparison of every probe with every history row of its
    object, so an object with a long history costs time linear in its rows.

    With ``only_probed`` the history is first semi-joined to the probed
    objects, so a lookup for a few parties cuts only their history into
    blocks (adaptive execution broadcasts a small probe key set).  Leave it
    off when the probes cover most objects: the semi join would then be one
    more shuffle of the history that removes little.

    ``fixed`` are the object type or group that all probes share.  They filter
    the history and are no keys then, so that its blocks are already
    partitioned as the join with the probes needs them.
    """
    fixed = fixed or {}
    for column, value in fixed.items():
        categories = categories.where(F.col(column) == value)
    object_key = [c for c in OBJECT_KEY if c not in fixed]
    probe_key = [*object_key, "as_of"]
    p = (
        probes.select(*probe_key)
        .where(F.col("object_key").isNotNull() & F.col("as_of").isNotNull())
        .distinct()
    )
    lifted = p.select(*probe_key, F.inline(ancestor_blocks(day_number(F.col("as_of")))))
    objects = p.select(*object_key).distinct() if only_probed else None
    matched = lifted.join(block_leaders(categories, objects, object_key), [*object_key, *NODE_KEY])
    per_moment = matched.groupBy(*probe_key, "moment").agg(
        F.sum("n").alias("n"), F.max("attr_id").alias("attr_id")
    )
    # one row per (probe, moment) here, so the two max_by pick the same row;
    # primitive values keep the aggregate hash-based.
    best = per_moment.groupBy(*probe_key).agg(
        F.max_by("n", "moment").alias("n"), F.max_by("attr_id", "moment").alias("attr_id")
    )
    return best.select(
        *[F.lit(fixed[c]).alias(c) if c in fixed else c for c in PROBE_KEY],
        F.col("n").cast("long").alias("winners"),
        F.when(F.col("n") == 1, F.col("attr_id")).otherwise(F.lit(0)).cast("int").alias("category"),
    )


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _category_value(winners: Column, category: Column) -> Column:
    return F.when(winners.isNull(), F.lit(0)).otherwise(category).cast("int")


def category_as_of(
    df: DataFrame,
    categories: DataFrame,
    id_col: str,
    date_col: str,
    object_type: int | Column = PARTY_OBJECT_TYPE,
    group_id: int | Column = 1,
    key_width: int = OBJECT_KEY_WIDTH,
    out: str = "category",
    with_winners: bool = False,
    only_probed: bool = False,
) -> DataFrame:
    """Add ``out``: the category of object (``object_type``, ``id_col``) in
    ``group_id`` on ``date_col``.  Row count is unchanged; a null id or date
    gives 0.  Type and group are literals or Columns; ``date_col`` is a
    column name or a Column (for example a date literal).  With
    ``with_winners`` the number of rows at the latest recording moment is
    kept as ``winners`` (null when there was no candidate).  Set
    ``only_probed`` when ``df`` names few of the objects in the history (see
    ``resolve_categories``)."""
    date = F.col(date_col) if isinstance(date_col, str) else date_col
    keyed = df.withColumns(
        {
            "__type": _as_column(object_type),
            "__key": padded_key(id_col, key_width),
            "__group": _as_column(group_id),
            "__as_of": date,
        }
    )
    links = ["__type", "__key", "__group", "__as_of"]
    probes = keyed.select(*[F.col(a).alias(b) for a, b in zip(links, PROBE_KEY)])
    fixed = {c: v for c, v in (("object_type", object_type), ("group_id", group_id)) if isinstance(v, int)}
    resolved = resolve_categories(probes, categories, only_probed, fixed).select(
        *[F.col(b).alias(a) for a, b in zip(links, PROBE_KEY)], "winners", F.col("category").alias("__cat")
    )
    joined = keyed.join(resolved, links, "left")
    joined = joined.withColumn(out, _category_value(F.col("winners"), F.col("__cat")))
    if not with_winners:
        joined = joined.drop("winners")
    return joined.drop(*links, "__cat")


def category_changes_between(
    parties: DataFrame,
    categories: DataFrame,
    before: dt.date,
    after: dt.date,
    id_col: str = "object_id",
    object_type: int = PARTY_OBJECT_TYPE,
    group_id: int = 1,
) -> DataFrame:
    """Parties whose category differs between two dates (null-safe)."""
    dated = parties.select(id_col).distinct().withColumn(
        "__date", F.explode(F.array(F.lit(before), F.lit(after)))
    )
    cat = category_as_of(dated, categories, id_col, "__date", object_type, group_id, out="__c")
    out = cat.groupBy(id_col).agg(
        F.max_by("__c", F.col("__date") == F.lit(before)).alias("before"),
        F.max_by("__c", F.col("__date") == F.lit(after)).alias("after"),
    )
    return out.where(~F.col("before").eqNullSafe(F.col("after")))


def category_correction_impact(
    df: DataFrame, categories: DataFrame, cutoff: dt.datetime, id_col: str, date_col: str, group_id: int = 1
) -> DataFrame:
    """Rows of ``df`` whose party's category on ``date_col`` changed because of
    history rows recorded at ``cutoff`` or later, with ``before`` and ``after``.

    The lookup runs backwards first: only rows whose date lies in the validity
    of such a correction can have changed, and only these are looked up in the
    history without and with the corrections."""
    ensure_checkpoint_dir(df.sparkSession)
    moment = recording_moment()
    limit = F.lit((cutoff.date() - dt.date(1970, 1, 1)).days * 86400 + cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second)
    corrections = categories.where(moment >= limit)
    reached = category_as_of(df, corrections, id_col, date_col, group_id=group_id, out="__any", with_winners=True)
    touched = reached.where("winners is not null").drop("winners", "__any").checkpoint()
    old = category_as_of(touched, categories.where(moment < limit), id_col, date_col, group_id=group_id, out="before", only_probed=True)
    both = category_as_of(old, categories, id_col, date_col, group_id=group_id, out="after", only_probed=True)
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


DAYS_PER_BLOCK = 1024


def category_intervals(categories: DataFrame, days_per_block: int = DAYS_PER_BLOCK) -> DataFrame:
    """Timeline of the as-of category per (object_type, object_key, group_id).

    The candidate set can only change where a general row starts
    (valid_from) or ends (valid_to + 1 day), so the category is resolved at
    each such boundary and holds until the next one; equal neighbours are
    merged.  Returns object_type, object_key, group_id, valid_from, valid_to
    (inclusive; 9999-12-31 when open) and category (0 where none or tied).

    No window spans a whole object: boundaries are cut into blocks of
    ``days_per_block`` days, neighbours are found inside a block (at most
    that many rows, since boundary dates are distinct), the neighbours across
    block edges come from a per-block summary (one row per block), and the
    segment numbers from a blocked running count.  An object with a very long
    history is therefore spread over many tasks."""
    c = category_candidates(categories)
    key = OBJECT_KEY
    starts = c.select(*key, F.col("valid_from").alias("as_of"))
    ends = c.where(F.col("valid_to") < F.lit(MAX_DATE)).select(*key, F.date_add("valid_to", 1).alias("as_of"))
    bounds = starts.unionByName(ends).distinct()
    resolved = resolve_categories(bounds, categories)
    # Every later step reads the boundary categories twice (neighbours inside
    # a block, and the per-block summary); a reliable checkpoint in the
    # shared folder computes the tree lookup once and cuts the lineage.
    ensure_checkpoint_dir(categories.sparkSession)
    cat = (
        bounds.join(resolved, PROBE_KEY, "left")
        .select(*PROBE_KEY, _category_value(F.col("winners"), F.col("category")).alias("category"))
        .withColumn("__day", F.unix_date("as_of"))
        .withColumn("__blk", F.floor(F.col("__day") / F.lit(days_per_block)))
        .checkpoint()
    )
    inside = Window.partitionBy(*key, "__blk").orderBy("as_of")
    local = (
        cat.withColumn("__next", F.lead("as_of").over(inside))
        .withColumn("__prev_cat", F.lag("category").over(inside))
        .withColumn("__has_prev", F.lag("as_of").over(inside).isNotNull())
    )
    summary = cat.groupBy(*key, "__blk").agg(
        F.min("as_of").alias("__first"),
        F.max_by("category", "as_of").alias("__last_cat"),
    )
    across = Window.partitionBy(*key).orderBy("__blk")
    edges = summary.select(
        *key,
        "__blk",
        F.lead("__first").over(across).alias("__next_block_first"),
        F.lag("__last_cat").over(across).alias("__prev_block_cat"),
        F.lag("__blk").over(across).isNotNull().alias("__prev_block"),
    )
    linked = local.join(edges, [*key, "__blk"]).select(
        *PROBE_KEY,
        "category",
        "__day",
        F.coalesce(F.col("__next"), F.col("__next_block_first")).alias("__next"),
        F.when(F.col("__has_prev"), F.col("__prev_cat")).otherwise(F.col("__prev_block_cat")).alias("__prev_cat"),
        (F.col("__has_prev") | F.col("__prev_block")).alias("__has_prev"),
    )
    starts_segment = ~F.col("__has_prev") | ~F.col("__prev_cat").eqNullSafe(F.col("category"))
    numbered = running_count(linked, key, "__day", starts_segment, "__segment", days_per_block)
    return numbered.groupBy(*key, "__segment").agg(
        F.min("as_of").alias("valid_from"),
        F.coalesce(F.date_sub(F.max_by("__next", "as_of"), 1), F.lit(MAX_DATE)).alias("valid_to"),
        F.max_by("category", "as_of").alias("category"),
    ).drop("__segment")


def category_changes_by_year(timeline: DataFrame) -> DataFrame:
    """Per object, group and calendar year: the number of days on which the
    as-of category changed (``changes``) and the first and last of them.

    Reads a timeline as returned by ``category_intervals``: equal
    neighbours are merged there and every interval that ends before
    9999-12-31 is followed by one starting the next day with another
    category, so each such end marks one change.  The start of an object's
    history is not a change.  One partial aggregate, no window."""
    changed_on = F.date_add("valid_to", 1)
    changes = timeline.where(F.col("valid_to") < F.lit(MAX_DATE)).select(*OBJECT_KEY, changed_on.alias("__on"))
    return changes.groupBy(*OBJECT_KEY, F.year("__on").alias("year")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("__on").alias("first_change"),
        F.max("__on").alias("last_change"),
    )


def category_flapping(timeline: DataFrame, max_changes: int = 2) -> DataFrame:
    """Objects whose category changed more than ``max_changes`` times in one
    calendar year, with that year's change count and first and last change."""
    return category_changes_by_year(timeline).where(F.col("changes") > max_changes)


def _single_byte_table(charset: str) -> tuple[str, str] | None:
    """(latin-1 upper half, the same bytes in ``charset``) for a single-byte
    code page, derived from Python's codec; None for other charsets."""
    upper = bytes(range(128, 256))
    try:
        target = upper.decode(charset, errors="replace")
    except LookupError as exc:
        raise ValueError(f"unknown charset {charset!r}") from exc
    if len(target) != 128:
        return None
    return upper.decode("latin-1"), target


def decode_note(payload: Column, charset: str = "UTF-8") -> Column:
    """Text of a note payload in ``charset``; nothing is trimmed.

    UTF-8: invalid byte sequences become U+FFFD (maximal-subpart practice);
    NUL bytes, line breaks and spaces are kept.  A single-byte code page such
    as windows-1251: bytes are read as ISO-8859-1 and the upper 128
    characters are translated to the code page's characters (bytes it leaves
    undefined become U+FFFD), all in built-in expressions."""
    if charset.replace("-", "").replace("_", "").lower() == "utf8":
        return F.make_valid_utf8(payload.cast("string"))
    table = _single_byte_table(charset)
    if table is None:
        raise ValueError(f"charset {charset!r} is neither UTF-8 nor a single-byte code page")
    source, target = table
    return F.translate(F.decode(payload, "ISO-8859-1"), source, target)


def chosen_notes(
    notes: DataFrame, object_type: int = PAYMENT_OBJECT_TYPE, kinds=SWIFT_NOTE_KINDS
) -> DataFrame:
    """Per object_key, the note of ``kinds`` with the lowest (note_kind, note_id)."""
    return (
        notes.where((F.col("object_type") == object_type) & F.col("note_kind").isin(*kinds))
        .groupBy("object_key")
        .agg(F.min_by("payload", F.struct("note_kind", "note_id")).alias("payload"))
    )


def swift_note(
    df: DataFrame,
    notes: DataFrame,
    id_col: str,
    object_type: int = PAYMENT_OBJECT_TYPE,
    kinds=SWIFT_NOTE_KINDS,
    key_width: int = OBJECT_KEY_WIDTH,
    out: str = "note_text",
    charset: str = "UTF-8",
) -> DataFrame:
    """Add ``out``: one decoded note per row of ``df``, null when none.  At
    most one note per key survives, so the row count never changes."""
    chosen = chosen_notes(notes, object_type, kinds).select(
        F.col("object_key").alias("__key"), decode_note(F.col("payload"), charset).alias(out)
    )
    return df.withColumn("__key", padded_key(id_col, key_width)).join(chosen, "__key", "left").drop("__key")
