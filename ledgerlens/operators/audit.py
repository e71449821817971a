"""Audit trails of calls and profiling of their argument types.

``audit_arguments`` turns any table of calls into a long audit table, one
row per argument; ``argument_types`` types every argument of a JSON call log
by its JSON token.  Both are narrow projections plus an explode: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import plain_text


def audit_arguments(
    calls: DataFrame, id_col: str, module: str, routine: str, arg_cols: list[str]
) -> DataFrame:
    """call_id, MODULE, ROUTINE, position (from 0), value (argument as text,
    null kept).  Names are upper-cased; numbers print in plain decimal with
    their declared scale, dates as yyyy-MM-dd."""
    kinds = {c: calls.schema[c].dataType for c in arg_cols}
    args = F.array(
        *[
            plain_text(F.col(c), kind.scale) if isinstance(kind, DecimalType) else F.col(c).cast("string")
            for c, kind in kinds.items()
        ]
    )
    return calls.select(
        F.col(id_col).cast("long").alias("call_id"),
        F.upper(F.lit(module)).alias("module"),
        F.upper(F.lit(routine)).alias("routine"),
        F.posexplode(args).alias("position", "value"),
    ).withColumn("position", F.col("position").cast("int"))


# Type tags of call arguments, by JSON token.
INTEGER, MONEY, STRING, BOOL, UNDEF, OBJECT, UNKNOWN = (
    "INTEGER",
    "MONEY",
    "STRING",
    "BOOL",
    "UNDEF",
    "OBJECT",
    "UNKNOWN",
)

_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def argument_types(call_log: DataFrame, arguments_col: str = "arguments") -> DataFrame:
    """One row per call and argument: call_id, module, routine, position, type_tag.

    ``arguments_col`` holds a JSON array.  The variant parse gives each
    element's kind; because it normalises ``2.00`` to an integer-valued
    decimal, the integer/fraction split is read from the element's token
    text instead: a number with a fraction or exponent is MONEY.  Calls whose
    arguments are no JSON array have no rows here; see ``malformed_calls``."""
    parsed = call_log.select(
        "call_id",
        "module",
        "routine",
        F.expr(f"try_variant_get(try_parse_json({arguments_col}), '$', 'array<variant>')").alias("__v"),
        F.from_json(F.col(arguments_col), "array<string>").alias("__t"),
    )
    exploded = parsed.select(
        "call_id", "module", "routine", "__t", F.posexplode("__v").alias("position", "__e")
    )
    tag = _type_tag("__e", F.element_at(F.col("__t"), F.col("position") + 1), OBJECT)
    return exploded.select(
        "call_id", "module", "routine", F.col("position").cast("int").alias("position"), tag.alias("type_tag")
    )


def _type_tag(value: str, token: Column, objects: str) -> Column:
    """Tag of the variant ``value`` whose JSON text is ``token``."""
    kind = F.expr(f"schema_of_variant({value})")
    return (
        F.when(F.col(value).isNull() | F.expr(f"is_variant_null({value})"), F.lit(UNDEF))
        .when(kind == "STRING", F.lit(STRING))
        .when(kind == "BOOLEAN", F.lit(BOOL))
        .when(kind.startswith("OBJECT"), F.lit(objects))
        .when(kind.rlike(_NUMERIC), F.when(token.rlike("[.eE]"), F.lit(MONEY)).otherwise(F.lit(INTEGER)))
        .otherwise(F.lit(UNKNOWN))
    )


# Spark's JSON parser reads numbers as doubles, so they are parsed as strings behind this mark.
_MARK = "\ue000"
_JSON_PIECES = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++)'


def _with_marked_numbers(json: str) -> Column:
    """The JSON text with each number turned into a string that starts with the mark."""
    mark = lambda piece: F.regexp_replace(piece, r"-?[0-9][0-9.eE+-]*", f'"{_MARK}$0"')
    pieces = F.regexp_extract_all(json, F.lit(_JSON_PIECES), F.lit(1))
    return F.array_join(F.transform(pieces, lambda piece: F.when(piece.startswith('"'), piece).otherwise(mark(piece))), "")


def _as_logged(text: Column) -> Column:
    """Marked numbers as they were, alone or within nested JSON."""
    return F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]*)"?', "$1")


def dump_arguments(call_log: DataFrame, arguments_col: str = "arguments") -> DataFrame:
    """Every argument of every call with its value and type, for tracing:
    ``call_id, module, routine, position, property, value, type_tag``.

    An object gives one row per property; other arguments have a null
    ``property``.  Values are texts as logged: numbers with all their digits,
    strings without quotes and escapes, null for a JSON null, nested arrays and
    objects as JSON.  A number logged with an exponent is written out."""
    parsed = call_log.select(
        "call_id",
        "module",
        "routine",
        F.expr(f"try_variant_get(try_parse_json({arguments_col}), '$', 'array<variant>')").alias("__v"),
        F.from_json(_with_marked_numbers(arguments_col), "array<string>").alias("__t"),
    )
    each = parsed.select("call_id", "module", "routine", "__t", F.posexplode("__v").alias("position", "__e"))
    each = each.withColumn("position", F.col("position").cast("int"))
    token = F.element_at("__t", F.col("position") + 1)
    properties = F.expr("try_variant_get(__e, '$', 'map<string, variant>')")
    texts = F.from_json(token, "map<string, string>")
    entry = lambda name, value, text: F.struct(name.alias("property"), value.alias("__value"), text.alias("__text"))
    rows = F.when(
        F.expr("schema_of_variant(__e)").startswith(OBJECT),
        F.transform(F.map_entries(properties), lambda e: entry(e["key"], e["value"], F.element_at(texts, e["key"]))),
    ).otherwise(F.array(entry(F.lit(None).cast("string"), F.col("__e"), token)))
    tag = _type_tag("__value", F.col("__text"), UNKNOWN)
    written_out = F.regexp_replace(F.col("__text").try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
    return (
        each.select("call_id", "module", "routine", "position", F.inline(rows))
        .withColumn("__text", _as_logged(F.col("__text")))
        .withColumn("type_tag", tag)
        .select(
            "call_id",
            "module",
            "routine",
            "position",
            "property",
            F.when(F.col("type_tag") == UNDEF, F.lit(None))
            .when((F.col("type_tag") == MONEY) & F.col("__text").rlike("[eE]"), F.coalesce(written_out, "__text"))
            .otherwise(F.col("__text"))
            .alias("value"),
            "type_tag",
        )
    )


def malformed_calls(call_log: DataFrame, arguments_col: str = "arguments") -> DataFrame:
    """The calls whose arguments are missing or no JSON array."""
    return call_log.where(F.expr(f"try_variant_get(try_parse_json({arguments_col}), '$', 'array<variant>')").isNull())


def argument_type_profile(types: DataFrame) -> DataFrame:
    """How many calls carry each type tag at each argument position."""
    return types.groupBy("position", "type_tag").agg(F.count(F.lit(1)).alias("calls"))
