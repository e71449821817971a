"""Purpose-text matching for payment screening.

Both the text and the keyword are lower-cased and lose every U+0020 space
(tabs and line breaks stay), so a keyword can match across word gaps.  In
the keyword, ``%`` matches any run of characters and ``_`` any single one;
everything else, backslash included, is literal.  An empty normalised text
never matches, not even an empty keyword.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.replace(F.lower(col), F.lit(" "), F.lit("")), F.lit(""))


def contains_pattern(keyword: str, wildcards: bool = True) -> Column:
    """A LIKE pattern (escape character backslash) for 'contains keyword'.

    The keyword is normalised with the same Spark expressions as the text; the
    expression is constant-folded, so the LIKE keeps a literal pattern (and a
    plain keyword is simplified to a substring test).
    """
    kw = F.replace(F.lower(F.lit(keyword)), F.lit(" "), F.lit(""))
    kw = F.replace(kw, F.lit("\\"), F.lit("\\\\"))
    if not wildcards:
        kw = F.replace(F.replace(kw, F.lit("%"), F.lit("\\%")), F.lit("_"), F.lit("\\_"))
    return F.concat(F.lit("%"), kw, F.lit("%"))


def matches_keyword(text_col, keyword: str, wildcards: bool = True) -> Column:
    return F.coalesce(F.like(normalised_text(text_col), contains_pattern(keyword, wildcards)), F.lit(False))
