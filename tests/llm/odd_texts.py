"""Texts with unusual content, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

ODD = [
    None,
    "",
    " ",
    "\n\n  \t",
    "one",
    "a  b   c\n\n d \x0b e\x0cf\r\ng ",
    " leading and trailing ",
    "no break space \u0085 \x1c control",
    "literal ▁ mark and \U0001f600 emoji ́ accent",
    "<|endoftext|> <s> [PAD]",
    "same line here\nsame line here\n\n\nsame line here\nother",
    "x" * 5000,
    ("w" * 300 + " ") * 5,
    " ".join(["spam eggs"] * 400),
    " ".join(f"word{i}" for i in range(3000)),
    " " * 3000,
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with ids from 1 in order, a repeated row and an extra column."""
    rows = [(i, t, f"extra{i}") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")
