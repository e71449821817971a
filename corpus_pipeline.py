"""Prepare a folder's documents for language-model training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the
documents that go on; ``run`` stores each stage's result in the shared folder
and reads it back as the next one's input.  The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_templates, near_duplicates, quality, sentencepiece_codec
from ledgerlens.llm.jobs import read, vocabulary
from ledgerlens.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return quality.keep_good(docs, quality.CompressionRules())


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines whose template recurs across documents; a column ``n_chars`` keeps up with the text."""
    cut = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; decoding them gives its text back."""
    return sentencepiece_codec.round_trip(docs, sentencepiece_codec.read_model(vocabulary("piece_bpe_32k.model")))


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, out = read(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
