"""Named jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination,
    line_templates,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    sentencepiece_codec,
    shards,
    token_files,
)
from ledgerlens.session import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_by_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and compression verdict of every document."""
    return quality.compression_filter(read(spark, folder, "documents"), quality.CompressionRules())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, verbatim or paraphrased."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read(spark, folder, "documents").select("doc_id", "text"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one has are gone."""
    return repeated_passages.remove_repeated_passages(read(spark, folder, "documents")).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), size=4, threshold=80)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and spans."""
    return personal_data.span_digest(personal_data.personal_data(read(spark, folder, "documents")))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the check that decoding restores its text."""
    model = sentencepiece_codec.read_model(vocabulary("piece_bpe_32k.model"))
    return sentencepiece_codec.round_trip(read(spark, folder, "documents"), model)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(read(spark, folder, "documents"), definition, path)
    return token_files.read_token_files(manifest, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and spans."""
    docs = read(spark, folder, "documents")
    return secrets.span_digest(secrets.find_secrets(docs, secrets.fit_model(secrets.labelled_samples(docs))))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near equal bytes, equal texts together."""
    placed = shards.balanced_shards(read(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in full training sequences, with its length and checksum."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        packed = packing.pack_documents(read(spark, folder, "documents"), file.read())
    length = F.octet_length("ids") / 4
    return packed.select(
        "doc_id", "start", length.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )
