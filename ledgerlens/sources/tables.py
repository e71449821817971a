"""Read the bank tables with their declared schemas.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files).  Reading with an explicit schema skips footer sampling and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, folder, name) for name in names)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Streaming read of what one table holds, be it a file or a folder of part files.

    A streaming source takes a plain path for a folder, so the path is given as
    a pattern that only this table matches."""
    return spark.readStream.schema(TABLES[name]).parquet(table_path(folder, f"[{name[0]}]{name[1:]}"))


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    Every Parquet file that lands in ``folder`` and matches ``file_glob``
    (default ``<name>*.parquet``) is new input; the file source records which
    files it has consumed in the query's checkpoint, so a restarted query
    neither loses nor repeats a file.
    """
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", file_glob or f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
