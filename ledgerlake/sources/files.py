"""Landed tables: one Parquet dataset per input, read with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of input table ``name`` from ``tables_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of input table ``name``.

    A table is one file or a folder of part files.  The path is given as a
    pattern that only the table's own name matches: the file source takes a
    file only through a pattern, and reads the files of a folder through it
    too, also those that land there later.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")
