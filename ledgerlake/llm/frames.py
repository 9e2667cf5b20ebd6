"""Reading corpus tables, staging intermediate tables, and cutting Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import run_dir
from ledgerlake.sources.files import table_path

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document; a missing text is an empty one."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table in the shared folder, and read back.

    Cuts the lineage at a point that several branches read, so that nothing
    above it runs twice and a lost executor costs no recomputation of it.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows that hold about ``SLICE_BYTES`` of text.

    A longer text stands alone, so memory follows the longest text and not the
    number of rows in a batch.
    """
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary())
        lengths = pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
