"""Keyed result tables on files, updated in place by micro-batches.

Parquet files cannot be updated, so a keyed table is kept as a changelog:
every micro-batch appends its upserts and deletes (tombstones) under its own
partition ``_batch=<writer>-<batch id>``, written with dynamic partition
overwrite.  Replaying a batch after a failure rewrites the same partition
with the same rows, so a replay changes nothing.  Reading the table resolves
each key to its newest change with a ``max_by`` aggregate (map-side partial,
no sort) and drops keys whose newest change is a delete.  This is the table
an upsert sink would leave behind.

Changes are ordered by a number that each batch takes from the changelog, one
above all others in it, so clocks of the machines that write play no part.

Rows carry absolute values (a client's total, not an increment), which is
what makes replays and overlapping writers safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
SEQ = "_seq"
DELETED = "_deleted"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class KeyedTable:
    """A result table keyed by ``key`` columns, stored at ``path``.

    ``schema`` lists key and value columns.  ``newer`` optionally names value
    columns that must not go backwards: a change whose ``newer`` value is
    smaller than the stored one never replaces it (for example a bill from
    an older window).
    """

    def __init__(self, path: str, schema: T.StructType, key: list[str],
                 newer: list[str] | None = None):
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.values = [f.name for f in schema.fields if f.name not in self.key]
        self.newer = list(newer or [])

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField(SEQ, T.LongType()), T.StructField(DELETED, T.BooleanType()),
            T.StructField(BATCH, T.StringType())])

    def apply(self, upserts: DataFrame | None, batch: str,
              deletes: DataFrame | None = None) -> None:
        """Write one batch of changes: ``upserts`` rows and ``deletes`` keys.

        Where the table has ``newer`` columns, ``deletes`` hold them too.
        """
        if upserts is None and deletes is None:
            return
        spark = (deletes if upserts is None else upserts).sparkSession
        others = self.changes(spark).where(F.col(BATCH) != batch)
        seq = (others.agg(F.max(SEQ)).first()[0] or 0) + 1
        parts = []
        if upserts is not None:
            parts.append(upserts.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                                        F.lit(seq).alias(SEQ), F.lit(False).alias(DELETED)))
        if deletes is not None:
            parts.append(deletes.select(
                *[F.col(f.name).cast(f.dataType) if f.name in self.key + self.newer
                  else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                F.lit(seq).alias(SEQ), F.lit(True).alias(DELETED)))
        changes = parts[0]
        for p in parts[1:]:
            changes = changes.unionByName(p)
        (changes.withColumn(BATCH, F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def replace(self, rows: DataFrame, batch: str) -> None:
        """Make ``rows`` the whole content: upserts them and deletes all other keys."""
        gone = self.read(rows.sparkSession).join(rows.select(*self.key), self.key, "left_anti")
        self.apply(rows, batch, deletes=gone)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every change ever written, with ``_seq``, ``_deleted`` and ``_batch``."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self._stored_schema())
        return spark.read.schema(self._stored_schema()).parquet(self.path)

    def change_stream(self, spark: SparkSession) -> DataFrame:
        """The changes as a stream; a replayed batch shows up again."""
        return spark.readStream.schema(self._stored_schema()).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current content: newest change per key, deleted keys removed."""
        order = F.struct(*[F.col(c) for c in self.newer], F.col(SEQ), F.col(BATCH))
        latest = F.max_by(F.struct(*self.values, DELETED), order)
        return (self.changes(spark).groupBy(*self.key).agg(latest.alias("r"))
                .where(~F.col(f"r.{DELETED}"))
                .select(*self.key, *[F.col(f"r.{c}").alias(c) for c in self.values]))
