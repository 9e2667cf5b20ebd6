"""Near-duplicate vectors: spherical k-means cells, and cosines within them.

Vectors are compared only with others of the same label.  Equal vectors are one class.
Each class has its home in the cell of the nearest centre, and is a guest in every
other cell that a vector within the linking distance could have as its home; so each
vector meets all its links in its home cell.  Cells are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components, spanning_links
from ledgerlake.llm.frames import staged

COSINE = 0.98
# Vectors that the centres are fitted on, vectors a cell should have, and fewest and most cells.
FITTED = 10_000
CELL = 20_000
LEAST_CELLS, MOST_CELLS = 2, 1_024
BLOCK = 4_096
# Pairs computed again at once.
UNSURE = 65_536

_HOME, _MEMBER = 0, 1


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(classes: DataFrame, cells: int) -> np.ndarray:
    """Unit centres of at most ``cells`` cells, fitted on ``FITTED`` classes picked by a hash."""
    sample = staged(classes.orderBy(F.xxhash64("node")).limit(FITTED)
                    .select("size", array_to_vector(F.col("embedding").cast("array<double>")).alias("features")),
                    "embedding-sample")
    most = sample.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return np.empty((0, 0))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=1).fit(
        sample.filter(F.col("size") == most["size"]))
    return _unit([c.tolist() for c in model.clusterCenters()])


def _assigned(centres: np.ndarray, cosine: float, wide: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else None

    def cells(vectors: list[list[float]]) -> list[list[int]]:
        """The home cell of each vector, then those it is a guest in."""
        out = [[0]] * len(vectors)
        fits = [i for i, v in enumerate(vectors) if len(centres) and len(v) == centres.shape[1]]
        if fits:
            near = _unit([vectors[i] for i in fits]) @ centres.T
            home = near.argmax(1)
            # Beyond this plane no vector within reach has its home in the other cell.
            guest = near.max(1)[:, None] - near <= reach * apart[home]
            for i, h, g in zip(fits, home.tolist(), guest):
                out[i] = [h, *(c for c in np.flatnonzero(g).tolist() if c != h)]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = b.column("embedding").to_pylist()
            packed = [np.array(v, "<f8" if wide else "<f4").tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in ("label", "size", "node", "copies")), pa.array(packed, pa.binary()),
                 pa.array(cells(vectors), pa.list_(pa.int32()))],
                ["label", "size", "node", "copies", "vector", "cells"])
    return run


def _alike(home: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``home`` and ``other``, both of unit vectors, whose cosine is at least ``cosine``.

    Single precision settles all pairs but those within its rounding error of the
    limit, which are computed again in double precision.
    """
    error = (home.shape[1] + 8) * float(np.finfo(np.float32).eps)
    near = home.astype(np.float32) @ other.astype(np.float32).T
    x, y = np.divmod(np.flatnonzero(near >= cosine - error), len(other))
    unsure = np.flatnonzero(near[x, y] <= cosine + error)
    keep = np.ones(len(x), bool)
    for low in range(0, len(unsure), UNSURE):
        at = unsure[low:low + UNSURE]
        keep[at] = np.einsum("ij,ij->i", home[x[at]], other[y[at]]) >= cosine
    return x[keep], y[keep]


def _compared(cosine: float, wide: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of the home rows of each block pair; rows come grouped by it."""
        names = ("label", "size", "cell", "pair", "role", "node", "copies", "vector")
        kind = "<f8" if wide else "<f4"
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names)))
        for _, members in groupby(rows, key=lambda r: r[:4]):
            members = list(members)
            home = [r for r in members if r[4] == _HOME]
            other = [r for r in members if r[4] == _MEMBER]
            if not home or not other:
                continue
            x, y = _alike(*(_unit([np.frombuffer(r[7], kind) for r in side]) for side in (home, other)), cosine)
            copies = np.bincount(x, np.array([r[6] for r in other], np.float64)[y], len(home))
            left, right = np.array([r[5] for r in home])[x], np.array([r[5] for r in other])[y]
            apart = left != right
            nodes, at = np.unique([left[apart], right[apart]], return_inverse=True)
            at = at.reshape(2, -1)
            square = np.zeros((len(nodes), len(nodes)), bool)
            square[at[0], at[1]] = square[at[1], at[0]] = True
            joined = spanning_links(square)
            found = np.flatnonzero(copies)
            yield pa.RecordBatch.from_arrays(
                [pa.array([home[i][5] for i in found] + [int(nodes[i]) for i, _ in joined], pa.int64()),
                 pa.array([int(copies[i]) for i in found] + [0] * len(joined), pa.int64()),
                 pa.array([home[i][5] for i in found] + [int(nodes[j]) for _, j in joined], pa.int64())],
                ["node", "links", "other"])
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors of one label and length are linked from ``cosine`` on, in double precision.
    A component is named by its smallest ``vec_id``, which is kept.  Vectors that are
    null, empty, zero or hold null or non-finite numbers, and those without a label,
    are linked with nothing.  Rows with one ``vec_id`` count as linked for components;
    a row without one is kept and has no component.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("embedding", lambda x: x != 0))
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           "embedding")
    valid = every.filter(usable)
    same = ["label", "embedding"]
    classes = staged(valid.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("size", F.size("embedding")), "embedding-classes")
    wanted = min(MOST_CELLS, max(LEAST_CELLS, math.ceil(classes.count() / CELL)))
    wide = dict(classes.dtypes)["embedding"] != "array<float>"
    placed = staged(classes.mapInArrow(
        _assigned(_centres(classes, wanted), cosine, wide),
        "label string, size int, node long, copies long, vector binary, cells array<int>"), "embedding-cells")
    members = placed.select("*", F.posexplode("cells").alias("guest", "cell")).drop("cells")
    cell = ["label", "size", "cell"]
    # One row for each label, length and cell.
    blocks = members.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    sized = members.join(blocks, cell).withColumn("own", own)
    rows = ["label", "size", "cell", "pair", "role", "node", "copies", "vector"]
    pairs = (sized.filter("guest = 0").withColumn("role", F.lit(_HOME))
             .withColumn("pair", F.explode(F.transform(all_blocks, lambda y: F.col("own") * F.col("blocks") + y)))
             .select(*rows)
             .union(sized.withColumn("role", F.lit(_MEMBER))
                    .withColumn("pair", F.explode(F.transform(all_blocks, lambda x: x * F.col("blocks") + F.col("own"))))
                    .select(*rows)))
    found = staged(pairs.repartition(*cell, "pair").sortWithinPartitions(*cell, "pair")
                   .mapInArrow(_compared(cosine, wide), "node long, links long, other long"), "embedding-links")
    counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    known = staged(valid.join(classes.select(*same, "node"), same).select("vec_id", "node"), "embedding-members")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))
                                  .union(known.select("vec_id", "node")))
    linked = known.join(counts, "node").groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return (every.select("vec_id").join(linked, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
