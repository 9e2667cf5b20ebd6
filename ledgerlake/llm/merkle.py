"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves, sorted within their group; every ``ARITY`` neighbours are hashed into
their parent until one node is left, and the groups' last nodes form a tree likewise.
A change of any row changes the root, and a row's proof (the siblings on its way up)
shows that it belongs to the root without any other row.

Proofs are found by pointer jumping: each node starts with its own siblings and a
pointer to its parent.  A self-join appends what the ancestor at the pointer holds and
takes over its pointer, so the distance doubles until every pointer has reached the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged

ARITY = 3
# So close to the root there are at most 3,280 nodes, which are sent to every task.
CROWN = 7
_POWERS = [ARITY ** k for k in range(40)]

NODE = "struct<tree:bigint,level:int,at:bigint>"


def row_hash(*values: Column | str) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a missing one is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The ancestor that ``leaf`` and the siblings in ``path`` hash to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(
        F.concat(F.lower(F.hex(s["left"])), node, F.lower(F.hex(s["right"]))), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place from 0 within their ``part``, ``n``, the size of the part, and ``tree``, its number.

    One sort by range over all rows; a part as large as it may be is spread over many tasks.
    """
    sorted_rows = staged(rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                         .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    lane = F.shiftright("row", 33)
    part = Window.partitionBy("part")
    lanes = (sorted_rows.groupBy("part", lane.alias("lane")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
             .select(F.col("part").alias("of"), "lane", F.min("first").over(part).alias("tree"),
                     F.sum("rows").over(part).alias("n"),
                     (F.sum("rows").over(part.orderBy("lane")) - F.col("rows") - F.col("first")).alias("shift")))
    return (sorted_rows.join(lanes, sorted_rows["part"].eqNullSafe(lanes["of"]) & (lane == lanes["lane"]))
            .withColumn("at", F.col("row") + F.col("shift")).drop("of", "lane", "shift", "row"))


def _height(n: Column) -> Column:
    """How often ``n`` nodes are joined until one is left."""
    return F.size(F.filter(F.lit(_POWERS), lambda p: p < n))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All runs of siblings above ``nodes`` (``tree``, ``at``, ``n``, ``node``, ``hash``, ``own``), and each tree's last node."""
    levels = nodes.agg(F.max(_height(F.col("n")))).first()[0] or 0
    runs, tops = [], nodes.filter("n = 1")
    for level in range(1, levels + 1):
        run = staged(nodes.filter("n > 1").groupBy("tree", F.floor(F.col("at") / ARITY).alias("at"), "n")
                     .agg(F.array_sort(F.collect_list(F.struct("at", "node", "hash", "own"))).alias("kids")), "manifest-runs")
        run = run.withColumn("up", F.struct("tree", F.lit(level).alias("level"), "at").cast(NODE))
        runs.append(run)
        nodes = run.select("tree", "at", F.ceil(F.col("n") / ARITY).alias("n"), F.col("up").alias("node"),
                           F.sha2(F.array_join("kids.hash", ""), 256).alias("hash"),
                           F.lit(None).cast(run.schema["kids"].dataType.elementType["own"].dataType).alias("own"))
        tops = tops.unionByName(nodes.filter("n = 1"))
    return runs, tops


def _pointers(run: DataFrame, above: int) -> DataFrame:
    """Each node of the runs with its parent and siblings; the tree's last node lies ``above`` levels below the root."""
    hashes = F.col("kids.hash")

    def joined(some: Column) -> Column:
        return F.unhex(F.array_join(some, ""))

    kids = run.select("up", (_height(F.col("n")) + above).alias("depth"), hashes.alias("hashes"), F.posexplode("kids"))
    return kids.select(
        "col.node", "col.own", "depth", "up", (F.col("depth") - 1).alias("reach"),
        F.array(F.struct(joined(F.slice("hashes", 1, F.col("pos"))).alias("left"),
                         joined(F.slice("hashes", F.col("pos") + 2, ARITY)).alias("right"))).alias("path"))


def _jumped(rows: DataFrame, targets: DataFrame) -> DataFrame:
    ahead = targets.select(F.col("node").alias("met"), F.col("up").alias("next"), F.col("reach").alias("next_reach"),
                           F.col("path").alias("rest"))
    return (rows.join(ahead, F.col("up") == F.col("met"))
            .select("node", "own", "depth", F.col("next").alias("up"), F.col("next_reach").alias("reach"),
                    F.concat("path", "rest").alias("path")))


def proofs(leaves: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``path``, ``height`` and ``root``.

    ``leaf`` holds each row's hash.  Rows are grouped by ``by`` and sorted by ``order``,
    then by ``leaf``, so that repeated rows have a fixed place; missing values come first.
    ``path`` holds the siblings to the left and right of each ancestor up to the root,
    the first ``height`` of them below the last node of the row's group.  A sole leaf
    is the root and has an empty path; no rows give no rows.
    """
    own = F.struct(*[F.col(c) for c in leaves.columns])
    keys = [f"key_{i}" for i in range(len(order))]
    rows = leaves.select(F.col(by).alias("part"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                         F.col("leaf").alias("hash"), own.alias("own"))
    placed = staged(_numbered(rows, [*keys, "hash"]), "manifest-leaves")
    node = F.struct("tree", F.lit(0).alias("level"), "at").cast(NODE)
    runs, tops = _grown(placed.select("tree", "at", "n", node.alias("node"), "hash", "own"))
    crown = staged(_numbered(tops.select(F.lit(0).alias("part"), F.col("tree").alias("of"), "node", "hash", "own"), ["of"])
                   .withColumn("tree", F.lit(-1).cast("long")), "manifest-groups")
    upper, last = _grown(crown.select("tree", "at", "n", "node", "hash", "own"))
    root = last.first()
    if root is None:
        return leaves.select("*", F.array().cast("array<struct<left:binary,right:binary>>").alias("path"),
                             F.lit(0).alias("height"), F.lit("").alias("root"))
    above = len(upper)
    top = last.select("node", "own", F.lit(0).alias("depth"), F.lit(None).cast(NODE).alias("up"),
                      F.lit(None).cast("int").alias("reach"),
                      F.array().cast("array<struct<left:binary,right:binary>>").alias("path"))
    pointers = top
    for run, levels in [*((r, above) for r in runs), *((r, 0) for r in upper)]:
        pointers = pointers.unionByName(_pointers(run, levels))
    pointers = staged(pointers, "manifest-pointers")

    inner = pointers.filter("own IS NULL")
    far = inner.agg(F.max("reach")).first()[0]
    while far is not None:
        near = F.broadcast(inner.filter(F.col("depth") <= CROWN))
        # A merge join at every size: the nodes grow with the rows.
        inner = staged(inner.filter("up IS NULL")
                       .unionByName(_jumped(inner.filter(F.col("reach") <= CROWN), near))
                       .unionByName(_jumped(inner.filter(F.col("reach") > CROWN), inner.hint("merge"))), "manifest-paths")
        far = inner.agg(F.max("reach")).first()[0]
    ends = inner.select(F.col("node").alias("met"), F.col("path").alias("rest")).hint("merge")
    return (pointers.filter("own IS NOT NULL").join(ends, F.col("up") == F.col("met"), "left")
            .select("own.*", F.concat("path", F.coalesce("rest", F.array())).alias("path"),
                    F.greatest(F.col("depth") - above, F.lit(0)).alias("height"), F.lit(root["hash"]).alias("root")))
