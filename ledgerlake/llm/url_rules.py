"""URL filter: block and allow rules for a host, its subdomains and a path prefix.

A reversed host with a closing dot (``ten.elpmaxe.``) starts with the reversed host
of each domain above it, so the hosts under a rule are one interval of the sorted
keys, and such intervals are nested or apart.  One sorted sweep over urls and
interval bounds therefore sees at each url the stack of rules it lies in.  The path
decides which of them fit; the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Urls of one top-level domain are dealt over this many lanes per shuffle partition, so that
# they fill the cluster evenly whatever its size; each lane gets that domain's rules.
LANES_PER_PARTITION = 2


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, and its ``host`` and ``path``; both empty if there is no ``://``."""
    rest = F.when(F.instr("url", "://") > 0,
                  F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    return (pages.select("page_id", "url").withColumn("rest", rest)
            .select("page_id", "url",
                    F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                    F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path")))


def _stacks(rules: DataFrame) -> DataFrame:
    """The bounds of the rules' intervals, each with the stack of rules that holds from there on.

    A stack is the rules of a host and of the domains above it.  It holds from the
    start of the host's interval, and again from the end of each interval nested in it.
    """
    named = rules.filter(F.length("host") > 0).select(
        "host", F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("depth"),
                         F.concat("host", "path").alias("rule"), "path", "verdict").alias("entry"))
    hosts = named.select("host").distinct()
    above = hosts.select("host", F.explode(F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")).alias("domain"))
    stacks = (above.join(named.withColumnRenamed("host", "domain"), "domain")
              .groupBy("host").agg(F.collect_set("entry").alias("stack"),
                                   F.collect_set(F.when(F.col("domain") != F.col("host"), F.col("entry"))).alias("outer")))
    key = F.reverse("host")
    return stacks.select(
        F.substring_index("host", ".", -1).alias("top"),
        F.explode(F.array(F.struct(F.concat(key, F.lit(".")).alias("key"), F.lit(1).alias("turn"),
                                   F.col("stack").alias("stack")),
                          # '/' follows '.', so this bound lies behind every subdomain's key.
                          F.struct(F.concat(key, F.lit("/")).alias("key"), F.lit(0).alias("turn"),
                                   F.col("outer").alias("stack")))).alias("b")
    ).select("top", "b.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` and its ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's path.  The longest rule wins;
    of equally long ones, that with the longer host, then the greater text.  Rules with an
    empty host fit nothing.  A page that no rule fits has no rule and gets ``default``,
    also if it has no url.  Repeated rows are judged each on its own.
    """
    lanes = LANES_PER_PARTITION * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lane = F.pmod(F.xxhash64("page_id", "url"), F.lit(lanes))
    urls = url_parts(pages).select(
        F.substring_index("host", ".", -1).alias("top"), lane.cast("int").alias("lane"),
        F.concat(F.reverse("host"), F.lit(".")).alias("key"), F.lit(2).alias("turn"),
        F.lit(None).cast(_STACK).alias("stack"), "page_id", "host", "path")
    bounds = (_stacks(rules).withColumn("stack", F.col("stack").cast(_STACK))
              .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    sweep = Window.partitionBy("top", "lane").orderBy("key", "turn")
    swept = (urls.unionByName(bounds, allowMissingColumns=True)
             .withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).filter("turn = 2"))
    fits = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    return (swept.withColumn("won", fits)
            .select("page_id", "host", "path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


_STACK = "array<struct<size:int,depth:int,rule:string,path:string,verdict:string>>"
