"""Judge urls by rules and, where no rule fits, by their host's place among hosts.

Hosts with urls that rules allow are trusted, hosts with urls that rules block are
distrusted, both in proportion to those urls. Trust follows the links between hosts and
distrust follows them backwards, each as a personalised PageRank. A host whose distrust
outweighs its trust ``BLOCK_RATIO`` times is blocked; one url's worth of trust is given in
advance, so a single blocked url condemns no host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.graph import cut_lineage
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

DAMPING, STEPS, BLOCK_RATIO = 0.8, 16, 2.0
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^"'\s>/?#]+)"""

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _fold(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_fold(host), F.lit("")), F.coalesce(path, F.lit(""))


def _upper_domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted edges between hosts: links of their pages, and ties to the domain right above."""
    links = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("to"))
             .select("host", _fold(F.col("to")).alias("to")).where("host <> '' and host <> to")
             .groupBy("host", "to").agg(F.count("*").cast("double").alias("weight")))
    above = (hosts.where(F.size(F.split("host", r"\.")) > 2)
             .select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("to"), F.lit(1.0).alias("weight")))
    return links.union(above).union(above.select("to", "host", "weight"))


def _spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of each ``kind``: ``kind``, ``host``, ``score``."""
    total = edges.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    edges = materialize(edges.groupBy("kind", "host", "to").agg(F.sum("weight").alias("weight")).join(total, ["kind", "host"])
                        .select("kind", "host", "to", (F.col("weight") / F.col("total")).alias("share")), "host-edges")
    start = seeds.withColumn("score", F.col("score") * (1 - DAMPING))
    scores = start
    for step in range(1, STEPS + 1):
        moved = (scores.join(edges, ["kind", "host"])
                 .select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")))
        scores = start.union(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = cut_lineage(scores)
    return scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Verdict for every url.

    ``rules``: verdict (allow or block), host and path. A rule fits urls of its host and of
    all hosts below it whose path starts with the rule's; of several the longest wins, and
    block wins between equals. Returns per input row ``id_col``, ``host``, ``path``, ``rule``
    (host and path of the rule that decided, or null), ``verdict``, and ``trust`` and
    ``distrust`` of the host. Null urls and urls without ``://`` have an empty host and path;
    no rule fits them and they are allowed, as are hosts that no seed reaches. A null html
    has no links. Repeated rows are judged alike. Other columns are not read.
    """
    spark = pages.sparkSession
    raw = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                       F.col(html_col).cast("string").alias("html"))
    host, path = host_and_path(F.col("url"))
    raw = raw.withColumn("host", host).withColumn("path", path)
    own = materialize(raw.select("id", "host", "path"), "urls")
    hosts = own.where("host <> ''").select("host").distinct()
    listed = spark.createDataFrame([(v, h, p) for v, h, p in rules], "verdict string, rule_host string, rule_path string")
    fitting = materialize(
        hosts.select("host", F.explode(_upper_domains(F.col("host"))).alias("rule_host")).join(listed, "rule_host")
        .groupBy("host").agg(F.collect_list(F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("length"), "verdict", "rule_path",
            F.concat("rule_host", "rule_path").alias("rule"))).alias("rules")), "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    ruled = own.join(fitting, "host", "left").select("id", "host", "path", best.alias("best"))

    seeds = (ruled.where("best is not null").groupBy(F.col("best.verdict").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("score")))
    links = _host_edges(raw.select("host", "html"), hosts)
    edges = links.select(F.lit("allow").alias("kind"), "host", "to", "weight").union(
        links.select(F.lit("block"), F.col("to").alias("host"), F.col("host").alias("to"), "weight"))
    scores = materialize(_spread(edges, seeds).groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("score"))), F.lit(0.0)).alias("distrust")), "host-scores")
    blocked = F.coalesce(F.col("distrust") > BLOCK_RATIO * (F.col("trust") + 1), F.lit(False))
    return ruled.join(scores, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the url of every page under the standing rules."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), RULES)
