"""Mix sources to target weights.

Each source's documents are dealt to ``BLOCKS`` blocks by a hash. A source takes
part with whole passes over its blocks and a last, partial pass. A splitting tree
hands the sources' exact block quotas down to the output shards: every node
splits its quotas between its two halves as a random draw without replacement
would (multivariate hypergeometric), so every shard gets its share of blocks with
the mixture of the whole. Each shard then owns the next blocks of every source's
permuted order and orders its documents at random.

The plan depends on sources, blocks and shards alone, not on the number of
documents. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

BLOCKS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``sizes``: ``source`` and ``source_size``, a row per source. Sources in code
    point order, null last, get ``weights`` in turn. Together they get
    ``total_share`` of all words by weight, but none more than ``most_repeats``
    times its size; what that leaves over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The rate of the first source that stays below its limit holds for all after it.
    first_open = F.min(F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.struct("place", "rate")))
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("rate", (F.col("words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("place", F.row_number().over(by_room))
            .withColumn("open", first_open.over(everything))
            .withColumn("target", F.least("limit", F.col("open.rate") * F.col("weight")))
            .select("source", "source_size", "target"))


def _draw_left(seed: int) -> Column:
    """Split a node's quotas: how many blocks of each source go to its left half.

    Blocks are drawn one by one; each goes left with the chance that the places
    left there have among all places left.
    """
    uniform = lambda source, i: F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), source, i), F.lit(1 << 30)) / F.lit(1 << 30)

    def one(state: Column, source: Column, i: Column) -> Column:
        left = (uniform(source, i) * state["places"] < state["room"]).cast("bigint")
        return F.struct((state["room"] - left).alias("room"), (state["places"] - 1).alias("places"),
                        (state["taken"] + left).alias("taken"))

    def source(state: Column, quota: Column) -> Column:
        drawn = F.aggregate(
            F.filter(F.sequence(F.lit(0).cast("bigint"), quota["blocks"]), lambda i: i > 0),
            F.struct(state["room"].alias("room"), state["places"].alias("places"), F.lit(0).cast("bigint").alias("taken")),
            lambda s, i: one(s, quota["number"], i))
        return F.struct(drawn["room"].alias("room"), drawn["places"].alias("places"),
                        F.concat(state["taken"], F.array(drawn["taken"])).alias("taken"))

    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda s, q: s + q["blocks"])
    half = (total * F.col("left_shards") / F.col("shards")).cast("bigint")
    return F.aggregate("quotas", F.struct(half.alias("room"), total.alias("places"),
                                          F.array().cast("array<bigint>").alias("taken")), source)["taken"]


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source for each output shard.

    ``quotas``: ``number`` of the source and its ``blocks``. Returns ``shard``,
    ``number``, ``blocks``.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("number", "blocks"))).alias("quotas")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        halves = nodes.withColumn("left_shards", F.greatest(F.lit(1), F.floor(F.col("shards") / 2)).cast("int"))
        halves = halves.withColumn("left", F.when(F.col("shards") > 1, _draw_left(seed)))
        left = F.struct(F.col("shard"), F.col("left_shards").alias("shards"), F.zip_with(
            "quotas", "left", lambda q, n: F.struct(q["number"].alias("number"), n.alias("blocks"))).alias("quotas"))
        right = F.struct((F.col("shard") + F.col("left_shards")).alias("shard"),
                         (F.col("shards") - F.col("left_shards")).alias("shards"), F.zip_with(
            "quotas", "left", lambda q, n: F.struct(q["number"].alias("number"), (q["blocks"] - n).alias("blocks"))).alias("quotas"))
        whole = F.struct("shard", "shards", "quotas")
        nodes = halves.select(F.explode(F.when(F.col("shards") > 1, F.array(left, right)).otherwise(F.array(whole))).alias("n")).select("n.*")
    return nodes.select("shard", F.inline("quotas"))


def mixture(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
            weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2,
            shards: int = 16, seed: int = 1) -> DataFrame:
    """Which documents the mixture takes, how often, and where each use goes.

    Returns a row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (see :func:`source_targets`), ``taken`` (words, repeats counted) and
    ``uses``, an array with ``shard`` and ``position`` (random order within the
    shard) for every time that the document is taken.

    A source takes whole passes over all its documents, then documents in random
    order up to its target and last the one document that best fills the gap.
    Rows with a null source form a source. Texts without words have size 0 and are
    never taken. Rows that repeat an id are documents of their own; a null id is
    an id like others. The same input gives the same result. Other columns are
    not read.
    """
    order = F.xxhash64(F.lit(seed), F.col("id"), F.col("text"))
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    F.col(text_col).alias("text"))
                        .select("id", "source", word_count(F.col("text")).alias("size"), order.alias("order")), "sizes")
    sized = sized.withColumn("block", F.pmod("order", F.lit(BLOCKS)).cast("int"))
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")),
                             list(weights), total_share, most_repeats)
    targets = (targets.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("int"))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    # The last pass takes blocks in order until one would exceed the target.
    so_far = Window.partitionBy("source").orderBy("block")
    plan = materialize(
        blocks.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
        .withColumn("gap", F.col("rest") - F.sum("words").over(so_far) + F.col("words")), "mix-plan")
    used = plan.select("number", "block", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass"), "passes", "gap").where(
        "pass < passes or gap > 0")
    permuted = Window.partitionBy("number").orderBy("pass", F.xxhash64(F.lit(seed), "number", "pass", "block"))
    used = used.withColumn("at", F.row_number().over(permuted))
    share = split_quotas(used.groupBy("number").agg(F.count("*").alias("blocks")), shards, seed)
    share = share.withColumn("last", F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))).where("blocks > 0")
    used = (used.join(share.withColumnRenamed("number", "of"), (F.col("number") == F.col("of"))
                      & (F.col("at") <= F.col("last")) & (F.col("at") > F.col("last") - F.col("blocks")))
            .groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("dealt")))
    plan = plan.join(used, ["number", "block"], "left").withColumnRenamed("source", "of").withColumnRenamed("block", "of_block")
    rows = sized.join(plan.drop("words"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    within = Window.partitionBy("number", "block").orderBy("order", "id")
    rows = materialize(rows.withColumn("left_over", F.col("gap") - F.sum("size").over(within))
                       .withColumn("fits", F.col("left_over") >= 0), "last-pass")
    # One more document of the source may bring its sum closer to the target.
    short = materialize(rows.groupBy("number").agg(
        F.coalesce(F.min(F.when(F.col("fits"), F.col("left_over"))), F.first("rest")).alias("short")), "short-sums")
    open_rows = rows.where("not fits and size > 0").select("number", "size", "order", "id").join(short, "number")
    filler = materialize(open_rows.withColumn("miss", F.abs(F.col("short") - F.col("size"))).where("miss < short")
                         .groupBy("number").agg(F.min(F.struct("miss", "order", "id")).alias("filler")), "fillers")
    rows = rows.join(filler, "number", "left").withColumn("last_pass", F.col("fits") | F.coalesce(
        F.col("order").eqNullSafe(F.col("filler.order")) & F.col("id").eqNullSafe(F.col("filler.id")), F.lit(False)))
    # That document's block may have no place in the last pass; then any shard will do.
    use = "array<struct<pass:int,shard:int>>"
    dealt = F.coalesce("dealt", F.array().cast(use))
    whole = F.filter(dealt, lambda d: d["pass"] < F.col("passes"))
    part = F.filter(dealt, lambda d: d["pass"] == F.col("passes"))
    part = F.when(~F.col("last_pass"), F.array().cast(use)).when(F.size(part) > 0, part).otherwise(
        F.array(F.struct(F.col("passes").alias("pass"), F.pmod("order", F.lit(shards)).cast("int").alias("shard"))))
    uses = F.when(F.col("size") > 0, F.transform(F.concat(whole, part), lambda d: F.struct(
        d["shard"].alias("shard"), F.xxhash64(F.lit(seed), d["pass"], F.col("order")).alias("position")))).otherwise(
        F.array().cast("array<struct<shard:int,position:bigint>>"))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (F.col("size") * F.size(uses)).cast("bigint").alias("taken"), uses.alias("uses"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixture itself: all columns of ``docs``, a row for each use, by shard in random order.

    ``id_col`` must be unique. ``options``: see :func:`mixture`.
    """
    uses = mixture(docs, id_col, **options).where("size(uses) > 0").select(F.col(id_col).alias("used_id"), "uses")
    rows = docs.select(F.col(id_col).alias("used_id"), F.struct("*").alias("document"))
    return (rows.join(uses, "used_id").select("document", F.explode("uses").alias("use"))
            .repartition("use.shard", F.pmod("use.position", F.lit(32))).sortWithinPartitions("use.shard", "use.position")
            .select("document.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture of all documents' sources at weights 5, 2 and 1 in turn, 150% of all words, twice at most."""
    return mixture(spark.read.parquet(table_path(data_dir, "documents")))
