"""Near-duplicate texts: MinHash signatures in an LSH forest, confirmed on full shingle sets.

1. One pass over the texts computes per document the number of distinct word
   shingles, a digest of its words and a MinHash signature. Equal word
   sequences form one class, so thousands of exact copies cost one row.
2. The signature is cut into trees of ``DEPTH`` values each. Every tree is one
   sorted order of all classes; in it a class is paired with the neighbours
   that share the longest prefix. In a sparse region that reaches up to the
   shortest allowed prefix, in a dense one only nearby rows of deeper prefixes.
3. Pairs are confirmed by the exact similarity of their full shingle sets,
   best candidates first. A pair is skipped only when its two ends are already
   connected, so no component depends on which pair was tried first.
4. Where more rows share the shortest prefix than a row has neighbours, all pairs
   of them that are still apart are compared, in blocks of bounded size: first their
   sketches, and then the full sets of the rows that have a plausible partner. That returns
   at most one link per joined component.

Recall: a pair of similarity 0.8 shares the shortest prefix in one tree with
probability 0.8 ** 4 = 0.41, and in at least one of 16 trees with 0.9998.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.graph import connected_components, cut_lineage, use_small_batches
from ridecast.llm.words import mix, run_hashes, split_words, text_slices
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

TREES, DEPTH, SHORTEST = 16, 8, 4
NEIGHBOURS = 10
BLOCK_SHINGLES = 1 << 19
BLOCK_ROWS = 1 << 12
#: The sketch's estimate has a standard error of about 0.037 at the threshold. Pairs more than
#: three of those below it are not worth an exact comparison.
SKETCH_MARGIN = 0.12
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURES = "id bigint, n_shingles bigint, digest binary, labels binary, sketch binary"


def _signature(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Tree labels (16 bits a value, ready for byte order) and a 4-bit sketch of the minima."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i:i + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    least = mix(least)
    half = (least & np.uint64(15)).astype(np.uint8)
    return (least >> np.uint64(48)).astype(">u2").tobytes(), (half[::2] << 4 | half[1::2]).tobytes()


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                words = split_words(texts, lower=True)
                runs = run_hashes(words.hashes, width)
                counts, digests, labels, sketches = [], [], [], []
                for a, b in zip(words.rows[:-1], words.rows[1:]):
                    if a == b:
                        counts.append(0)
                        digests.append(None)
                        labels.append(None)
                        sketches.append(None)
                        continue
                    own = words.hashes[a:b]
                    shingles = (np.unique(runs[a:b - width + 1]) if b - a >= width
                                else run_hashes(own, len(own)))
                    label, sketch = _signature(shingles)
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    labels.append(label)
                    sketches.append(sketch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(labels, pa.binary()),
                     pa.array(sketches, pa.binary())],
                    ["id", "n_shingles", "digest", "labels", "sketch"])
    return run


_EQUAL_HALVES = np.array([(x & 15 == 0) + (x >> 4 == 0) for x in range(256)], np.uint8)


def _neighbours(least_similarity: float):
    """Candidate pairs among near rows of each sorted order.

    A task's first and last rows follow without a partner, for comparison with those of
    the tasks beside it.
    """
    least = least_similarity - SKETCH_MARGIN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, total = None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            tree = batch.column(0).to_numpy()
            label = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(n, -1)
            node = batch.column(2).to_numpy()
            sketch = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, -1)
            if total < NEIGHBOURS:
                yield _border(*(x[:NEIGHBOURS - total] for x in (tree, label, node, sketch)))
            total += n
            new = 0
            if kept:
                new = len(kept[0])
                tree, label, node, sketch = (np.concatenate(x) for x in zip(kept, (tree, label, node, sketch)))
            found = []
            for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
                at = np.flatnonzero((tree[step:] == tree[:-step]) & (label[step:, 0] == label[:-step, 0])
                                    & (node[step:] != node[:-step]))
                at = at[at + step >= new]
                equal = _EQUAL_HALVES[sketch[at] ^ sketch[at + step]].sum(axis=1) / (TREES * DEPTH)
                alike = (equal - 1 / 16) * 16 / 15
                at, alike = at[alike >= least], alike[alike >= least]
                a, b = node[at], node[at + step]
                found.append((np.minimum(a, b), np.maximum(a, b), alike))
            kept = tuple(x[-NEIGHBOURS:] for x in (tree, label, node, sketch))
            if found:
                a, b, alike = (np.concatenate(x) for x in zip(*found))
                none = [pa.nulls(len(a), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike), *none], CANDIDATES)
        if total > NEIGHBOURS:
            yield _border(*(x[-min(NEIGHBOURS, total - NEIGHBOURS):] for x in kept))
    return run


CANDIDATES = ["a", "b", "alike", "tree", "label", "sketch"]


def _border(tree: np.ndarray, label: np.ndarray, node: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
    """Rows of a sorted order by themselves."""
    n = len(node)
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.array(tree),
         pa.array([x.tobytes() for x in label], pa.binary()), pa.array([x.tobytes() for x in sketch], pa.binary())], CANDIDATES)


def shingle_set(text: str | None, width: int) -> set:
    """The distinct shingles of one text; one of all words if there are fewer than ``width``."""
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for i in range(batch.num_rows):
                x, y = (shingle_set(batch.column(c)[i].as_py(), width) for c in (2, 3))
                both = len(x & y)
                ends.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(ends, pa.bool_()))
    return run


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs whose full texts are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.select("a", "b").join(first, "a").join(second, "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, percent), "a bigint, b bigint"))


def _shingles(width: int):
    """The hashed shingle set of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                words = split_words(texts, lower=True)
                runs = run_hashes(words.hashes, width)
                sets = [np.unique(runs[a:b - width + 1]) if b - a >= width else run_hashes(words.hashes[a:b], b - a)
                        for a, b in zip(words.rows[:-1], words.rows[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)),
                                                  pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])
    return run


def _compare_blocks(percent: int):
    """Links that join components, from each row of the outer block to all rows of the inner one."""
    def run(group: pa.Table) -> pa.Table:
        group = group.filter(pa.array([len(x.as_buffer()) > 0 for x in group.column("shingles")], pa.bool_()))
        outer = group.column("outer").to_numpy()
        group = pa.concat_tables([group.filter(pa.array(~outer)), group.filter(pa.array(outer))])
        n = int((~outer).sum())
        nodes, component = group.column("node").to_numpy(), group.column("component").to_numpy().copy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        links = []
        if 0 < n < len(sets):
            sizes = np.array([len(x) for x in sets])
            ends = np.cumsum(sizes)
            numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
            inner, starts = numbers[:ends[n - 1]], ends[:n] - sizes[:n]
            own = np.zeros(numbers.max() + 1, np.uint8)
            for i in range(n, len(sets)):
                if (component[:n] == component[i]).all():
                    continue
                mine = numbers[ends[i] - sizes[i]:ends[i]]
                own[mine] = 1
                both = np.add.reduceat(own[inner], starts, dtype=np.int64)
                own[mine] = 0
                near = np.flatnonzero((component[:n] != component[i])
                                      & (100 * both >= percent * (sizes[:n] + sizes[i] - both)))
                joined, first = np.unique(component[near], return_index=True)
                links += [(nodes[i], nodes[j]) for j in near[first]]
                component[np.isin(component, joined)] = component[i]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
    return run


def _plausible(least_similarity: float):
    """Rows of two blocks that have a partner in another component with a similar sketch.

    A pair counts only in the first tree in which its rows share the shortest prefix.
    """
    most_apart = TREES * DEPTH * (1 - 1 / 16) * (1 - least_similarity + SKETCH_MARGIN)
    quarter = np.uint64(0x1111111111111111)

    def run(group: pa.Table) -> pa.Table:
        outer = group.column("outer").to_numpy()
        tree, node, component = (group.column(c).to_numpy() for c in ("tree", "node", "component"))
        sketch, labels = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.uint64).reshape(len(node), -1)
                          for c in ("sketch", "labels"))
        earlier = labels.reshape(len(node), TREES, -1)[:, :tree[0], 0]
        inner, found = np.flatnonzero(~outer), np.zeros(len(node), bool)
        for i in np.flatnonzero(outer):
            at = inner[component[inner] != component[i]]
            differ = sketch[at] ^ sketch[i]
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)
            at = at[np.bitwise_count(differ & quarter).sum(axis=1) <= most_apart]
            at = at[~(earlier[at] == earlier[i]).any(axis=1)]
            found[at] = True
            found[i] |= len(at) > 0
        return group.filter(pa.array(found)).select(["tree", "prefix", "node"])
    return run


def _in_blocks(members: DataFrame, size: str, block: int) -> DataFrame:
    """Deal each region's rows into pairs of blocks in which every row meets those of other components.

    Rows of the region's largest component stand only in inner blocks; all others stand in
    outer ones as well. ``size`` is the column of which a block holds about ``block``.
    """
    region = ["tree", "prefix"]
    parts = members.groupBy(*region, "component").agg(F.count("*").alias("rows"), F.sum(size).alias("n"))
    largest = F.max(F.struct("rows", "component", "n"))
    plan = parts.groupBy(region).agg(largest["component"].alias("largest"), F.sum("n").alias("n"), largest["n"].alias("of_largest")).select(
        *region, "largest", F.ceil(F.col("n") / block).cast("int").alias("inner_blocks"),
        F.ceil((F.col("n") - F.col("of_largest")) / block).cast("int").alias("outer_blocks")).where("outer_blocks > 0")
    placed, number, own = members.join(plan, region), F.xxhash64("node"), members.columns
    numbers = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    inner = placed.select(*own, F.lit(False).alias("outer"), F.pmod(number, "inner_blocks").cast("int").alias("x"),
                          numbers("outer_blocks").alias("y"))
    outer = placed.where("component <> largest").select(*own, F.lit(True).alias("outer"), numbers("inner_blocks").alias("x"),
                                                        F.pmod(number, "outer_blocks").cast("int").alias("y"))
    return inner.union(outer)


def _crowded_links(heads: DataFrame, groups: DataFrame, own: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between components among all rows that share a shortest prefix with more than ``NEIGHBOURS`` others.

    Every row outside a region's largest component is compared with all rows of the
    region, by sketches. Full sets are read only for rows with a plausible partner. That work
    grows with the square of a region's size only where its texts are alike but not linked.
    """
    size, region = 2 * DEPTH, ["tree", "prefix"]
    placed = (heads.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select(F.col("id").alias("node"), F.coalesce("component", "id").alias("component"), "n_shingles",
                      F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "labels", "sketch")
              .withColumn("prefix", F.expr(f"substring(labels, tree * {size} + 1, {2 * SHORTEST})")))
    crowded = (placed.groupBy(region).agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where((F.col("rows") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))).select(region))
    members = placed.join(materialize(crowded, "crowded-regions"), region).withColumn("one", F.lit(1))
    plausible = (_in_blocks(members, "one", BLOCK_ROWS).groupBy(*region, "x", "y")
                 .applyInArrow(_plausible(percent / 100), "tree int, prefix binary, node bigint").distinct())
    members = materialize(members.drop("labels", "sketch", "one").join(materialize(plausible, "plausible-rows"), [*region, "node"]),
                          "crowded-rows")
    texts = (own.withColumnRenamed("id", "node").join(members.select("node").distinct(), "node", "left_semi")
             .dropDuplicates(["node", "text"]))
    sets = texts.mapInArrow(_shingles(width), "node bigint, shingles binary")
    return (_in_blocks(members, "n_shingles", BLOCK_SHINGLES).join(sets, "node")
            .groupBy(*region, "x", "y").applyInArrow(_compare_blocks(percent), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked if ``100 * shared >= percent * united`` holds for
    their sets of distinct ``shingle_words``-word shingles (A-Z lower-cased).

    Returns a row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (whether the
    row's id is that one). Texts that are null, empty or white space have no
    shingles and are linked with nothing; shorter texts have one shingle of all
    their words. Rows with a null id get a component only through equal or
    similar texts of rows that have one, and are never kept. Rows that repeat
    an id share its links. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(own.mapInArrow(_signatures(shingle_words), SIGNATURES), "signatures")
    classes = (signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("node"))
               .where("node is not null"))
    heads = materialize(signed.join(classes, (signed.id == classes.node) & (signed.digest == classes.digest), "left_semi")
                        .dropDuplicates(["id", "digest"]), "distinct-texts")
    size = 2 * DEPTH
    orders = heads.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "id", "labels", "sketch").select(
        "tree", F.expr(f"substring(labels, tree * {size} + 1, {size})").alias("label"), "id", "sketch")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near, schema = _neighbours(percent / 100), "a bigint, b bigint, alike double, tree int, label binary, sketch binary"
    found = cut_lineage(orders.repartitionByRange(tasks, "tree", "label").sortWithinPartitions("tree", "label", "id")
                        .mapInArrow(near, schema))
    borders = found.where("b is null").select("tree", "label", F.col("a").alias("id"), "sketch")  # a few rows of each task
    pairs = cut_lineage(
        found.union(borders.coalesce(1).sortWithinPartitions("tree", "label", "id").mapInArrow(near, schema))
        .where("b is not null").groupBy("a", "b").agg(F.max("alike").alias("alike")))
    groups = _connect(pairs, own, shingle_words, percent)
    more = cut_lineage(_crowded_links(heads, groups, own, shingle_words, percent))
    if not more.isEmpty():
        groups = connected_components(more.union(groups.select("node", "component")))
    found = classes.join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return (signed.join(found, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def _connect(pairs: DataFrame, own: DataFrame, width: int, percent: int) -> DataFrame:
    """Components (node, component) of the confirmed pairs.

    Three steps, of which the first two spare most of the third's work: each
    document with its smallest clearly similar partner, then the most similar
    pair of every two components that candidates still connect, then all pairs
    between components.
    """
    links = None
    picked = (pairs.where(F.col("alike") >= percent / 100 + 0.08).groupBy("b").agg(F.min("a").alias("a"))
              .select("a", "b"))
    for step in range(3):
        ends = picked.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = own.withColumnRenamed("id", "node").join(ends, "node", "left_semi").dropDuplicates(["node"])
        found = cut_lineage(_linked(picked, texts, width, percent))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        left = pairs.join(picked.select("a", "b"), ["a", "b"], "left_anti")
        for end in ("a", "b"):
            group = groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
            left = left.join(group, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
        picked = pairs = cut_lineage(left.where("of_a <> of_b").select("a", "b", "alike", "of_a", "of_b"))
        if step == 0:
            picked = cut_lineage(
                pairs.groupBy(F.least("of_a", "of_b").alias("x"), F.greatest("of_a", "of_b").alias("y"))
                .agg(F.max_by(F.struct("a", "b"), F.struct("alike", "a", "b")).alias("p")).select("p.*"))
        pairs = pairs.select("a", "b", "alike")
    return groups


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at 80 percent."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_groups(docs, shingle_words=4, percent=80)
