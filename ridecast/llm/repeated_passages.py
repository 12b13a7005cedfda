"""Remove passages that occur more than once anywhere in a corpus.

1. In every window of ``length`` words the eight-word run with the smallest hash
   is its anchor, so equal windows have equal anchors at the same place. The
   consecutive windows with one anchor form a stretch of text.
2. Stretches whose anchor occurs once are unique. Equal stretches are repeated.
   What is left are different stretches around the same anchor: they are the
   reference shard of that anchor.
3. For each shard a suffix automaton with occurrence counts is built, and the
   shard's stretches are streamed through it. The matching statistics (length of
   the longest repeated text that ends at a word) show the repeated windows.
   Shards are dealt to tasks by anchor instead of being broadcast, because they
   grow with the corpus.
4. An anchor with more than ``SHARD`` different stretches would make an automaton
   of unbounded size; its windows are counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.graph import use_small_batches
from ridecast.llm.words import mix, run_hashes, split_words, text_slices
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

ANCHOR = 8
SHARD = 2000

_STRETCH = pa.struct([("anchor", pa.int64()), ("stretch", pa.int64()), ("first", pa.int32()), ("n", pa.int32())])


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _stretches(words, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each stretch, and stretches per text."""
    counts = np.diff(words.rows)
    room = np.repeat(words.rows[1:], counts) - np.arange(len(words.hashes))
    starts = np.flatnonzero(room >= length)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros(len(counts), np.int64)
    runs = run_hashes(words.hashes, ANCHOR)
    place = np.uint64(32)
    ranked = (runs >> place << place) | np.arange(len(runs), dtype=np.uint64)
    at = (_least_in_window(ranked, length - ANCHOR + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    windows = run_hashes(words.hashes, length)
    n = last - first + 1
    content = mix(windows[first] * np.uint64(3) + windows[last] + n.astype(np.uint64))
    text = np.searchsorted(words.rows, first, side="right") - 1
    return (runs[at[new]].view(np.int64), content.view(np.int64), first - words.rows[text], n,
            np.bincount(text, minlength=len(counts)))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _scan(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                words = split_words(texts)
                anchor, content, first, n, per_text = _stretches(words, length)
                offsets = np.concatenate(([0], np.cumsum(per_text))).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(anchor), pa.array(content), pa.array(first.astype(np.int32)),
                     pa.array(n.astype(np.int32))], fields=list(_STRETCH))
                raw = texts.to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)),
                     pa.array([hashlib.md5(x).digest() for x in raw], pa.binary()),
                     pa.array(np.diff(words.rows)), pa.array([_digest(x.split()) for x in raw]),
                     pa.ListArray.from_arrays(offsets, found)],
                    ["id", "text_md5", "n_words", "sha256", "stretches"])
    return run


def _cut(length: int):
    """Texts of the wanted stretches of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                for w in wanted.as_py():
                    out.append((w["anchor"], w["stretch"], w["times"],
                                b" ".join(words[w["first"]:w["first"] + w["n"] + length - 1])))
            for i in range(0, len(out), 20_000):
                columns = list(zip(*out[i:i + 20_000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "stretch", "times", "words"])
    return run


class SuffixAutomaton:
    """All runs of words of several texts, with the number of places where each occurs."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]

    def _state(self, follow: dict, link: int, length: int, times: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.times.append(times)
        return len(self.next) - 1

    def _split(self, at: int, word, to: int) -> int:
        """A state for the part of ``to`` that also ends where ``at`` and ``word`` lead."""
        if self.length[to] == self.length[at] + 1:
            return to
        twin = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1, 0)
        self.link[to] = twin
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = twin
            at = self.link[at]
        return twin

    def add(self, words: list, times: int) -> None:
        at = 0
        for word in words:
            to = self.next[at].get(word)
            if to is not None:
                at = self._split(at, word, to)
                self.times[at] += times
                continue
            new = self._state({}, 0, self.length[at] + 1, times)
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word, self.next[at][word])
            at = new

    def count(self) -> None:
        """Pass the number of places on to all shorter endings."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.times[self.link[state]] += self.times[state]

    def repeated(self, words: list) -> Iterator[int]:
        """For each word of an added text, the length of the longest repeated run that ends there."""
        at = 0
        for word in words:
            at = self.next[at][word]
            while at > 0 and self.times[at] < 2:
                at = self.link[at]
            yield self.length[at]


def _match(length: int):
    """Repeated windows of each stretch; the rows of one anchor follow each other."""
    def shard(rows: list[tuple]) -> Iterator[tuple]:
        automaton = SuffixAutomaton()
        texts = [(stretch, times, words.split()) for stretch, times, words in rows]
        for _, times, words in texts:
            automaton.add(words, times)
        automaton.count()
        for stretch, times, words in texts:
            if times == 1:
                starts = [i - length + 1 for i, n in enumerate(automaton.repeated(words)) if n >= length]
                if starts:
                    yield stretch, starts

    def batch_of(anchor: int, rows: list[tuple]) -> pa.RecordBatch:
        found = list(shard(rows))
        return pa.RecordBatch.from_arrays(
            [pa.array([anchor] * len(found), pa.int64()), pa.array([x[0] for x in found], pa.int64()),
             pa.array([x[1] for x in found], pa.list_(pa.int32()))], ["anchor", "stretch", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != now and rows:
                    yield batch_of(now, rows)
                    rows = []
                now = anchor
                rows.append(row)
        if rows:
            yield batch_of(now, rows)
    return run


def _kept(length: int):
    """Number of removed words and digest of the kept ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, marks in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for mark in marks.as_py():
                    for start in (range(mark["n"]) if mark["starts"] is None else mark["starts"]):
                        gone[mark["first"] + start] += 1
                        gone[mark["first"] + start + length] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                removed.append(int(gone.sum()))
                digests.append(_digest([w for w, g in zip(words, gone) if not g]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["row", "n_removed", "kept_sha256"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 35) -> DataFrame:
    """Remove each word that lies in a run of ``length`` words found at two or more places.

    Places may lie in the same document and may overlap; all are judged on the
    input texts. Returns per input row ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` (of the kept words, joined by one space). Null, empty and
    shorter texts lose nothing. Rows with a null or repeated id are rows like any
    other: of two equal rows both are removed. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = materialize(
        own.mapInArrow(_scan(length), "id bigint, text_md5 binary, n_words bigint, sha256 string, "
                       "stretches array<struct<anchor:bigint,stretch:bigint,first:int,n:int>>")
        .withColumn("row", F.monotonically_increasing_id()), "stretches")
    places = scanned.select("row", F.inline("stretches"))
    # Written tables meet in joins that adaptive execution can split at a frequent anchor.
    often = materialize(places.groupBy("anchor").agg(F.count("*").alias("n_places")).where("n_places > 1")
                        .select("anchor"), "frequent-anchors")
    places = materialize(places.join(often, "anchor"), "shared-anchors")

    stretches = places.groupBy("anchor", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "first", "n")).alias("at"))
    mixed = stretches.groupBy("anchor").agg(F.count("*").alias("n_stretches")).where("n_stretches > 1")
    wanted = (stretches.join(mixed, "anchor")
              .groupBy("at.row").agg(F.collect_list(F.struct("anchor", "stretch", "times", "at.first", "at.n",
                                                             "n_stretches")).alias("wanted")))
    texts = own.withColumn("text_md5", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    names = scanned.select("row", "id", "text_md5")

    def with_text(by_row: DataFrame) -> DataFrame:
        named = by_row.join(names, "row").withColumnRenamed("id", "named").withColumnRenamed("text_md5", "named_md5")
        return (named.join(texts, F.col("named").eqNullSafe(F.col("id")) & (F.col("named_md5") == F.col("text_md5")))
                .drop("named", "named_md5", "id", "text_md5"))

    cut = materialize(with_text(wanted).select("text", "wanted")
                      .mapInArrow(_cut(length), "anchor bigint, stretch bigint, times bigint, words binary")
                      .dropDuplicates(["anchor", "stretch"])
                      .join(mixed, "anchor"), "reference-shards")
    matched = (cut.where(F.col("n_stretches") <= SHARD).select("anchor", "stretch", "times", "words")
               .repartition("anchor").sortWithinPartitions("anchor", "stretch")
               .mapInArrow(_match(length), "anchor bigint, stretch bigint, starts array<int>"))
    word = F.split(F.col("words").cast("string"), " ")
    windows = (cut.where(F.col("n_stretches") > SHARD).withColumn("word", word)
               .select("anchor", "stretch", "times",
                       F.explode(F.sequence(F.lit(0), F.size("word") - length)).alias("start"), "word")
               .select("anchor", "stretch", "times", "start",
                       F.md5(F.concat_ws(" ", F.slice("word", F.col("start") + 1, length))).alias("window")))
    twice = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    counted = (windows.where("times = 1").join(twice, "window").groupBy("anchor", "stretch")
               .agg(F.collect_list("start").alias("starts")))
    marks = (stretches.where("times > 1").select("anchor", "stretch", F.lit(None).cast("array<int>").alias("starts"))
             .union(matched).union(counted))

    copies = (scanned.where(F.col("n_words") >= length).groupBy("text_md5").agg(F.count("*").alias("copies"))
              .where("copies > 1"))
    single = scanned.join(copies, "text_md5", "left_anti").select("row")
    spans = (places.join(marks, ["anchor", "stretch"]).join(single, "row", "left_semi")
             .groupBy("row").agg(F.collect_list(F.struct("first", "n", "starts")).alias("marks")))
    changed = (with_text(spans).select("row", "text", "marks")
               .mapInArrow(_kept(length), "row bigint, n_removed bigint, kept_sha256 string").dropDuplicates(["row"]))
    gone = F.col("copies").isNotNull()
    return (scanned.join(copies, "text_md5", "left").join(changed, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha256"))
        .alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 words or more that occur elsewhere too."""
    return remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")), length=35)
