"""Quality rules for texts: counts of words, symbols and repeats, and a band of perplexities.

A text's perplexity comes from an n-gram model over bytes with modified Kneser-Ney smoothing.
Each language has its own model, counted by Spark over all texts that declare it. A text
passes if its perplexity lies in its language's band: above it are texts unlike the
language, below it those that say the same thing again and again.

The finished model is a table of n-grams and log probabilities. For scoring it is read in
blocks of bounded size, each held by the workers as an array of sorted hashes, and the texts'
sums over all blocks are added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.graph import use_small_batches
from ridecast.llm.words import mix, run_hashes, split_words, text_slices
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

ORDER = 5
#: n-grams that a worker holds at once, at 12 bytes each.
BLOCK_GRAMS = 1 << 22
HELD_GRAMS = 1 << 20
REPEAT_WINDOW = 5
LEAST_SPREAD = 0.004

_WHITE_BYTES = b" \t\n\v\f\r"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that open a character of a word: neither white space nor a later byte of a character.
_OPENS = np.array([b & 0xC0 != 0x80 and b not in _WHITE_BYTES for b in range(256)])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a slice's texts and where each text begins; the last number is their sum."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` in each stretch between offsets."""
    return np.diff(np.concatenate((np.zeros(1, np.int64), np.cumsum(marks)))[offsets])


# ---------------------------------------------------------------- plain rules

def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_BYTES)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of each text inside windows of words that the text has more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    runs = run_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(text[:len(runs)] == text[REPEAT_WINDOW - 1:])
    keys = mix(runs[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    covered[again] += 1
    covered[again + REPEAT_WINDOW] -= 1
    return _totals(np.cumsum(covered[:-1]) > 0, rows)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the plain rules' counts to the first columns; the last one is the text."""
    for batch in batches:
        for begin, texts in text_slices(batch.columns[-1]):
            data, offsets = _bytes_of(texts)
            words = split_words(texts)
            counts = [np.diff(words.rows), _totals(_OPENS[data], offsets), _totals(_SYMBOL[data], offsets),
                      np.array([_repeated_lines(text) for text in texts.to_pylist()], np.int64),
                      _repeated_words(words.hashes, words.rows)]
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(begin, len(texts)) for c in batch.columns[:-1]), *map(pa.array, counts)],
                [*batch.schema.names[:-1], *MEASURES])


# ---------------------------------------------------------------- language model

def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` bytes within a text, each as one number, and their texts."""
    data, offsets = _bytes_of(texts)
    n = max(0, len(data) - ORDER + 1)
    grams = data[:n].astype(np.int64)
    for i in range(1, ORDER):
        grams <<= 8
        grams |= data[i:i + n]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    at = np.flatnonzero(text[:n] == text[len(data) - n:]) if n else np.zeros(0, np.int64)
    return grams[at], text[at]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed up within a task as far as they fit."""
    held: dict[str, list] = defaultdict(list)
    size = 0

    def summed() -> Iterator[pa.RecordBatch]:
        for language, parts in held.items():
            grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             ["language", "gram", "n"])

    for batch in batches:
        languages = batch.column(0).to_pylist()
        number = {language: i for i, language in enumerate(dict.fromkeys(languages))}
        numbers = np.array([number[language] for language in languages], np.int64)
        for begin, texts in text_slices(batch.column(1)):
            grams, text = _grams(texts)
            keys, counts = np.unique(grams | numbers[begin + text] << 8 * ORDER, return_counts=True)
            edges = np.searchsorted(keys, np.arange(len(number) + 1) << 8 * ORDER)
            for language, a, b in zip(number, edges, edges[1:]):
                if a < b:
                    held[language].append((keys[a:b] & (1 << 8 * ORDER) - 1, counts[a:b]))
                    size += b - a
            if size > HELD_GRAMS:
                yield from summed()
                held.clear()
                size = 0
    yield from summed()


def _discounts(levels: list[DataFrame]) -> DataFrame:
    """What counts of one, two, and three or more give up, by language and length of the n-grams."""
    n = [F.count_if(F.col("n") == i).cast("double").alias(f"n{i}") for i in range(1, 5)]
    y = F.expr("try_divide(n1, n1 + 2 * n2)")
    taken = [F.least(F.greatest(F.coalesce(i - (i + 1) * y * F.expr(f"try_divide(n{i + 1}, n{i})"), F.lit(i / 2)),
                                F.lit(0.0)), F.lit(float(i))).alias(f"d{i}") for i in range(1, 4)]
    found = None
    for size, level in enumerate(reversed(levels), 1):
        own = level.groupBy("language").agg(*n).select(F.lit(size).alias("size"), "language", *taken)
        found = own if found is None else found.union(own)
    return materialize(found, "discounts")


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability of the last byte of every n-gram after the bytes before it.

    ``counts`` has ``language``, ``gram`` (its bytes as one number) and ``n``; the result has
    ``p`` instead of ``n``. Shorter n-grams count by how many different bytes they follow.
    """
    levels = [counts]
    for size in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")
        levels.append(levels[-1].groupBy("language", shorter).agg(F.count("*").alias("n")))
    discounts, lower = _discounts(levels), None
    for size, level in enumerate(reversed(levels), 1):
        history = Window.partitionBy("language", F.shiftright("gram", 8))  # at most one row for each byte
        total = F.sum("n").over(history)
        spared = sum((F.col(f"d{i}") * F.count_if(F.col("n") == i if i < 3 else F.col("n") >= 3).over(history)
                      for i in range(1, 4)), F.lit(0.0))
        discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        level = level.join(discounts.where(F.col("size") == size), "language").select(
            "language", "gram", ((F.col("n") - discount) / total).alias("own"), (spared / total).alias("rest"),
            F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1).alias("shorter"))
        if lower is None:
            level = level.withColumn("p_shorter", F.lit(1 / 256))
        else:
            level = level.join(lower.select("language", F.col("gram").alias("shorter"), F.col("p").alias("p_shorter")),
                               ["language", "shorter"])
        lower = materialize(level.select("language", "gram", (F.col("own") + F.col("rest") * F.col("p_shorter")).alias("p")),
                            f"probabilities-{size}")
    return lower


def _hashes(grams: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Different numbers for different n-grams, spread evenly over 64 bits."""
    return (grams | languages << 8 * ORDER).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class HashedLogs:
    """Log probabilities by sorted hashes; the first bits of a hash tell where to look."""

    def __init__(self, hashes: np.ndarray, logs: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.logs = np.append(logs[order], 0.0).astype(np.float32)
        bits = max(1, len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The logs of ``hashes``, 0 for those that are not there."""
        at = self.first[hashes >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return np.where(self.hashes[at] == hashes, self.logs[at], np.float32(0))


def _language_numbers(languages: list[str]) -> np.ndarray:
    return np.array([crc32(language.encode()) & 0xFFFFFF for language in languages], np.int64)


def _add_logs(model: HashedLogs):
    """Sum of the log probabilities of each text's n-grams that are in the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _language_numbers(batch.column(0).to_pylist())
            for begin, texts in text_slices(batch.columns[-1], 1 << 17):
                grams, text = _grams(texts)
                found = model.find(_hashes(grams, languages[begin + text]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(begin, len(texts)) for c in batch.columns[:-1]),
                     pa.array(np.bincount(text, found, len(texts)).astype(float)), pa.array(np.bincount(text, minlength=len(texts)))],
                    [*batch.schema.names[:-1], "log_sum", "n_grams"])
    return run


def perplexities(texts: DataFrame) -> DataFrame:
    """Perplexity per byte of every distinct text (``language``, ``text_key``, ``text``) under its language's model."""
    counts = materialize(texts.select("language", "text").mapInArrow(_count_grams, "language string, gram bigint, n bigint")
                         .groupBy("language", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    model = kneser_ney(counts)
    blocks = 1 + model.count() // BLOCK_GRAMS
    parts = None
    for block in range(blocks):
        rows = model.where(F.pmod(F.xxhash64("language", "gram"), F.lit(blocks)) == block).toArrow()
        names = rows["language"].combine_chunks().dictionary_encode()
        if not len(rows):
            continue
        numbers = _language_numbers(names.dictionary.to_pylist())[names.indices.to_numpy()]
        logs = HashedLogs(_hashes(rows["gram"].to_numpy(), numbers), np.log(rows["p"].to_numpy()))
        scored = materialize(
            texts.select("language", "text_key", "text")
            .mapInArrow(_add_logs(logs), "language string, text_key bigint, log_sum double, n_grams bigint")
            .dropDuplicates(["language", "text_key"]), "text-scores")
        parts = scored if parts is None else parts.union(scored)
    if parts is None:
        return texts.select("language", "text_key", F.lit(None).cast("double").alias("perplexity"))
    return parts.groupBy("language", "text_key").agg(
        F.exp(-F.try_divide(F.sum("log_sum"), F.max("n_grams"))).alias("perplexity"))


def band(scored: DataFrame, width: float) -> DataFrame:
    """Lowest and highest perplexity that pass, by language.

    On the scale of logarithms they lie ``width`` times as far from the median as the
    quartile on their side, which counts as ``LEAST_SPREAD`` away at least.
    """
    bits = F.log("perplexity")
    quartiles = F.percentile_approx(bits, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000)
    found = scored.where("perplexity is not null").groupBy("language").agg(quartiles.alias("q"))
    low, middle, high = (F.col("q")[i] for i in range(3))
    least = F.lit(LEAST_SPREAD)
    return found.select("language", F.exp(middle - width * F.greatest(middle - low, least)).alias("lowest"),
                        F.exp(middle + width * F.greatest(high - middle, least)).alias("highest"))


def judge_quality(docs: DataFrame, language: Column | None = None, width: float = 5.0, least_words: int = 10,
                  repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, perplexity and verdict for every text.

    Returns a row per input row: ``id_col``; ``n_words``; ``word_chars``, characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in windows of five that the text has more than once;
    ``base_failed``, if there are fewer than ``least_words`` words or more than
    ``repeat_percent`` percent of them repeat; ``language``, ``perplexity`` and ``kept``.

    ``language`` names each text's language; texts without one share a model. Bands follow
    from the texts that pass the plain rules. Null and empty texts have no words and fail.
    Null and repeated ids are rows like others. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    language = F.coalesce((F.lit(None) if language is None else language).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), language.alias("language"),
                      F.xxhash64(text).alias("text_key"), text.alias("text"))
    counts = ", ".join(f"{name} bigint" for name in MEASURES)
    measured = own.mapInArrow(_measure, f"id bigint, language string, text_key bigint, {counts}").withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))
    scored = materialize(measured.join(perplexities(own), ["language", "text_key"], "left"), "measured-texts")
    inside = F.col("perplexity").between(F.col("lowest"), F.col("highest"))
    bands = materialize(band(scored.where("not base_failed"), width), "perplexity-bands")
    return (scored.join(bands, "language", "left")
            .select(F.col("id").alias(id_col), *MEASURES, "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
                    "language", "perplexity", "lowest", "highest"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by their declared languages."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")), F.col("lang"))
