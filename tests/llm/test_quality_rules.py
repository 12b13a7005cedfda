"""Quality rules and their language model against plain versions; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridecast.llm import quality_rules
from ridecast.llm.quality_rules import MEASURES, judge_quality, kneser_ney

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, language string, text_key string, perplexity string, n string"


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def _model(texts, order=5):
    """Probability of each n-gram of ``order`` bytes, by the textbook's recursion."""
    levels = {order: Counter(t[i:i + order] for t in texts for i in range(len(t) - order + 1))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])
    p = defaultdict(lambda: 1 / 256)
    for size in range(1, order + 1):
        level, lower = levels[size], p
        n = [0] + [sum(c == i for c in level.values()) for i in range(1, 5)]
        taken = [0.0]
        for i in range(1, 4):
            known = n[1] + 2 * n[2] and n[i]
            value = i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i] if known else i / 2
            taken.append(min(max(value, 0.0), i))
        after = defaultdict(list)
        for gram, c in level.items():
            after[gram[:-1]].append(c)
        p = {gram: (c - taken[min(c, 3)]) / sum(after[gram[:-1]])
             + sum(taken[min(x, 3)] for x in after[gram[:-1]]) / sum(after[gram[:-1]]) * lower[gram[1:] if size > 1 else b""]
             for gram, c in level.items()}
    return p


def _texts():
    rnd = random.Random(8)
    words = ["the", "river", "bridge", "of", "and", "Über", "naïve", "was", "near", "a", "café"]
    texts = ["\n".join(" ".join(rnd.choices(words, k=rnd.randint(2, 9))) for _ in range(rnd.randint(1, 12))) for _ in range(60)]
    return texts + [None, "", " \n\t", "one", "a b c d e f g h i j", "x" * 100_000, "again and again we say " * 900,
                    "line one is here\n" * 4 + "\n \n\n", "# * $ % & | < >", texts[0], texts[0]]


def test_measures_and_perplexities_equal_plain_versions(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "BLOCK_GRAMS", 400)  # several blocks
    rows = [(i, t, [None, "en", "de"][i % 3], "c", "c", "c", "c") for i, t in enumerate(_texts())]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("lang")).collect()}
    models = {lang: _model([(t or "").encode() for _, t, own, *_ in rows if own == lang]) for lang in (None, "en", "de")}
    assert len(got) == len(rows)
    for i, text, lang, *_ in rows:
        assert (*(got[i][name] for name in MEASURES), got[i].base_failed) == _measures(text)
        data = (text or "").encode()
        if len(data) < 5:
            assert got[i].perplexity is None and not got[i].kept
            continue
        logs = [math.log(models[lang][data[j:j + 5]]) for j in range(len(data) - 4)]
        assert got[i].perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-5)


def test_probabilities_after_a_history_sum_to_less_than_one(spark):
    grams = Counter(t[i:i + 5] for t in [b"the river and the bridge near the river"] for i in range(len(t) - 4))
    counts = spark.createDataFrame([("en", int.from_bytes(g, "big"), n) for g, n in grams.items()], "language string, gram bigint, n bigint")
    sums = kneser_ney(counts).groupBy(F.shiftright("gram", 8)).agg(F.sum("p").alias("p")).collect()
    assert all(0 < r.p <= 1 + 1e-9 for r in sums)


def test_texts_unlike_their_language_are_rejected(spark):
    rnd = random.Random(2)
    words = ["the", "river", "bridge", "of", "and", "was", "near", "town", "people", "walked", "over", "slowly"]
    clean = [(i, " ".join(rnd.choices(words, k=60))) for i in range(200)]
    noise = [(900 + i, " ".join("".join(rnd.choices("qxzjkvw0189", k=6)) for _ in range(40))) for i in range(3)]
    rows = {r.doc_id: r for r in judge_quality(spark.createDataFrame(clean + noise, "doc_id bigint, text string")).collect()}
    assert not any(rows[i].kept for i, _ in noise)
    passed = [rows[i].kept for i, _ in clean if not rows[i].base_failed]
    assert sum(passed) >= 0.95 * len(passed)


def test_an_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, None), (None, "a b c d e f g h i j k"), (1, "a b"), (1, "a b")], "doc_id bigint, text string")
    assert sorted(r.n_words for r in judge_quality(docs).collect()) == [0, 2, 2, 11]
    assert judge_quality(docs.limit(0)).count() == 0
