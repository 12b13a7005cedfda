"""The draw towards target texts against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from ridecast.llm.target_resampling import FeatureTable, Spans, drawn_documents, rank_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, n_features string, weight string, part string, id string"


def _buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + pairs]


def _plain(docs, target, percent=25, least=20):
    own = {i: _buckets(text) for i, text in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in _buckets(x)[1])
    s_all, t_all = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(10000)]
    rows = {}
    for i, (_, features) in own.items():
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i, (n, _) in own.items() if n >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        rows[i][3] = rank
    return rows


def _texts():
    rnd = random.Random(3)
    words = ["bridge", "River", "ÜBER", "naïve", "42", "x" * 40, "e-mail", "a.b", "日本"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(150)]
    return texts + [None, "", "--- !!", "one", "again " * 5000, "y" * 100_000, texts[0], texts[0]], texts[:9]


def test_ranks_equal_a_plain_version(spark):
    texts, target = _texts()
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "c", "c", "c", "c") for i, t in docs], SCHEMA).repartition(3)
    like = spark.createDataFrame([(t,) for t in [*target, None]], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rank_towards(df, like).collect()}
    expected = _plain(docs, target)
    assert got == expected
    drawn = drawn_documents(df, like)
    assert drawn.columns == df.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in expected.items() if row[3]}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text), (2, None)], "doc_id bigint, text string")
    rows = rank_towards(docs, docs.limit(0), percent=50).collect()
    assert len(rows) == 6 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert rank_towards(docs.limit(0), docs).count() == 0


def test_features_with_equal_keys_are_told_apart():
    data = b"left right left wrong even-longer-words-than-that right"
    ends = np.array([i for i, b in enumerate(data) if b == 32] + [len(data)])
    starts = np.concatenate(([0], ends[:-1] + 1))
    table = FeatureTable(Spans(data, starts, ends), np.full(len(ends), 5, np.uint64))
    words = data.split()
    assert [table.buckets[s] for s in table.slots] == [zlib.crc32(w) % 10000 for w in words]
    assert [table.counts[s] for s in table.slots] == [words.count(w) for w in words]


def test_span_hashes_are_xxhash64():
    data = bytes(range(256)) * 2
    starts = np.arange(70) * 3
    ends = starts + np.arange(70)
    expected = [xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts, ends)]
    assert Spans(data, starts, ends).hashes().tolist() == expected
