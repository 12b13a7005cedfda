"""Token alignment against a plain version; all texts are made up for the tests."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from ridecast.llm.token_alignment import Pair, align_tokens, common_ends, merge_starts

SCHEMA = "doc_id bigint, text string, chunk string, pair string, n_a string, links string"


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(pair, docs):
    """Groups by sets of ends, links by nested loops; ids come from one call for the whole text."""
    found, held = {}, Counter()
    for i, text in docs:
        found[i] = None
        if not text:
            continue
        whole = (" " + text).encode()
        a = pair.encoder.tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = pair.pieces.model.encode(text)
        bytes_a, bytes_b = [pair.a.tokens[x] for x in a], [pair.b.tokens[x] for x in b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            continue
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        common = sorted(set(ends_a) & set(ends_b))
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for x, end in zip(ids, ends):
                groups[bisect_left(common, end)][side].append(x)
        links = Counter()
        for own, other in groups.values():
            for (x, n), (y, m) in ((p, q) for p in Counter(own).items() for q in Counter(other).items()):
                links[x, y] += n * m
        held.update(links.keys())
        written = ";".join("|".join(",".join(map(str, ids)) for ids in groups[g]) for g in range(len(common)))
        found[i] = len(a), len(b), len(common), links, hashlib.sha256(written.encode()).hexdigest()
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return {i: (0, 0, 0, 0, 0, 0, "") if v is None else (
        *v[:3], sum(v[3].values()), sum(n for p, n in v[3].items() if held[p] == top[p[0]]),
        sum(n * held[p] for p, n in v[3].items()), v[4]) for i, v in found.items()}, held


def test_alignment_equals_a_plain_version(spark, paths):
    rnd = random.Random(5)
    bits = ["bridge", "Unbelievable", " ", "  ", "\n", "\t", "日本語", "🙂🙂", "naïve", "<s>", "<|endoftext|>", "3.14", "ing", "é", "▁"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(1, 30))) for _ in range(120)]
    texts += [" ".join(rnd.choices(["river", "towards", "Überfahrt", "token,"], k=40)) for _ in range(30)]
    texts += [None, "", " ", "x" * 20_000, "▁", "zq" * 4000, texts[0], "word " * 9000]
    docs = list(enumerate(texts))
    expected, held = _plain(Pair(*paths), docs)
    df = spark.createDataFrame([(i, t, "c", "c", "c", "c") for i, t in docs], SCHEMA).repartition(3)
    sums, pairs = align_tokens(df, *paths)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in sums.collect()}
    assert got == expected
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == held


def test_null_and_repeated_ids_and_an_empty_table(spark, paths):
    docs = spark.createDataFrame([(1, "a river")] * 3 + [(None, "a river"), (None, None)], "doc_id bigint, text string")
    rows = align_tokens(docs, *paths)[0].collect()
    assert sorted(r.n_links > 0 for r in rows) == [False] + [True] * 4
    assert all(r.count_sum == 4 * r.n_links and r.n_best == r.n_links for r in rows)
    assert align_tokens(docs.limit(0), *paths)[0].count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_take_equal_work_and_find_all_common_ends(piece):
    rng = np.random.default_rng(piece)
    for _ in range(40):
        a, b = (np.flatnonzero(rng.random(rng.integers(1, 90)) < p) for p in rng.random(2))
        starts_a, starts_b = merge_starts(a, b, piece)
        work = np.diff(starts_a + starts_b)
        assert (work[:-1] == piece).all() and work.sum() == len(a) + len(b)
        at_a, at_b = common_ends(a, b, piece)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
