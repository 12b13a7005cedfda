"""Document operators against plain versions on small texts, odd rows included.

All texts are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridecast.llm.balanced_shards import shard_documents
from ridecast.llm.benchmark_leaks import benchmark_leaks, without_leaks
from ridecast.llm.language_id import identify_languages
from ridecast.llm.near_duplicate_texts import near_duplicate_groups, shingle_set
from ridecast.llm.repeated_passages import remove_repeated_passages
from ridecast.llm.source_mixing import mixed_rows, mixture

SCHEMA = "doc_id bigint, text string, source string, id string, label string, component string"


def _texts() -> list[str | None]:
    rnd = random.Random(4)
    words = ["w%d" % i for i in range(300)] + ["the", "of", "Ünd", "x,"]
    texts: list[str | None] = [" ".join(rnd.choices(words, k=rnd.randint(5, 120))) for _ in range(60)]
    for base in texts[:12]:
        near = base.split()
        near[rnd.randrange(len(near))] = "changed"
        texts.append(" \n".join(near))
    passage = " ".join(rnd.choices(words, k=50))
    texts += [f"{t} {passage}\t{t}" for t in texts[20:24]] + [texts[0], texts[0], texts[1].upper()]
    return texts + [None, "", " \t\n", "one", "One", "a b", "again and again " * 60, "x" * 200_000, " ".join(words) * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "clash", "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, repeated and null ids, no text, no source."""
    rows = [(1, "a b c d e f", "s")] * 3 + [(1, "other words", None), (None, "a b c d e f", "s"), (None, None, None)]
    return spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)


def _components(sets: dict[int, set]) -> dict[int, int]:
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_all_pairs(docs, width):
    sets = {i: shingle_set(t, width) for i, t in enumerate(_texts())}
    want = _components(sets)
    got = near_duplicate_groups(docs, shingle_words=width).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), want[i], want[i] == i) for i in sets}


def test_near_duplicates_in_a_dense_group_match_all_pairs(spark):
    """Texts on one template share three quarters of their shingles; few are close enough to be linked."""
    rnd = random.Random(5)
    template = ["t%d" % i for i in range(240)]
    texts = []
    for i in range(500):
        own = ["o%d_%d" % (i, j) for j in range(36)]
        texts.append(own)
        if i % 5 == 0:
            texts.append(own[:rnd.randint(12, 16)] + ["p%d_%d" % (i, j) for j in range(22)])
    rnd.shuffle(texts)
    texts = [" ".join(template + own) for own in texts]
    sets = [shingle_set(t, 5) for t in texts]
    want = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                want = [min(want[a], want[b]) if x in (want[a], want[b]) else x for x in want]
    assert 20 < len(want) - len(set(want)) < 110
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == want


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicate_groups(odd).collect()
    assert len(rows) == 6 and {r.component_id for r in rows if r.doc_id == 1} == {1}
    assert not any(r.kept for r in rows if r.doc_id is None)
    assert near_duplicate_groups(odd.limit(0)).count() == 0


def _removed(texts: list, length: int) -> list[tuple]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [12, 35])
def test_repeated_passages_match_counted_windows(docs, length):
    got = remove_repeated_passages(docs, length=length).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _removed(_texts(), length)


def test_crowded_anchor_is_counted_exactly(docs, monkeypatch):
    monkeypatch.setattr("ridecast.llm.repeated_passages.SHARD", 1)
    got = remove_repeated_passages(docs, length=12).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _removed(_texts(), 12)


def test_repeated_passages_of_odd_rows(odd):
    assert remove_repeated_passages(odd, length=10).agg(F.sum("n_removed")).first()[0] == 0
    assert remove_repeated_passages(odd.limit(0)).count() == 0


def test_leaks_are_found_with_edits_and_clean_texts_kept(spark, odd):
    rnd = random.Random(9)
    words = ["w%d" % i for i in range(200)]
    item = rnd.choices(words, k=30)
    edited = item[:7] + ["new"] + item[8:20] + item[21:]
    rows = [(0, " ".join(rnd.choices(words, k=80))), (1, " ".join(words[:40] + item + words[:9])),
            (2, " ".join(edited).upper()), (3, " ".join(item[:15])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    assert {tuple(r) for r in benchmark_leaks(docs, items).collect()} == {(1, 7, 0, 70), (2, 7, 2, 29)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {0, 3, 4, 5}
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert without_leaks(odd, items).count() == 6


def _least_edits(item, words):
    """Least edit distance of an item to any part of a text, by the textbook table."""
    row = [0] * (len(words) + 1)
    for i, mine in enumerate(item):
        new = [i + 1]
        for j, word in enumerate(words):
            new.append(min(row[j] + (mine != word), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_short_items_are_found_wherever_they_are_near_enough(spark):
    rnd = random.Random(4)
    words = ["w%d" % i for i in range(4)]
    items = [rnd.choices(words, k=rnd.randint(3, 11)) for _ in range(60)]
    texts = [rnd.choices(words, k=rnd.randint(0, 60)) for _ in range(80)] + [["x"] + items[0] + ["y"] * 9]
    expected = {(d, i, _least_edits(item, text)) for d, text in enumerate(texts) for i, item in enumerate(items)
                if len(item) >= 5 and _least_edits(item, text) <= len(item) // 5}
    got = benchmark_leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"),
                          spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in got.collect()} == expected and len(expected) > 100


def test_leak_at_the_end_of_a_very_long_text(spark):
    rnd = random.Random(6)
    filler = " ".join(rnd.choices(["w%d" % i for i in range(500)], k=600_000))
    items = spark.createDataFrame([(1, "one two three four five six seven"), (2, " ".join("q%d" % i for i in range(20)))],
                                  "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"{filler} one two three four five six seven " + " ".join("q%d" % i for i in range(20)))],
                                 "doc_id bigint, text string")
    assert {tuple(r)[:3] for r in benchmark_leaks(docs, items).collect()} == {(1, 1, 0), (1, 2, 0)}
    assert benchmark_leaks(docs.limit(0), items).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(docs, odd):
    rows = shard_documents(docs.where("doc_id not in (87, 88)"), shards=4).collect()
    texts = {i: (t or "").encode() for i, t in enumerate(_texts())}
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)
    home = {}
    for r in rows:
        assert home.setdefault(texts[r.doc_id], r.shard) == r.shard
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(odd).count() == 6 and shard_documents(odd.limit(0)).count() == 0


def test_mixture_meets_targets(spark, odd):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice([None, "a", "b", "b", "b", "c"])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixture(docs, shards=5).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r.size
        assert r.taken == r.size * len(r.uses) <= 2 * r.size and all(0 <= u.shard < 5 for u in r.uses)
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    want, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if 2 * sizes[s] <= rate * weight[s]}
        want |= {s: 2 * sizes[s] if s in full else rate * weight[s] for s in full or open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=3)
    assert mixed_rows(docs, shards=5).count() == sum(len(r.uses) for r in got)
    assert {tuple(r)[:5] for r in mixture(docs, shards=5).collect()} == {tuple(r)[:5] for r in got}
    assert mixture(odd).count() == 6 and mixture(odd.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark, odd):
    rnd = random.Random(6)
    words = {"en": "the of and that which with from".split(), "de": "der und nicht eine auch über".split(),
             "fr": "les une dans être pour avec".split(), "es": "los una para esto señor donde".split()}
    rows = [(" ".join(rnd.choices(words[lang], k=20)), lang, lang if i % 3 else None)
            for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows, "text string, truth string, lang string")
    got = identify_languages(docs, declared=F.col("lang")).where("lang is null").collect()
    assert len(got) == 160 and all(r.identified.language == r.truth for r in got)
    none = identify_languages(odd.select("text", "source"), host=F.col("source")).where("text is null").first()
    assert none.identified.language is None
    assert identify_languages(odd.limit(0)).columns == [*odd.columns, "identified"]


def test_near_duplicates_do_not_depend_on_the_number_of_partitions(spark):
    """Pairs barely above the threshold, with fewer and with far more partitions than rows."""
    rnd = random.Random(12)
    rows = []
    for i in range(60):
        words = [f"v{rnd.randrange(10**6)}" for _ in range(80)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:66]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = {i: shingle_set(text, 5) for i, text in rows}
    expected, before = _components(sets), spark.conf.get("spark.sql.shuffle.partitions")
    assert len(set(expected.values())) == 60
    try:
        for partitions in (before, "400"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
            assert got == expected, partitions
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
