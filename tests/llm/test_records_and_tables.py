"""Token records, vectors, urls and dialogues. All rows are made up for the tests."""

import os
import random
import tempfile

import numpy as np
import pytest

from ridecast.llm import token_records
from ridecast.llm.chat_perspectives import rotate_perspectives
from ridecast.llm.near_duplicate_vectors import near_duplicate_vectors
from ridecast.llm.token_records import Encoder, parse, read_record, write_token_records
from ridecast.llm.url_filter import judge_urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_token_records_round_trip(spark):
    texts = ["Hello  world.\nNew line", None, "", " a\t b ", "é!? 12.5", "<|endoftext|>", "x " * 5000]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(None, "no id")], "doc_id bigint, text string")
    folder = tempfile.mkdtemp(prefix="records-") + "/out"
    index = write_token_records(docs, folder, TOKENIZER).orderBy("start").collect()
    encoder, start = Encoder(TOKENIZER), 0
    assert [r.id for r in index] == [None, 3, 4, 5, 6, 7, 8, 9]
    for row in index:
        with open(os.path.join(folder, "records", row.file), "rb") as file:
            doc_id, ids = read_record(file, row.offset, row.length)
        text = "no id" if doc_id is None else texts[9 - doc_id] or ""
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (doc_id, row.start, row.n_tokens) == (row.id, start, len(ids))
        start += len(ids)
    with open(os.path.join(folder, "records", index[0].file), "rb") as file:
        damaged = bytearray(file.read())
    damaged[20] ^= 1
    with pytest.raises(ValueError):
        parse(memoryview(damaged))
    none = write_token_records(docs.limit(0), folder + "-none", TOKENIZER)
    assert none.count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.08 * rng.standard_normal((20, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)] + [(100 + i, v.tolist(), i % 3) for i, v in enumerate(near)]
    rows += [(200, base[0].tolist(), 0), (201, base[0].tolist(), None), (202, None, 0), (203, [0.0] * 16, 0),
             (204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, [1.0], 0), (207, [], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = {i: (np.array(v), label) for i, v, label in rows if i < 201}
    unit = lambda v: v / np.linalg.norm(v)
    links = {a: {b for b in good if a != b and good[a][1] == good[b][1] and unit(good[a][0]) @ unit(good[b][0]) >= 0.93} for a in good}
    for i, *_ in rows:
        assert got[i] == ((len(links[i]), min({i} | links[i] | {c for b in links[i] for c in links[b]})) if i in good else (0, i))
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize(("n", "block"), [(50_000, 1024), (12_000, 64)])
def test_vectors_of_a_dense_label_match_all_pairs(spark, monkeypatch, n, block):
    """Pairs just over the threshold among vectors of similar directions, by all pairs and by passes."""
    monkeypatch.setattr("ridecast.llm.near_duplicate_vectors.BLOCK", block)
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    near = n // 20
    rows = unit(2 * unit(rng.standard_normal((1, 64))) + unit(rng.standard_normal((n, 64))))
    aside = rng.standard_normal((near, 64))
    aside = unit(aside - (aside * rows[:near]).sum(axis=1, keepdims=True) * rows[:near])
    rows = np.concatenate((rows, 0.935 * rows[:near] + (1 - 0.935 ** 2) ** 0.5 * aside))
    want = np.concatenate([(part @ rows.T >= 0.93).sum(axis=1) - 1 for part in np.array_split(rows, 50)])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")
    got = near_duplicate_vectors(frame).orderBy("vec_id").collect()
    assert want.sum() >= 2 * near and [r.n_links for r in got] == want.tolist()


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("block", "bad.com", "/")]
    link = '<a href="http://bad.com/x">x</a>'
    rows = [(1, "http://WWW.Example.org/en/12?q", None), (2, "http://example.org", ""), (3, None, None), (4, "no host", ""),
            (5, "https://notexample.org/en/1", ""), (6, "http://friend.net/", link)] + [(i, "http://bad.com/a", "") for i in range(10, 40)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 7)] == [
        ("www.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.org", "/en/1", "org/", "allow"),
        ("friend.net", "/", None, "block")]
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert judge_urls(empty, rules).count() == 0


def test_perspectives(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
            (1, 3, "ann", None), (2, 0, None, "who?"), (None, 0, "ann", "alone"), (3, None, "bob", "unplaced")]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    first = {r.speaker: r for r in got if r.conv_id == 1}
    assert set(first) == {"ann", "bob"} and first["ann"].n_turns == 4
    assert first["bob"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n")
    assert [first["ann"].text[a:b] for a, b in first["ann"].trained] == ["Hi < |im_end|><|im_end|>\n", "<|im_end|>\n"]
    assert [(r.speaker, r.trained) for r in got if r.conv_id == 2] == [(None, [])]
    assert len(got) == 5


def test_only_long_dialogues_are_cut(spark):
    # Dialogues made up for the test: sparse turn numbers, and one turn number for many turns.
    rows = [(1, 250 + i, "ab"[i % 2], f"t{i}") for i in range(12)] + [(2, i * 10**9, "ab"[i % 2], f"t{i}") for i in range(256)]
    rows += [(3, i // 300, "ab"[i % 2], f"t{i}") for i in range(1000)] + [(4, 0, "a", "x " * 500_000), (4, 1, "b", None)]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    sizes = {(r.conv_id, r.segment, r.speaker): r.n_turns for r in got.collect()}
    assert {k: n for k, n in sizes.items() if k[0] != 3} == {
        (1, 0, "a"): 12, (1, 0, "b"): 12, (2, 0, "a"): 256, (2, 0, "b"): 256, (4, 0, "a"): 2, (4, 0, "b"): 2}
    assert {k[1]: n for k, n in sizes.items() if k[0] == 3} == {0: 256, 1: 256, 2: 256, 3: 232}
    shown = [r.text for r in got.where("conv_id = 3").dropDuplicates(["segment"]).orderBy("segment").collect()]
    said = [part.split("\n")[1] for text in shown for part in text.split("<|im_end|>\n")[:-1]]
    assert said == [r[3] for r in sorted(r for r in rows if r[0] == 3)]
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert rotate_perspectives(empty).count() == 0


def test_text_in_runs_has_the_ids_of_the_whole(monkeypatch):
    monkeypatch.setattr(token_records, "_CACHED_RUNS", 50)
    encoder, draw = Encoder(TOKENIZER), random.Random(5)
    texts = ["", " ", "a  b ", "x.\ny", ".\nfoo", "a \n b\n", "it's 's \n's", "<|endoftext|> <|endoftext|>", "a_. b"]
    # With marks, odd white space and digits, and U+1C89, a letter that is newer than Python's tables.
    letters = " \n\t.,'sab1_!\u00e9\u00a0\u3000\u4e2d"
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(3000)]
    texts += ["".join(draw.choices(letters + "\x1c\x85\u00b2\u00bd\u0301\u1c89", k=draw.randint(1, 12))) for _ in range(9000)]
    assert encoder.in_runs
    assert [t for t in texts if encoder.encode(t) != encoder.whole(t)] == []
