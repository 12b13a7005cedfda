"""Align the tokens of two tokenizers and count which token ids stand for the same bytes.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group
ends; all tokens of a group are linked with each other. Over the whole corpus a pair of ids
is worth the number of documents that link it.

1. One pass encodes the texts. The ends of both sides are merged in pieces of equal work:
   a binary search on each diagonal of the merge finds where a piece starts on both sides,
   so pieces do not depend on each other and a long text is no larger task than many short
   ones. Pieces report the ends that both sides share, from which groups are put together
   across pieces.
2. Documents are stored in chunks, each with its distinct pairs. The pairs of all chunks
   are counted, and every chunk gets back the counts of its own pairs. So no task and no
   worker holds the pairs of the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.graph import use_small_batches
from ridecast.llm.token_records import Encoder
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

PIECE = 1 << 14
CHUNK_PAIRS = 1 << 20
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE_GROUP = 64
KNOWN_WORDS = 500_000

_LOOSE_SPACE = re.compile(r"\A | (?: |\Z)")


def _byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """Byte length and decimal digits of every token id of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.width = len(str(len(tokens))) + 1
        digits = np.array([str(i) for i in range(len(tokens))], f"S{self.width}")
        self.digits = digits.view(np.uint8).reshape(len(tokens), self.width)
        self.n_digits = (self.digits > 0).sum(axis=1)

    def written(self, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Digits of each id followed by its mark, padded with zero bytes."""
        out = self.digits[ids]
        out[np.arange(len(ids)), self.n_digits[ids]] = marks
        return out


class Pieces:
    """A ``sentencepiece`` model that adds a space before each text.

    Where no piece holds a space behind another character, words are encoded alone and looked
    up when they are met again. Texts with loose spaces are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        self.known: dict[str, bytes | None] = {}

    def _ids(self, text: str, ids: list[int]) -> bytes | None:
        same = b"".join(map(self.tokens.__getitem__, ids)) == (" " + text).encode()
        return np.array(ids, np.int32).tobytes() if same else None

    def encode(self, text: str) -> bytes | None:
        """Ids as 32-bit integers, or None if they don't give back the text."""
        if not self.by_word or _LOOSE_SPACE.search(text):
            return self._ids(text, self.model.encode(text))
        words = text.split(" ")
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, map(self._ids, new, self.model.encode(new, num_threads=1))))
        ids = list(map(self.known.__getitem__, words))
        return None if None in ids else b"".join(ids)


class Pair:
    """A byte-level ``tokenizers`` file and a ``sentencepiece`` model."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.encoder, self.pieces = Encoder(byte_path), Pieces(piece_path)
        letters = _byte_letters()
        vocabulary = {i: token for token, i in self.encoder.tokenizer.get_vocab().items()}
        self.a = Side([bytes(letters.get(c, 63) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)])
        self.b = Side(self.pieces.tokens)
        #: Byte-level vocabularies with every byte lose nothing unless they change the text first.
        self.exact = self.encoder.in_runs and letters.keys() <= set(vocabulary.values())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None if either doesn't give back the text."""
        b = self.pieces.encode(text) if text else None
        if b is None:
            return None
        a = np.frombuffer(self.encoder.encode(" " + text), self.encoder.dtype)
        if not self.exact and b"".join(map(self.a.tokens.__getitem__, a.tolist())) != (" " + text).encode():
            return None
        return a.astype(np.int64), np.frombuffer(b, np.int32).astype(np.int64)


@functools.lru_cache(maxsize=1)
def _pair(byte_path: str, piece_path: str) -> Pair:
    return Pair(byte_path, piece_path)


def merge_starts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge of two sorted arrays starts in both, and last their lengths.

    Every piece but the last takes ``piece`` elements, those of ``a`` first among equal ones.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        taken = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_], high[open_] = np.where(taken, middle + 1, low[open_]), np.where(taken, high[open_], middle)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both have; each array rises strictly."""
    starts_a, starts_b = merge_starts(a, b, piece)
    found = []
    for i, i_end, j, j_end in zip(starts_a, starts_a[1:], starts_b, starts_b[1:]):
        i = max(i - 1, 0)  # an equal pair may lie across the border
        own, other = a[i:i_end], b[j:j_end]
        if len(own) and len(other):
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            same = np.flatnonzero(own[at] == other)
            found.append((i + at[same], j + same))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none)


def _links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs (as ``a * n_b + b``) of one document's groups, and how often each is linked."""
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    links = sizes_a * sizes_b
    few = np.flatnonzero(links <= WIDE_GROUP)
    group = np.repeat(few, links[few])
    number = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    first_a, first_b = (ends_a - sizes_a)[group], (ends_b - sizes_b)[group]
    pairs = [a[first_a + number // sizes_b[group]] * n_b + b[first_b + number % sizes_b[group]]]
    counts = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > WIDE_GROUP):
        own, n_own = np.unique(a[ends_a[g] - sizes_a[g]:ends_a[g]], return_counts=True)
        other, n_other = np.unique(b[ends_b[g] - sizes_b[g]:ends_b[g]], return_counts=True)
        pairs.append((own[:, None] * n_b + other).ravel())
        counts.append((n_own[:, None] * n_other).ravel())
    if len(pairs) == 1:
        return np.unique(pairs[0], return_counts=True)
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return distinct, total


def _group_text(pair: Pair, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> bytes:
    """Groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    marks_a, marks_b = np.full(len(a), 44, np.uint8), np.full(len(b), 44, np.uint8)
    marks_a[ends_a - 1], marks_b[ends_b - 1] = 124, 59
    width = max(pair.a.width, pair.b.width)
    out = np.zeros((len(a) + len(b), width), np.uint8)
    # A token stands behind all earlier tokens of its side and the other side's of finished groups.
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    out[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a), :pair.a.width] = pair.a.written(a, marks_a)
    out[np.arange(len(b)) + np.repeat(ends_a, sizes_b), :pair.b.width] = pair.b.written(b, marks_b)
    return out.tobytes().translate(None, b"\0")[:-1]


#: Chunks are described by one row each; ``pairs`` and ``links`` belong to documents.
ALIGNED = pa.schema([("chunk", pa.int64()), ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                     ("n_pairs", pa.int64()), ("pairs", pa.binary()), ("links", pa.binary()),
                     ("n_chunk_pairs", pa.int64()), ("chunk_pairs", pa.binary()), ("chunk_docs", pa.binary())])
SUMS = "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs; with their count they can be read again."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def align_text(pair: Pair, text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Numbers of tokens, groups and links and the groups' digest; distinct pairs and how often each is linked."""
    ids = pair.encode(text or "")
    if ids is None:
        none = np.zeros(0, np.int64)
        return (0, 0, 0, 0, ""), none, none
    a, b = ids
    at_a, at_b = common_ends(np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b.sizes[b]))
    ends_a, ends_b = at_a + 1, at_b + 1
    pairs, links = _links(a, b, ends_a, ends_b, len(pair.b.tokens))
    digest = hashlib.sha256(_group_text(pair, a, b, ends_a, ends_b)).hexdigest()
    return (len(a), len(b), len(ends_a), int(links.sum()), digest), pairs, links


def _chunk(number: int, rows: list[tuple], pairs: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of one chunk; the first also has the chunk's distinct pairs and in how many documents each is."""
    distinct, docs = np.unique(np.concatenate(pairs), return_counts=True)
    own = [(len(distinct), _packed(distinct), _packed(docs))] + [(None, None, None)] * (len(rows) - 1)
    columns = zip(*((number, *row, *more) for row, more in zip(rows, own)))
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, ALIGNED)], schema=ALIGNED)


def _align(byte_path: str, piece_path: str):
    """Align each text and store the results in chunks of about ``CHUNK_PAIRS`` pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_path, piece_path)
        number, size = TaskContext.get().partitionId() << 32, 0
        rows: list[tuple] = []
        held: list[np.ndarray] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                numbers, pairs, links = align_text(pair, text.as_py())
                rows.append((doc_id.as_py(), *numbers, len(pairs), _packed(pairs), _packed(links)))
                held.append(pairs)
                size += len(pairs) + 20
                if size >= CHUNK_PAIRS:
                    yield _chunk(number, rows, held)
                    number, size, rows, held = number + 1, 0, [], []
        if rows:
            yield _chunk(number, rows, held)
    return run


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of each chunk."""
    for batch in batches:
        for number, n, pairs, docs in zip(*(column.to_pylist() for column in batch.columns)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, number)), pa.array(_unpacked(pairs, n)), pa.array(_unpacked(docs, n))],
                ["chunk", "pair", "docs"])


def _add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Each document's links that are the best of their first id, and the sum of all links' counts."""
    known = known.sort_by("pair")
    pair, count, best = (known.column(c).to_numpy() for c in ("pair", "count", "best"))
    n_best, count_sum = [], []
    for n, pairs, links in zip(*(docs.column(c).to_pylist() for c in ("n_pairs", "pairs", "links"))):
        at, links = np.searchsorted(pair, _unpacked(pairs, n)), _unpacked(links, n)
        n_best.append(int((links * best[at]).sum()))
        count_sum.append(int((links * count[at]).sum()))
    sums = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    names = [field.split()[0] for field in SUMS.split(", ")]
    return pa.table([sums[name] if name in sums else docs[name] for name in names], names)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Token alignment of every text, and the id pairs that it gives.

    The first table has a row per input row: ``id_col``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``, its numbers of tokens, groups and links; ``n_best``, links whose pair is in
    as many documents as any pair of its byte-level id; ``count_sum``, the documents of all
    links' pairs added up; ``groups_sha256`` of the groups as decimal ids. The second table
    has ``a``, ``b``, ``count`` (documents that link them) and ``best`` (1 or 0).

    ``byte_path`` is a byte-level ``tokenizers`` file and reads a space before each text, which
    the ``sentencepiece`` model at ``piece_path`` adds by itself; every executor must be able
    to read both. Texts that are null or empty, and those that a tokenizer doesn't give back
    byte by byte, have no tokens: zeros and an empty digest. Null and repeated ids are rows
    like others. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else f.type}" for f in ALIGNED)
    aligned = materialize(own.mapInArrow(_align(byte_path, piece_path), schema), "aligned-texts")
    listed = (aligned.where("n_chunk_pairs is not null").select("chunk", "n_chunk_pairs", "chunk_pairs", "chunk_docs")
              .mapInArrow(_list_pairs, "chunk bigint, pair bigint, docs bigint"))
    n_b = _vocabulary_size(piece_path)
    per_first = Window.partitionBy("a")  # at most one row for each id of the other side
    pairs = materialize(
        listed.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.expr(f"pair div {n_b}"))
        .withColumn("best", (F.col("count") == F.max("count").over(per_first)).cast("bigint")), "token-pairs")
    known = listed.join(pairs, "pair").select("chunk", "pair", "count", "best")
    sums = (aligned.drop("n_chunk_pairs", "chunk_pairs", "chunk_docs").groupBy("chunk")
            .cogroup(known.groupBy("chunk")).applyInArrow(_add_up, SUMS))
    return (sums.withColumnRenamed("id", id_col),
            pairs.select("a", F.expr(f"pair % {n_b}").alias("b"), "count", "best"))


def _vocabulary_size(piece_path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_path).get_piece_size()


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' alignment between a byte-level and a piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))[0]
