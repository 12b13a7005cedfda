"""Token ids as length-delimited binary records, with an offset index.

Every document is one record (all numbers little-endian)::

    uint64 length of the payload | uint32 masked CRC-32 of these 8 bytes
    payload: int64 document id | uint8 1 if the id is null | uint8 bytes per token id | token ids
    uint32 masked CRC-32 of the payload | newline

The files are written and committed by Spark's text writer, so a lost executor or a
repeated task leaves no partial file, on any file system that Spark can write to.
Files in name order hold ascending document ids. The index, a Parquet table beside
them, has file and offset of each record for reads in shuffled order.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.graph import use_small_batches
from ridecast.session import new_output_dir
from ridecast.sources.tables import table_path

FILE_BYTES = 32 << 20
_HEAD, _NAME = struct.Struct("<QI"), struct.Struct("<qBB")
_CACHED_RUNS = 250_000
#: White space as tokenizers see it; Python's ``\s`` has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words, closings such as 's, marks and white space. Byte-level vocabularies never join two of these.
_RUNS = re.compile(rf" ?[^\W_]+|'[^\W_]+| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies write these bytes, in ascending order, as the characters from 256 on.
_LEVEL = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _SHOWN)}


class Encoder:
    """Token ids of texts as bytes, by a ``tokenizers`` file.

    For byte-level vocabularies with the usual split pattern a text is encoded in runs
    that they never join, and a run that was met before is looked up. When the table of
    runs is full it becomes the older one, from which those that are met again move on.
    Other vocabularies encode whole texts, and so do texts with characters that are newer
    than Python's tables, as these may be letters.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.in_runs = (self.tokenizer.normalizer is None and isinstance(self.model, models.BPE)
                        and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                        and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.in_runs:
            return self.whole(text)
        runs = _RUNS.findall(text)
        if len(self.known) >= _CACHED_RUNS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, runs))
        if None in found:
            if not self._learn({run for run, ids in zip(runs, found) if ids is None}):
                return self.whole(text)
            found = map(self.known.__getitem__, runs)
        return b"".join(found)

    def _learn(self, new: set[str]) -> bool:
        """Look up or encode runs; False if one has a character of unknown kind."""
        known, older, tokenize = self.known, self.older, self.model.tokenize
        for run in new:
            if run in older:
                known[run] = older[run]
            elif (run[1:] if run[0] == " " else run).isalpha():
                shown = (run.replace(" ", "\u0120") if run.isascii()
                         else run.encode().decode("latin-1").translate(_LEVEL))
                known[run] = np.array([token.id for token in tokenize(shown)], self.dtype).tobytes()
            elif any(unicodedata.category(char) == "Cn" for char in run):
                return False
            else:
                known[run] = self.whole(run)
        return True


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so pieces that one has met serve the next."""
    return Encoder(path)


def masked_crc(data: bytes) -> int:
    """A rotated CRC-32 plus a constant, so that checksums of checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record without its closing newline, which the text writer adds."""
    payload = _NAME.pack(doc_id or 0, doc_id is None, width) + ids
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def parse(data: memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the record at ``offset``; ValueError if it is damaged."""
    length, check = _HEAD.unpack_from(data, offset)
    if masked_crc(data[offset:offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    begin = offset + _HEAD.size
    payload = data[begin:begin + length]
    if len(payload) < length or masked_crc(payload) != struct.unpack_from("<I", data, begin + length)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, no_id, width = _NAME.unpack_from(payload)
    return None if no_id else doc_id, np.frombuffer(payload, f"<u{width}", offset=_NAME.size), begin + length + 5


def read_record(file: BinaryIO, offset: int, length: int) -> tuple[int | None, np.ndarray]:
    """One record of an open file, by the offset and length that the index has."""
    file.seek(offset)
    return parse(memoryview(file.read(length)))[:2]


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        for batch in batches:
            frames, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                frames.append(frame(doc_id.as_py(), encoder.encode(text.as_py() or "") + end, encoder.width))
                size += len(frames[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["record"])
                    frames, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["record"])
    return run


INDEX = "id bigint, file string, offset bigint, length bigint, first bigint, n_tokens bigint, ids_crc32 bigint"


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, offset, first, rows = memoryview(content.as_buffer()), 0, 0, []
            name = os.path.basename(path.as_py())
            while offset < len(data):
                doc_id, ids, end = parse(data, offset)
                rows.append((doc_id, name, offset, end - offset, first, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                offset, first = end, first + len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    ["id", "file", "offset", "length", "first", "n_tokens", "ids_crc32"])


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                        id_col: str = "doc_id", text_col: str = "text", order: Column | None = None) -> DataFrame:
    """Write all documents' token ids to ``folder`` and return the index read back from it.

    ``folder`` must not exist yet; it gets ``records`` and ``index``. Each document's
    ids end with ``end_id``; null and empty texts have only that. Documents stand in the
    order of ``order``, by default their ids; ties in text order, nulls first. The index has, besides
    the columns of ``INDEX``, ``start``: the number of ids in all earlier records. It is
    made from the files, with all checksums tested. Other columns are not written.
    ``tokenizer_path`` must be readable on every executor.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
                      (F.col(id_col).cast("bigint") if order is None else order).alias("place"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    records, index = f"{folder}/records", f"{folder}/index"
    (own.repartitionByRange(1 + size // FILE_BYTES, "place").sortWithinPartitions("place", "text")
     .mapInArrow(_encode(tokenizer_path, end_id), "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\n").text(records))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(records)
    files.select("path", "content").mapInArrow(_list_records, INDEX).write.parquet(index)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder, with the number of ids before each record."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return index.join(files, "file").withColumn("start", F.col("earlier") + F.col("first")).drop("earlier")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary records; where each document lies in them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_records(spark.read.parquet(table_path(data_dir, "documents")),
                                new_output_dir(spark, "token-records"), tokenizer)
    return index.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length")
