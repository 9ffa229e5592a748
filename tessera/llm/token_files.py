"""Token ids on disk: frequency-ranked ids in whole bytes, with their lengths in separate control bytes."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_HELD = 48_000_000  # bytes of words and their ids that a worker remembers, in each of two tables
_ENTRY = 150  # bytes that an entry takes besides
_MARKS = ".,;:!?|#$%&*()"
_BLOCK = 2_000_000  # ids in a block of a file, more only when one document has more
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # bytes of four values, by control byte
_FILE = "first_doc long, null_ids long, doc_ids binary, doc_lengths binary, n_ids long, ranks binary, control binary, data binary"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Values under 2**32 as (control, data): two bits for the length of each value, then 1 to 4 bytes,
    the lowest first."""
    values = values.astype("<u4")
    length = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = length - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of :func:`pack`; a table gives the four lengths that each control byte stands for."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class WordIds(dict):
    """Maps words to their packed ids under a tokenizer that never joins characters across white space.

    Sentence marks around a word are tokens of their own, so only the distinct cores of new words go
    through the tokenizer."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core a task of its own
        self.tokenizer = Tokenizer.from_file(path)
        self.cores: dict[str, bytes] = {"": b""}
        self.size = self.core_size = 0

    def _encode(self, words: set[str]) -> None:
        if self.core_size > _HELD:
            self.cores, self.core_size = {"": b""}, 0
        new = [w for w in words if w not in self.cores]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.cores[word] = ids = np.array(found.ids, "<u4").tobytes()
            self.core_size += len(word) + len(ids) + _ENTRY

    def learn(self, words: set[str]) -> None:
        """Encode the words of a batch that are not known yet."""
        if self.size > _HELD:
            self.clear()
            self.size = 0
        new = [w for w in words if w not in self]
        parts = []
        for word in new:
            core = word.strip(_MARKS)
            if core != word and core[:1].isalpha() and core[-1:].lower()[-1:].isalpha():
                at = word.index(core)
                parts.append((word[:at], core, word[at + len(core):]))
            else:
                parts.append(("", word, ""))
        self._encode(set().union(*parts))
        cores = self.cores
        for word, (before, core, after) in zip(new, parts):
            self[word] = ids = cores[before] + cores[core] + cores[after]
            self.size += len(word) + len(ids) + _ENTRY


def split_words(text: str) -> list[str]:
    """The words between ASCII white space; A-Z in lower case, unless the text may spell a special token."""
    raw = text.encode("utf-8", "replace")
    return b" ".join((raw if b"<|" in raw else raw.lower()).split()).decode("utf-8").split(" ")


@cache
def word_ids(path: str) -> WordIds:
    """The word table for a tokenizer file, made once in each Python worker."""
    return WordIds(path)


def _block(doc_ids: list[int | None], texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    count = np.bincount(ids)
    found = np.argsort(-count, kind="stable")[:np.count_nonzero(count)].astype("<u4")
    rank = np.zeros(len(count), np.uint32)
    rank[found] = np.arange(len(found))
    control, data = pack(rank[ids])
    return {"first_doc": doc_ids[0], "null_ids": doc_ids.count(None), "doc_ids": np.array([d or 0 for d in doc_ids], "<i8").tobytes(), "doc_lengths": np.array([len(t) // 4 for t in texts], "<u8").tobytes(), "n_ids": len(ids), "ranks": found.tobytes(), "control": control, "data": data}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text) below ``path``, in the order of doc_id.

    ``tokenizer`` is a file of the tokenizers library whose pre-tokenizer splits at white space;
    ``end_id`` closes each document.  A file is a Parquet container of blocks.  A block holds the
    doc_ids and lengths of its documents, the ids that occur in it by falling frequency, and for each
    token its place in that list: one byte for the 256 most frequent ids, and rarely more than two.
    Spark commits whole files, so a lost task leaves nothing behind.

    Null texts are empty documents, one end id long.  Documents with a null doc_id come first; repeated
    ids stay side by side, by their text."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                words = [split_words(t) for t in part["text"]]
                own.learn(set().union(*words))
                for doc_id, found in zip(part["doc_id"], words):
                    doc_ids.append(None if doc_id is None else int(doc_id))
                    texts.append(b"".join(map(own.__getitem__, found)) + end)
                    size += len(texts[-1]) // 4
                    if size >= _BLOCK:
                        yield pd.DataFrame([_block(doc_ids, texts)], dtype=object)
                        doc_ids, texts, size = [], [], 0
        if texts:
            yield pd.DataFrame([_block(doc_ids, texts)], dtype=object)

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    # as text, because pandas rounds whole numbers beside a null
    ordered.select(F.col("id").cast("string").alias("doc_id"), "text").mapInPandas(encode, _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of :func:`write_token_files`: (doc_id, start, ids), where ``start`` counts the
    ids of all documents before and ``ids`` holds packed little-endian 32-bit integers.

    The first ids of the blocks are summed up and sent to all tasks: some 30 bytes for each block of
    two million ids, which is under 400 MB for 100 TB of text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (SimpleNamespace(**row) for row in batch.to_pylist()):
                ids = np.frombuffer(block.ranks, "<u4")[unpack(block.control, block.data, block.n_ids)]
                ends = np.cumsum(np.frombuffer(block.doc_lengths, "<u8")).astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = pa.array(np.frombuffer(block.doc_ids, "<i8"), mask=np.arange(len(starts)) < block.null_ids)
                for k in range(0, len(doc_ids), 2000):
                    part = [ids[a:b].tobytes() for a, b in zip(starts[k:k + 2000], ends[k:k + 2000])]
                    yield pa.RecordBatch.from_arrays([doc_ids[k:k + 2000], pa.array(block.start + starts[k:k + 2000]), pa.array(part, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(_FILE).parquet(path)
    place = F.struct(F.coalesce("first_doc", F.lit(0)), F.xxhash64("doc_ids", "doc_lengths", "control"))
    sizes = blocks.select(place.alias("place"), "first_doc", "n_ids", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"))
    order = Window.orderBy("first_doc", "file", "row").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("place", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("start"))
    return blocks.withColumn("place", place).join(F.broadcast(starts), "place").drop("place").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read back from token files."""
    return documents.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
