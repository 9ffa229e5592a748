"""How many tokens texts have under a byte-level tokenizer, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"  # Python counts four separators as white space, Unicode does not
_PIECE = re.compile(f"{_SPACE}*{_INK}+|{_SPACE}+")
_EDGE = re.compile(f"{_INK}(?={_SPACE})")
_MARKS = ".,;:!?)"
_BATCH = 4_000_000  # bytes of text that a task looks at together
_HELD = 24_000_000  # characters of pieces that a worker remembers


class PieceCounts(dict):
    """The number of tokens of each piece of text seen so far."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core a task of its own
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = 0

    def learn(self, pieces: set[str]) -> None:
        """Count the pieces that are not known yet, each distinct one once.

        Marks after a letter or digit begin tokens of their own, so they are counted apart."""
        new = pieces - self.keys()
        if self.size + sum(map(len, new)) > _HELD:
            self.clear()
            self.size, new = 0, pieces
        cores = {}
        for piece in new:
            core = piece.rstrip(_MARKS)
            cores[piece] = core if core[-1:].isalnum() and core[-1:] < "ɐ" else piece
        parts = {*cores.values(), *(p[len(c):] for p, c in cores.items())} - self.keys()
        order = list(parts)
        for text, found in zip(order, self.tokenizer.encode_batch_fast(order, add_special_tokens=False)):
            self[text] = len(found)
        for piece, core in cores.items():
            if core != piece:
                self[piece] = self[core] + self[piece[len(core):]]
        self.size += sum(map(len, new | parts))


@cache
def piece_counts(path: str) -> PieceCounts:
    """The table of a tokenizer file, made once in each Python worker."""
    return PieceCounts(path)


def byte_batches(batches: Iterator[pa.RecordBatch], size: int = _BATCH) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part has about ``size`` bytes of text, or a single longer one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def segments(text: str, size: int = _BATCH) -> Iterator[str]:
    """Cut a text into parts of ``size`` characters or a little more, each ending between a word and white space."""
    start = 0
    while len(text) - start > size and (edge := _EDGE.search(text, start + size - 1)):
        yield text[start:edge.end()]
        start = edge.end()
    yield text[start:]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is a file of the tokenizers library with a byte-level pre-tokenizer, which never joins a
    character to white space behind it.  Texts are therefore cut there without changing the count, and
    each distinct piece of a batch is encoded once.  Batches hold about the same number of bytes; a longer
    text is worked through in segments.  Begin and end ids are not counted; a special token spelled in a
    text counts as the library has it by default: one token.  ``over_limit`` tells more than ``limit``.

    Null texts are empty and have no tokens.  Null and repeated ids keep their rows; other columns are
    ignored.  No documents: an empty result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_counts(tokenizer)
        for batch in byte_batches(batches):
            totals, short = [0] * len(batch), []
            for row, text in enumerate(batch["text"].to_pylist()):
                if text and len(text) > _BATCH:
                    for part in segments(text):
                        pieces = _PIECE.findall(part)
                        known.learn(set(pieces))
                        totals[row] += sum(map(known.__getitem__, pieces))
                elif text:
                    short.append((row, _PIECE.findall(text)))
            known.learn(set().union(*(pieces for _, pieces in short)))
            for row, pieces in short:
                totals[row] = sum(map(known.__getitem__, pieces))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
