"""Finding benchmark items inside training documents by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_documents, match_documents
from tessera.llm.shingles import windows

WIDTH = 5
RADIUS = 23  # at similarity 0.8, 13 of 64 bits differ on average; this is three standard deviations more
_WORD = re.compile(r"\w+")
_BITS = np.arange(64, dtype=np.uint64)
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int).tolist()


def spoken(text: str | None) -> np.ndarray:
    """Hashes of the letters-and-digits words of a text in lower case, without punctuation."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def signs(shingles: np.ndarray) -> np.ndarray:
    """The 64 hash bits of each shingle as 1 and -1."""
    return np.where(shingles[:, None] >> _BITS & np.uint64(1), 1, -1)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash: one bit for each positive sum of signs."""
    return ((sums > 0) * (np.uint64(1) << _BITS)).sum(axis=1, dtype=np.uint64)


class ItemIndex:
    """Benchmark items by the blocks of their fingerprints.

    Fingerprints within ``RADIUS`` bits of each other agree in at least one of ``RADIUS + 1`` blocks, so
    looking up every block of a window finds all items within the radius."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = [(i, spoken(t)) for i, t in items]
        self.items = [(i, windows(h, WIDTH)) for i, h in hashes if len(h)]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *(s for _, s in self.items)]))
        self.prints = fingerprints(np.array([signs(s).sum(axis=0) for _, s in self.items]).reshape(-1, 64))
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        self.lengths: dict[int, set[int]] = defaultdict(set)
        for k, (_, shingles) in enumerate(self.items):
            for key in self.keys(len(shingles), int(self.prints[k])):
                self.blocks[key].append(k)
            for s in shingles.tolist():
                self.lengths[s].add(len(shingles))

    @staticmethod
    def keys(size: int, value: int) -> list[tuple[int, int, int]]:
        """The blocks of a fingerprint; only windows and items of one size meet."""
        return [(size, a, value >> a & (1 << b - a) - 1) for a, b in zip(_CUTS, _CUTS[1:])]

    @staticmethod
    def similarity(a: np.ndarray, b: np.ndarray) -> float:
        """Cosine of two texts' shingle counts, each weighted by one plus its logarithm."""
        (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        left, right = 1 + np.log(n), 1 + np.log(m)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        return float(left[i] @ right[j] / np.sqrt((left @ left) * (right @ right)))

    def search(self, text: str | None, least: float) -> dict[int, float]:
        """Items that some window of the text is similar to, each with its best similarity."""
        shingles = windows(spoken(text), WIDTH)
        if not len(shingles) or not len(self.known):
            return {}
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        shared = np.flatnonzero(self.known[place] == shingles)  # windows without any shared shingle have similarity 0
        if not len(shared):
            return {}
        found: dict[int, float] = {}
        starts: dict[int, set[int]] = defaultdict(set)
        for at in shared.tolist():
            for size in self.lengths[int(shingles[at])]:
                starts[size].update(range(max(0, at - size + 1), max(0, min(at, len(shingles) - size)) + 1))
        for size, places in starts.items():
            order = np.array(sorted(places))
            for begin in np.split(order, np.flatnonzero(np.diff(order) > size) + 1):
                first, last = int(begin[0]), min(len(shingles), int(begin[-1]) + size)
                total = np.vstack([np.zeros(64), np.cumsum(signs(shingles[first:last]), axis=0)])
                ends = np.minimum(begin + size, last)
                for at, value in zip(begin.tolist(), fingerprints(total[ends - first] - total[begin - first]).tolist()):
                    near = {k for key in self.keys(size, value) for k in self.blocks.get(key, ()) if (value ^ int(self.prints[k])).bit_count() <= RADIUS}
                    for k in near:
                        item, own = self.items[k]
                        if (score := self.similarity(shingles[at:at + size], own)) >= least:
                            found[item] = max(score, found.get(item, 0.0))
        return found


def item_blocks(items: DataFrame, characters: int) -> Iterator[list[tuple[int, str]]]:
    """The rows of (item_id, text) in lists of bounded size, so that the driver never holds them all."""
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").toLocalIterator():
        held.append(tuple(row))
        size += len(row[1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, characters: int = 16_000_000) -> DataFrame:
    """Return (doc_id, text_id, items, similarity) for every row of ``docs`` (doc_id, text).

    ``items`` lists, in order, the item_ids of ``items`` (item_id, text) that a window of the document
    repeats: a window has as many words as the item, and the cosine of their weighted five-word
    shingles is ``least`` or more.  ``similarity`` is the best of them, or 0.  Case and punctuation do
    not matter.  An item of fewer than five words is too short to tell a copy from chance: it is found
    only in a document that holds nothing else.  Neither depends on the other items.

    The items are a query set: they go to the tasks in blocks of ``characters``, and each block is held
    against all documents.  Windows that share no shingle with any item have similarity 0, so only the
    others get fingerprints; those within the radius are then compared exactly.

    Null or empty texts, on either side, match nothing; items without an id are skipped and repeated ones
    count once.  Repeated documents are judged alike; a null doc_id stays null.  Other columns are
    ignored.  No documents: an empty result.  ``text_id`` is Spark's xxhash64 of the text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in item_blocks(items, characters):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(block))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                hits = [index.search(t, least) for t in batch["text"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "items": [sorted(h) for h in hits], "similarity": [max(h.values(), default=0.0) for h in hits]})

        part = map_documents(rows, search, "doc_id long, text_id long, items array<long>, similarity double")
        found, single = (part, True) if found is None else (found.union(part), False)
    if found is None:
        return rows.select("doc_id", "text_id", F.array().cast("array<long>").alias("items"), F.lit(0.0).alias("similarity"))
    if single:
        return found
    merged = found.groupBy("doc_id", "text_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max("similarity").alias("similarity"))
    return rows.select(F.col("doc_id").alias("d"), F.col("text_id").alias("t")).join(merged, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("t") == F.col("text_id"))).drop("d", "t")


def without_benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item; all columns stay."""
    return match_documents(docs, benchmark_leaks(docs, items).where("size(items) > 0"), "left_anti")
