"""Ranked search of words in texts: bit-sliced signatures bound every score, exact scores decide."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.decontamination import item_blocks
from tessera.llm.shingles import mix

_HASHES = 3  # bits that a term sets in a signature
_BITS_A_TERM = 10
_BLOCK_DOCS = 1024
_BLOCK_BITS = 2 ** 27
_HELD = 48_000_000  # bytes of text that a task holds before it closes its largest block
_TERMS = 4096  # terms whose bitmaps are added up together
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of terms."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slots(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits (hash function, term) of terms that occur 2**level times or more; ``width`` is a power of two."""
    own = mix(keys + np.uint64(level))
    step = own >> np.uint64(32) | np.uint64(1)
    return ((own + np.arange(_HASHES, dtype=np.uint64)[:, None] * step) & np.uint64(width - 1)).astype(np.int64)


class Queries:
    """A block of items: their terms, each with its weight in each item."""

    def __init__(self, items: list[tuple[int, str]]):
        counts = [(item, Counter(terms(text.encode("utf-8", "replace")))) for item, text in items]
        self.terms = sorted(set().union(*(c for _, c in counts)))
        place = {t: k for k, t in enumerate(self.terms)}
        self.place = place
        self.hashes = hashes(self.terms)
        self.items = [(item, np.array([place[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for item, c in counts if c]

    def weigh(self, n_docs: int, n_terms: int, frequency: list[int]) -> None:
        """Set the corpus statistics: documents and terms in all, and the documents that hold each term."""
        self.n_docs, self.n_terms = n_docs, n_terms
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency], np.int64)
        self.items = [(item, places, repeats * weight[places]) for item, places, repeats in self.items]

    def length_part(self, n: int) -> int:
        """How much a document of ``n`` terms damps repeated terms: 100 at the mean length."""
        return 75 + 25 * n * self.n_docs // self.n_terms


def saturation(count: int | np.ndarray, part: int | np.ndarray):
    """The worth of ``count`` occurrences in a document with that length part, up to a million."""
    return 1_000_000_000 * count // (1000 * count + 12 * part)


class Best:
    """The best documents of each item so far: higher scores first, then lower ids, null ids last."""

    def __init__(self, top: int):
        self.top = top
        self.found: dict[int, list[tuple[int, bool, int]]] = {}

    def least(self, item: int) -> int:
        """The score that a document needs to be among the best."""
        held = self.found.get(item, ())
        return held[-1][0] if len(held) == self.top else 1

    def add(self, item: int, score: int, doc_id: int | None) -> None:
        """Offer one document."""
        if score >= self.least(item):
            rows = [*self.found.get(item, ()), (score, doc_id is not None, -(doc_id or 0))]
            self.found[item] = sorted(rows, reverse=True)[:self.top]


class Block:
    """Documents with about as many terms, and their signatures by bit: one bitmap of documents for each."""

    def __init__(self, width: int):
        self.width, self.docs, self.marks, self.size = width, [], [], 0

    def full(self) -> bool:
        """Whether the block holds as many documents as it should."""
        return len(self.docs) >= min(_BLOCK_DOCS, max(8, _BLOCK_BITS // self.width))

    def add(self, doc_id: int | None, text: bytes, n: int, marks: list[np.ndarray]) -> None:
        """Take in a document with the signature bits of its terms at each level."""
        self.docs.append((doc_id, text, n))
        self.marks.append(marks)
        self.size += len(text) + sum(m.nbytes for m in marks)

    def search(self, queries: Queries, best: Best) -> None:
        """Score each document that the signatures don't rule out.

        A term's bits are all set in the signature of every document that holds it, so the documents in all of
        its bitmaps include the true ones.  Terms leave further bits for 2, 4, 8 ... occurrences, which bound
        how often a document has them."""
        slices = np.zeros((self.width, -(-len(self.docs) // 8)), np.uint8)
        for k, marks in enumerate(self.marks):
            for bits in marks:
                slices[bits, k >> 3] |= np.uint8(1 << (k & 7))
        parts = [queries.length_part(n) for _, _, n in self.docs]
        steps, before, present = [], 0, []
        for level in range(max(map(len, self.marks))):
            most = np.array([saturation(2 ** (level + 1) - 1, p) for p in parts], np.int64)
            steps.append(most - before)
            before = most
            rows = np.bitwise_and.reduce(slices[slots(queries.hashes, level, self.width)], axis=0)
            present.append((rows, rows.any(axis=1)))
        counts: dict[int, dict[int, int]] = {}
        for item, places, weights in queries.items:
            bound = np.zeros(len(self.docs), np.int64)
            for start in range(0, len(places), _TERMS):
                some = slice(start, start + _TERMS)
                for step, (rows, alive) in zip(steps, present):
                    held = np.flatnonzero(alive[places[some]]) + start
                    bits = np.unpackbits(rows[places[held]], axis=1, count=len(self.docs), bitorder="little")
                    bound += step * (weights[held].astype(float) @ bits.astype(float)).astype(np.int64)  # whole numbers under 2**53
            order = np.flatnonzero(bound >= best.least(item))
            for k in order[np.argsort(-bound[order], kind="stable")].tolist():
                if bound[k] < best.least(item):
                    break
                if k not in counts:
                    held = Counter(terms(self.docs[k][1]))
                    counts[k] = {queries.place[t]: held[t] for t in held.keys() & queries.place.keys()}
                own = counts[k]
                score = sum(w * saturation(own[p], parts[k]) for p, w in zip(places.tolist(), weights.tolist()) if p in own)
                best.add(item, score, self.docs[k][0])


def corpus_statistics(rows: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, list[int]]:
    """Documents with a term, terms in all, and the documents that hold each term of the vocabulary."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: k for k, term in enumerate(shared.value, 2)}
        known, docs, total, found = set(place), 0, 0, Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = terms(text or b"")
                docs, total = docs + bool(words), total + len(words)
                found.update(known & set(words))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1, *map(place.get, found)], pa.int32()), pa.array([docs, total, *found.values()], pa.int64())], ["place", "n"])

    found = dict(map(tuple, rows.mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n")).collect()))
    n_docs, n_terms, *frequency = (found.get(k, 0) for k in range(len(vocabulary) + 2))
    return n_docs, n_terms, frequency


def best_in_task(rows: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each item among those of each task."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, best, blocks = shared.value, Best(top), {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                counts = Counter(terms(text or b""))
                if not counts:
                    continue
                keys, often = hashes(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
                levels = [keys[often >= 2 ** k] for k in range(int(often.max()).bit_length())]
                width = max(64, 1 << (_BITS_A_TERM * sum(map(len, levels)) - 1).bit_length())
                block = blocks.setdefault(width, Block(width))
                block.add(doc_id, text, int(often.sum()), [slots(some, k, width).ravel().astype(np.int32 if width < 2 ** 31 else np.int64) for k, some in enumerate(levels)])
                if not block.full() and sum(b.size for b in blocks.values()) > _HELD:
                    block = max(blocks.values(), key=lambda b: b.size)
                elif not block.full():
                    continue
                blocks.pop(block.width).search(own, best)
        for block in blocks.values():
            block.search(own, best)
        found = [(item, -minus if known else None, score) for item, rows in best.found.items() for score, known, minus in rows]
        item_ids, doc_ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item_ids, pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return rows.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20, characters: int = 1_000_000) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each row of
    ``items`` (item_id, text), best first, and equal scores by ascending doc_id.

    A document scores for each term that it shares with the item: rare terms more than frequent ones, repeated
    ones with falling returns, which fall sooner in long documents.  Repeats within the item count.
    All arithmetic is on integers, so scores don't depend on how the documents are spread.

    The items are a query set: they go to the tasks in blocks of ``characters``, each block held against all
    documents.  A task keeps no more than its best documents for each item, and only those are shuffled.

    Null and empty texts, and those without a letter or digit, match nothing and don't count as documents.
    Documents with a null id rank after others of the same score; repeated documents each take a rank.
    Items without an id are skipped; of rows that share an id the least text counts.  Other columns are
    ignored.  No documents or no items: an empty result."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    single = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(single, characters):
        queries = Queries(block)
        n_docs, n_terms, frequency = corpus_statistics(rows, queries.terms)
        if n_docs and queries.items:
            queries.weigh(n_docs, n_terms, frequency)
            found = found.union(best_in_task(rows, queries, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
