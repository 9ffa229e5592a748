"""Fuzzy removal of repeated lines: MinHash bands, exact verification, one line per component."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import char_shingles, mix, windows
from tessera.llm.similar import in_blocks, verified_links
from tessera.operators.joins import bounded_broadcast


class Scheme(NamedTuple):
    """Lines of up to ``longest`` characters by shingles of ``width``, in ``bands`` keys of ``rows`` hashes each."""

    width: int
    bands: int
    rows: int
    longest: float


# One changed character touches ``width`` shingles, which is too many of a short line's eight-character ones.
# At similarity 0.8 the bands miss one pair in 97,000 and one in 12,000; the rows keep unrelated lines apart.
SCHEMES = [Scheme(8, 16, 3, float("inf")), Scheme(3, 40, 7, 100)]
_draw = np.random.default_rng(20240502)
_HASHES = max(x.bands * x.rows for x in SCHEMES)
_XOR = _draw.integers(0, 2**32, _HASHES, np.uint32)
_TIMES = _draw.integers(0, 2**31, _HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_BROADCAST = 1_000_000  # ids of lines with a candidate that are sent to all tasks; more are joined by a shuffle
_CHUNK = 200_000  # characters whose shingles are in memory at once


def line_bands(lines: list[str], scheme: Scheme) -> np.ndarray:
    """One row of keys per line: hashes of the smallest hashes of its character shingles."""
    width, bands, rows, _ = scheme
    if not lines:
        return np.empty((0, bands), np.uint64)
    padded = [x.lower().ljust(width, "\0") for x in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    inside = np.ones(len(codes), bool)
    for k in range(1, width):
        inside[ends - k] = False
    short = (windows(codes, width) >> np.uint64(32)).astype(np.uint32)[inside[:len(codes) - width + 1]]
    starts = np.concatenate([[0], np.cumsum(lengths - width + 1)[:-1]])
    keys = np.empty((len(lines), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(lines), band, np.uint64)
        for k in range(band * rows, band * rows + rows):
            key = mix(key * np.uint64(31) + np.minimum.reduceat((short ^ _XOR[k]) * _TIMES[k], starts))
        keys[:, band] = key
    return keys


def _line_ids(lines: list[str]) -> np.ndarray:
    """Spark's xxhash64 of each line."""
    return np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "replace"), 42) for x in lines], np.uint64).view(np.int64)


def _distinct(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """The distinct lines of a batch of texts, but for white space, in lists of bounded size."""
    known = {line for text in batch.column(0).to_pylist() for line in (text or "").split("\n") if line and not line.isspace()}
    held, size = [], 0
    for line in known:
        held.append(line)
        size += len(line)
        if size > _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, id) for the distinct lines of each batch of texts; the last bit of a key names its scheme."""
    for lines in (held for batch in batches for held in _distinct(batch)):
        for bit, scheme in enumerate(SCHEMES):
            fits = [x for x in lines if len(x) <= scheme.longest]
            keys = line_bands(fits, scheme) << np.uint64(1) | np.uint64(bit)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(_line_ids(fits), scheme.bands))], ["key", "id"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) for the distinct lines of each batch of texts."""
    for lines in (held for batch in batches for held in _distinct(batch)):
        yield pa.RecordBatch.from_arrays([pa.array(_line_ids(lines)), pa.array([x.encode("utf-8", "replace").decode() for x in lines])], ["id", "text"])


def _candidates(bands: DataFrame) -> DataFrame:
    """(scheme, group, id) for the lines that share a key with another one; a group is named by its smallest id.

    Keys meet once, in a window, because they are many times as many as the lines."""
    bucket = Window.partitionBy("key")
    shared = bands.withColumns({"group": F.min("id").over(bucket), "last": F.max("id").over(bucket)}).where("group != last")
    return shared.select(F.col("key").bitwiseAND(1).alias("scheme"), "group", "id").distinct()


def _solid(line: Column) -> Column:
    """Whether a line holds anything but white space."""
    return line.rlike(r"(?U)[^\s\x1c-\x1f]")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return (doc_id, text_id, n_lines, removed) for every distinct document of ``docs`` (doc_id, text).

    ``removed`` lists, in order, the 0-based numbers of the lines that repeat an earlier one exactly or
    nearly: lines are linked when their eight-character shingles (in lower case; a shorter line is one
    shingle) overlap by ``percent`` of their union or more, or, for lines of up to 100 characters, their
    three-character shingles.  So at 80 percent one changed character anywhere links lines of 29
    characters or more.  Of all lines that are connected by links only the first stays, in the order of
    doc_id, text_id and line number.  ``text_id`` is
    Spark's xxhash64 of the text and tells apart rows that repeat a doc_id with another text; fully
    equal rows are one document.

    Lines end at a line feed.  Lines of white space are never removed.  A null text counts as empty: one
    line, none removed.  A null doc_id comes before all others.  Other columns are ignored.  No rows:
    an empty result."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = rows.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    lines = lines.select("doc_id", "text_id", "line_no", "line", F.when(_solid(F.col("line")), F.xxhash64("line")).alias("id"))

    candidates = _candidates(rows.select("text").mapInArrow(_banded, "key long, id long")).checkpoint()
    wanted = bounded_broadcast(candidates.select("id").distinct(), _BROADCAST)
    texts = rows.select("text").mapInArrow(_texts, "id long, text string").join(wanted, "id", "left_semi").dropDuplicates(["id"])
    units = [in_blocks(candidates.where(F.col("scheme") == bit).drop("scheme")) for bit in range(len(SCHEMES))]
    links = [verified_links(units[bit], texts, partial(char_shingles, width=scheme.width), percent) for bit, scheme in enumerate(SCHEMES)]
    components = connected_components(links[0].union(links[1]))

    places = lines.select("id", F.struct("doc_id", "text_id", "line_no").alias("place"))
    solid = places.where("id is not null").join(components, "id", "left").select(F.coalesce("component", "id").alias("id"), "place")
    # stored, because Spark splits a very frequent line over tasks only where a join reads both sides as they are
    first = solid.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    later = solid.join(first, "id").where("place > first").select("place.*")
    removed = later.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    whole = rows.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines")).distinct()
    same = whole["doc_id"].eqNullSafe(removed["doc_id"]) & (whole["text_id"] == removed["text_id"])
    return whole.join(removed, same, "left").select(whole["doc_id"], whole["text_id"], "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; ``n_chars``, if there, is counted anew.

    A document that loses every line with content was a copy of others as a whole, and goes.
    Documents without any repeated line, empty ones included, stay as they are."""
    found = repeated_lines(docs, percent).where("size(removed) > 0").select(F.col("doc_id").alias("d"), F.col("text_id").alias("t"), "removed")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("t"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("removed", i)), "\n")
    joined = rows.join(found, same, "left").withColumn("left", F.when(F.col("removed").isNotNull(), left)).where(F.col("removed").isNull() | _solid(F.col("left")))
    new = {"text": F.col("left"), "n_chars": F.length("left")}
    return joined.select(*[F.when(F.col("removed").isNotNull(), new[c].cast(docs.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
                           for c in docs.columns])
