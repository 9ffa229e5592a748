"""Near-duplicate documents by compressed MinHash registers (HyperMinHash)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.rows import map_documents
from tessera.llm.shingles import runs, word_shingles
from tessera.llm.similar import UNIT, candidate_groups, in_blocks, spanning, verified_links

BANDS, ROWS = 30, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
_draw = np.random.default_rng(20240501)
_XOR = _draw.integers(0, 2**32, REGISTERS, np.uint32)
_TIMES = _draw.integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a shingle set: for each of 180 hash functions the smallest value, stored as its
    count of leading zeros (6 bits) and the ``MANTISSA`` bits that follow the first one."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        low = np.minimum(low, ((short[start:start + 1024, None] ^ _XOR) * _TIMES).min(axis=0))
    part, power = np.frexp(low.astype(np.float64))
    zeros = np.where(low == 0, 32, 32 - power)
    return (zeros.astype(np.uint16) << MANTISSA) | np.where(low == 0, 0, (2 * part - 1) * 2**MANTISSA).astype(np.uint16)


def similarity(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs: the share of equal registers, corrected for registers
    that are equal by chance.  Two sets of n and m shingles have minima of density n*exp(-nx) and
    m*exp(-mx); a register is 0.72*x/2**MANTISSA wide on average, which makes chance matches of
    probability 0.72*n*m/(n+m)**2/2**MANTISSA."""
    equal = np.zeros((len(sketches), len(sketches)), np.int16)
    for column in sketches.T:
        equal += column[:, None] == column
    n = sizes.astype(np.float64)
    chance = 0.72 * n[:, None] * n / (n[:, None] + n) ** 2 / 2**MANTISSA
    return np.maximum(0, (equal / REGISTERS - chance) / (1 - chance))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [word_shingles(t) for t in batch["text"]]
        sketches = [registers(s) if len(s) else None for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "text_id": batch["text_id"],
            "n_shingles": [len(s) for s in sets],
            "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "sketch": [None if s is None else s.tobytes() for s in sketches],
            "bands": [[] if s is None else [xxhash.xxh3_64_intdigest(s[k:k + ROWS].tobytes(), k) - 2**63 for k in range(0, REGISTERS, ROWS)] for s in sketches],
        })


def likely(units: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of ``units`` with at least one partner whose estimated similarity is not clearly too low:
    five standard errors of the estimate below ``percent`` at most."""
    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / REGISTERS)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in runs(batches, UNIT):
            if len(unit) > 1:
                found = similarity(np.stack([np.frombuffer(s, np.uint16) for s in unit["sketch"]]), unit["n_shingles"].to_numpy()) >= least
                np.fill_diagonal(found, False)
                if found.any():
                    yield unit.loc[found.any(axis=1), [*UNIT, "id"]]

    rows = units.join(sketches, "id").repartition(*UNIT).sortWithinPartitions(*UNIT)
    return rows.select(*UNIT, "id", "n_shingles", "sketch").mapInPandas(keep, "group long, low int, high int, id long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct five-word shingles (ASCII letters in lower case, words between
    ASCII white space); a document of one to four words has one shingle.  Two documents are linked
    when their sets overlap by ``percent`` of their union or more.  ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks the rows that carry it.

    Equal sets are reduced to one node first.  Registers are banded (30 bands of 6: a pair at 0.85 is
    missed with a chance under 1 in a million, one at 0.8 with 1 in 10,000), the corrected estimate drops hopeless candidates, and the
    full sets confirm every link.

    Null or empty texts, and texts of white space, have no shingles and are linked with nothing.  Rows
    that repeat a doc_id are one document with several texts.  A row with a null doc_id links nothing;
    its component is that of an equal set, if any, and it is never kept.  Other columns are ignored.
    No rows: an empty result."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_id", F.xxhash64("text"))
    sketched = map_documents(rows, _sketch, "doc_id long, text_id long, n_shingles long, set_id binary, sketch binary, bands array<long>").checkpoint()
    nodes = sketched.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    first = nodes.join(sketched.withColumnRenamed("doc_id", "id"), ["set_id", "id"]).dropDuplicates(["id", "set_id"]).checkpoint()
    groups = candidate_groups(first.select("id", F.explode("bands").alias("key")))
    units = likely(in_blocks(groups), first.select("id", "n_shingles", "sketch"), percent).checkpoint()
    wanted = first.join(units.select("id").distinct(), "id").select(F.col("id").alias("doc_id"), "text_id")
    texts = rows.join(wanted, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"]).select(F.col("doc_id").alias("id"), "text")
    components = connected_components(verified_links(units, texts, word_shingles, percent))
    found = sketched.select("doc_id", "n_shingles", "set_id").join(first.select("set_id", "id"), "set_id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near copies; all columns stay.

    The row with the smallest doc_id stays, and one without a doc_id only where no other row of its
    group has one.  Rows count one by one, so different texts under one doc_id are judged apart; rows
    that repeat both doc_id and text are one document and leave one row.  Texts without words are
    copies of nothing, and without a doc_id each of their rows stays."""
    number, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("row"), number.alias("number"), text.alias("text"), F.xxhash64(number, text).alias("key"))
    bare = F.col("number").isNull() & ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = rows.where(~bare)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), percent).select(F.col("doc_id").alias("key"), "component_id")
    places = keyed.select("key", F.struct(F.col("number").isNull().alias("unnamed"), "number", "key").alias("place")).distinct()
    kept = groups.distinct().join(places, "key").groupBy("component_id").agg(F.min("place").alias("place")).select("place.key")
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("row.*").union(rows.where(bare).select("row.*"))
