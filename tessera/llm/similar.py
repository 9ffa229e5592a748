"""Candidate groups from band keys, and exact similarity links inside them.

Members of a bucket are never paired with each other in a table.  Each bucket is named by its
smallest member; a group is cut into blocks of bounded size, every pair of blocks is one unit of
work for one task, and a unit returns at most one edge per member.  So a group of any size is
compared whole, with bounded memory, and its work is spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
UNIT = ["group", "low", "high"]


def candidate_groups(bands: DataFrame) -> DataFrame:
    """(group, id) for all buckets of two or more ids in ``bands`` (id, key); a group is named by the
    smallest id of a bucket, and buckets with the same smallest id form one group."""
    shared = bands.groupBy("key").agg(F.min("id").alias("group"), F.max("id").alias("last")).where("group != last").drop("last")
    return bands.join(shared, "key").select("group", "id").distinct()


def in_blocks(groups: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add the units of work: ``low`` and ``high`` number the two blocks that meet, ``own`` the row's."""
    counts = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = groups.join(counts, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("group", "id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of 0/1 matrices ``columns`` shingles wide."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1  # a shingle of one text adds to no intersection
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [start, start + columns])
        part = np.zeros((n, min(columns, int(column[-1]) + 1 - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected with."""
    labels = np.arange(len(linked))
    while True:
        low = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1))
        low = np.minimum(low, low[low])
        if (low == labels).all():
            return labels
        labels = low


def units_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[str]]]:
    """The ids and texts of each unit of work, from batches sorted by unit; most units have two rows, so no frame is made for them."""
    unit, ids, texts = None, [], []
    for batch in batches:
        for *key, own, text in zip(*(batch[c].tolist() for c in UNIT), batch["id"].tolist(), batch["text"]):
            if key != unit:
                if ids:
                    yield ids, texts
                unit, ids, texts = key, [], []
            ids.append(own)
            texts.append(text)
    if ids:
        yield ids, texts


def verified_links(units: DataFrame, texts: DataFrame, to_set: Callable[[str], np.ndarray], percent: int) -> DataFrame:
    """Edges (a, b) that connect all members of ``units`` whose sets overlap by ``percent`` of their
    union or more; ``texts`` is (id, text) with unique ids, ``to_set`` gives a text's sorted set."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a: list[int] = []
        b: list[int] = []
        for own, unit_texts in units_of(batches):
            if len(own) < 2:
                continue
            ids, sets = np.array(own), [to_set(t) for t in unit_texts]
            size = np.array([len(s) for s in sets])
            if len(sets) == 2:
                common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
                if common and 100 * common >= percent * (size.sum() - common):
                    a.append(int(ids[1]))
                    b.append(int(ids[0]))
                continue
            common = overlaps(sets)
            root = spanning((common > 0) & (100 * common >= percent * (size[:, None] + size - common)))
            moved = root != np.arange(len(root))
            a += ids[moved].tolist()
            b += ids[root[moved]].tolist()
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b}, dtype="int64")
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    rows = units.select(*UNIT, "id").join(texts, "id")
    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT).select(*UNIT, "id", "text").mapInPandas(link, "a long, b long")
