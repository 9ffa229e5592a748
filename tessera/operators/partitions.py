"""User functions over whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame


def per_partition(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
                  keys: Sequence[str], order: Sequence[str | Column] = (), n: int | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Run ``function`` once for each of ``n`` partitions and return the rows that it yields.

    All rows with equal ``keys`` lie in one partition, one key after the other, each sorted by ``order``.  The
    function gets them as an iterator of pandas batches, so a partition need not fit in memory; a key may
    go on in the next batch.  ``columns`` are the ones it sees (all by default) and ``schema`` describes
    what it yields.  ``n`` defaults to the session's number of shuffle partitions."""
    rows = df.repartition(n, *keys) if n else df.repartition(*keys)
    rows = rows.sortWithinPartitions(*keys, *order)
    return (rows.select(*columns) if columns else rows).mapInPandas(function, schema)
