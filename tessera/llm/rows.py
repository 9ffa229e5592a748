"""Rows of documents on their way through pandas functions and back to their tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_documents(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over rows whose ``doc_id`` may be null; ``schema`` begins with ``doc_id long``.

    The function sees the id as text, because pandas turns a column of whole numbers with a null into
    floating point, which changes numbers beyond 2**53."""
    named = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    return named.mapInPandas(function, schema.replace("doc_id long", "doc_id string", 1)).withColumn("doc_id", F.col("doc_id").cast("long"))


def match_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are (``left_semi``) or are not (``left_anti``) in ``found`` (doc_id, text_id).

    ``text_id`` is Spark's xxhash64 of the text.  All columns stay, whatever their names."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text") == F.col("text_id"))
    return rows.join(found.select("doc_id", "text_id").distinct(), same, how).select("row.*")
