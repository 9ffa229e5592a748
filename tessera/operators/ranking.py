"""Ranking, top-k and global-order operators.

Global order is the one thing Spark cannot spread out by itself: a window without a
partition key runs in a single task.  :func:`global_row_index` and :func:`running_totals`
therefore range-partition the rows into ordered buckets, number or sum inside each bucket
in parallel, and add the totals of all earlier buckets taken from a table with one row per
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import ensure_checkpoint_dir


def _orders(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_k(df: DataFrame, order: Sequence, k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.  Plans as a
    TakeOrderedAndProject: every task keeps its own k best, then one merge of k per task."""
    best = df.orderBy(*_orders(order)).limit(k)
    w = Window.orderBy(*_orders(order))
    return best.withColumn(pos, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int,
                    rank: str = "rank") -> DataFrame:
    """Rows numbered within each group by ``order``; keep rank <= n.  The filter on
    row_number lets Spark cut every group to n rows before the shuffle (WindowGroupLimit),
    so a hot group does not ship all its rows to one task."""
    w = Window.partitionBy(*group).orderBy(*_orders(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def _numbered(df: DataFrame, order: Sequence, buckets: int | None) -> DataFrame:
    """Rows in ordered buckets, with ``_bucket`` and the 1-based place ``_local`` within it.

    Boundaries come from a sample, which a plan that needs the rows twice would draw twice.  So the
    sorted rows are written to the checkpoint folder once, with their numbers, and everything that
    follows reads them from there."""
    ensure_checkpoint_dir(df.sparkSession)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_orders(order)).sortWithinPartitions(*_orders(order))
    stored = ranged.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    return stored.withColumns({"_bucket": F.shiftright("_at", 33), "_local": F.col("_at").bitwiseAND((1 << 33) - 1) + 1}).drop("_at")


def _before(totals: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each bucket the sums of ``cols`` over all earlier ones; one row per bucket, so it is safe to broadcast."""
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select("_bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_pre{c}") for c in cols]))


def global_row_index(df: DataFrame, order: Sequence, name: str = "i", start: int = 1,
                     buckets: int | None = None) -> DataFrame:
    """Number all rows 1..N (plus ``start - 1``) in ``order``, which must be a total order."""
    rows = _numbered(df, order, buckets)
    sizes = rows.groupBy("_bucket").agg(F.max("_local").alias("_rows"))
    joined = rows.join(_before(sizes, ["_rows"]), "_bucket")
    return (joined.withColumn(name, (F.col("_pre_rows") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
                  .drop("_bucket", "_local", "_pre_rows"))


def running_totals(df: DataFrame, order: Sequence, cols: Sequence[str], pos: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Cumulative sums of ``cols`` over all rows in ``order`` (never reset), with an optional
    1-based position column."""
    rows = _numbered(df, order, buckets)
    totals = rows.groupBy("_bucket").agg(F.max("_local").alias("_rows"), *[F.sum(c).alias(f"_{c}") for c in cols])
    w = Window.partitionBy("_bucket").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({f"_run_{c}": F.sum(c).over(w) for c in cols})
    out = local.join(_before(totals, ["_rows", *[f"_{c}" for c in cols]]), "_bucket")
    out = out.withColumns({c: F.col(f"_pre_{c}") + F.col(f"_run_{c}") for c in cols})
    if pos:
        out = out.withColumn(pos, (F.col("_pre_rows") + F.col("_local")).cast("bigint"))
    return out.drop("_bucket", "_local", "_pre_rows", *[f"_{p}_{c}" for c in cols for p in ("run", "pre")])


def global_ranks(df: DataFrame, value: str, rank: str = "rank", dense_rank: str = "dense_rank") -> DataFrame:
    """Descending competition and dense ranks of ``value`` over all rows.  Ranks are taken on
    the histogram of distinct values (one row per value), then joined back, so the rows
    themselves never meet in one task."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value,
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank),
        F.row_number().over(Window.orderBy(F.col(value).desc())).cast("int").alias(dense_rank))
    return df.join(bounded_broadcast(ranks, 5_000_000), value)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Newest row per key by ``order`` (greatest wins) as one aggregate: ``max_by`` over a struct
    of the order columns.  Partial aggregation keeps only one candidate per key and task, so a
    hot key is reduced before the shuffle."""
    ordering = F.struct(*[F.col(o) for o in order])
    payload = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_latest"))
              .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in cols]))
