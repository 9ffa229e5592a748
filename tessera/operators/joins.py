"""Join helpers: a size-checked broadcast and the outer/semi/anti/theta forms used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the side turns
    out to be large; beyond the bound the plain DataFrame is returned and Spark plans a shuffle
    join (which adaptive execution may still turn into a broadcast at run time)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cogroup_lists(left: DataFrame, right: DataFrame, key_l: str, key_r: str, val_l: str, val_r: str,
                  key: str, out_l: str, out_r: str) -> DataFrame:
    """For each key on either side: the ascending value lists of both sides, nulls kept and
    placed last (empty when a side has no row).  Each side is aggregated before the full join,
    so only one row per key meets the join."""
    def values(v):
        return F.array_sort(F.transform(F.collect_list(F.struct(F.col(v).alias("v"))), lambda s: s["v"]))
    a = left.groupBy(F.col(key_l).alias(key)).agg(values(val_l).alias(out_l))
    b = right.groupBy(F.col(key_r).alias(key)).agg(values(val_r).alias(out_r))
    empty = F.array().cast(a.schema[out_l].dataType)
    return (a.join(b, a[key].eqNullSafe(b[key]), "full")
             .select(F.coalesce(a[key], b[key]).alias(key),
                     F.coalesce(a[out_l], empty).alias(out_l),
                     F.coalesce(b[out_r], empty.cast(b.schema[out_r].dataType)).alias(out_r)))


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], group: int = 10_000) -> DataFrame:
    """Inner join on ``keys`` in which no task gets more than about ``group`` rows of one left key.

    The rows of a more frequent key are dealt to several groups by their hash, and the matching rows of
    ``right`` are copied to each of them.  Repeated rows stay together, so spread distinct ones."""
    busy = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > group)
                .select(*keys, F.ceil(F.col("_n") / group).cast("int").alias("_groups")))
    groups = F.coalesce("_groups", F.lit(1))
    dealt = left.join(busy, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*left.columns), groups).cast("int"))
    copied = right.join(busy, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), groups - 1)))
    return dealt.drop("_groups").join(copied.drop("_groups"), [*keys, "_salt"]).drop("_salt")
