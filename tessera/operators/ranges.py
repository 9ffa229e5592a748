"""Range joins: points against closed integer ranges ``lo <= x <= hi``.

A plain ``between`` join can only run as a nested loop.  Instead every range is copied into
the fixed-width buckets it touches (``x >> bits``), and points join on their own bucket with
``between`` kept as an extra join condition.  That plans as a hash join (broadcast when the
range table passes a size check, else a shuffle on the bucket), and because the range test
is part of the join condition a left join keeps unmatched points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast

DEFAULT_BUCKET_BITS = 16
IPV4 = (0, (1 << 32) - 1)
MAX_BROADCAST_BUCKET_ROWS = 2_000_000


def bucket_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi", bits: int = DEFAULT_BUCKET_BITS,
                  points: tuple[int, int] = IPV4) -> DataFrame:
    """One row per (range, bucket touched by the range), for buckets that can hold any of ``points``."""
    first, last = F.greatest(F.col(lo), F.lit(points[0])), F.least(F.col(hi), F.lit(points[1]))
    buckets = F.when(first <= last, F.sequence(F.shiftright(first, bits), F.shiftright(last, bits)))
    return ranges.withColumn("_bucket", F.explode(buckets))


def range_join(points: DataFrame, x: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi",
               how: str = "inner", bits: int = DEFAULT_BUCKET_BITS, points_in: tuple[int, int] = IPV4) -> DataFrame:
    """Join every point to the ranges that contain it (``how`` = inner or left); all points lie in ``points_in``."""
    buckets = bounded_broadcast(bucket_ranges(ranges, lo, hi, bits, points_in), MAX_BROADCAST_BUCKET_ROWS)
    p = points.withColumn("_pbucket", F.shiftright(F.col(x), bits))
    cond = (p["_pbucket"] == buckets["_bucket"]) & (p[x] >= buckets[lo]) & (p[x] <= buckets[hi])
    return p.join(buckets, cond, how).drop("_pbucket", "_bucket")
