"""IP location rule files: pipe-separated lines whose zero-based fields 2 and 3 are the
inclusive numeric bounds of an IPv4 range and field 6 its province."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.net import ipv4_to_long
from tessera.operators.ranges import bucket_ranges, range_join

# Label of addresses that no rule covers ("unknown").
UNKNOWN = "未知"


def parse_ip_rules(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid rules as (lo, hi, province): lines with at least 7 fields and integer bounds;
    identical rules once.  File order does not matter."""
    f = F.split(F.col(line), r"\|", -1)
    rules = lines.select(
        F.trim(F.try_element_at(f, F.lit(3))).try_cast("bigint").alias("lo"),
        F.trim(F.try_element_at(f, F.lit(4))).try_cast("bigint").alias("hi"),
        F.try_element_at(f, F.lit(7)).alias("province"),
        (F.size(f) >= 7).alias("_ok"))
    return rules.where(F.col("_ok") & F.col("lo").isNotNull() & F.col("hi").isNotNull()).drop("_ok").distinct()


def locate_ips(requests: DataFrame, rules: DataFrame, ip: str = "ip", unknown: str = UNKNOWN) -> DataFrame:
    """Add ip_num and the covering rule's province (``unknown`` when none) to every request."""
    with_num = requests.withColumn("ip_num", ipv4_to_long(ip))
    joined = range_join(with_num, "ip_num", rules.select("lo", "hi", "province"), how="left")
    return joined.withColumn("province", F.when(F.col("lo").isNull(), F.lit(unknown))
                             .otherwise(F.col("province"))).drop("lo", "hi")


def range_join_ips(requests: DataFrame, rules: DataFrame, ip: str = "ip") -> DataFrame:
    """Inner range join: requests with the bounds and province of their covering rule."""
    with_num = requests.withColumn("ip_num", ipv4_to_long(ip))
    return range_join(with_num, "ip_num", rules.select("lo", "hi", "province"), how="inner")


def overlapping_rules(rules: DataFrame, bits: int = 16) -> DataFrame:
    """Pairs of distinct rules whose ranges share at least one address (each pair once, the
    rule with the smaller (lo, hi, province) first).  Rules are copied to the buckets they
    touch and compared only with rules of the same bucket, so no pair is formed between rules
    far apart; a pair that shares several buckets is reported once."""
    b = bucket_ranges(rules.select("lo", "hi", "province"), bits=bits)
    a = b.select(*[F.col(c).alias(f"a_{c}") for c in ("lo", "hi", "province", "_bucket")])
    c = b.select(*[F.col(c).alias(f"b_{c}") for c in ("lo", "hi", "province", "_bucket")])
    first = F.struct("a_lo", "a_hi", "a_province") < F.struct("b_lo", "b_hi", "b_province")
    pairs = a.join(c, (F.col("a__bucket") == F.col("b__bucket")) & (F.col("a_lo") <= F.col("b_hi"))
                   & (F.col("b_lo") <= F.col("a_hi")) & first)
    return pairs.select("a_lo", "a_hi", "a_province", "b_lo", "b_hi", "b_province").distinct()
