"""Functions that SQL statements can call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_ip_number(spark: SparkSession, name: str) -> None:
    """Register ``name(ip string) -> bigint``: the number of a dotted IPv4 address, null for other text.

    The function is plain SQL, which Spark puts into the plan of each statement that calls it."""
    part = lambda i: f"try_cast(nullif(regexp_extract(ip, '^([0-9]+)[.]([0-9]+)[.]([0-9]+)[.]([0-9]+)$', {i}), '') AS BIGINT)"
    parts = ", ".join(part(i) for i in range(1, 5))
    total = " + ".join(f"{part(i)} * {1 << 8 * (4 - i)}" for i in range(1, 5))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS BIGINT RETURN "
              f"CASE WHEN array_max(array({parts})) <= 255 THEN {total} END")


def register_ip_province(spark: SparkSession, name: str, buckets: DataFrame, bits: int) -> None:
    """Register the table function ``name(ip string)``: the province of the rule that covers an address, if any.

    ``buckets`` are rules (lo, hi, province) copied to each ``_bucket`` of 2**``bits`` addresses that they touch.
    Call the function with ``LEFT JOIN LATERAL``: Spark plans it as a join on the bucket, so the number of
    rules has no bound.  The function reads a temporary view named after it."""
    register_ip_number(spark, f"{name}_number")
    buckets.createOrReplaceTempView(f"{name}_rules")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS TABLE(lo BIGINT, province STRING) RETURN "
              f"SELECT r.lo, r.province FROM {name}_rules r WHERE r._bucket = {name}_number(ip) >> {bits} "
              f"AND {name}_number(ip) BETWEEN r.lo AND r.hi")
