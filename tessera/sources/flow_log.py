"""Mobile traffic probe lines: tab-separated ``ts_ms, phone, mac, ip, host, category,
up_packets, down_packets, up_bytes, down_bytes, status``.  The phone is field 1; the byte
counters are read from the end of the line (third and second from last), so short lines
still give them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import field, full_match, is_unsigned_int

# Field names of a probe line, in order.
FLOW_FIELDS = ["ts_ms", "phone", "mac", "ip", "host", "category", "up_packets", "down_packets",
               "up_bytes", "down_bytes", "status"]

# A valid mobile number: the digit 1 followed by exactly ten digits.
MOBILE_PATTERN = "1[0-9]{10}"


def parse_flow_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """(phone, up, down, counted): counted lines have at least 4 fields and unsigned integer
    up and down byte counts."""
    f = F.split(F.col(line), "\t", -1)
    up_t, down_t = field(f, -3), field(f, -2)
    counted = (F.size(f) >= 4) & is_unsigned_int(up_t) & is_unsigned_int(down_t)
    return df.select(field(f, 1).alias("phone"), up_t.try_cast("bigint").alias("up"),
                     down_t.try_cast("bigint").alias("down"),
                     (counted & up_t.try_cast("bigint").isNotNull() & down_t.try_cast("bigint").isNotNull())
                     .alias("counted"))


def traffic_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per phone text: summed up and down bytes and their total, over counted lines."""
    p = parse_flow_lines(lines, line).where("counted")
    return (p.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
             .withColumn("total", F.col("up") + F.col("down")))


def with_phone_validity(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every probe line with its phone field and whether it is a valid mobile number."""
    f = F.split(F.col(line), "\t", -1)
    phone = field(f, 1)
    return lines.select(line, phone.alias("phone"), full_match(phone, MOBILE_PATTERN).alias("valid"))


def to_json_records(lines: DataFrame, line: str = "line", names=FLOW_FIELDS) -> DataFrame:
    """Each line as a JSON object: the i-th tab field under the i-th name, always as a string;
    extra fields are ignored and names without a field are left out."""
    f = F.split(F.col(line), "\t", -1)
    k = F.least(F.size(f), F.lit(len(names)))
    keys = F.slice(F.array(*[F.lit(n) for n in names]), 1, k)
    return lines.select(line, F.to_json(F.map_from_arrays(keys, F.slice(f, 1, k))).alias("json"))
