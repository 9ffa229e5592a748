"""IPv4 helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUAD = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def ipv4_to_long(ip) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted quad of decimal integers 0..255, else null."""
    c = F.col(ip) if isinstance(ip, str) else ip
    ok = F.coalesce(c.rlike(_QUAD), F.lit(False))
    parts = [F.nullif(F.regexp_extract(c, _QUAD, i), F.lit("")).try_cast("bigint") for i in range(1, 5)]
    in_range = F.lit(True)
    for p in parts:
        in_range = in_range & p.isNotNull() & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ok & F.coalesce(in_range, F.lit(False)), value).cast("bigint")
