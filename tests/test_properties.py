"""Property checks: column expressions agree with plain Python on generated inputs."""

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.net import ipv4_to_long
from tessera.functions.text import split_keep_inner
from tessera.operators import text


def java_like_split(s):
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=200))
def test_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [java_like_split(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.ip_addresses(v=4).map(str), st.text(alphabet="0123456789.", max_size=16)),
                min_size=1, max_size=200))
def test_ipv4_to_long_matches_python(spark, values):
    def expected(v):
        parts = v.split(".")
        if len(parts) != 4 or not all(p.isdigit() for p in parts) or any(int(p) > 255 for p in parts):
            return None
        return int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts)))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ipv4_to_long("v")).collect()]
    assert got == [expected(v) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="aZ　！Ａｚ５,. 中", max_size=12), min_size=1, max_size=100))
def test_normalize_is_idempotent_and_keeps_length(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", text.normalize("v").alias("n")).select("v", "n", text.normalize("n").alias("nn")).collect()
    for r in rows:
        assert r.n == r.nn and len(r.n) == len(r.v)
