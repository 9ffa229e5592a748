"""Small hand-built inputs for the operators, with edge cases, checked against worked-out
values or brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.net import ipv4_to_long
from tessera.functions.text import split_keep_inner
from tessera.operators import cells, graph, sales
from tessera.operators.ranges import range_join
from tessera.operators.ranking import global_ranks, global_row_index, running_totals, top_n_per_group
from tessera.sources import access_log, broker, flow_log, ip_rules


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_split_keeps_inner_and_leading_empty_fields(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), (" x",), (None,)], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"], None]


def test_global_row_index_and_running_totals_match_brute_force(spark):
    random.seed(7)
    data = [(f"k{random.randrange(10**6):07d}", random.randrange(100)) for _ in range(500)]
    data = list({d[0]: d for d in data}.values())
    df = spark.createDataFrame(data, "k string, v bigint")
    srt = sorted(data)
    for buckets in (1, 4, 13):
        idx = rows(global_row_index(df, ["k"], "i", buckets=buckets), "k", "i")
        assert idx == [(k, i + 1) for i, (k, _) in enumerate(srt)]
        run = rows(running_totals(df, ["k"], ["v"], pos="pos", buckets=buckets), "pos", "k", "v")
        acc, expected = 0, []
        for i, (k, v) in enumerate(srt):
            acc += v
            expected.append((i + 1, k, acc))
        assert run == expected


def test_global_ranks_share_ties(spark):
    df = spark.createDataFrame([(c,) for c in [15, 9, 6, 6, 3, 2, 1]], "visits bigint")
    got = rows(global_ranks(df, "visits"), "visits", "rank", "dense_rank")
    assert got == sorted([(15, 1, 1), (9, 2, 2), (6, 3, 3), (6, 3, 3), (3, 5, 4), (2, 6, 5), (1, 7, 6)])


def test_top_n_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("o1", 800, 2), ("o1", 800, 1), ("o1", 3999, 5), ("o1", 10, 9), ("o2", 597, 1)],
                               "o string, amount int, part int")
    got = rows(top_n_per_group(df, ["o"], [F.col("amount").desc(), F.col("part").asc()], 3), "o", "rank", "part")
    assert got == [("o1", 1, 5), ("o1", 2, 1), ("o1", 3, 2), ("o2", 1, 1)]


def test_ipv4_to_long(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), ("a.b.c.d",),
                                (None,), (" 1.2.3.4",)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [16909060, 4294967295, None, None, None, None, None]


def test_range_join_equals_brute_force(spark):
    random.seed(3)
    ranges, lo = [], 0
    for i in range(60):
        lo += random.randrange(1, 400000)
        hi = lo + random.randrange(0, 300000)
        ranges.append((lo, hi, f"p{i}"))
        lo = hi + 1
    points = [(i, random.randrange(0, lo + 1000)) for i in range(400)] + [(999, None)]
    r = spark.createDataFrame(ranges, "lo bigint, hi bigint, province string")
    p = spark.createDataFrame(points, "pid int, x bigint")
    got = rows(range_join(p, "x", r, how="left", bits=12), "pid", "province")
    expected = sorted((pid, next((name for a, b, name in ranges if x is not None and a <= x <= b), None))
                      for pid, x in points)
    assert got == expected


def test_range_join_plan_has_no_nested_loop(spark):
    r = spark.createDataFrame([(0, 10, "a")], "lo bigint, hi bigint, province string")
    p = spark.createDataFrame([(1, 5)], "pid int, x bigint")
    plan = range_join(p, "x", r, how="left")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_ip_rules_parsing_skips_bad_lines(spark):
    # Made-up rule lines in the pipe-separated layout, with the usual defects.
    lines = ["a|b|10|20|x|y|P1|c", "a|b|10|20|x|y|P1|c", "# comment", "", "a|b|1", "a|b|x|30|x|y|P2",
             "a|b| 30 |40|x|y||c\r", "a|b|50|60|x|y|P3|c\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert rows(ip_rules.parse_ip_rules(df)) == [(10, 20, "P1"), (30, 40, ""), (50, 60, "P3")]


def test_access_log_parse_and_clean(spark):
    # Made-up log lines: valid ones with different zones and methods, and broken ones.
    lines = [
        '1.2.3.4 - - [1/May/2024:08:00:37 +0800] "GET /forum.php?x=1 HTTP/1.1" 200 512',
        '1.2.3.4 - - [01/May/2024:23:59:59 -0500] "POST /a b HTTP/2.0" 404 -',
        '5.6.7.8 - - [2/May/2024:00:00:00 +0000] "GET /static/img.gif HTTP/1.1" 200 10',
        '5.6.7.8 - - [2/May/2024:00:00:00 +0000] "HEAD / HTTP/1.0" 301 0',
        ' - - [2/May/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        '9.9.9.9 - - [2/May/2024:00:00:00 +0000] "GET / HTTP/1.1 200 1',
        '9.9.9.9 - - [31/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        '',
    ]
    df = spark.createDataFrame([("f", x) for x in lines], "file string, line string")
    parsed = access_log.parse_access_log(df).collect()
    assert [r.valid for r in parsed] == [True, True, True, True, False, False, False, False]
    assert parsed[1].local_time == dt.datetime(2024, 5, 1, 23, 59, 59) and parsed[1].zone == "-0500"
    assert parsed[1].bytes is None and parsed[1].status == 404 and parsed[1].request == "POST /a b HTTP/2.0"
    assert all(r.ip is None for r in parsed[4:])
    cleaned = rows(access_log.clean_access_log(access_log.parse_access_log(df)))
    assert cleaned == sorted([("1.2.3.4", "20240501080037", "forum.php?x=1"),
                              ("1.2.3.4", "20240501235959", "a b HTTP/2.0"),
                              ("5.6.7.8", "20240502000000", "HEAD / HTTP/1.0")])


def test_traffic_totals_and_phone_validation(spark):
    # Made-up probe lines: phone in field 1, byte counters third and second from last.
    lines = ["1\t13000000001\tm\t1.1.1.1\th\tc\t1\t2\t100\t200\t200",
             "1\t13000000001\tm\t1.1.1.1\t\t\t1\t2\t5\t7\t200\r",
             "1\t1300000000\tm\t1.1.1.1\th\t100\t-\t200",
             "1\t+8613000000002\t30\t40\t200",
             "x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert rows(flow_log.traffic_totals(df)) == [("+8613000000002", 30, 40, 70), ("13000000001", 105, 207, 312)]
    assert [r.valid for r in flow_log.with_phone_validity(df).collect()] == [True, True, False, False, False]


def test_common_friends_matches_brute_force_with_hot_friend(spark):
    # Made-up adjacency lines; "star" is listed by every owner.
    lines = ["a:b,c,star", "b: a, c ,star,,star", "c:star,a", "d:star", "e f", ":x", "a:d"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    edges = graph.parse_adjacency(df)
    lists = {}
    for owner, friend in edges.collect():
        lists.setdefault(owner, set()).add(friend)
    expected = sorted((a, b, f) for a in lists for b in lists if a < b for f in lists[a] & lists[b])
    for hot in (1, 2, 1000):
        assert rows(graph.common_friends(edges, hot_degree=hot)) == expected


def test_order_message_parsing(spark):
    # Made-up order messages with the usual defects.
    vals = ["1 1.1.1.1 书 P1 12.50", "2 1.1.1.1 书 P1 12,50", "3 1.1.1.1 书 P1", "4 1.1.1.1 书 P1 -3 ",
            "5 1.1.1.1 书 P1 7 extra"]
    df = spark.createDataFrame([("orders", 0, i, v) for i, v in enumerate(vals)],
                               "topic string, partition int, offset long, value string")
    got = rows(broker.parse_order_messages(df).where("counted"), "offset", "price")
    assert [(o, float(p)) for o, p in got] == [(0, 12.5), (3, -3.0), (4, 7.0)]


def test_marker_strip(spark):
    df = spark.createDataFrame([("a>>>b,c",), ("plain",), ("x>>>y>>>z",), (">>>q",)], "v string")
    assert [r[0] for r in df.select(broker.strip_marker(F.col("v"))).collect()] == ["b,c", "plain", "y", "q"]


def test_rate_limit_matches_sequential_rule(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    random.seed(5)
    reqs, rid = [], 0
    for user in (1, 2):
        t = 0.0
        for _ in range(120):
            t += random.choice([0.1, 0.3, 1.0, 2.5, 6.0])
            reqs.append((rid, "/flash/buy", user, base + dt.timedelta(seconds=t)))
            rid += 1
    df = spark.createDataFrame(reqs, "request_id long, uri string, user_id long, ts timestamp")
    got = {r.request_id: r.allowed for r in sales.rate_limit(df, ["uri", "user_id"]).collect()}
    expected = {}
    for user in (1, 2):
        end, used = None, 0
        for r in sorted((x for x in reqs if x[2] == user), key=lambda x: (x[3], x[0])):
            if end is None or r[3] >= end:
                end, used, ok = r[3] + dt.timedelta(seconds=5), 1, True
            elif used < 5:
                used, ok = used + 1, True
            else:
                ok = False
            expected[r[0]] = ok
    assert got == expected


def test_allocation_never_oversells(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    goods = spark.createDataFrame([(1, 9.5, 3, base, base + dt.timedelta(days=1)), (2, 1.0, 0, base, base)],
                                  "goods_id long, sale_price double, stock_count int, start_date timestamp, "
                                  "end_date timestamp")
    reqs = [(i, u, g, "/flash/buy", base + dt.timedelta(seconds=s))
            for i, (u, g, s) in enumerate([(10, 1, 5), (10, 1, 1), (11, 1, 2), (12, 1, 3), (13, 1, 4), (10, 2, 0),
                                           (14, 1, 99999)])]
    reqs.append((2, 11, 1, "/flash/buy", base + dt.timedelta(seconds=2)))
    df = spark.createDataFrame(reqs, "request_id long, user_id long, goods_id long, uri string, ts timestamp")
    got = rows(sales.allocate(sales.purchases(df, goods), 3), "goods_id", "user_id", "request_id")
    assert got == [(1, 10, 1), (1, 11, 2), (1, 12, 3)]


def test_sessions_split_on_gap(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    hours = [0, 47, 94, 142, 143]
    df = spark.createDataFrame([("t", base + dt.timedelta(hours=h)) for h in hours], "token string, ts timestamp")
    got = sorted((r.events,) for r in sales.activity_sessions(df, "token", "ts", dt.timedelta(days=2)).collect())
    assert got == [(2,), (3,)]


def test_cells_versions_and_deletes(spark):
    # Made-up put log of a wide-column table.
    writes = [("001", "info", "name", 1, "a"), ("001", "info", "name", 2, "b"), ("001", "stats", "score", 1, "5"),
              ("001", "stats", "score", 2, "9"), ("001", "stats", "score", 2, "7"), ("002", "info", "age", 1, None),
              ("002", "info", "age", 3, "9"), ("003", "info", "age", 1, "100"), ("003", "log", "x", 1, "")]
    df = spark.createDataFrame(writes, "row_key string, family string, qualifier string, version long, value string")
    retained = cells.put_cells(df)
    assert rows(retained, "row_key", "qualifier", "version", "value") == sorted([
        ("001", "name", 2, "b"), ("001", "score", 1, "5"), ("001", "score", 2, "9"), ("002", "age", 3, "9"),
        ("003", "age", 1, "100"), ("003", "x", 1, "")])
    current = cells.current_cells(retained)
    passing = rows(cells.filter_rows_by_cell(current, "info", "age", ">", "18"), "row_key")
    assert sorted(set(passing)) == [("001",), ("002",)]
    newest = spark.createDataFrame([("001", "stats", "score")], "row_key string, family string, qualifier string")
    none = spark.createDataFrame([], "row_key string, family string")
    after = cells.delete_cells(retained, none.select("row_key"), none, newest)
    assert ("001", "score", 1, "5") in rows(after, "row_key", "qualifier", "version", "value")
    assert ("001", "score", 2, "9") not in rows(after, "row_key", "qualifier", "version", "value")


def test_overlapping_rules_match_brute_force(spark):
    random.seed(9)
    rules = []
    for i in range(80):
        lo = random.randrange(0, 3_000_000)
        rules.append((lo, lo + random.randrange(0, 200_000), f"p{i % 7}"))
    df = spark.createDataFrame(rules, "lo bigint, hi bigint, province string").distinct()
    got = rows(ip_rules.overlapping_rules(df, bits=14))
    uniq = sorted(set(rules))
    expected = sorted((a + b) for i, a in enumerate(uniq) for b in uniq[i + 1:] if a[0] <= b[1] and b[0] <= a[1])
    assert got == expected


def test_sessions_do_not_depend_on_partitioning(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    random.seed(13)
    events = []
    for tok in ("hot", "a", "b"):
        t = 0.0
        for _ in range(400 if tok == "hot" else 30):
            t += random.choice([1, 10, 3600, 40 * 3600, 48 * 3600, 60 * 3600])
            events.append((tok, base + dt.timedelta(seconds=t)))
    random.shuffle(events)
    gap = dt.timedelta(days=2)
    expected = []
    for tok in ("hot", "a", "b"):
        times = sorted(t for k, t in events if k == tok)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev < gap:
                n += 1
            else:
                expected.append((tok, start, prev, n))
                start, n = t, 1
            prev = t
        expected.append((tok, start, prev, n))
    df = spark.createDataFrame(events, "token string, ts timestamp")
    for parts in (1, 5, 17):
        got = sorted((r.token, r.start, r.end, r.events)
                     for r in sales.activity_sessions(df.repartition(parts), "token", "ts", gap).collect())
        assert got == sorted((k, s.replace(tzinfo=None), e.replace(tzinfo=None), n) for k, s, e, n in expected)


@pytest.mark.parametrize("chunk_seconds", [5, 7, 13, 3600])
def test_chunked_rate_limit_matches_sequential_rule(spark, chunk_seconds):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(17 + chunk_seconds)
    reqs, rid = [], 0
    for user in (1, 2, 3):
        t = 0.0
        for _ in range(300 if user == 1 else 40):
            t += rnd.choice([0.0, 0.1, 0.5, 1.0, 2.5, 4.9, 5.0, 6.0])
            reqs.append((rid, "/flash/buy" if user != 3 else "/goods/detail/1", user, base + dt.timedelta(seconds=t)))
            rid += 1
    rnd.shuffle(reqs)
    df = spark.createDataFrame(reqs, "request_id long, uri string, user_id long, ts timestamp").repartition(4)
    got = {r.request_id: r.allowed for r in sales.rate_limit(df, ["uri", "user_id"], chunk_seconds=chunk_seconds).collect()}
    expected = {}
    for key in {(r[1], r[2]) for r in reqs}:
        end, used = None, 0
        for r in sorted((x for x in reqs if (x[1], x[2]) == key), key=lambda x: (x[3], x[0])):
            if end is None or r[3] >= end:
                end, used, ok = r[3] + dt.timedelta(seconds=5), 1, True
            elif used < 5:
                used, ok = used + 1, True
            else:
                ok = False
            expected[r[0]] = ok
    assert got == expected
