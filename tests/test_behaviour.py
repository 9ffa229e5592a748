"""Suggestions, partition functions, sessions and times: hot keys, any partition count and any session zone."""

import datetime as dt
import random
from collections import Counter

import pytest

from tessera.functions.text import split_keep_inner
from tessera.operators import graph
from tessera.operators.joins import salted_join
from tessera.operators.sessions import sessions
from tessera.plans import behaviour, orders

from helpers import assert_same_bag


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1, k) for k in range(100)] + [(2, 0), (3, 1)], "k int, a int")
    right = spark.createDataFrame([(1, 7), (1, 8), (2, 9), (4, 1)], "k int, b int")
    joined = salted_join(left, right, ["k"], 10)
    assert_same_bag(pairs(joined.select("k", "a", "b")), pairs(left.join(right, "k").select("k", "a", "b")))


@pytest.mark.parametrize("hot", [3, 10_000])
def test_suggestions_equal_brute_force_with_a_name_that_many_list(spark, hot):
    draw, names = random.Random(9), [f"u{k}" for k in range(40)]
    edges = {(a, b) for a in names for b in draw.sample(names, 4) if a != b} | {(a, "star") for a in names[::2]} | {("star", b) for b in names[:9]}
    lists = {o: {b for a, b in edges if a == o} for o, _ in edges}
    expected = []
    for owner, own in lists.items():
        common = Counter(s for f in own for s in lists.get(f, ()) if s != owner and s not in own)
        best = sorted(common.items(), key=lambda c: (-c[1], c[0]))[:10]
        expected += [(owner, k + 1, s, n) for k, (s, n) in enumerate(best)]
    assert_same_bag(pairs(graph.friend_suggestions(spark.createDataFrame(list(edges), "owner string, friend string"), hot_degree=hot)), expected)
    items = {o: set(f) for o, f in lists.items()}
    related = []
    for a in items:
        best = sorted(((len(items[a] & items[b]), b) for b in items if b != a and items[a] & items[b]), key=lambda c: (-c[0], c[1]))[:5]
        related += [(a, k + 1, b, n) for k, (n, b) in enumerate(best)]
    assert_same_bag(pairs(graph.related_items(spark.createDataFrame(list(edges), "item string, user string"), hot_degree=hot)), related)


def test_transitions_do_not_depend_on_the_partitions(spark, odd_dir):
    found = [sorted(pairs(behaviour.event_transitions(spark, odd_dir, n)), key=repr) for n in (1, 4, 50)]
    assert found[0] and found[0] == found[1] == found[2]


def test_any_function_sees_all_rows_of_a_key_once(spark, small_dir):
    def first_types(batches):
        import pandas as pd
        seen = {}
        for batch in batches:
            for user, kind in zip(batch["user_id"], batch["event_type"]):
                seen.setdefault(user, kind)
        yield pd.DataFrame([(kind, None, 0, 1) for kind in seen.values()], columns=["from_type", "to_type", "transitions", "users"])
    rows = pairs(behaviour.event_transitions(spark, small_dir, 7, first_types))
    users = spark.read.parquet(f"{small_dir}/events.parquet").select("user_id").distinct().count()
    assert sum(r[3] for r in rows) == users


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_sessions_of_a_busy_key_are_chained_over_chunks(spark, chunk):
    draw = random.Random(chunk)
    events = [(k, draw.randint(0, 300), draw.choice("abc")) for k in (None, "x", "x", "x", "y") for _ in range(60)]
    expected = []
    for key in (None, "x", "y"):
        run = []
        for e in sorted((e[1:] for e in events if e[0] == key), key=lambda e: e):
            if run and e[0] - run[-1][0] >= 5:
                expected.append((key, run[0][0], run[-1][0], len(run), run[0][1]))
                run = []
            run.append(e)
        expected.append((key, run[0][0], run[-1][0], len(run), run[0][1]))
    frame = spark.createDataFrame([*events, ("x", None, "a")], "k string, at long, url string")
    assert_same_bag(pairs(sessions(frame, "k", "at", 5, ["url"], chunk)), expected)


def test_words_before_a_final_carriage_return_stay_apart(spark):
    text = spark.createDataFrame([("ab  \r",), ("ab  ",), ("a b\n",)], "t string")
    assert [r[0] for r in text.select(split_keep_inner("t")).collect()] == [["ab", "", "\r"], ["ab"], ["a", "b\n"]]


@pytest.fixture
def zone(spark):
    """Sets the session's time zone for one test."""
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_part_name_words_keep_a_final_carriage_return(spark, tmp_path):
    spark.createDataFrame([(1, "red  \r")], "p_partkey long, p_name string").write.parquet(str(tmp_path / "part.parquet"))
    assert [r["word"] for r in orders.part_name_words(spark, str(tmp_path)).orderBy("pos").collect()] == ["red", "", "\r"]
