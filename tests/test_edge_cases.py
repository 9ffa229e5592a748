"""Small hand-made inputs at the edges of what each job accepts, and row numbers on a larger table."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from tessera.functions.spans import regex_spans
from tessera.operators import text
from tessera.operators.ranges import range_join
from tessera.operators.ranking import global_row_index, running_totals
from tessera.operators.sales import activity_sessions, rate_limit
from tessera.plans import forum, traffic
from tessera.plans.courses import split_url
from tessera.plans.orders import PartWords
from tessera.sources import access_log, broker
from tessera.streaming.sinks import run_available, table_stream


def test_row_numbers_have_no_gap_on_a_large_table_with_further_columns(spark, tmp_path):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("v"), "id", F.lit(1).alias("one"), F.repeat(F.lit("x"), 20).alias("more"))
    global_row_index(rows, ["v", "id"], "pos").write.parquet(str(tmp_path / "pos"))
    running_totals(rows, ["v", "id"], ["one"], pos="at").write.parquet(str(tmp_path / "run"))
    found = spark.read.parquet(str(tmp_path / "pos"))
    assert found.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first() == (400_000, 400_000, 1, 400_000)
    assert found.alias("a").join(found.alias("b"), F.expr("a.pos + 1 = b.pos")).where("a.v > b.v").count() == 0
    found = spark.read.parquet(str(tmp_path / "run"))
    assert found.where("one = at").agg(F.countDistinct("at")).first()[0] == 400_000


def test_positions_of_a_report_are_complete(spark, data_root):
    found = traffic.traffic_sorted(spark, f"{data_root}/sf0.1")
    n, distinct, last = found.agg(F.count("*"), F.countDistinct("pos"), F.max("pos")).first()
    assert n == distinct == last


def test_only_one_complete_json_object_is_accepted(spark):
    values = ['{"a":1}', '{"a":1}\n', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', "[1]", "7", None]
    found = spark.createDataFrame([(v,) for v in values], "v string").select(broker.is_json_object(F.col("v"))).collect()
    assert [r[0] for r in found] == [True, True, False, False, False, False, False, False]


def _messages(spark, values):
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([("applog", 0, k, "recharge", v, at) for k, v in enumerate(values)], "topic string, partition int, offset long, key string, value string, timestamp timestamp")


def test_numbers_of_events_are_plain_numbers(spark):
    values = ['{"amount":"12d"}', '{"amount":"NaN"}', '{"amount":" 1.5 "}', '{"amount":-2e1}']
    found = broker.applog_events(_messages(spark, values)).orderBy("offset").collect()
    assert [r["amount"] for r in found] == [None, None, 1.5, -20.0]


def test_lines_without_a_status_are_page_views(spark):
    line = '1.2.3.4 - - [1/May/2024:10:00:00 +0800] "GET /a HTTP/1.1" - -'
    parsed = access_log.parse_access_log(spark.createDataFrame([(line,)], "line string"), need_status=False)
    assert access_log.clean_access_log(parsed).collect() == [("1.2.3.4", "20240501100000", "a")]


def test_an_empty_host_gives_no_row(spark):
    urls = spark.createDataFrame([("http:///r?u=http://a.b/c",), ("http://a.b/c",)], "url string")
    assert [r["subject"] for r in split_url(urls).collect()] == ["a"]


def test_a_range_far_beyond_all_addresses_is_harmless(spark):
    rules = spark.createDataFrame([(5, 999_999_999_999_999, "far"), (-9, -1, "below")], "lo long, hi long, p string")
    assert [r["p"] for r in range_join(spark.createDataFrame([(7,), (2**32 - 1,)], "x long"), "x", rules).collect()] == ["far", "far"]


def test_sql_report_equals_the_dataframe_report(spark, small_dir):
    assert sorted(forum.hits_by_region_sql(spark, small_dir).collect()) == sorted(forum.hits_by_region(spark, small_dir).select("province", "hits").collect())


def test_sessions_do_not_depend_on_the_session_zone(spark):
    events = spark.createDataFrame([("t", 0), ("t", 60)], "token string, s long").select("token", F.timestamp_seconds("s").alias("ts"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        found = activity_sessions(events, "token", "ts").select(F.unix_seconds("start"), F.unix_seconds("end"), "events").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(0, 60, 2)]


def test_streams_read_files_and_folders_of_part_files(spark, tmp_path):
    for name, parts in (("one", 1), ("many", 3)):
        folder = tmp_path / name
        spark.range(30).repartition(parts).write.parquet(str(folder / "t.parquet"))
    (tmp_path / "file").mkdir()
    next((tmp_path / "one" / "t.parquet").glob("part-*.parquet")).rename(tmp_path / "file" / "t.parquet")
    for name in ("file", "many"):
        rows = table_stream(spark, str(tmp_path / name), "t", spark.range(0).schema)
        run_available(rows.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / name / "state")).start(str(tmp_path / name / "out")))
        assert spark.read.parquet(str(tmp_path / name / "out")).distinct().count() == 30


def test_order_messages_are_split_once(spark):
    rows = spark.createDataFrame([("0 1.2.3.4 shoes P1 49.37",), ("1 1.2.3.4 shoes P1 49,37",), ("",), (None,)], "value string")  # made up
    orders = broker.parse_order_messages(rows).where("counted")
    assert [(r.ip, r.category, str(r.price)) for r in orders.collect()] == [("1.2.3.4", "shoes", "49.37")]
    assert orders._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_matches_keep_to_their_text_beyond_one_slice(spark):
    rows = spark.range(1000).coalesce(1).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("é a"), "id")).alias("t"))
    for r in rows.select("id", regex_spans("t", [("NUMBER", "[0-9]+"), ("LETTER", "a")]).alias("s")).collect():
        n = str(r.id)
        assert r.s == ([("NUMBER", 3, 3 + len(n), n), ("LETTER", 2, 3, "a")] if r.id % 3 else None)


def test_small_dictionary_is_looked_up_without_a_shuffle_and_finds_what_a_large_one_does(spark):
    texts = ["共享单车共享单车a1了", "单车", "共享单", "车，享单车二十公里", "x 3元", "共", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    words = spark.createDataFrame([("共享",), ("单车",), ("共享单车",), ("享单",), ("车",), ("公里",), (None,)], "word string")
    few, many = text.prepare_dictionary(words), text.prepare_dictionary(words, max_held=2)
    assert few.held and many.held is None
    found = text.analyze(docs, "t", few)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == sorted(text.analyze(docs, "t", many).collect()) and found.count() == 30
    normed = docs.withColumnRenamed("t", "norm")
    assert sorted(text.dictionary_tokens(normed, few).collect()) == sorted(text.dictionary_tokens(normed, many).collect())


def test_rate_limit_of_many_users(spark):
    asked = spark.range(50_000).select(F.col("id").alias("request_id"), F.lit("/a").alias("uri"), F.col("id").alias("user_id"),
                                       F.timestamp_seconds("id").alias("ts"))
    assert rate_limit(asked, ["uri", "user_id"]).where("allowed").count() == 50_000


def test_name_words_travel_without_arrow():
    assert PartWords.evalType == PythonEvalType.SQL_TABLE_UDF


def test_every_text_is_scanned_once_for_all_kinds_of_tokens(spark):
    docs = spark.createDataFrame([(1, "云计算平台 3万元 Spark3"), (2, None), (3, "平台")], "id bigint, text string")
    words = spark.createDataFrame([("云计算",), ("计算",)], "word string")
    tokens = text.analyze(docs, "text", words)
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r.id, r.start, r.end, r.term, r.type) for r in tokens.collect()} == {
        (1, 0, 3, "云计算", "CN_WORD"), (1, 1, 3, "计算", "CN_WORD"), (1, 3, 4, "平", "CN_CHAR"), (1, 4, 5, "台", "CN_CHAR"),
        (1, 6, 7, "3", "ARABIC"), (1, 7, 8, "万", "TYPE_CNUM"), (1, 7, 8, "万", "CN_CHAR"), (1, 8, 9, "元", "CN_CHAR"),
        (1, 8, 9, "元", "TYPE_COUNT"), (1, 10, 15, "spark", "ENGLISH"), (1, 15, 16, "3", "ARABIC"), (1, 10, 16, "spark3", "LETTER"),
        (3, 0, 1, "平", "CN_CHAR"), (3, 1, 2, "台", "CN_CHAR")}
