"""Structured Streaming jobs: running revenue totals, keyed revenue counters, windowed and
running word counts, topic relay and archive, log tailing and continuous stock allocation.

Every ``start_*`` function starts a query that reads its source from the earliest data (or
from the offsets stored in ``checkpoint``), keeps offsets and state in ``checkpoint``, and
writes to ``output``; restarting it with the same checkpoint resumes without losing or
repeating data.  Jobs that drop redelivered messages keep every message id by default;
``dedupe_within`` bounds that state with a broker-time watermark instead.  The ``(spark, data_dir)`` functions run a query to the end of the
available data (``availableNow``) in a fresh work folder and return what the sink holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.functions.text import split_keep_inner, utc_text
from tessera.operators.aggregates import word_counts
from tessera.plans.corpus import WORD_COUNT_SQL as _WORD_COUNT_SQL
from tessera.plans.flash import PURCHASES_SQL as _PURCHASES_SQL
from tessera.plans.forum import IP_NUM_SQL as _IP_NUM_SQL
from tessera.plans.forum import RULES_SQL as _RULES_SQL
from tessera.plans.messages import ORDER_MESSAGES_SQL as _ORDERS_SQL
from tessera.session import work_path
from tessera.sources import broker
from tessera.sources import ip_rules as ipr
from tessera.sources.tables import read_table, table_path
from tessera.streaming.sinks import VersionedTable, read_latest, run_available, table_stream

REVENUE = "decimal(38,2)"


def _schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name)).schema


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "broker_messages", _schema(spark, data_dir, "broker_messages"))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")


def _start_versioned(df: DataFrame, keys: list[str], output: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(VersionedTable(output, keys)) \
        .option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(w, available_now).start()


# Running revenue -------------------------------------------------------------------------

def revenue_totals(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue sum and order count, overall or per key."""
    agg = [F.sum("price").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("orders")]
    return orders.groupBy(*keys).agg(*agg) if keys else orders.agg(*agg)


def start_running_revenue(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                          by: str | None = None, available_now: bool = True,
                          dedupe_within: str | None = None) -> StreamingQuery:
    """Running revenue and order count since the start: overall (``by=None``), per category
    (``by='category'``) or per province of the buyer IP (``by='province'``, a stream-static
    range join with the IP rules)."""
    orders = broker.counted_orders(_messages(spark, data_dir), dedupe_within)
    if by == "province":
        rules = ipr.parse_ip_rules(read_table(spark, data_dir, "ip_rules", "line"))
        orders = ipr.locate_ips(orders, rules)
    keys = [by] if by else []
    return _start_versioned(revenue_totals(orders, keys), keys, output, checkpoint, available_now,
                            f"running_revenue_{by or 'total'}")


def _run_revenue(spark: SparkSession, data_dir: str, by: str | None) -> DataFrame:
    base = work_path(spark, f"running_revenue_{by or 'total'}")
    run_available(start_running_revenue(spark, data_dir, f"{base}/out", f"{base}/checkpoint", by))
    keys = [by] if by else []
    return read_latest(spark, f"{base}/out", keys, ["revenue", "orders"])


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count over the whole order stream."""
    return _run_revenue(spark, data_dir, None)


def running_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per product category over the order stream."""
    return _run_revenue(spark, data_dir, "category")


def running_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per buyer province over the order stream."""
    return _run_revenue(spark, data_dir, "province")


def start_revenue_counters(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                           available_now: bool = True, dedupe_within: str | None = None) -> StreamingQuery:
    """One keyed counter table of absolute revenue totals: (metric, key) for the overall total,
    every category and every province.  Each order contributes to three keys of one
    aggregation, so the three totals share one state store and one checkpoint."""
    rules = ipr.parse_ip_rules(read_table(spark, data_dir, "ip_rules", "line"))
    orders = ipr.locate_ips(broker.counted_orders(_messages(spark, data_dir), dedupe_within), rules)
    keyed = orders.select("price", F.explode(F.array(
        F.struct(F.lit("total").alias("metric"), F.lit("").alias("key")),
        F.struct(F.lit("category").alias("metric"), F.col("category").alias("key")),
        F.struct(F.lit("province").alias("metric"), F.col("province").alias("key")))).alias("_k"))
    totals = keyed.groupBy(F.col("_k.metric").alias("metric"), F.col("_k.key").alias("key")).agg(
        F.sum("price").cast(REVENUE).alias("revenue"))
    return _start_versioned(totals, ["metric", "key"], output, checkpoint, available_now, "revenue_counters")


def revenue_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed counter table of absolute revenue totals after the whole stream."""
    base = work_path(spark, "revenue_counters")
    run_available(start_revenue_counters(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return read_latest(spark, f"{base}/out", ["metric", "key"], ["revenue"])


# Word counts -----------------------------------------------------------------------------

def start_stream_word_count(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                            every: str = "5 seconds", available_now: bool = True,
                            dedupe_within: str | None = None) -> StreamingQuery:
    """Word counts per tumbling window of broker time.  Without ``dedupe_within`` there is no
    watermark: a message is counted in its own window however late it arrives.  With it, state
    of old ids and windows is released and rows later than the watermark are dropped."""
    m = broker.unique_messages(_messages(spark, data_dir), dedupe_within).where(F.col("value").isNotNull())
    words = m.select("timestamp", F.explode(split_keep_inner("value", " ")).alias("word"))
    counts = words.groupBy(F.window("timestamp", every).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    return _start_versioned(out, ["window_start", "word"], output, checkpoint, available_now, "stream_word_count")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5-second window of broker time after the whole stream."""
    base = work_path(spark, "stream_word_count")
    run_available(start_stream_word_count(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return read_latest(spark, f"{base}/out", ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count")


def start_running_word_count(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Counts of every word since the start over the document stream."""
    docs = table_stream(spark, data_dir, "documents", _schema(spark, data_dir, "documents"))
    return _start_versioned(word_counts(docs, "text"), ["word"], output, checkpoint, available_now, "running_word_count")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the document stream after all documents."""
    base = work_path(spark, "running_word_count")
    run_available(start_running_word_count(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return read_latest(spark, f"{base}/out", ["word"], ["count"])


# Relay, archive and tail -----------------------------------------------------------------

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def start_relay_topic(spark: SparkSession, data_dir: str, output: str, checkpoint: str, topic: str | None = None,
                      fmt: str = "parquet", available_now: bool = True,
                      dedupe_within: str | None = None) -> StreamingQuery:
    """Copy every message (of ``topic``, or all) once to the output.  Offsets are stored in the
    checkpoint; redeliveries are dropped by message id, and the file sink commits each batch
    exactly once.  With ``fmt='kafka'`` the same query produces to a topic."""
    m = _messages(spark, data_dir)
    if topic:
        m = m.where(F.col("topic") == topic)
    out = broker.unique_messages(m, dedupe_within).select(*MESSAGE_COLUMNS)
    w = out.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", output) \
        .outputMode("append").queryName("relay_topic")
    return _trigger(w, available_now).start()


def relay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the output topic holds after relaying the whole message stream."""
    base = work_path(spark, "relay_topic")
    run_available(start_relay_topic(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(*MESSAGE_COLUMNS)


def start_archive_messages(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                           max_records_per_file: int = 100_000, available_now: bool = True,
                           dedupe_within: str | None = None) -> StreamingQuery:
    """Archive messages into ``topic=<topic>/day=<yyyy-MM-dd>`` folders by broker time (UTC),
    rolling to a new file every ``max_records_per_file`` rows.

    A run of offsets of one topic and day goes to one task.  Otherwise each task would write a file for
    every day, and a busy day would still have to be spread over tasks."""
    m = broker.unique_messages(_messages(spark, data_dir), dedupe_within).withColumn(
        "day", utc_text("timestamp", "yyyy-MM-dd"))
    m = m.repartition("topic", "day", F.floor(F.col("offset") / max_records_per_file))
    w = (m.select("topic", "day", "partition", "offset", "key", "value").writeStream.format("parquet")
         .partitionBy("topic", "day").option("maxRecordsPerFile", max_records_per_file)
         .option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
         .queryName("archive_messages"))
    return _trigger(w, available_now).start()


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dated archive holds after the whole message stream."""
    base = work_path(spark, "archive_messages")
    run_available(start_archive_messages(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return (spark.read.schema("partition int, offset bigint, key string, value string, topic string, day string")
            .parquet(f"{base}/out").select("topic", "day", "partition", "offset", "key", "value"))


def start_tail_log(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every line of a file stream to ``output`` exactly once; the read position is
    the file log kept in the checkpoint."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output) \
        .outputMode("append").queryName("tail_log")
    return _trigger(w, available_now).start()


def tail_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder of rolled log files, as a stream with the file each line came from."""
    return spark.readStream.format("text").load(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def tail_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line delivered by following the log as a file stream."""
    base = work_path(spark, "tail_access_log")
    stream = table_stream(spark, data_dir, "access_log", _schema(spark, data_dir, "access_log"))
    run_available(start_tail_log(stream.select("file", "line"), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("file", "line")


# Continuous stock allocation -------------------------------------------------------------

ALLOCATION_SCHEMA = "goods_id bigint, user_id bigint, request_id bigint, ts timestamp, price double"
ALLOCATION_STATE = "won int, users array<bigint>"


def _allocate_item(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per item: winners so far and their users live in the state (bounded by the stock).
    New purchases are taken in request order; a user who already won is skipped, and once the
    stock is used up every later purchase loses."""
    won, users = (state.get[0], set(state.get[1])) if state.exists else (0, set())
    rows = pd.concat(list(batches), ignore_index=True).sort_values("request_id", kind="mergesort")
    out = []
    for r in rows.itertuples(index=False):
        if won >= r.stock_count:
            break
        if r.user_id in users:
            continue
        users.add(r.user_id)
        won += 1
        out.append((r.goods_id, r.user_id, r.request_id, r.ts, r.sale_price))
    state.update((won, sorted(users)))
    yield pd.DataFrame(out, columns=["goods_id", "user_id", "request_id", "ts", "price"])


def start_stream_allocate_stock(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Allocate stock to the purchase stream as it arrives; winners are appended as decided."""
    goods = read_table(spark, data_dir, "flash_goods").select(
        "goods_id", "sale_price", "stock_count", "start_date", "end_date")
    req = table_stream(spark, data_dir, "flash_requests", _schema(spark, data_dir, "flash_requests"))
    buys = (req.where((F.col("uri") == "/flash/buy") & F.col("user_id").isNotNull())
               .join(F.broadcast(goods), "goods_id")
               .where((F.col("ts") >= F.col("start_date")) & (F.col("ts") <= F.col("end_date")))
               .select("goods_id", "user_id", "request_id", "ts", "sale_price", "stock_count"))
    winners = buys.groupBy("goods_id").applyInPandasWithState(
        _allocate_item, ALLOCATION_SCHEMA, ALLOCATION_STATE, "append", GroupStateTimeout.NoTimeout)
    w = winners.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output) \
        .outputMode("append").queryName("stream_allocate_stock")
    return _trigger(w, available_now).start()


def stream_allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners of the continuous stock allocation after the whole request stream."""
    base = work_path(spark, "stream_allocate_stock")
    run_available(start_stream_allocate_stock(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(ALLOCATION_SCHEMA).parquet(f"{base}/out")


# Batch SQL stating what each stream holds once all input is consumed (test oracles).

RUNNING_REVENUE_SQL = f"SELECT CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders FROM ({_ORDERS_SQL})"

RUNNING_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders FROM ({_ORDERS_SQL}) GROUP BY category
"""

_LOCATED_ORDERS_SQL = f"""
SELECT o.category, o.price, CASE WHEN r.lo IS NULL THEN '未知' ELSE r.province END AS province
FROM (SELECT *, {_IP_NUM_SQL} AS ip_num FROM ({_ORDERS_SQL})) o LEFT JOIN ({_RULES_SQL}) r ON o.ip_num BETWEEN r.lo AND r.hi
"""

RUNNING_REVENUE_BY_REGION_SQL = f"""
SELECT province, CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders FROM ({_LOCATED_ORDERS_SQL}) GROUP BY province
"""

REVENUE_COUNTERS_SQL = f"""
WITH o AS ({_LOCATED_ORDERS_SQL})
SELECT 'total' AS metric, '' AS key, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM o
UNION ALL SELECT 'category', category, CAST(sum(price) AS DECIMAL(38,2)) FROM o GROUP BY category
UNION ALL SELECT 'province', province, CAST(sum(price) AS DECIMAL(38,2)) FROM o GROUP BY province
"""

STREAM_WORD_COUNT_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM broker_messages WHERE value IS NOT NULL),
w AS (SELECT "timestamp", CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
                               ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS ws FROM m),
x AS (SELECT make_timestamp((epoch_us("timestamp") // 5000000) * 5000000) AS window_start, unnest(ws) AS word FROM w)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count FROM x GROUP BY 1, 2, 3
"""

RUNNING_WORD_COUNT_SQL = _WORD_COUNT_SQL

RELAY_TOPIC_SQL = 'SELECT DISTINCT topic, "partition", "offset", key, value FROM broker_messages'

ARCHIVE_MESSAGES_SQL = """
SELECT DISTINCT topic, strftime("timestamp", '%Y-%m-%d') AS day, "partition", "offset", key, value FROM broker_messages
"""

TAIL_ACCESS_LOG_SQL = "SELECT file, line FROM access_log"

STREAM_ALLOCATE_STOCK_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY goods_id, user_id ORDER BY request_id) AS k
                          FROM ({_PURCHASES_SQL})) WHERE k = 1)
SELECT goods_id, user_id, request_id, ts, sale_price AS price FROM (
  SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY request_id) AS pos FROM c) WHERE pos <= stock_count
"""


# Stateless relays of the message stream -------------------------------------------------

def _start_files(df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool,
                 partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", output) \
        .outputMode("append").queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, available_now).start()


def start_strip_log_marker(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                           available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Relay web-log messages with only the part after the ``>>>`` marker; key unchanged."""
    m = _messages(spark, data_dir).where(F.col("topic") == "weblog")
    out = m.select("partition", "offset", "key", broker.strip_marker(F.col("value")).alias("value"))
    return _start_files(out, output, checkpoint, "strip_log_marker", available_now, fmt=fmt)


def start_stamp_messages(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                         available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Relay every message with its value prefixed by epoch milliseconds and a comma."""
    m = _messages(spark, data_dir)
    out = m.select("topic", "partition", "offset", "key",
                   F.concat(F.unix_millis("timestamp").cast("string"), F.lit(","), F.col("value")).alias("stamped"))
    return _start_files(out, output, checkpoint, "stamp_messages", available_now, fmt=fmt)


def start_route_messages(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Copy each message into the folder of every queue whose binding matches its routing key."""
    from tessera.plans.messages import route
    m = _messages(spark, data_dir)
    keyed = m.withColumn("routing_key", F.concat(F.col("topic"), F.lit("."), F.coalesce("key", F.lit("none"))))
    out = route(keyed, "routing_key").select("queue", "topic", "partition", "offset", "routing_key")
    return _start_files(out, output, checkpoint, "route_messages", available_now, partition_by=["queue"])


def start_delivery_counts(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                          available_now: bool = True, dedupe_within: str | None = None) -> StreamingQuery:
    """Running counts of order messages that parse (ok) and that do not (failed)."""
    m = broker.unique_messages(_messages(spark, data_dir).where(F.col("topic") == "orders"), dedupe_within)
    counts = broker.parse_order_messages(m).agg(F.count_if("counted").alias("ok"),
                                                F.count_if(~F.col("counted")).alias("failed"))
    return _start_versioned(counts, [], output, checkpoint, available_now, "delivery_counts")


# Rate limiting and sessions on the request stream -----------------------------------------

RATE_LIMIT_SCHEMA = "request_id bigint, uri string, user_id bigint, ts timestamp, allowed boolean"
RATE_LIMIT_STATE = "window_end timestamp, used int"


def _rate_limit_fn(seconds: int, max_count: int):
    import datetime as dt
    span = dt.timedelta(seconds=seconds)

    def fold(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        end, used = (state.get[0], state.get[1]) if state.exists else (None, 0)
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["ts", "request_id"], kind="mergesort")
        allowed = []
        for t in rows["ts"]:
            t = t.to_pydatetime()
            if end is None or t >= end:
                end, used = t + span, 1
                allowed.append(True)
            elif used < max_count:
                used += 1
                allowed.append(True)
            else:
                allowed.append(False)
        state.update((end, used))
        state.setTimeoutTimestamp(int(end.timestamp() * 1000))
        out = rows[["request_id", "uri", "user_id", "ts"]].copy()
        out["allowed"] = allowed
        yield out

    return fold


def start_rate_limit(spark: SparkSession, data_dir: str, output: str, checkpoint: str, seconds: int = 5,
                     max_count: int = 5, lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Rate limiting on the request stream: per (uri, user) the state holds the open window's
    end and its count, and expires once the watermark passes the window end, so state stays
    bounded by the users active within ``lateness``.  Requests later than the watermark are
    dropped by Spark; within a micro-batch requests are taken in (ts, request_id) order."""
    req = table_stream(spark, data_dir, "flash_requests", _schema(spark, data_dir, "flash_requests"))
    req = req.where(F.col("user_id").isNotNull()).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id"])
    out = req.select("request_id", "uri", "user_id", "ts").groupBy("uri", "user_id").applyInPandasWithState(
        _rate_limit_fn(seconds, max_count), RATE_LIMIT_SCHEMA, RATE_LIMIT_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return _start_files(out, output, checkpoint, "rate_limit", available_now)


def start_activity_sessions(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                            gap_seconds: int = 2 * 86400, lateness: str = "1 hour",
                            available_now: bool = True) -> StreamingQuery:
    """Login sessions on the request stream as session windows; a session is written once the
    watermark passes its end, so state holds only sessions that may still grow."""
    req = table_stream(spark, data_dir, "flash_requests", _schema(spark, data_dir, "flash_requests"))
    req = req.where(F.col("token").isNotNull()).withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["request_id"])
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    out = req.groupBy("token", F.session_window("ts", gap).alias("_s")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events")).drop("_s")
    return _start_files(out, output, checkpoint, "activity_sessions", available_now)
