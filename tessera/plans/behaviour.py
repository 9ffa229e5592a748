"""What users do one after the other: event transitions, visits, funnels, and what to suggest to them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import epoch_millis, field, is_unsigned_int
from tessera.operators import graph
from tessera.operators.joins import salted_join
from tessera.operators.partitions import per_partition
from tessera.operators.sessions import sessions
from tessera.plans import flash, forum
from tessera.plans.social import EDGES_SQL
from tessera.sources import access_log, broker
from tessera.sources.tables import read_table, spread

TRANSITIONS = "from_type string, to_type string, transitions bigint, users bigint"


def count_transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often one event type follows another, and for how many users, in rows ordered by user and time."""
    user, before, seen = None, None, set()
    found, users = Counter(), Counter()
    for batch in batches:
        for who, kind in zip(batch["user_id"].tolist(), batch["event_type"].tolist()):
            if who == user:
                pair = before, kind
                found[pair] += 1
                if pair not in seen:
                    seen.add(pair)
                    users[pair] += 1
            else:
                user, seen = who, set()
            before = kind
    if found:
        yield pd.DataFrame([(*pair, n, users[pair]) for pair, n in found.items()], columns=["from_type", "to_type", "transitions", "users"])


def event_transitions(spark: SparkSession, data_dir: str, n: int | None = None, function=count_transitions) -> DataFrame:
    """How often each event type follows another for the same user.

    ``function`` runs once for each of ``n`` partitions; all events of a user are in one of them."""
    events = read_table(spark, data_dir, "events", "user_id", "ts", "event_id", "event_type").where("user_id IS NOT NULL AND ts IS NOT NULL")
    parts = per_partition(events, function, TRANSITIONS, ["user_id"], ["ts", "event_id", "event_type"], n, ["user_id", "event_type"])
    return parts.groupBy("from_type", "to_type").agg(F.sum("transitions").alias("transitions"), F.sum("users").alias("users"))


EVENT_TRANSITIONS_SQL = """
WITH o AS (
  SELECT user_id, event_type, lag(event_type) OVER w AS before, row_number() OVER w AS k
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type NULLS FIRST))
SELECT before AS from_type, event_type AS to_type, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM o WHERE k > 1 GROUP BY 1, 2
"""


def _weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web-log message once, as the fields behind its marker."""
    messages = read_table(spark, data_dir, "broker_messages", "topic", "partition", "offset", "value").where(F.col("topic") == "weblog")
    return broker.unique_messages(messages).select(F.split(broker.strip_marker(F.col("value")), ",", -1).alias("fields"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five others that share the most interested users."""
    f = F.col("fields")
    seen = _weblog(spark, data_dir).where((F.size(f) == 4) & (f[0] != "") & (f[1] != ""))
    return graph.related_items(seen.select(f[1].alias("item"), f[0].alias("user")).distinct()) \
        .select(F.col("item").alias("product"), "rank", "related", "users")


RELATED_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", CASE WHEN contains(value, '>>>') THEN split_part(value, '>>>', 2) ELSE value END AS v
           FROM broker_messages WHERE topic = 'weblog'),
i AS (SELECT DISTINCT f[1] AS u, f[2] AS p FROM (SELECT string_split(v, ',') AS f FROM m) WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> ''),
c AS (SELECT a.p AS product, b.p AS related, count(*) AS users FROM i a JOIN i b ON a.u = b.u AND a.p <> b.p GROUP BY 1, 2)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY users DESC, related) AS INTEGER) AS rank, related, users
FROM c QUALIFY rank <= 5
"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten people whom each user may know: names that the user's friends list and the user doesn't."""
    return graph.friend_suggestions(graph.parse_adjacency(read_table(spark, data_dir, "friend_lists", "line")))


FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({EDGES_SQL}),
c AS (SELECT a.owner, b.friend AS suggestion, count(*) AS common FROM e a JOIN e b ON a.friend = b.owner
      WHERE b.friend <> a.owner AND NOT EXISTS (SELECT 1 FROM e x WHERE x.owner = a.owner AND x.friend = b.friend) GROUP BY 1, 2)
SELECT owner, CAST(row_number() OVER (PARTITION BY owner ORDER BY common DESC, suggestion) AS INTEGER) AS rank, suggestion, common
FROM c QUALIFY rank <= 10
"""

DETAIL_PAGE = "/goods/detail/"


def flash_sale_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flash-sale item: users who saw its page, then asked for the purchase address, then to buy, and who won.

    Each step must come after the first match of the step before.  Only the least or latest request of a user counts
    at each step, so a user's requests are reduced where they are read and never gathered."""
    pair, at = ["goods_id", "user_id"], F.struct("ts", "request_id")
    requests = read_table(spark, data_dir, "flash_requests", *pair, "uri", "ts", "request_id").where("user_id IS NOT NULL")
    item = F.substring("uri", len(DETAIL_PAGE) + 1, 30)
    views = requests.where(F.col("uri").startswith(DETAIL_PAGE)).withColumn("goods_id", item.try_cast("bigint")) \
        .where(item == F.col("goods_id").cast("string"))
    viewed = views.groupBy(*pair).agg(F.min(at).alias("first_view"))
    paths = requests.where(F.col("uri") == "/flash/path").select(*pair, at.alias("at"))
    asked = salted_join(paths, viewed, pair).where(F.col("at") > F.col("first_view")).groupBy(*pair).agg(F.min("at").alias("first_path"))
    bought = requests.where(F.col("uri") == "/flash/buy").groupBy(*pair).agg(F.max(at).alias("last_buy"))
    won = flash.allocate_stock(spark, data_dir).select(*pair, F.lit(True).alias("won"))
    users = viewed.join(asked, pair, "left").join(bought, pair, "left").join(won, pair, "left")
    buys = F.coalesce(F.col("last_buy") > F.col("first_path"), F.lit(False))
    steps = users.groupBy("goods_id").agg(F.count(F.lit(1)).alias("viewers"), F.count("first_path").alias("path_users"),
                                          F.count_if(buys).alias("buyers"), F.count_if(buys & F.col("won").isNotNull()).alias("winners"))
    goods = read_table(spark, data_dir, "flash_goods", "goods_id").distinct()
    return goods.join(steps, "goods_id", "left").select("goods_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in steps.columns[1:]])


FLASH_SALE_FUNNEL_SQL = f"""
WITH r AS (SELECT goods_id, user_id, uri, row(ts, request_id) AS at FROM flash_requests WHERE user_id IS NOT NULL),
v AS (SELECT g.goods_id, r.user_id, min(r.at) AS at FROM flash_goods g JOIN r ON r.uri = '/goods/detail/' || g.goods_id GROUP BY 1, 2),
p AS (SELECT v.goods_id, v.user_id, min(r.at) AS at FROM v JOIN r ON r.goods_id = v.goods_id AND r.user_id = v.user_id
      AND r.uri = '/flash/path' AND r.at > v.at GROUP BY 1, 2),
b AS (SELECT DISTINCT p.goods_id, p.user_id FROM p JOIN r ON r.goods_id = p.goods_id AND r.user_id = p.user_id
      AND r.uri = '/flash/buy' AND r.at > p.at),
w AS (SELECT b.* FROM b JOIN ({flash.ALLOCATE_STOCK_SQL}) a ON a.goods_id = b.goods_id AND a.user_id = b.user_id)
SELECT g.goods_id, (SELECT count(*) FROM v WHERE v.goods_id = g.goods_id) AS viewers,
  (SELECT count(*) FROM p WHERE p.goods_id = g.goods_id) AS path_users,
  (SELECT count(*) FROM b WHERE b.goods_id = g.goods_id) AS buyers,
  (SELECT count(*) FROM w WHERE w.goods_id = g.goods_id) AS winners
FROM (SELECT DISTINCT goods_id FROM flash_goods) g
"""


def landing_page_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per page where visits begin: those visits, the ones that see no other page, and the pages seen in them."""
    views = forum.clean_access_log(spark, data_dir).distinct()
    at = F.unix_micros(F.try_to_timestamp(F.concat("time", F.lit("+00")), F.lit("yyyyMMddHHmmssx")))
    visits = sessions(views.withColumn("at", at), "ip", "at", gap_minutes * 60_000_000, ["url"])
    return visits.groupBy("url").agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("events") == 1).alias("bounces"),
                                     F.sum("events").alias("page_views"))


LANDING_PAGE_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT ip, strptime(time, '%Y%m%d%H%M%S') AS t, url FROM ({forum.CLEANED_LOG_SQL})),
o AS (SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS opens FROM v WINDOW w AS (PARTITION BY ip ORDER BY t, url)),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ip ORDER BY t, url) AS visit FROM o),
g AS (SELECT first(url ORDER BY t, url) AS url, count(*) AS n FROM s GROUP BY ip, visit)
SELECT url, count(*) AS visits, count(*) FILTER (WHERE n = 1) AS bounces, CAST(sum(n) AS BIGINT) AS page_views FROM g GROUP BY url
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per source and UTC hour over the forum, the traffic probe, the app and the shop.

    Times come as epoch milliseconds or as text with a UTC offset; events without a readable one have no hour."""
    def timed(rows, source, ms):
        return rows.select(F.lit(source).alias("source"), ms.alias("ms"))
    digits = lambda c: F.when(is_unsigned_int(c), c.try_cast("bigint"))
    log = access_log.parse_access_log(spread(read_table(spark, data_dir, "access_log", "line")))
    flow = read_table(spark, data_dir, "flow_log", "line")
    app = broker.parse_applog(read_table(spark, data_dir, "broker_messages"))
    events = (timed(log, "forum", epoch_millis("local_time", "zone"))
              .unionByName(timed(flow, "traffic", digits(field(F.split("line", "\t", -1), 0))))
              .unionByName(timed(app, "app", F.unix_millis("event_time")))
              .unionByName(timed(_weblog(spark, data_dir), "shop", digits(field("fields", -1)))))
    hour = (F.floor(F.col("ms") / 3_600_000) * 3_600_000).alias("hour_ms")
    return events.groupBy("source", hour).agg(F.count(F.lit(1)).alias("events"))


HOURLY_ACTIVITY_SQL = f"""
WITH e AS (
  SELECT 'forum' AS source, epoch_ms(local_time) - (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
    * (CAST(zone[2:3] AS BIGINT) * 60 + CAST(zone[4:5] AS BIGINT)) * 60000 AS ms FROM ({forum.PARSED_LOG_SQL})
  UNION ALL SELECT 'traffic', CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[0-9]+') THEN TRY_CAST(split_part(line, chr(9), 1) AS BIGINT) END FROM flow_log
  UNION ALL SELECT 'app', CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN epoch_ms(TRY_CAST(json_extract_string(value, '$.date') AS TIMESTAMPTZ)) END
    FROM (SELECT DISTINCT "partition", "offset", value FROM broker_messages WHERE topic = 'applog')
  UNION ALL SELECT 'shop', CASE WHEN regexp_full_match(string_split(v, ',')[-1], '[0-9]+') THEN TRY_CAST(string_split(v, ',')[-1] AS BIGINT) END
    FROM (SELECT DISTINCT "partition", "offset", CASE WHEN contains(value, '>>>') THEN split_part(value, '>>>', 2) ELSE value END AS v
          FROM broker_messages WHERE topic = 'weblog'))
SELECT source, ms // 3600000 * 3600000 AS hour_ms, count(*) AS events FROM e GROUP BY 1, 2
"""
