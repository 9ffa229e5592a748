"""Flash-sale jobs: allocation of stock to purchase requests, order ids, buyer outcomes,
sale status, per-item reports, the goods list page, rate limiting and login sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sales
from tessera.sources.tables import read_table


def _goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flash_goods")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flash_requests")


def _max_stock(goods: DataFrame) -> int:
    value = goods.agg(F.max("stock_count")).first()[0]
    return int(value or 0)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.purchases(_requests(spark, data_dir), _goods(spark, data_dir))


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning orders: first come, first served, one unit per user and item, never over stock."""
    return sales.allocate(_purchases(spark, data_dir), _max_stock(_goods(spark, data_dir)))


PURCHASES_SQL = """
SELECT DISTINCT r.request_id, r.user_id, r.goods_id, r.ts, g.sale_price, g.stock_count
FROM flash_requests r JOIN flash_goods g ON r.goods_id = g.goods_id
WHERE r.uri = '/flash/buy' AND r.user_id IS NOT NULL AND r.ts BETWEEN g.start_date AND g.end_date
"""

COMPETING_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY goods_id, user_id ORDER BY ts, request_id) AS k FROM ({PURCHASES_SQL}))
WHERE k = 1
"""

ALLOCATE_STOCK_SQL = f"""
SELECT goods_id, user_id, request_id, ts, sale_price AS price FROM (
  SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY ts, request_id) AS pos FROM ({COMPETING_SQL}))
WHERE pos <= stock_count
"""


def run_allocate_stock(spark: SparkSession, input_dir: str, orders_path: str) -> None:
    """Write the winning orders of the sale to an orders table."""
    allocate_stock(spark, input_dir).write.mode("append").parquet(orders_path)


def flash_order_ids(spark: SparkSession, data_dir: str, base_max_id: int = 0) -> DataFrame:
    """Winners appended to an (empty) orders table with consecutive ids after ``base_max_id``."""
    winners = allocate_stock(spark, data_dir)
    return sales.with_order_ids(winners, base_max_id).select("order_id", "goods_id", "user_id", "request_id", "price")


FLASH_ORDER_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, request_id) AS order_id, goods_id, user_id, request_id, price FROM ({ALLOCATE_STOCK_SQL})
"""


def purchase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each competing (user, item): the order id if won, -1 if sold out, else 0."""
    purch = _purchases(spark, data_dir)
    goods = _goods(spark, data_dir)
    winners = sales.with_order_ids(sales.allocate(purch, _max_stock(goods)))
    counts = winners.groupBy("goods_id").agg(F.count(F.lit(1)).alias("_won"))
    stock = goods.select("goods_id", "stock_count").join(counts, "goods_id", "left")
    sold_out = stock.select("goods_id", ((F.coalesce("_won", F.lit(0)) >= F.col("stock_count"))
                                         | (F.col("stock_count") <= 0)).alias("_sold_out"))
    pairs = sales.competing_pairs(purch)
    out = (pairs.join(winners.select("goods_id", "user_id", "order_id"), ["goods_id", "user_id"], "left")
                .join(sold_out, "goods_id", "left"))
    result = F.when(F.col("order_id").isNotNull(), F.col("order_id")) \
        .when(F.coalesce("_sold_out", F.lit(False)), F.lit(-1)).otherwise(F.lit(0)).cast("bigint")
    return out.select("user_id", "goods_id", result.alias("result"))


PURCHASE_OUTCOMES_SQL = f"""
WITH w AS ({FLASH_ORDER_IDS_SQL}), c AS ({COMPETING_SQL}),
s AS (SELECT g.goods_id, (coalesce(n, 0) >= g.stock_count) OR g.stock_count <= 0 AS sold_out
      FROM flash_goods g LEFT JOIN (SELECT goods_id, count(*) AS n FROM w GROUP BY 1) x ON g.goods_id = x.goods_id)
SELECT c.user_id, c.goods_id,
  CAST(CASE WHEN w.order_id IS NOT NULL THEN w.order_id WHEN s.sold_out THEN -1 ELSE 0 END AS BIGINT) AS result
FROM c LEFT JOIN w ON c.goods_id = w.goods_id AND c.user_id = w.user_id LEFT JOIN s ON c.goods_id = s.goods_id
"""


def flash_sale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: purchase attempts, distinct buyers, winners, whether and when it sold out, and
    detail-page views."""
    goods = _goods(spark, data_dir)
    purch = _purchases(spark, data_dir)
    winners = sales.allocate(purch, _max_stock(goods))
    demand = purch.groupBy("goods_id").agg(F.count(F.lit(1)).alias("attempts"),
                                           F.countDistinct("user_id").alias("buyers"))
    won = winners.groupBy("goods_id").agg(F.count(F.lit(1)).alias("winners"), F.max("ts").alias("_last"))
    views = (_requests(spark, data_dir).where(F.col("uri").startswith("/goods/detail/"))
             .dropDuplicates(["request_id"]).groupBy("uri").agg(F.count(F.lit(1)).alias("detail_views")))
    g = goods.select("goods_id", "stock_count", F.concat(F.lit("/goods/detail/"), F.col("goods_id").cast("string")).alias("uri"))
    out = g.join(demand, "goods_id", "left").join(won, "goods_id", "left").join(views, "uri", "left")
    winners_n = F.coalesce("winners", F.lit(0))
    sold_out = winners_n >= F.col("stock_count")
    return out.select(
        "goods_id", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("buyers", F.lit(0)).alias("buyers"),
        winners_n.alias("winners"), sold_out.alias("sold_out"),
        F.when(sold_out & (winners_n > 0), F.col("_last")).alias("sold_out_at"),
        F.coalesce("detail_views", F.lit(0)).alias("detail_views"))


FLASH_SALE_REPORT_SQL = f"""
WITH p AS ({PURCHASES_SQL}), w AS ({ALLOCATE_STOCK_SQL}),
v AS (SELECT uri, count(DISTINCT request_id) AS n FROM flash_requests WHERE starts_with(uri, '/goods/detail/') GROUP BY uri)
SELECT g.goods_id, coalesce(pa.attempts, 0) AS attempts, coalesce(pa.buyers, 0) AS buyers,
  coalesce(wa.winners, 0) AS winners, coalesce(wa.winners, 0) >= g.stock_count AS sold_out,
  CASE WHEN coalesce(wa.winners, 0) >= g.stock_count AND coalesce(wa.winners, 0) > 0 THEN wa.last END AS sold_out_at,
  coalesce(v.n, 0) AS detail_views
FROM flash_goods g
LEFT JOIN (SELECT goods_id, count(*) AS attempts, count(DISTINCT user_id) AS buyers FROM p GROUP BY 1) pa ON g.goods_id = pa.goods_id
LEFT JOIN (SELECT goods_id, count(*) AS winners, max(ts) AS last FROM w GROUP BY 1) wa ON g.goods_id = wa.goods_id
LEFT JOIN v ON v.uri = '/goods/detail/' || CAST(g.goods_id AS VARCHAR)
"""


def goods_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goods list page: every item with its sale window, prices and stock left."""
    goods = _goods(spark, data_dir)
    winners = allocate_stock(spark, data_dir).groupBy("goods_id").agg(F.count(F.lit(1)).alias("_won"))
    left = F.col("stock_count") - F.coalesce("_won", F.lit(0))
    stock_left = F.when(F.col("stock_count") >= 0, F.greatest(left, F.lit(0))).otherwise(left).cast("int")
    return goods.join(winners, "goods_id", "left").select(
        "goods_id", "goods_name", "goods_price", "sale_price", "start_date", "end_date", stock_left.alias("stock_left"))


GOODS_LISTING_SQL = f"""
SELECT g.goods_id, goods_name, goods_price, sale_price, start_date, end_date,
  CAST(CASE WHEN stock_count >= 0 THEN greatest(stock_count - coalesce(n, 0), 0) ELSE stock_count - coalesce(n, 0) END AS INTEGER) AS stock_left
FROM flash_goods g LEFT JOIN (SELECT goods_id, count(*) AS n FROM ({ALLOCATE_STOCK_SQL}) GROUP BY 1) w ON g.goods_id = w.goods_id
"""

SALE_AS_OF = dt.datetime(2024, 5, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def sale_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = SALE_AS_OF) -> DataFrame:
    """Status and seconds left of every flash-sale item at ``as_of``."""
    return sales.sale_status(_goods(spark, data_dir), as_of)


SALE_STATUS_SQL = """
SELECT goods_id,
  CAST(CASE WHEN TIMESTAMPTZ '2024-05-03 00:00:00+00' < start_date THEN 0
            WHEN TIMESTAMPTZ '2024-05-03 00:00:00+00' <= end_date THEN 1 ELSE 2 END AS INTEGER) AS status,
  CAST(CASE WHEN TIMESTAMPTZ '2024-05-03 00:00:00+00' < start_date
            THEN floor((epoch_us(start_date) - epoch_us(TIMESTAMPTZ '2024-05-03 00:00:00+00')) / 1000000)
            WHEN TIMESTAMPTZ '2024-05-03 00:00:00+00' <= end_date THEN 0 ELSE -1 END AS BIGINT) AS remaining_seconds
FROM flash_goods
"""


def rate_limit(spark: SparkSession, data_dir: str, seconds: int = 5, max_count: int = 5) -> DataFrame:
    """Per URI and user: at most ``max_count`` requests in a window opened by the first."""
    req = _requests(spark, data_dir).where(F.col("user_id").isNotNull()).dropDuplicates(["request_id"])
    return sales.rate_limit(req, ["uri", "user_id"], seconds, max_count)


def activity_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Login sessions per token, each use renewing a ``gap`` expiry."""
    req = _requests(spark, data_dir).where(F.col("token").isNotNull()).dropDuplicates(["request_id"])
    return sales.activity_sessions(req.select("token", "ts"), "token", "ts", gap)


ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, token, ts FROM flash_requests WHERE token IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY token ORDER BY ts, request_id) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY token ORDER BY ts, request_id) >= INTERVAL 2 DAY THEN 1 ELSE 0 END AS new
      FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY token ORDER BY ts, request_id) AS sid FROM g)
SELECT token, min(ts) AS start, max(ts) AS "end", count(*) AS events FROM s GROUP BY token, sid
"""




RATE_LIMIT_SQL = """
WITH RECURSIVE q AS (
  SELECT request_id, uri, user_id, ts, row_number() OVER (PARTITION BY uri, user_id ORDER BY ts, request_id) AS rn
  FROM (SELECT DISTINCT request_id, uri, user_id, ts FROM flash_requests WHERE user_id IS NOT NULL)),
f(request_id, uri, user_id, ts, rn, wend, used, allowed) AS (
  SELECT request_id, uri, user_id, ts, rn, ts + INTERVAL 5 SECOND, 1, true FROM q WHERE rn = 1
  UNION ALL
  SELECT q.request_id, q.uri, q.user_id, q.ts, q.rn,
    CASE WHEN q.ts >= f.wend THEN q.ts + INTERVAL 5 SECOND ELSE f.wend END,
    CASE WHEN q.ts >= f.wend THEN 1 WHEN f.used < 5 THEN f.used + 1 ELSE f.used END,
    q.ts >= f.wend OR f.used < 5
  FROM f JOIN q ON q.uri = f.uri AND q.user_id = f.user_id AND q.rn = f.rn + 1)
SELECT request_id, uri, user_id, ts, allowed FROM f
"""
