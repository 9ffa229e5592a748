"""Jobs over the order, line, part, customer, supplier, nation and region tables.

Each ``name(spark, data_dir)`` function returns its result as a DataFrame; ``run_*`` entry
points read an input folder and write tab-separated text to an output folder.  Constants
ending in ``_SQL`` state the same result in plain SQL over the tables and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tessera.operators import aggregates as agg
from tessera.operators.joins import bounded_broadcast, cogroup_lists
from tessera.operators.ranking import global_row_index, latest_per_key, top_k, top_n_per_group
from tessera.sources.files import write_tsv
from tessera.sources.tables import read_table, spread

MONEY = "decimal(18,2)"


def top_lines_per_order(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each order's n lines with the highest part price times quantity, computed in exact
    decimals; ties go to the smaller part key, then the smaller line number."""
    lines = spread(read_table(spark, data_dir, "lineitem", "l_orderkey", "l_partkey", "l_linenumber", "l_quantity"))
    parts = read_table(spark, data_dir, "part", "p_partkey", "p_retailprice")
    priced = lines.join(parts, lines.l_partkey == parts.p_partkey).select(
        "l_orderkey", "l_partkey", "l_linenumber",
        (F.col("p_retailprice").cast(MONEY) * F.col("l_quantity").cast(MONEY)).cast("decimal(38,4)").alias("amount"))
    ranked = top_n_per_group(priced, ["l_orderkey"],
                             [F.col("amount").desc(), F.col("l_partkey").asc(), F.col("l_linenumber").asc()], n)
    return ranked.select("l_orderkey", "rank", "l_partkey", "l_linenumber", "amount")


TOP_LINES_PER_ORDER_SQL = """
SELECT l_orderkey, rank, l_partkey, l_linenumber, amount FROM (
  SELECT l_orderkey, l_partkey, l_linenumber,
         CAST(CAST(p_retailprice AS DECIMAL(18,2)) * CAST(l_quantity AS DECIMAL(18,2)) AS DECIMAL(38,4)) AS amount,
         CAST(row_number() OVER (PARTITION BY l_orderkey ORDER BY
              CAST(p_retailprice AS DECIMAL(18,2)) * CAST(l_quantity AS DECIMAL(18,2)) DESC,
              l_partkey, l_linenumber) AS INTEGER) AS rank
  FROM lineitem JOIN part ON l_partkey = p_partkey) t
WHERE rank <= 3
"""


def run_top_lines_per_order(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read the tables of ``input_dir`` and write the top lines per order as tab-separated text."""
    write_tsv(top_lines_per_order(spark, input_dir), output_dir)


def revenue_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of extended prices and number of lines per order."""
    li = read_table(spark, data_dir, "lineitem", "l_orderkey", "l_extendedprice")
    return li.groupBy("l_orderkey").agg(F.sum("l_extendedprice").alias("revenue"),
                                        F.count(F.lit(1)).alias("lines"))


REVENUE_BY_ORDER_SQL = """
SELECT l_orderkey, sum(l_extendedprice) AS revenue, count(*) AS lines FROM lineitem GROUP BY l_orderkey
"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (user, type) and per type (user null), as two grouping sets of one
    aggregate so the events are read and shuffled once."""
    ev = read_table(spark, data_dir, "events", "user_id", "event_type")
    rolled = ev.rollup("event_type", "user_id").agg(F.count(F.lit(1)).alias("n"),
                                                   F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).select("user_id", "event_type", "n")


EVENT_TYPE_COUNTS_SQL = """
SELECT user_id, event_type, count(*) AS n FROM events GROUP BY GROUPING SETS ((user_id, event_type), (event_type))
"""


def lineitem_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sum, count and mean of line quantities."""
    li = read_table(spark, data_dir, "lineitem", "l_quantity")
    return li.agg(F.sum("l_quantity").alias("total"), F.count("l_quantity").alias("n"),
                  F.avg("l_quantity").alias("mean"))


LINEITEM_STATS_SQL = """
SELECT sum(l_quantity) AS total, count(l_quantity) AS n, avg(l_quantity) AS mean FROM lineitem
"""


def nations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation names per region in nation-key order, as a list and as comma-joined text."""
    nation = read_table(spark, data_dir, "nation")
    grouped = nation.groupBy("n_regionkey").agg(
        F.sort_array(F.collect_list(F.struct("n_nationkey", "n_name"))).alias("_pairs"))
    names = F.transform("_pairs", lambda p: p["n_name"])
    return grouped.select("n_regionkey", names.alias("names"),
                          F.array_join(names, ",").alias("names_text"))


NATIONS_BY_REGION_SQL = """
SELECT n_regionkey, list(n_name ORDER BY n_nationkey) AS names,
       coalesce(string_agg(n_name, ',' ORDER BY n_nationkey), '') AS names_text
FROM nation GROUP BY n_regionkey
"""


def sum_of_bucket_maxima(spark: SparkSession, data_dir: str, seed: float = 0.0) -> DataFrame:
    """Per return flag: seed plus the sum over line numbers of the largest quantity."""
    li = read_table(spark, data_dir, "lineitem", "l_returnflag", "l_linenumber", "l_quantity")
    return agg.sum_of_bucket_maxima(li, "l_returnflag", "l_linenumber", "l_quantity", seed)


SUM_OF_BUCKET_MAXIMA_SQL = """
SELECT l_returnflag, 0 + sum(m) AS total FROM (
  SELECT l_returnflag, l_linenumber, max(l_quantity) AS m FROM lineitem GROUP BY 1, 2) GROUP BY 1
"""


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest event of every user (latest time, then highest event id)."""
    ev = read_table(spark, data_dir, "events", "user_id", "event_id", "ts", "event_type", "value")
    return latest_per_key(ev, ["user_id"], ["ts", "event_id"], ["event_id", "ts", "event_type", "value"])


LATEST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn FROM events)
WHERE rn = 1
"""


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k orders with the highest total price, with their position."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_totalprice")
    ranked = top_k(o, [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], k)
    return ranked.select(F.col("pos").cast("int"), "o_orderkey", "o_totalprice")


LARGEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS pos, o_orderkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10
"""

LOOKUP_KEYS = (1, 2, 3, 7, 32, 999999999999)


def lookup_orders(spark: SparkSession, data_dir: str, keys=LOOKUP_KEYS) -> DataFrame:
    """Multi-get by key: an IN filter that reaches the Parquet scan."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice")
    return o.where(F.col("o_orderkey").isin(list(keys)))


LOOKUP_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice FROM orders
WHERE o_orderkey IN (1, 2, 3, 7, 32, 999999999999)
"""


def orders_in_price_range(spark: SparkSession, data_dir: str, lo: float = 100000, hi: float = 200000,
                          upper_open: bool = False) -> DataFrame:
    """Orders whose total price lies in [lo, hi] (or [lo, hi) with ``upper_open``)."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_totalprice")
    p = F.col("o_totalprice")
    upper = p < hi if upper_open else p <= hi
    return o.where((p >= lo) & upper)


ORDERS_IN_PRICE_RANGE_SQL = """
SELECT o_orderkey, o_totalprice FROM orders WHERE o_totalprice BETWEEN 100000 AND 200000
"""


def part_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part names split at single spaces (trailing spaces dropped, inner empty words kept)."""
    part = read_table(spark, data_dir, "part", "p_partkey", "p_name")
    words = F.split(F.regexp_replace("p_name", r" +\z", ""), " ", -1)
    return part.select("p_partkey", F.posexplode(words).alias("pos", "word"))


PART_NAME_WORDS_SQL = """
SELECT p_partkey, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT p_partkey, string_split(regexp_replace(p_name, ' +$', ''), ' ') AS w FROM part WHERE p_name IS NOT NULL)
"""


@udtf(returnType="pos: int, word: string", useArrow=False)
class PartWords:
    """Table function: one row per space-separated word of a name, with its position.

    Rows travel pickled: with Arrow, Spark would build a data frame for each single name."""

    def eval(self, name: str):
        if name is None:
            return
        for i, w in enumerate(name.rstrip(" ").split(" ")):
            yield i, w


def part_words_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same explosion through a table function registered by name and called from SQL."""
    spark.udtf.register("part_words", PartWords)
    read_table(spark, data_dir, "part", "p_partkey", "p_name").createOrReplaceTempView("part_names")
    return spark.sql("SELECT p.p_partkey, w.pos, w.word FROM part_names p, LATERAL part_words(p.p_name) w")


def union_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and suppliers as one bag of (side, key, name, nation)."""
    c = read_table(spark, data_dir, "customer").select(
        F.lit("c").alias("side"), F.col("c_custkey").alias("key"), F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, data_dir, "supplier").select(
        F.lit("s").alias("side"), F.col("s_suppkey").alias("key"), F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nationkey"))
    return c.unionByName(s)


UNION_PARTIES_SQL = """
SELECT 'c' AS side, c_custkey AS key, c_name AS name, c_nationkey AS nationkey FROM customer
UNION ALL SELECT 's', s_suppkey, s_name, s_nationkey FROM supplier
"""


def distinct_nation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation keys used by customers or suppliers, each once."""
    c = read_table(spark, data_dir, "customer").select(F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, data_dir, "supplier").select(F.col("s_nationkey").alias("nationkey"))
    return c.unionByName(s).distinct()


DISTINCT_NATION_KEYS_SQL = """
SELECT c_nationkey AS nationkey FROM customer UNION SELECT s_nationkey FROM supplier
"""


def common_nation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation keys used by both customers and suppliers."""
    c = read_table(spark, data_dir, "customer").select(F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, data_dir, "supplier").select(F.col("s_nationkey").alias("nationkey"))
    return c.intersect(s)


COMMON_NATION_KEYS_SQL = """
SELECT c_nationkey AS nationkey FROM customer INTERSECT SELECT s_nationkey FROM supplier
"""


def user_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the lines of their orders and exact line amounts; a customer with no
    order line keeps one row whose order columns are null."""
    cust = read_table(spark, data_dir, "customer", "c_custkey", "c_name")
    orders = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey")
    lines = spread(read_table(spark, data_dir, "lineitem", "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"))
    part = read_table(spark, data_dir, "part", "p_partkey", "p_retailprice")
    ol = (orders.join(lines, orders.o_orderkey == lines.l_orderkey)
                .join(part, F.col("l_partkey") == part.p_partkey, "left")
                .select("o_custkey", "o_orderkey", "l_linenumber", "l_partkey", "l_quantity",
                        F.col("p_retailprice").cast(MONEY).alias("price")))
    out = cust.join(ol, cust.c_custkey == ol.o_custkey, "left")
    return out.select("c_custkey", "c_name", "o_orderkey", "l_linenumber", "l_partkey", "l_quantity", "price",
                      (F.col("price") * F.col("l_quantity").cast(MONEY)).cast("decimal(38,4)").alias("amount"))


USER_ORDER_DETAILS_SQL = """
SELECT c_custkey, c_name, o_orderkey, l_linenumber, l_partkey, l_quantity, price,
       CAST(price * CAST(l_quantity AS DECIMAL(18,2)) AS DECIMAL(38,4)) AS amount
FROM customer LEFT JOIN (
  SELECT o_custkey, o_orderkey, l_linenumber, l_partkey, l_quantity, CAST(p_retailprice AS DECIMAL(18,2)) AS price
  FROM orders JOIN lineitem ON o_orderkey = l_orderkey LEFT JOIN part ON l_partkey = p_partkey) ol
ON c_custkey = o_custkey
"""


def run_user_order_details(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read the tables of ``input_dir`` and write customer order details as tab-separated text."""
    write_tsv(user_order_details(spark, input_dir), output_dir)


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the order's customer name; repeated keys multiply."""
    orders = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey")
    cust = read_table(spark, data_dir, "customer", "c_custkey", "c_name")
    lines = read_table(spark, data_dir, "lineitem", "l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    oc = orders.join(cust, orders.o_custkey == cust.c_custkey)
    return oc.join(lines, oc.o_orderkey == lines.l_orderkey).select(
        "o_orderkey", "o_custkey", "c_name", "l_linenumber", "l_partkey", "l_quantity")


ENRICH_ORDER_LINES_SQL = """
SELECT o_orderkey, o_custkey, c_name, l_linenumber, l_partkey, l_quantity
FROM orders JOIN customer ON o_custkey = c_custkey JOIN lineitem ON o_orderkey = l_orderkey
"""


def run_enrich_order_lines(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read the tables of ``input_dir`` and write the enriched lines as tab-separated text."""
    write_tsv(enrich_order_lines(spark, input_dir), output_dir)


def orders_right_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its lines, or one row with null line columns."""
    lines = read_table(spark, data_dir, "lineitem", "l_orderkey", "l_linenumber")
    orders = read_table(spark, data_dir, "orders", "o_orderkey")
    return lines.join(orders, lines.l_orderkey == orders.o_orderkey, "right").select(
        "o_orderkey", "l_orderkey", "l_linenumber")


ORDERS_RIGHT_JOIN_LINES_SQL = """
SELECT o_orderkey, l_orderkey, l_linenumber FROM lineitem RIGHT JOIN orders ON l_orderkey = o_orderkey
"""


def customer_supplier_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and suppliers matched on equal keys, unmatched rows of both sides kept."""
    c = read_table(spark, data_dir, "customer", "c_custkey", "c_name")
    s = read_table(spark, data_dir, "supplier", "s_suppkey", "s_name")
    return c.join(s, c.c_custkey == s.s_suppkey, "full").select("c_custkey", "c_name", "s_suppkey", "s_name")


CUSTOMER_SUPPLIER_FULL_JOIN_SQL = """
SELECT c_custkey, c_name, s_suppkey, s_name FROM customer FULL JOIN supplier ON c_custkey = s_suppkey
"""


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have at least one line, each once."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey", "o_totalprice")
    li = read_table(spark, data_dir, "lineitem", "l_orderkey")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left_semi")


ORDERS_WITH_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice FROM orders WHERE EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no line refers to."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey", "o_totalprice")
    li = read_table(spark, data_dir, "lineitem", "l_orderkey")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def nation_region_theta_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-equi join; the region side is a fixed five-row dimension, broadcast after a row check."""
    n = read_table(spark, data_dir, "nation", "n_nationkey", "n_name")
    r = bounded_broadcast(read_table(spark, data_dir, "region", "r_regionkey", "r_name"), 10_000)
    return n.join(r, n.n_nationkey > r.r_regionkey).select("n_nationkey", "n_name", "r_regionkey", "r_name")


NATION_REGION_THETA_JOIN_SQL = """
SELECT n_nationkey, n_name, r_regionkey, r_name FROM nation JOIN region ON n_nationkey > r_regionkey
"""


def nation_region_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cartesian product of two fixed dimension tables; the smaller side is broadcast after a
    row check, so the product is formed map-side without a shuffle."""
    n = read_table(spark, data_dir, "nation", "n_nationkey")
    r = bounded_broadcast(read_table(spark, data_dir, "region", "r_regionkey"), 10_000)
    return n.crossJoin(r)


NATION_REGION_CROSS_SQL = "SELECT n_nationkey, r_regionkey FROM nation CROSS JOIN region"


def nation_balance_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nation key: customer and supplier balance lists and their combined sum."""
    c = read_table(spark, data_dir, "customer", "c_nationkey", "c_acctbal")
    s = read_table(spark, data_dir, "supplier", "s_nationkey", "s_acctbal")
    grouped = cogroup_lists(c, s, "c_nationkey", "s_nationkey", "c_acctbal", "s_acctbal", "nationkey",
                            "customer_balances", "supplier_balances")
    plus = lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    total = (F.aggregate("customer_balances", F.lit(0.0), plus)
             + F.aggregate("supplier_balances", F.lit(0.0), plus))
    return grouped.withColumn("total", total)


NATION_BALANCE_COGROUP_SQL = """
SELECT coalesce(c.k, s.k) AS nationkey, coalesce(c.l, []) AS customer_balances, coalesce(s.l, []) AS supplier_balances,
       coalesce(c.t, 0) + coalesce(s.t, 0) AS total
FROM (SELECT c_nationkey AS k, list(c_acctbal ORDER BY c_acctbal) AS l, sum(c_acctbal) AS t FROM customer GROUP BY 1) c
FULL JOIN (SELECT s_nationkey AS k, list(s_acctbal ORDER BY s_acctbal) AS l, sum(s_acctbal) AS t FROM supplier GROUP BY 1) s
ON c.k IS NOT DISTINCT FROM s.k
"""


def zip_customers_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th customer and the i-th part by key order, through distributed row indexes."""
    c = global_row_index(read_table(spark, data_dir, "customer", "c_custkey"), ["c_custkey"], "i")
    p = global_row_index(read_table(spark, data_dir, "part", "p_partkey"), ["p_partkey"], "i")
    return c.join(p, "i").select("i", "c_custkey", "p_partkey")


ZIP_CUSTOMERS_PARTS_SQL = """
SELECT c.i, c_custkey, p_partkey FROM
 (SELECT row_number() OVER (ORDER BY c_custkey) AS i, c_custkey FROM customer) c JOIN
 (SELECT row_number() OVER (ORDER BY p_partkey) AS i, p_partkey FROM part) p ON c.i = p.i
"""

# Order priority text to numeric code; anything else (or null) maps to 0.
PRIORITY_CODES = {"1-URGENT": 1, "2-HIGH": 2, "3-MEDIUM": 3, "4-NOT SPECIFIED": 4, "5-LOW": 5}


def map_lookup(col, mapping: dict, default):
    """Look a column up in a small constant dictionary held inline in the plan."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.when(c.isNotNull(), F.try_element_at(m, c)), F.lit(default))


def order_priority_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the numeric code of their priority text (0 when unknown)."""
    o = read_table(spark, data_dir, "orders", "o_orderkey", "o_orderpriority")
    return o.withColumn("code", map_lookup("o_orderpriority", PRIORITY_CODES, 0).cast("int"))


ORDER_PRIORITY_CODES_SQL = """
SELECT o_orderkey, o_orderpriority, CAST(CASE o_orderpriority WHEN '1-URGENT' THEN 1 WHEN '2-HIGH' THEN 2
  WHEN '3-MEDIUM' THEN 3 WHEN '4-NOT SPECIFIED' THEN 4 WHEN '5-LOW' THEN 5 ELSE 0 END AS INTEGER) AS code FROM orders
"""


def partition_layout_totals(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Lines and quantity per return flag, processed per partition after co-locating the flags."""
    li = read_table(spark, data_dir, "lineitem", "l_returnflag", "l_quantity")
    return agg.co_located_totals(li, "l_returnflag", "l_quantity", n)


PARTITION_LAYOUT_TOTALS_SQL = """
SELECT l_returnflag, count(*) AS lines, sum(l_quantity) AS quantity FROM lineitem GROUP BY l_returnflag
"""
