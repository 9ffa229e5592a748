"""Forum web-log jobs: parsing, cleaning, page and client reports, and IP-to-province reports.

``*_SQL`` constants restate results in DuckDB SQL over the ``access_log`` and ``ip_rules``
tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.lookup import register_ip_province
from tessera.operators.ranges import DEFAULT_BUCKET_BITS, bucket_ranges
from tessera.operators.ranking import top_k
from tessera.session import work_path
from tessera.sources import access_log as al
from tessera.sources import ip_rules as ipr
from tessera.sources.files import read_lines, recompress_text, write_tsv
from tessera.sources.tables import read_table, spread


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.parse_access_log(spread(read_table(spark, data_dir, "access_log", "file", "line")))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where("valid")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return ipr.parse_ip_rules(read_table(spark, data_dir, "ip_rules", "line"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line with typed fields and a validity flag."""
    return _parsed(spark, data_dir)


PARSED_LOG_SQL = r"""
WITH a AS (
  SELECT file, line,
    CASE WHEN strpos(line, '- -') > 0 THEN trim(substr(line, 1, strpos(line, '- -') - 1)) END AS ip0,
    regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS inner0,
    strpos(line, '"') AS q1,
    length(line) - strpos(reverse(line), '"') + 1 AS ql
  FROM access_log),
b AS (
  SELECT *, regexp_matches(inner0, '^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})$') AS has_time,
    CASE WHEN q1 > 0 AND ql > q1 THEN substr(line, q1 + 1, ql - q1 - 1) END AS request0,
    CASE WHEN q1 > 0 AND ql > q1 THEN string_split_regex(trim(substr(line, ql + 1)), ' +') END AS tail
  FROM a),
c AS (
  SELECT *,
    CASE WHEN has_time AND CAST(regexp_extract(inner0, ':([0-9]{2})\s', 1) AS INTEGER) < 60 THEN
      try(make_timestamp(CAST(regexp_extract(inner0, '/([0-9]{4}):', 1) AS BIGINT),
        list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(inner0, '/([A-Za-z]{3})/', 1)),
        CAST(regexp_extract(inner0, '^([0-9]{1,2})/', 1) AS BIGINT),
        CAST(regexp_extract(inner0, ':([0-9]{2}):[0-9]{2}:[0-9]{2} ', 1) AS BIGINT),
        CAST(regexp_extract(inner0, ':([0-9]{2}):[0-9]{2} ', 1) AS BIGINT),
        CAST(regexp_extract(inner0, ':([0-9]{2}) ', 1) AS DOUBLE))) END AS lt,
    CASE WHEN has_time THEN regexp_extract(inner0, ' ([+-][0-9]{4})$', 1) END AS zone0,
    TRY_CAST(tail[1] AS INTEGER) AS status0,
    TRY_CAST(tail[2] AS BIGINT) AS bytes0
  FROM b),
d AS (
  SELECT *, coalesce(ip0 <> '', false) AND lt IS NOT NULL AND request0 IS NOT NULL AND status0 IS NOT NULL AS valid FROM c)
SELECT file, line,
  CASE WHEN valid THEN ip0 END AS ip, CASE WHEN valid THEN lt END AS local_time,
  CASE WHEN valid THEN zone0 END AS zone, CASE WHEN valid THEN request0 END AS request,
  CASE WHEN valid THEN status0 END AS status, CASE WHEN valid THEN bytes0 END AS bytes, valid
FROM d
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_SQL

CLEANED_LOG_SQL = f"""
WITH p AS ({PARSED_LOG_SQL.replace(" AND status0 IS NOT NULL", "")}),
k AS (SELECT ip, local_time, request,
        CASE WHEN starts_with(request, 'GET /') THEN substr(request, 6)
             WHEN starts_with(request, 'POST /') THEN substr(request, 7) ELSE request END AS u
      FROM p WHERE valid AND NOT starts_with(request, 'GET /static/') AND NOT starts_with(request, 'GET /uc_server'))
SELECT ip, strftime(local_time, '%Y%m%d%H%M%S') AS time,
  CASE WHEN ends_with(u, ' HTTP/1.1') THEN substr(u, 1, length(u) - 9) ELSE u END AS url
FROM k
"""


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests as (ip, compact time, url)."""
    lines = spread(read_table(spark, data_dir, "access_log", "line"))
    return al.clean_access_log(al.parse_access_log(lines, need_status=False))


CLEAN_ACCESS_LOG_SQL = CLEANED_LOG_SQL


def run_clean_access_log(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read every log file of ``input_dir`` and write tab-separated ip, time, url lines."""
    lines = read_lines(spark, input_dir, with_file=True)
    write_tsv(al.clean_access_log(al.parse_access_log(lines, need_status=False)), output_dir)


def top_pages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most visited cleaned urls; ties by url."""
    visits = clean_access_log(spark, data_dir).groupBy("url").agg(F.count(F.lit(1)).alias("visits"))
    ranked = top_k(visits, [F.col("visits").desc(), F.col("url").asc()], n, "rank")
    return ranked.select(F.col("rank").cast("int"), "url", "visits")


TOP_PAGES_SQL = f"""
WITH c AS ({CLEANED_LOG_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS visits
FROM c GROUP BY url ORDER BY visits DESC, url LIMIT 5
"""


def run_top_pages(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read the log folder and write the five most visited pages as tab-separated text."""
    lines = read_lines(spark, input_dir, with_file=True)
    cleaned = al.clean_access_log(al.parse_access_log(lines, need_status=False))
    visits = cleaned.groupBy("url").agg(F.count(F.lit(1)).alias("visits"))
    write_tsv(top_k(visits, [F.col("visits").desc(), F.col("url").asc()], 5, "rank")
              .select("rank", "url", "visits"), output_dir)


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day: requests, page views, distinct client IPs, bytes and error responses."""
    v = _valid(spark, data_dir)
    return (v.groupBy(F.to_date("local_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count_if(al.is_page_view(F.col("request"))).alias("page_views"),
                  F.countDistinct("ip").alias("unique_ips"),
                  F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"),
                  F.count_if(F.col("status") >= 400).alias("errors")))


DAILY_TRAFFIC_REPORT_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT CAST(local_time AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE NOT starts_with(request, 'GET /static/') AND NOT starts_with(request, 'GET /uc_server')) AS page_views,
  count(DISTINCT ip) AS unique_ips, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE status >= 400) AS errors
FROM p WHERE valid GROUP BY 1
"""


def top_client_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest client IPs among valid requests, with their share of all valid requests."""
    v = _valid(spark, data_dir)
    per_ip = v.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    best = top_k(per_ip, [F.col("requests").desc(), F.col("ip").asc()], k, "rank")
    total = v.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return (best.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
                .select(F.col("rank").cast("int"), "ip", "requests",
                        (F.col("requests") / F.col("_all")).alias("share")))


TOP_CLIENT_IPS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}), v AS (SELECT * FROM p WHERE valid)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank, ip, count(*) AS requests,
  count(*) / (SELECT count(*) FROM v) AS share
FROM v GROUP BY ip ORDER BY requests DESC, ip LIMIT 10
"""

RULES_SQL = r"""
SELECT DISTINCT TRY_CAST(trim(f[3]) AS BIGINT) AS lo, TRY_CAST(trim(f[4]) AS BIGINT) AS hi, f[7] AS province
FROM (SELECT string_split(line, '|') AS f FROM ip_rules)
WHERE len(f) >= 7 AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
"""

IP_NUM_SQL = r"""
CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
  AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
  AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
   + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END
"""

LOCATED_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}), r AS ({RULES_SQL}),
q AS (SELECT ip, local_time, {IP_NUM_SQL} AS ip_num FROM p WHERE valid)
SELECT ip, ip_num, CASE WHEN r.lo IS NULL THEN '未知' ELSE r.province END AS province, local_time
FROM q LEFT JOIN r ON q.ip_num BETWEEN r.lo AND r.hi
"""


def locate_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request labelled with the province of its IP, unknown when no rule covers it."""
    return ipr.locate_ips(_valid(spark, data_dir).select("ip"), _rules(spark, data_dir))


LOCATE_IPS_SQL = f"SELECT ip, ip_num, province FROM ({LOCATED_SQL})"


def range_join_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests joined to the rule range covering their IP number; uncovered requests drop out."""
    out = ipr.range_join_ips(_valid(spark, data_dir).select("ip"), _rules(spark, data_dir))
    return out.select("ip", "ip_num", "lo", "hi", "province")


RANGE_JOIN_IPS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}), r AS ({RULES_SQL}),
q AS (SELECT ip, {IP_NUM_SQL} AS ip_num FROM p WHERE valid)
SELECT ip, ip_num, lo, hi, province FROM q JOIN r ON q.ip_num BETWEEN r.lo AND r.hi
"""


def hits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per province of the client IP, unmatched IPs under the unknown label."""
    return locate_ips(spark, data_dir).groupBy("province").agg(F.count(F.lit(1)).alias("hits"))


HITS_BY_REGION_SQL = f"SELECT province, count(*) AS hits FROM ({LOCATED_SQL}) GROUP BY province"


def run_hits_by_region(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read the log folder and the rule file folder below ``input_dir`` (``access_log/`` and
    ``ip_rules/``) and write province and hits as tab-separated text."""
    lines = read_lines(spark, f"{input_dir}/access_log", with_file=True)
    rules = ipr.parse_ip_rules(read_lines(spark, f"{input_dir}/ip_rules").withColumnRenamed("value", "line"))
    located = ipr.locate_ips(al.parse_access_log(lines).where("valid").select("ip"), rules)
    write_tsv(located.groupBy("province").agg(F.count(F.lit(1)).alias("hits")), output_dir)


def hits_by_region_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report as SQL over registered views, with a registered function from address to province."""
    register_ip_province(spark, "ip_province", bucket_ranges(_rules(spark, data_dir)), DEFAULT_BUCKET_BITS)
    _valid(spark, data_dir).select("ip").createOrReplaceTempView("valid_requests")
    return spark.sql(f"""
        SELECT CASE WHEN p.lo IS NULL THEN '{ipr.UNKNOWN}' ELSE p.province END AS province, count(*) AS hits
        FROM valid_requests v LEFT JOIN LATERAL ip_province(v.ip) p GROUP BY 1""")


def region_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client IPs per log day and province."""
    v = _valid(spark, data_dir).select("ip", F.to_date("local_time").alias("day"))
    located = ipr.locate_ips(v, _rules(spark, data_dir))
    return located.groupBy("day", "province").agg(F.count(F.lit(1)).alias("hits"),
                                                  F.countDistinct("ip").alias("unique_ips"))


REGION_DAILY_HITS_SQL = f"""
SELECT CAST(local_time AS DATE) AS day, province, count(*) AS hits, count(DISTINCT ip) AS unique_ips
FROM ({LOCATED_SQL}) GROUP BY 1, 2
"""


def recompress_access_log(spark: SparkSession, data_dir: str, codec: str = "gzip") -> DataFrame:
    """Write the raw lines as text compressed with ``codec`` and read them back."""
    log = read_table(spark, data_dir, "access_log", "line")
    return recompress_text(log, "line", work_path(spark, "recompress_access_log"), codec)


RECOMPRESS_ACCESS_LOG_SQL = "SELECT line FROM access_log"


def overlapping_ip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality check of the rule file: pairs of valid rules whose ranges overlap, which
    would give a request two provinces."""
    return ipr.overlapping_rules(_rules(spark, data_dir))


OVERLAPPING_IP_RULES_SQL = f"""
WITH r AS ({RULES_SQL})
SELECT a.lo AS a_lo, a.hi AS a_hi, a.province AS a_province, b.lo AS b_lo, b.hi AS b_hi, b.province AS b_province
FROM r a JOIN r b ON a.lo <= b.hi AND b.lo <= a.hi
  AND (a.lo < b.lo OR (a.lo = b.lo AND (a.hi < b.hi OR (a.hi = b.hi AND a.province < b.province))))
"""


def unknown_ip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day: valid requests, those whose IP no rule covers, and their share, to watch
    the coverage of the rule file."""
    v = _valid(spark, data_dir).select("ip", F.to_date("local_time").alias("day"))
    located = ipr.locate_ips(v, _rules(spark, data_dir))
    out = located.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_if(F.col("province") == ipr.UNKNOWN).alias("unknown"))
    return out.withColumn("share", F.col("unknown") / F.col("requests"))


UNKNOWN_IP_SHARE_SQL = f"""
SELECT CAST(local_time AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE province = '未知') AS unknown,
  count(*) FILTER (WHERE province = '未知') / count(*) AS share
FROM ({LOCATED_SQL}) GROUP BY 1
"""
