"""Traffic-probe jobs: per-phone totals, the running-total and sorted reports, phone
validation, JSON conversion, and CSV and sequence-file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_index, running_totals
from tessera.session import work_path
from tessera.sources import files
from tessera.sources import flow_log as fl
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_log", "line")


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone text: summed upload and download bytes and their total."""
    return fl.traffic_totals(_lines(spark, data_dir))


TRAFFIC_TOTALS_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM flow_log),
c AS (SELECT f[2] AS phone, TRY_CAST(f[len(f) - 2] AS BIGINT) AS up, TRY_CAST(f[len(f) - 1] AS BIGINT) AS down FROM f
      WHERE len(f) >= 4 AND regexp_matches(f[len(f) - 2], '^[0-9]+$') AND regexp_matches(f[len(f) - 1], '^[0-9]+$'))
SELECT phone, sum(up) AS up, sum(down) AS down, sum(up) + sum(down) AS total FROM c GROUP BY phone
"""


def run_traffic_totals(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read probe lines from ``input_dir`` and write phone, up, down, total as tab-separated text."""
    lines = files.read_lines(spark, input_dir).withColumnRenamed("value", "line")
    files.write_tsv(fl.traffic_totals(lines).select("phone", "up", "down", "total"), output_dir)


def traffic_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative up, down and total over phones in byte order, never reset."""
    totals = traffic_totals(spark, data_dir)
    out = running_totals(totals, ["phone"], ["up", "down", "total"], pos="pos")
    return out.select("pos", "phone", "up", "down", "total")


TRAFFIC_RUNNING_TOTALS_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT row_number() OVER w AS pos, phone, CAST(sum(up) OVER w AS BIGINT) AS up, CAST(sum(down) OVER w AS BIGINT) AS down,
       CAST(sum(total) OVER w AS BIGINT) AS total
FROM t WINDOW w AS (ORDER BY phone COLLATE "binary" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def traffic_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All phones by total descending, then phone, with their 1-based position."""
    totals = traffic_totals(spark, data_dir)
    out = global_row_index(totals, [F.col("total").desc(), F.col("phone").asc()], "pos")
    return out.select("pos", "phone", "up", "down", "total")


TRAFFIC_SORTED_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT row_number() OVER (ORDER BY total DESC, phone) AS pos, phone, up, down, total FROM t
"""


def run_traffic_sorted(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read probe lines from ``input_dir`` and write the sorted report as tab-separated text."""
    lines = files.read_lines(spark, input_dir).withColumnRenamed("value", "line")
    totals = fl.traffic_totals(lines)
    out = global_row_index(totals, [F.col("total").desc(), F.col("phone").asc()], "pos")
    files.write_tsv(out.select("pos", "phone", "up", "down", "total"), output_dir)


def validate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every probe line with its phone field and whether it is a valid mobile number."""
    return fl.with_phone_validity(_lines(spark, data_dir))


VALIDATE_PHONES_SQL = r"""
SELECT line, string_split(line, chr(9))[2] AS phone,
       coalesce(regexp_full_match(string_split(line, chr(9))[2], '1[0-9]{10}'), false) AS valid
FROM flow_log
"""


def run_validate_phones(spark: SparkSession, input_dir: str, valid_dir: str, rejected_dir: str) -> None:
    """Write lines with a valid phone to ``valid_dir`` and the rest to ``rejected_dir``."""
    checked = fl.with_phone_validity(files.read_lines(spark, input_dir).withColumnRenamed("value", "line"))
    checked.where("valid").select("line").write.mode("overwrite").text(valid_dir)
    checked.where("NOT valid").select("line").write.mode("overwrite").text(rejected_dir)


def traffic_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every probe line as a JSON object of named string fields."""
    return fl.to_json_records(_lines(spark, data_dir))


def traffic_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic totals written as headerless CSV and read back with named, typed columns."""
    totals = traffic_totals(spark, data_dir).select("phone", "up", "down", "total")
    return files.csv_roundtrip(totals, work_path(spark, "traffic_csv"), ["phone", "up", "down", "total"],
                               schema="phone string, up bigint, down bigint, total bigint")


TRAFFIC_CSV_ROUNDTRIP_SQL = TRAFFIC_TOTALS_SQL


def traffic_sequence_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic totals stored as a Text/Text sequence file (phone -> "up<TAB>down<TAB>total")
    and read back."""
    totals = traffic_totals(spark, data_dir)
    pairs = totals.select(F.col("phone").alias("key"),
                          F.concat_ws("\t", F.col("up").cast("string"), F.col("down").cast("string"),
                                      F.col("total").cast("string")).alias("value"))
    path = work_path(spark, "traffic_seq")
    files.write_sequence_file(pairs, "key", "value", path)
    return files.read_sequence_file(spark, path)


TRAFFIC_SEQUENCE_FILE_SQL = f"""
SELECT phone AS key, CAST(up AS VARCHAR) || chr(9) || CAST(down AS VARCHAR) || chr(9) || CAST(total AS VARCHAR) AS value
FROM ({TRAFFIC_TOTALS_SQL})
"""


TRAFFIC_TO_JSON_SQL = """
WITH s AS (SELECT line, string_split(line, chr(9)) AS f FROM flow_log),
k AS (SELECT line, f, least(len(f), 11) AS n FROM s)
SELECT line, CAST(to_json(map_from_entries(list_zip(
  ['ts_ms', 'phone', 'mac', 'ip', 'host', 'category', 'up_packets', 'down_packets', 'up_bytes', 'down_bytes', 'status'][1:n],
  f[1:n]))) AS VARCHAR) AS json
FROM k
"""
