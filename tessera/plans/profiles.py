"""Jobs over the put log of the wide-column profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells
from tessera.session import work_path
from tessera.sources.tables import read_table


def _retained(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.put_cells(read_table(spark, data_dir, "cell_writes"))


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained cells after applying the write log, written as a new table version."""
    retained = _retained(spark, data_dir)
    path = work_path(spark, "cells")
    retained.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RETAINED_SQL = """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r FROM (
    SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_writes WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4))
WHERE r <= CASE family WHEN 'info' THEN 1 WHEN 'stats' THEN 3 WHEN 'log' THEN 2147483647 ELSE 0 END
"""
PUT_CELLS_SQL = RETAINED_SQL

CURRENT_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS c FROM ({RETAINED_SQL}))
WHERE c = 1
"""


def get_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of every key ending in 7, one map of qualifiers per family."""
    writes = read_table(spark, data_dir, "cell_writes")
    keys = writes.select("row_key").where(F.col("row_key").endswith("7")).distinct()
    return cells.get_rows(cells.current_cells(cells.put_cells(writes)), keys)


GET_CELLS_SQL = f"""
SELECT row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS cells
FROM ({CURRENT_SQL}) WHERE ends_with(row_key, '7') GROUP BY row_key, family
"""

SCAN_START, SCAN_STOP = "0000000100", "0000000200"


def scan_cells(spark: SparkSession, data_dir: str, start: str | None = SCAN_START,
               stop: str | None = SCAN_STOP) -> DataFrame:
    """Current cells of the rows in the half-open key range [start, stop)."""
    return cells.scan(cells.current_cells(_retained(spark, data_dir)), start, stop)


SCAN_CELLS_SQL = f"""
SELECT * FROM ({CURRENT_SQL}) WHERE row_key >= '0000000100' AND row_key < '0000000200'
"""


def filter_rows_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose info:age is byte-wise greater than "18", rows without one included."""
    current = cells.current_cells(_retained(spark, data_dir))
    return cells.filter_rows_by_cell(current, "info", "age", ">", "18", keep_missing=True)


FILTER_ROWS_BY_CELL_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT * FROM c WHERE row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'info' AND qualifier = 'age' AND NOT coalesce(value > '18', false))
"""


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ending in 3 deleted, family log of rows ending in 5 deleted, newest stats:score of
    rows ending in 1 deleted."""
    retained = _retained(spark, data_dir)
    keys = retained.select("row_key").distinct()
    rows = keys.where(F.col("row_key").endswith("3"))
    fams = keys.where(F.col("row_key").endswith("5")).withColumn("family", F.lit("log"))
    newest = (keys.where(F.col("row_key").endswith("1"))
              .withColumns({"family": F.lit("stats"), "qualifier": F.lit("score")}))
    return cells.delete_cells(retained, rows, fams, newest)


DELETE_CELLS_SQL = f"""
WITH r AS ({RETAINED_SQL}),
n AS (SELECT row_key, family, qualifier, max(version) AS version FROM r
      WHERE ends_with(row_key, '1') AND family = 'stats' AND qualifier = 'score' GROUP BY 1, 2, 3)
SELECT r.* FROM r WHERE NOT ends_with(row_key, '3') AND NOT (ends_with(row_key, '5') AND family = 'log')
  AND NOT EXISTS (SELECT 1 FROM n WHERE n.row_key = r.row_key AND n.family = r.family AND n.qualifier = r.qualifier
                  AND n.version = r.version)
"""

# New family settings: info and stats keep one version; log is dropped.
NEW_POLICY = {"info": 1, "stats": 1}


def apply_family_policy(spark: SparkSession, data_dir: str, policy: dict = NEW_POLICY) -> DataFrame:
    """Retained cells under new family settings (shrunk limits, dropped families)."""
    return cells.apply_family_policy(_retained(spark, data_dir), policy)


APPLY_FAMILY_POLICY_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS p FROM ({RETAINED_SQL}))
WHERE family IN ('info', 'stats') AND p <= 1
"""
