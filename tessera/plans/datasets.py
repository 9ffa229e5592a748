"""Dataset round trips and catalog tables: Parquet, JSON lines and a delimited catalog table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources import files
from tessera.sources.tables import read_table


def orders_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders written as Parquet (replacing earlier output) and read back unchanged."""
    return files.parquet_roundtrip(read_table(spark, data_dir, "orders"), work_path(spark, "orders_parquet"))


ORDERS_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM orders"


def events_json_roundtrip(spark: SparkSession, data_dir: str, inferred: bool = False) -> DataFrame:
    """Events written as JSON lines and read back with the table's schema (or, with
    ``inferred``, with inferred types)."""
    events = read_table(spark, data_dir, "events")
    path = work_path(spark, "events_json")
    files.write_json_lines(events, path)
    if inferred:
        return files.read_json_lines(spark, path)
    return files.read_json_lines(spark, path, events.schema).select(*events.columns)


EVENTS_JSON_ROUNDTRIP_SQL = "SELECT * FROM events"


def catalog_key_value_table(spark: SparkSession, data_dir: str, database: str = "tessera_kv") -> DataFrame:
    """Load (nation key, nation name) lines into a tab-delimited catalog table of a named
    database; list, describe, count and select it, then drop the table.  The selected rows
    are materialised in the work folder before the drop, so the returned DataFrame stays
    readable."""
    nation = read_table(spark, data_dir, "nation")
    src = work_path(spark, "kv_lines")
    nation.select(F.concat_ws("\t", F.col("n_nationkey").cast("string"), F.col("n_name")).alias("value")) \
        .write.mode("overwrite").text(src)
    table = f"kv_{uuid.uuid4().hex[:10]}"
    location = work_path(spark, "kv_table")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_path(spark, database)}'")
    spark.sql(f"CREATE TABLE {database}.{table} (key INT, value STRING) USING csv "
              f"OPTIONS (sep '\t', header 'false') LOCATION '{location}'")
    spark.read.text(src).select(
        F.split("value", "\t", 2)[0].try_cast("int").alias("key"),
        F.split("value", "\t", 2)[1].alias("value")).write.insertInto(f"{database}.{table}")
    listed = [t.name for t in spark.catalog.listTables(database)]
    assert table in listed
    spark.sql(f"DESCRIBE TABLE {database}.{table}").count()
    count = spark.table(f"{database}.{table}").count()
    out = work_path(spark, "kv_selected")
    spark.sql(f"SELECT key, value FROM {database}.{table}").write.mode("overwrite").parquet(out)
    spark.sql(f"DROP TABLE {database}.{table}")
    result = spark.read.parquet(out)
    assert count == result.count()
    return result


CATALOG_KEY_VALUE_TABLE_SQL = "SELECT n_nationkey AS key, n_name AS value FROM nation"
