"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; naming columns prunes the scan to them."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over the cluster's cores when the input has fewer splits than
    cores (a small table in one Parquet row group is read by a single task).

    Only CPU-heavy row work (log parsing, tokenizing) is worth the extra exchange; a large input
    already has many splits and passes through unchanged, without a shuffle."""
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
