"""Course-site visit jobs: URL dimensions, teacher popularity and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import global_ranks, global_row_index, top_n_per_group
from tessera.sources.files import read_lines, write_tsv
from tessera.sources.tables import read_table


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """(url, subject, teacher) for urls with ``://`` and a non-empty host: subject is the host
    text before its first dot, teacher the text after the last ``/`` (possibly empty)."""
    u = F.col(url)
    host = F.regexp_extract(u, "://([^/]*)", 1)
    return (df.where(F.coalesce(host != "", F.lit(False)))
              .select(url, F.substring_index(host, ".", 1).alias("subject"),
                      F.substring_index(u, "/", -1).alias("teacher")))


def _dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_url(read_table(spark, data_dir, "course_visits", "url"))


def url_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and teacher of every well-formed visit URL."""
    return _dims(spark, data_dir)


URL_DIMS_SQL = r"""
SELECT url, split_part(regexp_extract(url, '://([^/]*)', 1), '.', 1) AS subject,
       regexp_extract(url, '([^/]*)$', 1) AS teacher
FROM course_visits WHERE regexp_extract(url, '://([^/]*)', 1) <> ''
"""
URL_DIMENSIONS_SQL = URL_DIMS_SQL


def _popularity(dims: DataFrame) -> DataFrame:
    visits = dims.groupBy("teacher").agg(F.count(F.lit(1)).alias("visits"))
    return global_row_index(visits, [F.col("visits").desc(), F.col("teacher").asc()], "pos") \
        .select("pos", "teacher", "visits")


def teacher_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per teacher over all subjects, most visited first."""
    return _popularity(_dims(spark, data_dir))


TEACHER_POPULARITY_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, teacher) AS pos, teacher, count(*) AS visits
FROM ({URL_DIMS_SQL}) GROUP BY teacher
"""


def run_teacher_popularity(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Read URL lines from ``input_dir`` and write the popularity report as tab-separated text."""
    dims = split_url(read_lines(spark, input_dir).withColumnRenamed("value", "url"))
    write_tsv(_popularity(dims), output_dir)


def _top_per_subject(dims: DataFrame, n: int) -> DataFrame:
    pairs = dims.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("visits"))
    return top_n_per_group(pairs, ["subject"], [F.col("visits").desc(), F.col("teacher").asc()], n) \
        .select("subject", "teacher", "visits", "rank")


def top_teacher_per_subject(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The n most visited teachers of every subject."""
    return _top_per_subject(_dims(spark, data_dir), n)


TOP_TEACHER_PER_SUBJECT_SQL = f"""
SELECT subject, teacher, visits, rank FROM (
  SELECT subject, teacher, count(*) AS visits,
         CAST(row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, teacher) AS INTEGER) AS rank
  FROM ({URL_DIMS_SQL}) GROUP BY subject, teacher) WHERE rank <= 1
"""


def run_top_teacher_per_subject(spark: SparkSession, input_dir: str, output_dir: str, n: int = 1) -> None:
    """Read URL lines from ``input_dir`` and write the top teachers per subject as tab-separated text."""
    dims = split_url(read_lines(spark, input_dir).withColumnRenamed("value", "url"))
    write_tsv(_top_per_subject(dims, n), output_dir)


def teacher_global_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (subject, teacher) ranked by visits over the whole site, gapped and dense."""
    pairs = _dims(spark, data_dir).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("visits"))
    return global_ranks(pairs, "visits").select("subject", "teacher", "visits", "rank", "dense_rank")


TEACHER_GLOBAL_RANKS_SQL = f"""
SELECT subject, teacher, count(*) AS visits,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS dense_rank
FROM ({URL_DIMS_SQL}) GROUP BY subject, teacher
"""
