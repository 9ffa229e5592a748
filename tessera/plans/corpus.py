"""Word jobs over the document corpus: counts, counts routed by character class, and the
inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_keep_inner, text_lines
from tessera.operators.aggregates import word_class, word_counts
from tessera.sources.files import read_lines, write_tsv
from tessera.sources.tables import read_table, spread


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of space-separated words over every document."""
    return word_counts(spread(read_table(spark, data_dir, "documents", "text")), "text")


WORDS_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT doc_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []
                          ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS ws FROM l)
SELECT doc_id, unnest(ws) AS word FROM w
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY word"


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Count the words of every text file below ``input_dir``; write word and count lines."""
    write_tsv(word_counts(read_lines(spark, input_dir), "value"), output_dir)


def word_count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with the class that routes each word to one of four outputs."""
    return word_count(spark, data_dir).withColumn("class", word_class("word"))


WORD_COUNT_BY_CLASS_SQL = f"""
SELECT word, count, CAST(CASE WHEN regexp_full_match(word, '[A-Z]*') THEN 0 WHEN regexp_full_match(word, '[a-z]+') THEN 1
  WHEN regexp_full_match(word, '[0-9]+') THEN 2 ELSE 3 END AS INTEGER) AS class FROM ({WORD_COUNT_SQL})
"""


def run_word_count_by_class(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the counts into one folder per class (``class=0`` ... ``class=3``)."""
    counts = word_counts(read_lines(spark, input_dir), "value").withColumn("class", word_class("word"))
    counts.write.mode("overwrite").partitionBy("class").parquet(output_dir)


def postings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per word: (doc_id, count) entries sorted by document.  Counts per (word, document) are
    reduced map-side first; only the per-document counts are shuffled by word."""
    lines = docs.select(doc_id, F.explode(text_lines(text)).alias("_line"))
    words = lines.select(doc_id, F.explode(split_keep_inner("_line", " ")).alias("word")).where(F.col("word") != "")
    per_doc = words.groupBy("word", doc_id).agg(F.count(F.lit(1)).alias("count"))
    return per_doc.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc_id).alias("doc_id"), F.col("count")))).alias("postings"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the corpus: the (document, count) list sorted by document."""
    return postings(spread(read_table(spark, data_dir, "documents", "doc_id", "text")))


INVERTED_INDEX_SQL = f"""
SELECT word, list(struct_pack(doc_id := doc_id, count := n) ORDER BY doc_id) AS postings FROM (
  SELECT word, doc_id, count(*) AS n FROM ({WORDS_SQL}) WHERE word <> '' GROUP BY word, doc_id) GROUP BY word
"""


def run_inverted_index(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Index the text files below ``input_dir`` (the file name is the document) and write
    ``word<TAB>file:count,file:count`` lines."""
    lines = read_lines(spark, input_dir, with_file=True)
    words = (lines.select("file", F.explode(split_keep_inner("line", " ")).alias("word"))
                  .where(F.col("word") != ""))
    per_doc = words.groupBy("word", "file").agg(F.count(F.lit(1)).alias("count"))
    listed = per_doc.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("file", "count"))).alias("p"))
    text = F.array_join(F.transform("p", lambda e: F.concat_ws(":", e["file"], e["count"].cast("string"))), ",")
    write_tsv(listed.select("word", text.alias("postings")), output_dir)
