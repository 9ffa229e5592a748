"""News search-index jobs over the articles table: text normalising and tokenizing, the
postings index, term, range, ranked and boolean search, deletes and replacements, and
author and tag buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import search, text
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.session import work_path
from tessera.sources.tables import read_table, spread, table_path


def _articles(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "articles", *cols))


def _normed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir, "id", "content").select("id", text.normalize("content").alias("norm"))


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text normalised for tokenizing (length in code points unchanged)."""
    return _normed(spark, data_dir)


def alnum_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter and number tokens of the normalised article content."""
    return text.alnum_tokens(_normed(spark, data_dir).where(F.col("norm").isNotNull()))


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.dictionary_from_tags(_articles(spark, data_dir, "tags"))


def dictionary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary words and uncovered single CJK characters of the normalised article content."""
    return text.dictionary_tokens(_normed(spark, data_dir).where(F.col("norm").isNotNull()),
                                  _dictionary(spark, data_dir))


def quantity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chinese numeral runs and measure words after numbers in the normalised article content."""
    return text.quantity_tokens(_normed(spark, data_dir).where(F.col("norm").isNotNull()))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content tokens of all three segmenters without stop words."""
    return text.analyze(_articles(spark, data_dir, "id", "content"), "content", _dictionary(spark, data_dir))


TEXT_FIELDS = ("title", "content")


ALL_FIELDS = (*TEXT_FIELDS, "author")


def index_articles(articles: DataFrame, dictionary: DataFrame, base: str | None = None,
                   fields: tuple[str, ...] = ALL_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Postings and field lengths of ``fields``: title and content analysed, author kept whole.

    With ``base`` the tokens of both text fields are computed once and stored there first, so
    postings, lengths and the sort sample of the postings all read stored tokens instead of
    tokenizing the corpus again for each of them."""
    def nonempty(c):
        return articles.where(F.col(c).isNotNull() & (F.col(c) != "")).select("id")
    analysed = [f for f in TEXT_FIELDS if f in fields]
    keywords = {f: articles.select("id", F.col(f).alias("value")) for f in fields if f not in TEXT_FIELDS}
    if not analysed:
        return search.build_postings({}, keywords, {})
    dictionary = text.prepare_dictionary(dictionary)
    tokens = None
    for f in analysed:
        t = text.analyze(articles.select("id", f), f, dictionary).withColumn("field", F.lit(f))
        tokens = t if tokens is None else tokens.unionByName(t)
    if base is not None:
        tokens.write.mode("overwrite").parquet(f"{base}/tokens")
        tokens = articles.sparkSession.read.parquet(f"{base}/tokens")
    by_field = {f: tokens.where(F.col("field") == f).drop("field") for f in analysed}
    return search.build_postings(by_field, keywords, {f: nonempty(f) for f in analysed})


def write_index(postings: DataFrame, lengths: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Store the postings range-partitioned and sorted by (field, term, doc_id), so term lookups read
    few row groups, a frequent term is spread over tasks, and the field lengths beside them; return both as read back."""
    spark = postings.sparkSession
    postings.repartitionByRange("field", "term", "doc_id").sortWithinPartitions("field", "term", "doc_id") \
        .write.mode("overwrite").parquet(f"{base}/postings")
    lengths.write.mode("overwrite").parquet(f"{base}/lengths")
    return spark.read.parquet(f"{base}/postings"), spark.read.parquet(f"{base}/lengths")


def open_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The postings and field lengths of a stored index."""
    return spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/lengths")


def build_index(spark: SparkSession, data_dir: str, path: str, fields: tuple[str, ...] = ALL_FIELDS) -> None:
    """Index ``fields`` of all articles and store the result at ``path``, where every search job can use it."""
    postings, lengths = index_articles(_articles(spark, data_dir, "id", *fields), _dictionary(spark, data_dir), path, fields)
    write_index(postings, lengths, path)


def _index(spark: SparkSession, data_dir: str, index: str | None = None, fields: tuple[str, ...] = ALL_FIELDS) -> tuple[DataFrame, DataFrame]:
    """The index stored at ``index``; without one, an index of ``fields`` is built in the work folder first."""
    if index is None:
        index = work_path(spark, "article_index")
        build_index(spark, data_dir, index, fields)
    return open_index(spark, index)


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings sorted by field and term, and the field lengths; return the postings."""
    return _index(spark, data_dir)[0]


def term_search(spark: SparkSession, data_dir: str, field: str = "author", term: str = "amy0",
                index: str | None = None) -> DataFrame:
    """Ids of articles with exactly ``term`` in ``field`` (no analysis)."""
    fields = (field,) if field in ALL_FIELDS else ("author",)  # other fields have no postings
    return search.term_search(_index(spark, data_dir, index, fields)[0], field, term)


def term_range_search(spark: SparkSession, data_dir: str, lo: str | None = "a", hi: str | None = "m",
                      lo_closed: bool = True, hi_closed: bool = False, index: str | None = None) -> DataFrame:
    """Ids of articles with a content term in the given code-point range."""
    return search.term_range_search(_index(spark, data_dir, index, ("content",))[0], "content", lo, hi, lo_closed, hi_closed)


# Ranked-search queries: (query id, query text).
RANKED_QUERIES = [(1, "数据分析"), (2, "spark集群"), (3, "共享单车 北京")]


def _query_terms(spark: SparkSession, dictionary: DataFrame, queries=RANKED_QUERIES) -> DataFrame:
    q = spark.createDataFrame(queries, "query_id int, text string").coalesce(1)
    toks = text.analyze(q.withColumnRenamed("query_id", "id"), "text", dictionary)
    return toks.select(F.col("id").alias("query_id"), "term").distinct()


def ranked_search(spark: SparkSession, data_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """Top ten articles per query by BM25 over content."""
    postings, lengths = _index(spark, data_dir, index, ("content",))
    terms = _query_terms(spark, _dictionary(spark, data_dir))
    return search.ranked_search(postings, lengths, terms, ["content"], k)


def all_terms_search(spark: SparkSession, data_dir: str, k: int = 5, index: str | None = None) -> DataFrame:
    """Top five articles per query among those whose content has every term of the query."""
    postings, lengths = _index(spark, data_dir, index, ("content",))
    terms = _query_terms(spark, _dictionary(spark, data_dir))
    return search.ranked_search(postings, lengths, terms, ["content"], k, every=True)


def multi_field_search(spark: SparkSession, data_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """Top ten articles per query over title and content, per-field BM25 scores added."""
    postings, lengths = _index(spark, data_dir, index, TEXT_FIELDS)
    terms = _query_terms(spark, _dictionary(spark, data_dir))
    return search.ranked_search(postings, lengths, terms, ["title", "content"], k)


def boolean_search(spark: SparkSession, data_dir: str, must=("数据",), should=("spark",),
                   must_not=("秒杀",), index: str | None = None) -> DataFrame:
    """Articles with every must term and no must-not term in their content, BM25-scored."""
    postings, lengths = _index(spark, data_dir, index, ("content",))
    return search.boolean_search(postings, lengths, "content", list(must), list(should), list(must_not))


# Cluster news about data, or Spark articles of one author, but no flash-sale news.
NESTED_QUERY = search.all_of(
    search.any_of(search.all_of(search.Term("title", "数据"), search.Term("content", "集群")),
                  search.all_of(search.Term("author", "amy0"), search.Term("content", "spark"))),
    search.Not(search.any_of(search.Term("title", "秒杀"), search.Term("content", "秒杀"))))


def nested_boolean_search(spark: SparkSession, data_dir: str, query: search.Term | search.Group = NESTED_QUERY,
                          index: str | None = None) -> DataFrame:
    """Articles that match a query of nested groups over several fields, BM25-scored."""
    return search.nested_search(*_index(spark, data_dir, index), query)


def delete_by_query(spark: SparkSession, data_dir: str, field: str = "content", term: str = "秒杀") -> DataFrame:
    """Remove the articles matching a term from documents and index; report how many."""
    articles = _articles(spark, data_dir)
    postings, lengths = _index(spark, data_dir)
    hits = search.term_search(postings, field, term)
    kept_docs = articles.join(hits, "id", "left_anti")
    kept_posts = postings.join(hits.withColumnRenamed("id", "doc_id"), "doc_id", "left_anti")
    base = work_path(spark, "delete_by_query")
    kept_docs.write.mode("overwrite").parquet(f"{base}/documents")
    kept_posts.write.mode("overwrite").parquet(f"{base}/postings")
    flagged = articles.select("id").join(hits.withColumn("_hit", F.lit(True)), "id", "left")
    return flagged.agg(F.count_if(F.col("_hit").isNotNull()).alias("deleted"),
                       F.count_if(F.col("_hit").isNull()).alias("remaining"))


# The article added by the replacement job.
NEW_ARTICLE = (999999999999, "替换", "新的数据分析", "amy0")


def replace_by_term(spark: SparkSession, data_dir: str, term: str = "amy0", new_article=NEW_ARTICLE) -> DataFrame:
    """Delete every article whose author term equals ``term``, then index and add one article."""
    articles = _articles(spark, data_dir, "id", "title", "content", "author")
    postings, _ = _index(spark, data_dir)
    gone = search.term_search(postings, "author", term)
    new = spark.createDataFrame([new_article], "id bigint, title string, content string, author string")
    new_posts, _ = index_articles(new, _dictionary(spark, data_dir))
    docs = articles.join(gone, "id", "left_anti").unionByName(new)
    posts = postings.join(gone.withColumnRenamed("id", "doc_id"), "doc_id", "left_anti").unionByName(new_posts)
    base = work_path(spark, "replace_by_term")
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    posts.write.mode("overwrite").parquet(f"{base}/postings")
    return spark.read.parquet(f"{base}/documents").select("id", "author")


REPLACE_BY_TERM_SQL = """
SELECT id, author FROM articles WHERE author IS DISTINCT FROM 'amy0' UNION ALL SELECT 999999999999, 'amy0'
"""


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smart-mode content tokens: one non-overlapping path per cluster of overlapping tokens."""
    return text.analyze(_articles(spark, data_dir, "id", "content"), "content", _dictionary(spark, data_dir), smart=True)


def segment_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content cut into words that don't overlap, each number joined with its unit, without stop words."""
    return text.segment(_articles(spark, data_dir, "id", "content"), "content", _dictionary(spark, data_dir))


# Keyword-search queries: (query id, keywords).
KEYWORD_QUERIES = [(1, "数据分析"), (2, "共享单车 北京"), (3, "spark 集群 计算"), (4, "一百元")]


def keyword_search(spark: SparkSession, data_dir: str, queries=KEYWORD_QUERIES, quick: bool = False,
                   index: str | None = None) -> DataFrame:
    """Articles whose content holds every piece of the smart-segmented keywords."""
    postings, _ = _index(spark, data_dir, index, ("content",))
    q = spark.createDataFrame(queries, "id int, text string").coalesce(1)
    toks = text.analyze(q, "text", _dictionary(spark, data_dir), smart=True)
    return search.keyword_search(postings, search.keyword_pieces(toks, quick), "content")


def author_buckets(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The ten authors with most documents (exact text, nulls skipped)."""
    counts = _articles(spark, data_dir, "author").where(F.col("author").isNotNull()) \
        .groupBy("author").agg(F.count(F.lit(1)).alias("docs"))
    return top_k(counts, [F.col("docs").desc(), F.col("author").asc()], size).select(
        F.col("pos").cast("int"), "author", "docs")


AUTHOR_BUCKETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, author) AS INTEGER) AS pos, author, count(*) AS docs
FROM articles WHERE author IS NOT NULL GROUP BY author ORDER BY docs DESC, author LIMIT 10
"""


def author_tag_buckets(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """For each top author, the tags on most of their documents."""
    top = author_buckets(spark, data_dir, size).select("author")
    tagged = (_articles(spark, data_dir, "id", "author", "tags").join(top, "author", "left_semi")
              .select("author", "id", F.explode(F.array_distinct("tags")).alias("tag")).where(F.col("tag").isNotNull()))
    counts = tagged.groupBy("author", "tag").agg(F.count(F.lit(1)).alias("docs"))
    return top_n_per_group(counts, ["author"], [F.col("docs").desc(), F.col("tag").asc()], size) \
        .select("author", "rank", "tag", "docs")


AUTHOR_TAG_BUCKETS_SQL = f"""
WITH a AS (SELECT author FROM ({AUTHOR_BUCKETS_SQL})),
t AS (SELECT author, id, unnest(list_distinct(tags)) AS tag FROM articles WHERE author IN (SELECT author FROM a)),
c AS (SELECT author, tag, count(*) AS docs FROM t WHERE tag IS NOT NULL GROUP BY 1, 2)
SELECT author, rank, tag, docs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY author ORDER BY docs DESC, tag) AS INTEGER) AS rank FROM c) WHERE rank <= 10
"""



TERM_SEARCH_SQL = "SELECT DISTINCT id FROM articles WHERE author = 'amy0'"

# A dictionary word is a content term wherever it occurs, so the articles holding the term are
# those whose content contains it, provided the word is in the tag dictionary.
DELETE_BY_QUERY_SQL = r"""
WITH d AS (SELECT count(*) > 0 AS known FROM (SELECT unnest(tags) AS t FROM articles)
           WHERE lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) = '秒杀'),
a AS (SELECT coalesce(known AND contains(content, '秒杀'), false) AS hit FROM articles, d)
SELECT count(*) FILTER (WHERE hit) AS deleted, count(*) FILTER (WHERE NOT hit) AS remaining FROM a
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# The character mapping of the normaliser, stated as one SQL translate.
_NORMALIZED_SQL = f"translate(content, {_sql_text(text._NORM_SRC)}, {_sql_text(text._NORM_DST)})"

NORMALIZE_CORPUS_SQL = f"SELECT id, {_NORMALIZED_SQL} AS norm FROM articles"

# Content terms from "a" up to "m" can only be letter tokens (numbers sort before "a", CJK
# tokens after "m"), so they are the word and letter-run matches of the normalised text that
# are not stop words.
TERM_RANGE_SEARCH_SQL = f"""
WITH n AS (SELECT id, {_NORMALIZED_SQL} AS norm FROM articles WHERE content IS NOT NULL AND content <> '')
SELECT id FROM n WHERE len(list_filter(
  list_concat(regexp_extract_all(norm, '[a-z]+'), regexp_extract_all(norm, '[a-z0-9][a-z0-9#&+.@_-]*')),
  lambda x: x >= 'a' AND x < 'm' AND x NOT IN ('a', 'an', 'the', 'of', 'and'))) > 0
"""
