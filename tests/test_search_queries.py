"""Nested and all-term queries, stored indexes and number segmentation against brute force."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import search, text
from tessera.operators.search import Group, Not, Term, all_of, any_of
from tessera.plans import news


@pytest.fixture(scope="module")
def postings(spark):
    """Invented postings of two fields with terms a to f."""
    draw = random.Random(1)
    rows = [(f, t, d, draw.randint(1, 4), [0]) for f in ("x", "y") for t in "abcdef" for d in range(60) if draw.random() < 0.4]
    lengths = collections.Counter()
    for f, _, d, tf, _ in rows:
        lengths[f, d] += tf
    return (spark.createDataFrame(rows, "field string, term string, doc_id long, tf int, positions array<int>"),
            spark.createDataFrame([(f, d, n) for (f, d), n in lengths.items()], "field string, doc_id long, length long"))


def by_sets(query, hits, docs):
    """{doc: score}: the query worked out with one dictionary for each part."""
    if isinstance(query, Term):
        return dict(hits.get((query.field, query.term), {}))
    parts = [by_sets(p, hits, docs) for p in query.parts if not isinstance(p, Not)]
    gone = [by_sets(p.part, hits, docs) for p in query.parts if isinstance(p, Not)]
    test = all if query.every else any
    return {d: sum(p.get(d, 0) for p in parts) for d in docs if parts and test(d in p for p in parts) and not any(d in g for g in gone)}


def random_query(draw, depth):
    """A random tree of groups."""
    if depth == 0 or draw.random() < 0.2:
        return Term(draw.choice("xy"), draw.choice("abcdef"))
    parts = [random_query(draw, depth - 1) for _ in range(draw.randint(1, 3))]
    parts += [Not(random_query(draw, depth - 1))] * draw.randint(0, 1)
    return Group(tuple(parts), draw.random() < 0.5)


def test_nested_queries_equal_sets_of_documents(spark, postings):
    hits = {(f, t): {} for f in "xy" for t in "abcdef"}
    for f in "xy":
        for r in search.bm25_terms(*postings, f).collect():
            hits[f, r["term"]][r["doc_id"]] = r["weight"]
    draw = random.Random(2)
    queries = [random_query(draw, 4) for _ in range(12)] + [any_of(Not(Term("x", "a"))), all_of(Term("x", "a"), Term("x", "nowhere"))]
    for query in queries:
        expected = by_sets(query, hits, range(60))
        got = {r["id"]: r["score"] for r in search.nested_search(*postings, query).collect()}
        assert got == {d: pytest.approx(s, abs=1e-6) for d, s in expected.items()}


def test_order_of_parts_does_not_matter(spark, postings):
    parts = [Term("x", "a"), any_of(Term("y", "b"), Term("x", "c")), Not(Term("y", "d"))]
    found = {tuple(sorted(search.nested_search(*postings, all_of(*p)).collect())) for p in itertools.permutations(parts)}
    assert len(found) == 1 and next(iter(found))


def test_all_terms_search_keeps_ranked_scores(spark, medium_dir, tmp_path):
    index = str(tmp_path / "index")
    news.build_index(spark, medium_dir, index)
    every = {(r["query_id"], r["id"]): r["score"] for r in news.all_terms_search(spark, medium_dir, 10**6, index).collect()}
    ranked = {(r["query_id"], r["id"]): r["score"] for r in news.ranked_search(spark, medium_dir, 10**6, index).collect()}
    assert every and every.items() <= ranked.items()
    held = collections.defaultdict(set)
    for r in search.term_range_search(news.open_index(spark, index)[0], "content", None, None).join(
            news.open_index(spark, index)[0].where("field = 'content'").withColumnRenamed("doc_id", "id"), "id").collect():
        held[r["id"]].add(r["term"])
    asked = collections.defaultdict(set)
    for r in news._query_terms(spark, news._dictionary(spark, medium_dir)).collect():
        asked[r["query_id"]].add(r["term"])
    assert set(every) == {(q, d) for q, terms in asked.items() for d, own in held.items() if terms <= own}
    both = {(r["query_id"], r["id"]): r["score"] for r in news.multi_field_search(spark, medium_dir, 10**6, index).collect()}
    parts = collections.Counter()
    terms = news._query_terms(spark, news._dictionary(spark, medium_dir))
    for field in news.TEXT_FIELDS:
        for r in terms.join(search.bm25_terms(*news.open_index(spark, index), field), "term").collect():
            parts[r["query_id"], r["doc_id"]] += r["weight"]
    assert both == {k: pytest.approx(s, abs=1e-6) for k, s in parts.items()}


def test_stored_index_answers_without_tokenizing_and_follows_a_rebuild(spark, tmp_path):
    rows = [(1, "数据", "spark 集群", "amy0", ["数据"])]
    schema = "id long, title string, content string, author string, tags array<string>"
    data, first, second = (str(tmp_path / n) for n in ("tables", "first", "second"))
    spark.createDataFrame(rows, schema).write.parquet(f"{data}/articles.parquet")
    news.build_index(spark, data, first)
    hits = news.term_search(spark, data, "content", "flink", first)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert hits.count() == 0 and "Python" not in plan and "Pandas" not in plan and "articles" not in plan
    spark.createDataFrame([(2, "数据", "flink 集群", "amy1", ["数据"])], schema).write.mode("append").parquet(f"{data}/articles.parquet")
    news.build_index(spark, data, second)
    assert [r["id"] for r in news.term_search(spark, data, "content", "flink", second).collect()] == [2]


def merged_by_hand(tokens):
    """The same joining as a state machine over one document's tokens."""
    out = []
    for s, e, term, kind in sorted(tokens):
        if out and out[-1][1] == s and (out[-1][3], kind) in {("ARABIC", "TYPE_CNUM"), ("ARABIC", "TYPE_COUNT"), ("TYPE_CNUM", "TYPE_COUNT")}:
            first = out.pop()
            out.append((first[0], e, first[2] + term, "TYPE_CQUAN" if kind == "TYPE_COUNT" else "TYPE_CNUM"))
        else:
            out.append((s, e, term, kind))
    return out


def test_numbers_take_in_their_units(spark, medium_dir):
    words = spark.createDataFrame([("公园",)], "word string")
    docs = spark.createDataFrame([(1, "花了3万元走二十公里，5个，7天天"), (2, None), (3, "")], "id long, text string")
    assert [(r["term"], r["type"]) for r in text.segment(docs, "text", words).orderBy("start").collect() if r["type"] != "CN_CHAR"] == [
        ("3万元", "TYPE_CQUAN"), ("二十公里", "TYPE_CQUAN"), ("5个", "TYPE_CQUAN"), ("7天", "TYPE_CQUAN")]
    articles = news._articles(spark, medium_dir, "id", "content")
    resolved = text.resolve_overlaps(text._all_tokens(articles, "content", news._dictionary(spark, medium_dir), "id", 10**6))
    by_doc = collections.defaultdict(list)
    for r in resolved.collect():
        by_doc[r["id"]].append(tuple(r)[1:])
    expected = {(d, *t) for d, tokens in by_doc.items() for t in merged_by_hand(tokens) if t[2] not in text.STOP_WORDS}
    assert {tuple(r) for r in news.segment_articles(spark, medium_dir).collect()} == expected


def test_quick_keywords_drop_single_characters(spark):
    tokens = spark.createDataFrame([(1, 0, 2, "数据"), (1, 2, 4, "分析"), (1, 4, 5, "元"), (2, 0, 1, "一"), (2, 1, 2, "元"), (2, 2, 4, "数据")],
                                   "id int, start int, end int, term string")
    quick = {(r["query_id"], r["term"]) for r in search.keyword_pieces(tokens, quick=True).collect()}
    assert quick == {(1, "数据"), (1, "分析"), (2, "一"), (2, "元"), (2, "数据")}
