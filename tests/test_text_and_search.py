"""Tokenizers and BM25 search checked against straightforward Python versions over the
article table."""

import collections
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.plans import news


def py_norm(s):
    if s is None:
        return None
    out = []
    for ch in s:
        c = ord(ch)
        if c == 0x3000:
            ch = " "
        elif 0xFF01 <= c <= 0xFF5E:
            ch = chr(c - 0xFEE0)
        if "A" <= ch <= "Z":
            ch = ch.lower()
        out.append(ch)
    return "".join(out)


@pytest.fixture(scope="module")
def articles(medium_dir):
    return pq.read_table(os.path.join(medium_dir, "articles.parquet")).to_pylist()


@pytest.fixture(scope="module")
def dictionary(articles):
    words = set()
    for r in articles:
        for w in r["tags"] or []:
            if w is None:
                continue
            w = w.strip().lower()
            if w and all("一" <= c <= "鿿" for c in w):
                words.add(w)
    return words


def py_alnum(n):
    spans = {}
    for prio, (kind, pat) in enumerate(text.ALNUM_PATTERNS):
        for m in re.finditer(pat, n):
            key = (m.start(), m.end())
            if key not in spans or spans[key][0] > prio:
                spans[key] = (prio, m.group(0), kind)
    return {(s, e, t, k) for (s, e), (_, t, k) in spans.items()}


def py_dictionary(n, words):
    lens = sorted({len(w) for w in words})
    toks, covered = set(), set()
    for i in range(len(n)):
        for L in lens:
            if i + L <= len(n) and n[i:i + L] in words:
                toks.add((i, i + L, n[i:i + L], "CN_WORD"))
                covered.update(range(i, i + L))
    for i, ch in enumerate(n):
        if "一" <= ch <= "鿿" and i not in covered:
            toks.add((i, i + 1, ch, "CN_CHAR"))
    return toks


def py_quantity(n):
    toks = set()
    ends = set()
    for m in re.finditer(f"[{text.CN_NUMERALS}]+", n):
        toks.add((m.start(), m.end(), m.group(0), "TYPE_CNUM"))
        ends.add(m.end())
    for m in re.finditer("[0-9]+", n):
        ends.add(m.end())
    for e in ends:
        for u in sorted(text.CN_UNITS, key=len, reverse=True):
            if n.startswith(u, e):
                toks.add((e, e + len(u), u, "TYPE_COUNT"))
                break
    return toks


def by_doc(df):
    out = collections.defaultdict(set)
    for r in df.collect():
        out[r.id].add((r.start, r.end, r.term, r.type))
    return out


def test_normalize_keeps_length_and_is_idempotent(spark, articles, medium_dir):
    got = {r.id: r.norm for r in news.normalize_corpus(spark, medium_dir).collect()}
    for r in articles:
        assert got[r["id"]] == py_norm(r["content"])
    df = spark.createDataFrame([("ＡＢｃ１２　Xy",)], "t string")
    once = df.select(text.normalize("t").alias("n"))
    assert once.select(text.normalize("n")).first()[0] == once.first()[0] == "abc12 xy"


def test_alnum_tokens_match_regex_scan(spark, articles, medium_dir):
    got = by_doc(news.alnum_tokens(spark, medium_dir))
    for r in articles:
        n = py_norm(r["content"])
        assert got.get(r["id"], set()) == (py_alnum(n) if n else set())


def test_alnum_priority_on_equal_spans(spark):
    df = spark.createDataFrame([(1, "node.js 123 1,234. a1")], "id long, norm string")
    got = sorted(tuple(r)[1:] for r in text.alnum_tokens(df).collect())
    assert (0, 4, "node", "ENGLISH") in got and (0, 7, "node.js", "LETTER") in got
    assert (8, 11, "123", "ARABIC") in got and (12, 17, "1,234", "ARABIC") in got
    assert (12, 13, "1", "LETTER") in got and (14, 18, "234.", "LETTER") in got
    assert (19, 21, "a1", "LETTER") in got


def test_dictionary_tokens_match_brute_force(spark, articles, dictionary, medium_dir):
    got = by_doc(news.dictionary_tokens(spark, medium_dir))
    for r in articles:
        n = py_norm(r["content"])
        assert got.get(r["id"], set()) == (py_dictionary(n, dictionary) if n else set())


def test_quantity_tokens_match_brute_force(spark, articles, medium_dir):
    got = by_doc(news.quantity_tokens(spark, medium_dir))
    for r in articles:
        n = py_norm(r["content"])
        assert got.get(r["id"], set()) == (py_quantity(n) if n else set())


def py_tokens(s, words):
    n = py_norm(s)
    if not n:
        return []
    toks = py_alnum(n) | py_dictionary(n, words) | py_quantity(n)
    return [t for t in toks if t[2] not in text.STOP_WORDS]


def test_ranked_search_matches_bm25_by_hand(spark, articles, dictionary, medium_dir):
    docs = {r["id"]: py_tokens(r["content"], dictionary) for r in articles if r["content"]}
    tf = {d: collections.Counter(t[2] for t in toks) for d, toks in docs.items()}
    n_docs = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n_docs
    got = {(r.query_id, r.rank): (r.id, r.score) for r in news.ranked_search(spark, medium_dir).collect()}
    for qid, q in news.RANKED_QUERIES:
        terms = {t[2] for t in py_tokens(q, dictionary)}
        scores = {}
        for d, counts in tf.items():
            s, hit = 0.0, False
            for t in terms:
                if counts[t]:
                    hit = True
                    df_ = sum(1 for c in tf.values() if c[t])
                    idf = math.log(1 + (n_docs - df_ + 0.5) / (df_ + 0.5))
                    s += idf * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * len(docs[d]) / avgdl))
            if hit:
                scores[d] = round(s, 6)
        top = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for rank, (d, s) in enumerate(top, 1):
            assert got[(qid, rank)][0] == d and got[(qid, rank)][1] == pytest.approx(s, abs=2e-6)


def test_search_on_stored_only_field_finds_nothing(spark, medium_dir):
    assert news.term_search(spark, medium_dir, "url", "https://news.example/a/0.html").count() == 0


def test_boolean_search_semantics(spark, medium_dir):
    postings, lengths = news._index(spark, medium_dir)
    from tessera.operators import search
    only_not = search.boolean_search(postings, lengths, "content", [], [], ["秒杀"])
    assert only_not.count() == 0
    hits = {r.id for r in search.boolean_search(postings, lengths, "content", ["数据"], ["spark"], ["秒杀"]).collect()}
    content = postings.where(F.col("field") == "content")
    has = lambda t: {r.doc_id for r in content.where(F.col("term") == t).collect()}
    assert hits == has("数据") - has("秒杀")


def test_best_path_prefers_coverage_then_fewer_tokens():
    # Overlapping candidates over "ABCD": AB, BC, CD, ABC, D
    cluster = sorted([(0, 2, "ab", "W"), (1, 3, "bc", "W"), (2, 4, "cd", "W"), (0, 3, "abc", "W"), (3, 4, "d", "W")],
                     key=lambda t: (t[0], -t[1]))
    best = text.best_path(cluster)
    assert [t[2] for t in best] == ["ab", "cd"]


def test_resolve_overlaps_gives_non_overlapping_paths(spark, medium_dir):
    toks = news.remove_stopwords(spark, medium_dir)
    chosen = text.resolve_overlaps(toks)
    by = collections.defaultdict(list)
    for r in chosen.collect():
        by[r.id].append((r.start, r.end))
    for spans in by.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    # Every token that overlaps no other token survives unchanged.
    allt = collections.defaultdict(list)
    for r in toks.collect():
        allt[r.id].append((r.start, r.end))
    for d, spans in allt.items():
        for s, e in spans:
            if sum(1 for s2, e2 in spans if s2 < e and s < e2) == 1:
                assert (s, e) in by[d]


def test_stop_words_take_part_in_overlaps(spark):
    words = spark.createDataFrame([("的",), ("在",), ("的在中",), ("中文",)], "word string")
    docs = spark.createDataFrame([(1, "的在中文")], "id long, text string")
    assert [r["term"] for r in text.analyze(docs, "text", words, smart=True).collect()] == ["中文"]


def test_keyword_search_requires_every_piece(spark, medium_dir):
    got = {(r.query_id, r.id) for r in news.keyword_search(spark, medium_dir).collect()}
    postings, _ = news._index(spark, medium_dir)
    content = collections.defaultdict(dict)
    for r in postings.where(F.col("field") == "content").collect():
        content[r.doc_id][r.term] = set(r.positions)
    q = spark.createDataFrame(news.KEYWORD_QUERIES, "id int, text string")
    toks = text.analyze(q, "text", news._dictionary(spark, medium_dir), smart=True)
    from tessera.operators import search
    pieces = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in search.keyword_pieces(toks).collect():
        pieces[r.query_id][r.piece].append((r.term, r.offset))
    expected = set()
    for qid, ps in pieces.items():
        for doc, terms in content.items():
            ok = True
            for piece in ps.values():
                t0, o0 = piece[0]
                anchors = {p - o0 for p in terms.get(t0, set())}
                for t, o in piece[1:]:
                    anchors &= {p - o for p in terms.get(t, set())}
                ok = ok and bool(anchors)
            if ok:
                expected.add((qid, doc))
    assert got == expected


def _reference_best_path(cluster):
    """Straightforward version: build every candidate path and compare them."""
    def key(path):
        covered = sum(e - s for s, e, *_ in path)
        product, weighted = 1, 0
        for i, (s, e, *_) in enumerate(path, 1):
            product *= e - s
            weighted += i * (e - s)
        return covered, -len(path), path[-1][1] - path[0][0], path[-1][1], product, weighted

    def forward(tokens, path):
        path, skipped = list(path), []
        for t in tokens:
            if path and t[0] < path[-1][1]:
                skipped.append(t)
            else:
                path.append(t)
        return path, skipped

    greedy, skipped = forward(cluster, [])
    best, best_key = greedy, key(greedy)
    for c in skipped:
        cand, _ = forward([t for t in cluster if t[0] >= c[1]], [t for t in greedy if t[1] <= c[0]] + [c])
        if key(cand) > best_key:
            best, best_key = cand, key(cand)
    return best


def test_best_path_equals_candidate_enumeration():
    import random
    rnd = random.Random(21)
    for _ in range(400):
        toks = set()
        for _ in range(rnd.randrange(1, 25)):
            s = rnd.randrange(0, 30)
            toks.add((s, s + rnd.randrange(1, 5), "t", "W"))
        cluster = sorted(toks, key=lambda t: (t[0], -t[1]))
        assert text.best_path(cluster) == _reference_best_path(cluster)
