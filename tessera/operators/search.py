"""Search over a postings table ``(field, term, doc_id, tf, positions)`` with field lengths
``(field, doc_id, length)``: term, range and boolean matching, and BM25 ranking.

Queries are tables too, so a batch of queries is answered by joins on the term; per-term
statistics (document frequency) are aggregates over the postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75


def build_postings(tokens_by_field: dict[str, DataFrame], keywords: dict[str, DataFrame],
                   texts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Postings and field lengths.

    ``tokens_by_field`` maps a text field to its tokens ``(id, start, end, term, type)``;
    ``keywords`` maps a keyword field to ``(id, value)`` rows whose whole value is one term;
    ``texts`` maps each text field to ``(id)`` rows of documents where it is non-empty, so a
    document whose text gives no token still has length 0."""
    posts, lengths = [], []
    for field, toks in tokens_by_field.items():
        posts.append(toks.groupBy("term", F.col("id").alias("doc_id")).agg(
            F.count(F.lit(1)).cast("int").alias("tf"), F.sort_array(F.collect_list("start")).alias("positions"))
            .withColumn("field", F.lit(field)))
        counts = toks.groupBy(F.col("id").alias("doc_id")).agg(F.count(F.lit(1)).alias("length"))
        lengths.append(texts[field].select(F.col("id").alias("doc_id")).join(counts, "doc_id", "left")
                       .select(F.lit(field).alias("field"), "doc_id",
                               F.coalesce("length", F.lit(0)).cast("bigint").alias("length")))
    for field, kv in keywords.items():
        nonempty = kv.where(F.col("value").isNotNull() & (F.col("value") != ""))
        posts.append(nonempty.select(F.col("value").alias("term"), F.col("id").alias("doc_id"),
                                     F.lit(1).alias("tf"), F.array(F.lit(0)).alias("positions"),
                                     F.lit(field).alias("field")))
        lengths.append(nonempty.select(F.lit(field).alias("field"), F.col("id").alias("doc_id"),
                                       F.lit(1).cast("bigint").alias("length")))
    postings = posts[0]
    for p in posts[1:]:
        postings = postings.unionByName(p)
    field_lengths = lengths[0]
    for l_ in lengths[1:]:
        field_lengths = field_lengths.unionByName(l_)
    return postings.select("field", "term", "doc_id", "tf", "positions"), field_lengths


def term_search(postings: DataFrame, field: str, term: str) -> DataFrame:
    """Documents with a posting of exactly ``term`` in ``field`` (no analysis)."""
    return postings.where((F.col("field") == field) & (F.col("term") == term)).select(
        F.col("doc_id").alias("id")).distinct()


def term_range_search(postings: DataFrame, field: str, lo: str | None, hi: str | None,
                      lo_closed: bool = True, hi_closed: bool = False) -> DataFrame:
    """Documents with a term of ``field`` in a code-point range; each end open or closed."""
    t = F.col("term")
    cond = F.col("field") == field
    if lo is not None:
        cond = cond & ((t >= lo) if lo_closed else (t > lo))
    if hi is not None:
        cond = cond & ((t <= hi) if hi_closed else (t < hi))
    return postings.where(cond).select(F.col("doc_id").alias("id")).distinct()


def bm25_terms(postings: DataFrame, lengths: DataFrame, field: str, terms: DataFrame | None = None) -> DataFrame:
    """Per (term, doc) of ``field``: its BM25 weight, with N, df and avgdl from the field.

    With ``terms`` (a ``term`` column) only those terms are scored: the postings are cut to
    them by a broadcast semi join before document frequencies are counted, so a query touches
    only its own posting lists."""
    fl = lengths.where(F.col("field") == field)
    stats = fl.agg(F.count(F.lit(1)).alias("_n"), F.avg("length").alias("_avgdl"))
    p = postings.where(F.col("field") == field).select("term", "doc_id", "tf")
    if terms is not None:
        p = p.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
    df_ = p.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    joined = (p.join(df_, "term").join(fl.select("doc_id", F.col("length").alias("_dl")), "doc_id")
               .withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one"))
    idf = F.log(1 + (F.col("_n") - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    tf = F.col("tf").cast("double")
    norm = K1 * (1 - B + B * F.col("_dl") / F.col("_avgdl"))
    return joined.select("term", "doc_id", (idf * tf * (K1 + 1) / (tf + norm)).alias("weight"))


def ranked_search(postings: DataFrame, lengths: DataFrame, query_terms: DataFrame, fields: Sequence[str],
                  k: int = 10, every: bool = False) -> DataFrame:
    """Top k documents per query (``query_id, term`` rows): documents with any query term in any
    field, or with ``every`` one of them, scored by the sum of the fields' BM25 weights, rounded to
    6 decimals, ties by id."""
    q = query_terms.select("query_id", "term").distinct()
    weights = None
    for f in fields:
        w = bm25_terms(postings, lengths, f, q)
        weights = w if weights is None else weights.unionByName(w)
    scored = (q.join(weights, "term").groupBy("query_id", "doc_id")
               .agg(F.round(F.sum("weight"), 6).alias("score"), F.countDistinct("term").alias("_held")))
    if every:
        asked = q.groupBy("query_id").agg(F.count(F.lit(1)).alias("_asked"))
        scored = scored.join(asked, "query_id").where(F.col("_held") == F.col("_asked"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("query_id", "rank", F.col("doc_id").alias("id"), "score"))


def boolean_search(postings: DataFrame, lengths: DataFrame, field: str, must: Sequence[str],
                   should: Sequence[str], must_not: Sequence[str]) -> DataFrame:
    """Documents with every ``must`` term and no ``must_not`` term; score = BM25 weights of the
    must and should terms present.  Without a must term, should terms alone match when given;
    a query of only must_not terms matches nothing."""
    p = postings.where(F.col("field") == field)
    scoring = list(must) + list(should)
    spark = postings.sparkSession
    weights = bm25_terms(postings, lengths, field,
                         spark.createDataFrame([(t,) for t in scoring] or [("",)], "term string"))
    if must:
        hits = p.where(F.col("term").isin(list(must))).groupBy("doc_id").agg(
            F.countDistinct("term").alias("_n")).where(F.col("_n") == len(set(must))).select("doc_id")
    elif should:
        hits = p.where(F.col("term").isin(list(should))).select("doc_id").distinct()
    else:
        return p.limit(0).select(F.col("doc_id").alias("id"), F.lit(0.0).alias("score"))
    if must_not:
        hits = hits.join(p.where(F.col("term").isin(list(must_not))).select("doc_id"), "doc_id", "left_anti")
    scores = weights.where(F.col("term").isin(scoring)).groupBy("doc_id").agg(F.sum("weight").alias("_s"))
    return hits.join(scores, "doc_id", "left").select(
        F.col("doc_id").alias("id"), F.round(F.coalesce("_s", F.lit(0.0)), 6).alias("score"))


@dataclass(frozen=True)
class Term:
    """Documents with exactly this term in a field."""

    field: str
    term: str


@dataclass(frozen=True)
class Not:
    """Removes the documents that match ``part`` from the group around it."""

    part: Term | Group


@dataclass(frozen=True)
class Group:
    """Documents that match all ``parts``, or any of them; see :func:`all_of` and :func:`any_of`."""

    parts: tuple[Term | Group | Not, ...]
    every: bool


def all_of(*parts: Term | Group | Not) -> Group:
    """Documents that match every part."""
    return Group(parts, True)


def any_of(*parts: Term | Group | Not) -> Group:
    """Documents that match at least one part."""
    return Group(parts, False)


def _leaves(part: Term | Group | Not) -> set[Term]:
    if isinstance(part, Term):
        return {part}
    return set().union(*map(_leaves, part.parts if isinstance(part, Group) else [part.part]))


def _evaluate(part: Term | Group, weights: dict[Term, Column]) -> tuple[Column, Column]:
    """Whether a document matches, and the sum of the weights of the parts that do."""
    if isinstance(part, Term):
        return weights[part].isNotNull(), F.coalesce(weights[part], F.lit(0.0))
    wanted = [_evaluate(p, weights) for p in sorted(part.parts, key=repr) if not isinstance(p, Not)]
    matches, score = F.lit(part.every and bool(wanted)), F.lit(0.0)
    for hit, own in wanted:
        matches, score = (matches & hit) if part.every else (matches | hit), score + own
    for unwanted in (p for p in part.parts if isinstance(p, Not)):
        matches = matches & ~_evaluate(unwanted.part, weights)[0]
    return matches, F.when(matches, score).otherwise(0.0)


def nested_search(postings: DataFrame, lengths: DataFrame, query: Term | Group) -> DataFrame:
    """(id, score): the documents that match a query of any depth over any fields.

    The score adds the BM25 weights of the matching terms, rounded to 6 decimals.  Terms count only if each group
    around them matches, and never inside :class:`Not`.  A group of nothing but :class:`Not` matches nothing.

    The postings of all terms meet in one aggregation by document, and the query becomes one expression over
    its result, so its depth adds no shuffle."""
    leaves = sorted(_leaves(query), key=repr)
    hits = None
    for field in sorted({leaf.field for leaf in leaves}):
        terms = postings.sparkSession.createDataFrame([(leaf.term,) for leaf in leaves if leaf.field == field], "term string")
        own = bm25_terms(postings, lengths, field, terms).withColumn("field", F.lit(field))
        hits = own if hits is None else hits.unionByName(own)
    is_leaf = lambda leaf: (F.col("field") == leaf.field) & (F.col("term") == leaf.term)
    found = hits.groupBy("doc_id").agg(*[F.max(F.when(is_leaf(leaf), F.col("weight"))).alias(f"_{k}") for k, leaf in enumerate(leaves)])
    matches, score = _evaluate(query, {leaf: F.col(f"_{k}") for k, leaf in enumerate(leaves)})
    return found.where(matches).select(F.col("doc_id").alias("id"), F.round(score, 6).alias("score"))


def keyword_pieces(query_tokens: DataFrame, quick: bool = False) -> DataFrame:
    """Pieces of smart-segmented keywords, as (query_id, piece, i, term, offset) rows.

    Tokens come in offset order; a run of adjacent single-character tokens is glued into one
    phrase piece, every longer token is a piece of its own.  In quick mode single characters
    are dropped when longer tokens cover more than half of the token text."""
    W = Window
    t = query_tokens.select(F.col("id").alias("query_id"), "start", "end", "term")
    w = W.partitionBy("query_id").orderBy("start", "end")
    single = (F.col("end") - F.col("start")) == 1
    t = t.withColumn("_single", single).withColumn("_prev_end", F.lag("end").over(w)) \
         .withColumn("_prev_single", F.lag(single).over(w))
    glued = F.col("_single") & F.coalesce(F.col("_prev_single"), F.lit(False)) & (F.col("_prev_end") == F.col("start"))
    t = t.withColumn("piece", F.sum(F.when(glued, 0).otherwise(1)).over(w))
    if quick:
        totals = t.groupBy("query_id").agg(F.sum(F.col("end") - F.col("start")).alias("_all"),
                                          F.sum(F.when(~F.col("_single"), F.col("end") - F.col("start"))
                                                .otherwise(0)).alias("_long"))
        t = t.join(totals, "query_id").where(~(F.col("_single") & (F.col("_long") * 2 > F.col("_all"))))
    first = F.min("start").over(W.partitionBy("query_id", "piece"))
    return t.select("query_id", "piece", F.row_number().over(W.partitionBy("query_id", "piece").orderBy("start")).alias("i"),
                    "term", (F.col("start") - first).alias("offset"))


def keyword_search(postings: DataFrame, pieces: DataFrame, field: str) -> DataFrame:
    """Documents holding every piece of a query in ``field``: a one-token piece as a term, a
    longer piece as a phrase (its tokens at the same relative character offsets)."""
    wanted = F.broadcast(pieces.select("term").distinct())
    p = (postings.where(F.col("field") == field).join(wanted, "term", "left_semi")
                 .select("term", "doc_id", F.explode("positions").alias("pos")))
    hits = pieces.join(p, "term").select("query_id", "piece", "i", "doc_id", (F.col("pos") - F.col("offset")).alias("anchor"))
    sizes = pieces.groupBy("query_id", "piece").agg(F.countDistinct("i").alias("_k"))
    per_piece = (hits.groupBy("query_id", "piece", "doc_id", "anchor").agg(F.countDistinct("i").alias("_n"))
                     .join(sizes, ["query_id", "piece"]).where(F.col("_n") == F.col("_k"))
                     .select("query_id", "piece", "doc_id").distinct())
    n_pieces = pieces.groupBy("query_id").agg(F.countDistinct("piece").alias("_p"))
    return (per_piece.groupBy("query_id", "doc_id").agg(F.count(F.lit(1)).alias("_m"))
                     .join(n_pieces, "query_id").where(F.col("_m") == F.col("_p"))
                     .select("query_id", F.col("doc_id").alias("id")))
