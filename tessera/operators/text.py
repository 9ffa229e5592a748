"""Corpus tokenizing for Chinese text mixed with ASCII words and numbers.

The per-string segmenters of a search analyzer become corpus jobs:

* :func:`normalize` narrows full-width ASCII, maps the ideographic space and lower-cases A-Z.
* :func:`pattern_tokens` finds leftmost-longest matches of a regular expression with
  code-point offsets, inside each task.
* :func:`dictionary_tokens` finds every occurrence of every dictionary word; uncovered CJK
  characters become single-character tokens.
* :func:`quantity_tokens` finds Chinese numeral runs and the measure words right after a number.
* :func:`analyze` chains them and drops stop words; the search index and the query side use it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.spans import regex_spans, word_cutter

TOKEN_COLUMNS = ["id", "start", "end", "term", "type"]


def _normalize_table() -> tuple[str, str]:
    src, dst = ["　"], [" "]
    for cp in range(0xFF01, 0xFF5F):
        narrow = chr(cp - 0xFEE0)
        src.append(chr(cp))
        dst.append(narrow.lower() if "A" <= narrow <= "Z" else narrow)
    for cp in range(ord("A"), ord("Z") + 1):
        src.append(chr(cp))
        dst.append(chr(cp).lower())
    return "".join(src), "".join(dst)


_NORM_SRC, _NORM_DST = _normalize_table()


def normalize(text) -> F.Column:
    """U+3000 to space, U+FF01..U+FF5E to the ASCII character 0xFEE0 lower, A-Z to a-z; every
    other character unchanged, so the length in code points is kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(c, _NORM_SRC, _NORM_DST)


# Letter and number token patterns, in priority order for tokens with the same span.
ENGLISH = r"[a-z]+"
ARABIC = r"[0-9](?:[0-9,.]*[0-9])?"
LETTER = r"[a-z0-9][a-z0-9#&+.@_-]*"
ALNUM_PATTERNS = [("ENGLISH", ENGLISH), ("ARABIC", ARABIC), ("LETTER", LETTER)]

# Chinese numerals and the measure words counted after a number.
CN_NUMERALS = "〇零一二两三四五六七八九十百千万亿"
CN_UNITS = ["个", "辆", "元", "次", "条", "篇", "年", "天", "公里"]
CJK_RANGE = "一-鿿"

CJK_RUN = f"[{CJK_RANGE}]+"
# A measure word right after a numeral or an ASCII digit, i.e. where a number run ends.
UNIT_AFTER_NUMBER = "(?<=[0-9" + CN_NUMERALS + "])(?:" + "|".join(sorted(CN_UNITS, key=len, reverse=True)) + ")"
QUANTITY_PATTERNS = [("TYPE_CNUM", f"[{CN_NUMERALS}]+"), ("TYPE_COUNT", UNIT_AFTER_NUMBER)]

# Token kinds, in priority order for tokens with the same span.
KINDS = ["ENGLISH", "ARABIC", "LETTER", "TYPE_CNUM", "TYPE_COUNT", "CN_WORD", "CN_CHAR"]

# Stop words dropped after segmentation.
STOP_WORDS = ["的", "了", "和", "是", "在", "也", "就", "都", "a", "an", "the", "of", "and"]


def span_rows(docs: DataFrame, norm: str, patterns, id_col: str = "id") -> DataFrame:
    """One row (id, kind, start, end, term) per match of each (kind, pattern)."""
    spans = docs.select(F.col(id_col).alias("id"), F.explode(regex_spans(norm, patterns)).alias("_s"))
    return spans.select("id", F.col("_s.kind").alias("kind"), F.col("_s.start").alias("start"),
                        F.col("_s.end").alias("end"), F.col("_s.term").alias("term"))


def pattern_tokens(docs: DataFrame, norm: str, pattern: str, kind: str, id_col: str = "id") -> DataFrame:
    """Leftmost-longest, non-overlapping matches of ``pattern`` with code-point offsets."""
    return span_rows(docs, norm, [(kind, pattern)], id_col).select(
        "id", "start", "end", "term", F.col("kind").alias("type"))


def _text_tokens(docs: DataFrame, norm: str, id_col: str, more=(), cutter=None) -> DataFrame:
    """Letter and number tokens, and the matches of ``more`` patterns and of ``cutter``, from one scan of every
    text; of coinciding letters and numbers the first kind stays."""
    spans = regex_spans(norm, [*ALNUM_PATTERNS, *more], cutter, once=[k for k, _ in ALNUM_PATTERNS])
    return docs.select(F.col(id_col).alias("id"), F.explode(spans).alias("_t")).select(
        "id", "_t.start", "_t.end", "_t.term", F.col("_t.kind").alias("type"))


def alnum_tokens(docs: DataFrame, norm: str = "norm", id_col: str = "id") -> DataFrame:
    """ENGLISH, ARABIC and LETTER tokens; where spans coincide the first kind in that order wins."""
    return _text_tokens(docs, norm, id_col)


def dictionary_from_tags(articles: DataFrame, tags: str = "tags") -> DataFrame:
    """Distinct tag words, trimmed and lower-cased, made only of CJK ideographs."""
    t = articles.select(F.explode(tags).alias("w"))
    w = F.lower(F.regexp_replace(F.col("w"), r"^\s+|\s+$", ""))
    return t.select(w.alias("word")).where(F.col("word").rlike(f"^[{CJK_RANGE}]+$")).distinct()


# Words of a dictionary that every task holds itself; with more, the texts meet them in a join.
HELD_WORDS = 100_000


@dataclass(frozen=True)
class PreparedDictionary:
    """Dictionary words, prepared once and shared by every text field and query that is tokenized with them.

    ``held`` has the words themselves if they are few.  Otherwise it is None, and ``words`` (column ``term``) is
    marked for broadcast when their number is within the bound, with the distinct word ``lengths`` beside it."""

    words: DataFrame
    lengths: tuple
    held: frozenset | None = None


def prepare_dictionary(dictionary, max_rows: int = 5_000_000, max_held: int | None = None) -> PreparedDictionary:
    """Collect a dictionary of up to ``max_held`` words; of a larger one, check the size and collect the word lengths."""
    if isinstance(dictionary, PreparedDictionary):
        return dictionary
    max_held = HELD_WORDS if max_held is None else max_held
    words = dictionary.select(F.col("word").alias("term")).distinct()
    few = words.limit(max_held + 1).collect() if max_held else []
    if max_held and len(few) <= max_held:
        held = frozenset(r.term for r in few if r.term)
        return PreparedDictionary(words, tuple(sorted({len(w) for w in held})) or (1,), held)
    stats = words.agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set(F.length("term"))).alias("lens")).first()
    hinted = F.broadcast(words) if stats["n"] <= max_rows else words
    return PreparedDictionary(hinted, tuple(stats["lens"]) or (1,))


def _cutter(prepared: PreparedDictionary):
    return word_cutter(CJK_RUN, prepared.held, "CN_WORD", "CN_CHAR")


def _cut_runs(tokens: DataFrame, prepared: PreparedDictionary) -> DataFrame:
    """``tokens`` with every RUN of CJK characters replaced by the dictionary words in it and by the characters
    that no word covers.

    Runs and other tokens take the same way, so the scan that found them runs once."""
    # Words are cut inside the array of a run's characters, so no row carries the run and the work is linear in it.
    # A length of 0 stands for the single characters, -1 for a token that stays whole.
    lengths = F.when(F.col("type") == "RUN", F.array(*[F.lit(n) for n in (0, *prepared.lengths)])).otherwise(F.array(F.lit(-1)))
    sized = (tokens.withColumn("chars", F.split("term", "")).withColumn("len", F.explode(lengths))
                   .where(F.size("chars") >= F.col("len")).withColumn("n", F.greatest("len", F.lit(1))))
    cut = F.transform(F.sequence(F.lit(0), F.size("chars") - F.col("n")), lambda k: F.struct(
        (F.col("start") + k).cast("int").alias("start"), (F.col("start") + k + F.col("n")).cast("int").alias("end"),
        F.array_join(F.slice("chars", k + 1, F.col("n")), "").alias("term"),
        F.when(F.col("len") == 0, "CN_CHAR").otherwise("CN_WORD").alias("type")))
    whole = F.array(F.struct("start", "end", "term", "type"))
    pieces = sized.select("id", F.col("start").alias("run"), F.explode(F.when(F.col("len") < 0, whole).otherwise(cut)).alias("_p"))
    known = (pieces.select("id", "run", "_p.*").join(prepared.words.withColumn("known", F.lit(True)), "term", "left")
                   .where((F.col("type") != "CN_WORD") | F.col("known")))
    words_end = F.max(F.when(F.col("type") == "CN_WORD", F.col("end"))).over(Window.partitionBy("id", "run").orderBy("start"))
    return (known.withColumn("reach", words_end)
                 .where((F.col("type") != "CN_CHAR") | F.col("reach").isNull() | (F.col("reach") <= F.col("start")))
                 .select(*TOKEN_COLUMNS))


def dictionary_tokens(docs: DataFrame, dictionary: DataFrame, norm: str = "norm", id_col: str = "id",
                      max_dictionary: int = 5_000_000) -> DataFrame:
    """CN_WORD for every occurrence of every dictionary word (overlaps kept) and CN_CHAR for
    each CJK character inside no word occurrence.

    Dictionary words consist of CJK ideographs only, so matches lie inside maximal CJK runs.  Each
    task looks up the words of a small dictionary itself.  For a large one, each run is cut into
    (position, length) candidates for the distinct word lengths and the candidates are joined to the
    dictionary (broadcast after a size check)."""
    prepared = prepare_dictionary(dictionary, max_dictionary)
    if prepared.held is None:
        return _cut_runs(pattern_tokens(docs, norm, CJK_RUN, "RUN", id_col), prepared)
    found = docs.select(F.col(id_col).alias("id"), F.explode(regex_spans(norm, [], _cutter(prepared))).alias("_t"))
    return found.select("id", "_t.start", "_t.end", "_t.term", F.col("_t.kind").alias("type"))


def quantity_tokens(docs: DataFrame, norm: str = "norm", id_col: str = "id") -> DataFrame:
    """TYPE_CNUM for maximal numeral runs; TYPE_COUNT for a measure word that starts exactly
    where a numeral run or a run of ASCII digits ends (number and unit stay separate)."""
    return span_rows(docs, norm, QUANTITY_PATTERNS, id_col).select(
        "id", "start", "end", "term", F.col("kind").alias("type"))


def remove_stopwords(tokens: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Tokens whose term is not a stop word (exact match)."""
    return tokens.where(~F.col("term").isin(list(stop_words)))


def analyze(docs: DataFrame, text: str, dictionary: DataFrame, id_col: str = "id",
            max_dictionary: int = 5_000_000, smart: bool = False) -> DataFrame:
    """All tokens of a text column after normalising: letters and numbers, dictionary words and
    single characters, numerals and measure words, without stop words.  With ``smart``, overlaps
    are resolved first, so a stop word still takes its place among the tokens around it.

    All of them come from one scan of every text."""
    toks = _all_tokens(docs, text, dictionary, id_col, max_dictionary)
    return remove_stopwords(resolve_overlaps(toks) if smart else toks).select(*TOKEN_COLUMNS)


def segment(docs: DataFrame, text: str, dictionary: DataFrame, id_col: str = "id", max_dictionary: int = 5_000_000) -> DataFrame:
    """Tokens of a text column that don't overlap: overlaps resolved, numbers joined with their units (see
    :func:`merge_quantities`), and only then stop words dropped."""
    toks = _all_tokens(docs, text, dictionary, id_col, max_dictionary)
    return remove_stopwords(merge_quantities(resolve_overlaps(toks))).select(*TOKEN_COLUMNS)


def merge_quantities(tokens: DataFrame) -> DataFrame:
    """Join numbers that touch what follows them, from left to right: digits take in Chinese numerals and become
    TYPE_CNUM, and either takes in a measure word and becomes TYPE_CQUAN.  Other tokens stay as they are.

    Whether a token joins the one before depends on those two alone, so a joined token has three parts at
    most and its first part finds the others by looking ahead."""
    order = Window.partitionBy("id").orderBy("start")
    before = lambda c: F.lag(c).over(order)
    joins = (before("end") == F.col("start")) & (
        ((F.col("type") == "TYPE_CNUM") & (before("type") == "ARABIC"))
        | ((F.col("type") == "TYPE_COUNT") & before("type").isin("ARABIC", "TYPE_CNUM")))
    marked = tokens.withColumn("_part", F.struct(F.coalesce(joins, F.lit(False)).alias("joins"), "end", "term", "type"))
    part = lambda k: F.lead("_part", k).over(order)
    ahead = marked.withColumns({"_second": part(1), "_third": part(2)}).where(~F.col("_part.joins"))
    two = F.coalesce("_second.joins", F.lit(False))
    three = two & F.coalesce("_third.joins", F.lit(False))
    last = F.when(three, F.col("_third")).when(two, F.col("_second")).otherwise(F.col("_part"))
    kind = F.when(~two, F.col("type")).when(last["type"] == "TYPE_COUNT", "TYPE_CQUAN").otherwise("TYPE_CNUM")
    term = F.concat("term", F.when(two, F.col("_second.term")).otherwise(""), F.when(three, F.col("_third.term")).otherwise(""))
    return ahead.select("id", "start", last["end"].alias("end"), term.alias("term"), kind.alias("type"))


def _all_tokens(docs: DataFrame, text: str, dictionary: DataFrame, id_col: str, max_dictionary: int) -> DataFrame:
    normed = docs.select(F.col(id_col).alias("id"), normalize(text).alias("norm")) \
        .where(F.col("norm").isNotNull() & (F.col("norm") != ""))
    prepared = prepare_dictionary(dictionary, max_dictionary)
    if prepared.held is None:
        return _cut_runs(_text_tokens(normed, "norm", "id", [*QUANTITY_PATTERNS, ("RUN", CJK_RUN)]), prepared)
    return _text_tokens(normed, "norm", "id", QUANTITY_PATTERNS, _cutter(prepared))


def best_path(cluster):
    """One non-overlapping path through a cluster of overlapping tokens (``(start, end, ...)``
    tuples sorted by start, longer first).

    Candidates are the greedy path (take every token that does not overlap the last one
    taken) and, for every token the greedy path skips, the path that keeps the greedy tokens
    ending before it, takes it, and continues greedily.  The winner covers the most
    characters, then has the fewest tokens, the widest span, the latest end, the largest
    product of lengths and the largest sum of position x length; the earlier candidate wins a
    full tie.  Greedy continuations are shared through a table over token positions, so a
    cluster of n tokens costs O(n log n) rather than a walk per candidate."""
    import bisect

    n = len(cluster)
    starts = [t[0] for t in cluster]
    lens = [t[1] - t[0] for t in cluster]
    nxt = [bisect.bisect_left(starts, cluster[i][1], i + 1) for i in range(n)]
    cov, cnt, last_end, prod, wrel = [0] * (n + 1), [0] * (n + 1), [0] * (n + 1), [1] * (n + 1), [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        cov[i] = lens[i] + cov[j]
        cnt[i] = 1 + cnt[j]
        last_end[i] = last_end[j] if j < n else cluster[i][1]
        prod[i] = lens[i] * prod[j]
        wrel[i] = lens[i] + wrel[j] + cov[j]

    greedy, i = [], 0
    while i < n:
        greedy.append(i)
        i = nxt[i]
    on_greedy = set(greedy)
    greedy_ends = [cluster[g][1] for g in greedy]
    # Prefix figures of the greedy path: covered, product and weighted sum of its first h tokens.
    hcov, hprod, hw = [0], [1], [0]
    for h, g in enumerate(greedy, 1):
        hcov.append(hcov[-1] + lens[g])
        hprod.append(hprod[-1] * lens[g])
        hw.append(hw[-1] + h * lens[g])

    def key_of(h, c, j):
        begin = cluster[greedy[0]][0] if h else cluster[c][0]
        end = last_end[j] if j < n else cluster[c][1]
        covered = hcov[h] + lens[c] + cov[j]
        return (covered, -(h + 1 + cnt[j]), end - begin, end, hprod[h] * lens[c] * prod[j],
                hw[h] + (h + 1) * lens[c] + wrel[j] + (h + 1) * cov[j])

    best = None
    best_key = (cov[0], -cnt[0], last_end[0] - cluster[0][0], last_end[0], prod[0], wrel[0])
    for c in range(n):
        if c in on_greedy:
            continue
        h = bisect.bisect_right(greedy_ends, cluster[c][0])
        j = bisect.bisect_left(starts, cluster[c][1])
        k = key_of(h, c, j)
        if k > best_key:
            best, best_key = (h, c, j), k
    if best is None:
        return [cluster[g] for g in greedy]
    h, c, j = best
    path = [cluster[g] for g in greedy[:h]] + [cluster[c]]
    while j < n:
        path.append(cluster[j])
        j = nxt[j]
    return path


def resolve_overlaps(tokens: DataFrame) -> DataFrame:
    """Smart-mode segmentation: within every cluster of overlapping tokens of a document keep
    one non-overlapping path (see :func:`best_path`); tokens that overlap nothing stay.

    Of tokens with the same span the kind that comes first in ``KINDS`` stays, so a numeral or a
    measure word is not taken for a word or a single character.

    Rows are hash-partitioned by document and sorted by offset inside each partition, so one
    pass over the sorted rows meets each cluster as a run of consecutive rows and holds only
    that cluster in memory."""
    import pandas as pd

    schema = "id bigint, start int, end int, term string, type string"

    def choose(batches):
        cur_id, cluster, reach = None, [], -1
        out = []

        def flush():
            if cluster:
                for s, e, term, kind in best_path(cluster) if len(cluster) > 1 else cluster:
                    out.append((cur_id, s, e, term, kind))

        for pdf in batches:
            for rid, s, e, term, kind in zip(pdf["id"], pdf["start"], pdf["end"], pdf["term"], pdf["type"]):
                if rid != cur_id or s >= reach:
                    flush()
                    cluster, reach, cur_id = [], -1, rid
                cluster.append((int(s), int(e), term, kind))
                reach = max(reach, int(e))
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["id", "start", "end", "term", "type"])
                out = []
        flush()
        if out:
            yield pd.DataFrame(out, columns=["id", "start", "end", "term", "type"])

    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = tokens.select(*TOKEN_COLUMNS).repartition("id").sortWithinPartitions(
        "id", "start", F.col("end").desc(), F.array_position(kinds, F.col("type")))
    return ordered.mapInPandas(choose, schema)
