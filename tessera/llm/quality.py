"""Quality rules: repetition and length counts, and how well a public vocabulary fits the text."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.piece_codec import encoder
from tessera.llm.rows import map_documents, match_documents
from tessera.llm.shingles import windows

SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = {"chars_per_token": 2, "byte_share": 4, "token_entropy": 4}  # how much each varies in short texts
RARE = 8  # single-byte tokens of two rare characters, which any text may hold
_SALTS = 256  # a language may hold most documents, so its band is copied to this many join keys
_TYPE = f"doc_id long, text_id long, language string, {_COUNTS}, n_tokens long, {', '.join(m + ' double' for m in MEASURES)}"


def script(text: str) -> str:
    """The script of most letters of the text, such as LATIN."""
    found: Counter[str] = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            found[unicodedata.name(c, "?").split(" ")[0]] += n
    return max(sorted(found), key=found.__getitem__) if found else "NONE"


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text."""
    if len(words) < width:
        return 0
    runs = windows(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), width)
    _, at, count = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[at] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(_WHITE)]
    return len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def fertility(text: str, ids: np.ndarray, is_byte: np.ndarray) -> tuple[int, float, float, float]:
    """The number of tokens, characters per token, the share of single-byte tokens (line ends aside), and the entropy of the
    tokens as a share of the most that so many tokens can have."""
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    tally = np.bincount(ids)
    tally = tally[tally > 0] / len(ids)
    return len(ids), len(text) / len(ids), float(is_byte[ids].mean()), float(-(tally * np.log2(tally)).sum() / np.log2(max(2, len(ids))))


def quality_rules(docs: DataFrame, model: str, spread: float = 1.5) -> DataFrame:
    """Return a verdict for every row of ``docs`` (doc_id, text and, if there, lang).

    ``base_failed``: fewer than ten words, or over a fifth of them in five-word runs that the text
    repeats.  Otherwise a document is kept when the three tokenizer measures lie in the band of its
    language (``lang``, or the script of the text where that is missing).  A band reaches ``spread``
    times the distance between the quartiles of all documents of the language beyond them, plus two
    (characters per token) or four times the median over the square root of the number of tokens,
    because short texts vary more.  It reaches at least as far as the middle nine tenths of the
    documents of all languages are wide, and for single-byte tokens the share that two rare characters
    have in the text besides.

    ``model`` is the path of a public merge-type vocabulary with byte fallback.  Null texts count as
    empty: no words, not kept.  Repeated rows and null doc_ids get their own verdicts.  Other columns
    are ignored.  No rows: an empty result.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    text_id (Spark's xxhash64 of the text), language and the three measures."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model)
        is_byte = np.zeros(len(own.pieces), bool)
        is_byte[own.bytes] = True
        is_byte[[own.bytes[ord(c)] for c in _WHITE]] = False
        for batch in batches:
            rows = []
            for doc_id, text_id, lang, text in zip(batch["doc_id"], batch["text_id"], batch["lang"], batch["text"]):
                rows.append((doc_id, text_id, lang or script(text), *counts(text), *fertility(text, np.frombuffer(own.packed(text), "<u4"), is_byte)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _TYPE.split(", ")])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), lang.alias("lang"), text.alias("text"))
    measured = map_documents(rows, measure, _TYPE).checkpoint()
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES]
    long = measured.where("n_words >= 10")
    overall = long.agg(*(F.percentile_approx(m, [0.05, 0.95], 1000).alias(f"{m}_all") for m in MEASURES))
    bands = long.groupBy("language").agg(*quartiles).crossJoin(F.broadcast(overall))
    bands = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(_SALTS)).cast("int")
    judged = measured.withColumn("salt", salt).join(bands, ["language", "salt"], "left")
    inside = F.lit(True)
    tokens = F.greatest("n_tokens", F.lit(1))
    for m, varies in MEASURES.items():
        low, middle, high = (F.col(f"{m}_q")[k] for k in range(3))
        least = F.col(f"{m}_all")[1] - F.col(f"{m}_all")[0] + (RARE / tokens if m == "byte_share" else 0)
        reach = F.greatest(spread * (high - low) + varies * middle / F.sqrt(tokens), least)
        inside = inside & F.col(m).between(low - reach, high + reach)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    names = [c.split()[0] for c in _COUNTS.split(", ")]
    return judged.select("doc_id", *names, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"), "text_id", "language", "n_tokens", *MEASURES)


def without_low_quality(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` without the documents that the quality rules reject; all columns stay."""
    return match_documents(docs, quality_rules(docs, model).where("kept"), "left_semi")
