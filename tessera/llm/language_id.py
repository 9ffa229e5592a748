"""Language of a text by error-correcting output codes over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rows import map_documents
from tessera.llm.shingles import mix

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_OTHER, _LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str | None) -> str:
    """The text in lower case with everything but letters and their marks turned into single spaces; empty without letters."""
    clean = _OTHER.sub(" ", text.lower()).strip() if text else ""
    return clean if _LETTER.search(clean) else ""


def features(text: str) -> np.ndarray:
    """Hashed character n-grams of 1 to 3 letters, one entry per occurrence."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts = []
    for n in ORDERS:
        value = np.full(len(codes) - n + 1, n, np.uint64)
        for k in range(n):
            value = value * _STEP + codes[k:k + len(value)]
        parts.append(mix(value) % np.uint64(FEATURES))
    return np.concatenate(parts).astype(np.int64)


def codewords(languages: int, bits: int, seed: int = 3) -> np.ndarray:
    """One codeword of +1 and -1 per language: of many random codes, the one whose closest pair of
    codewords is furthest apart; every bit splits the languages into two sides."""
    draw, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], (languages, bits))
        flat = np.flatnonzero(np.abs(code.sum(axis=0)) == languages)
        code[np.arange(len(flat)) % languages, flat] *= -1
        apart = (bits - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


class Coder:
    """One linear classifier per bit of the codewords, fitted by logistic regression."""

    def __init__(self, languages: list[str], bits: int):
        self.languages = languages
        self.code = codewords(len(languages), bits) if len(languages) > 1 else np.ones((len(languages), bits), int)
        self.weights = np.zeros((FEATURES, bits), np.float32)
        self.bias = np.zeros(bits, np.float32)

    def fit(self, tallies: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, rate: float = 0.5) -> None:
        """Gradient steps with AdaGrad over texts given by their n-grams and counts; each counts as a unit vector."""
        rows = [(f, (np.sqrt(n) / np.sqrt(n.sum())).astype(np.float32)) for f, n in tallies]
        draw, seen = np.random.default_rng(5), np.full_like(self.weights, 1e-3)
        for _ in range(passes):
            for k in draw.permutation(len(rows)):
                f, x = rows[k]
                target = self.code[labels[k]]
                slope = target / (1 + np.exp(target * (x @ self.weights[f] + self.bias)))
                change = x[:, None] * slope
                seen[f] += change * change
                self.weights[f] += rate * change / np.sqrt(seen[f])
                self.bias += np.float32(0.05) * slope.astype(np.float32)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, confidence and whether two codewords are nearly as close: the codeword with the least
        logistic loss over all bits wins, and the losses of all codewords give the confidence."""
        tally = np.bincount(features(text), minlength=1)
        f = np.flatnonzero(tally)
        margin = (np.sqrt(tally[f] / tally.sum()).astype(np.float32) @ self.weights[f] + self.bias).astype(np.float64)
        loss = np.logaddexp(0, -self.code * margin).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(np.argmin(loss))
        rest = np.delete(share, best)
        return self.languages[best], float(share[best]), bool(len(rest) and share[best] < 2 * rest.max())


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hashed n-grams of whole texts and their counts, as packed 32-bit numbers."""
    for batch in batches:
        found = [np.unique(features(x), return_counts=True) if (x := letters(t)) else (np.empty(0), np.empty(0)) for t in batch["text"]]
        yield batch[["lang", "turn"]].assign(grams=[f.astype("<u4").tobytes() for f, _ in found], counts=[n.astype("<u4").tobytes() for _, n in found])


def identify_languages(docs: DataFrame, learn_from: Column, per_language: int = 600, bits: int = 15) -> DataFrame:
    """Return (doc_id, lang_pred, score, ambiguous) for every row of ``docs`` (doc_id, text, lang).

    The model learns from rows where ``learn_from`` (a boolean column expression) holds and both text
    and lang are given: ``per_language`` texts of each language, drawn by a hash of doc_id and text.  The tasks
    count the n-grams of these whole texts, and the driver gets the counts: some 20 KB for a usual text and
    half a megabyte for the longest.  Predictions never look at lang.

    ``lang_pred`` is a value of lang that was learned, or ``und`` where the text is null or has no
    letter; ``score`` is the confidence from 0 to 1 and ``ambiguous`` marks texts whose second language is
    at least half as likely.  Repeated rows and null doc_ids get their own predictions.  Other columns are
    ignored.  Without any row to learn from, every prediction is ``und``.  No rows: an empty result."""
    known = docs.where(F.coalesce(learn_from, F.lit(False))).select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("draw")).where("lang is not null and text is not null")
    # a first draw leaves about twice the texts that are wanted, so the ranking of a frequent language stays small;
    # the shares are one number for each language, of which the driver holds counts below
    share = known.groupBy("lang").agg((2 * per_language / F.count("*")).alias("share"))
    known = known.join(F.broadcast(share), "lang").where(F.col("draw") / 2.0**64 + 0.5 < F.col("share"))
    turn = Window.partitionBy("lang").orderBy("draw", "text")
    known = known.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_language)
    found = known.select("lang", "turn", "text").mapInPandas(_tally, "lang string, turn int, grams binary, counts binary").where("grams != X''").collect()
    sample = [(r["lang"], (np.frombuffer(r["grams"], "<u4"), np.frombuffer(r["counts"], "<u4"))) for r in sorted(found, key=lambda r: (r["lang"], r["turn"]))]
    names = sorted({lang for lang, _ in sample})
    coder = Coder(names, bits)
    if len(names) > 1:
        coder.fit([t for _, t in sample], np.array([names.index(lang) for lang, _ in sample]))
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = shared.value
        for batch in batches:
            clean = [letters(t) for t in batch["text"]]
            rows = [coder.predict(t) if t and coder.languages else (UNKNOWN, 0.0, False) for t in clean]
            yield pd.concat([batch["doc_id"], pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"], index=batch.index)], axis=1)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_documents(rows, predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
