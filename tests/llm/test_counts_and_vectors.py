"""Token counts, whitening and ranked search against the library, exact fractions and brute force."""

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import lexical_search, token_counts, whitening

BIG = 2 ** 53 + 1


def test_token_counts_are_those_of_the_library(spark):
    draw, path = random.Random(3), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = ["the", "ing", " ", " ", "  ", "   ", "Er", ".", ",", "!)", "\n", "\r\n", "\t", "9", "²", "é", "é", "漢", "'s", "'", "\x1c", "\x1f", "\x85", " ", "　", " ", "<|endoftext|>", "<|", "\U0001F600"]
    texts = [None, "", " ", "x" * 50_000, "it's, 'quoted'. " * 5000] + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(1500)]
    rows = [(t, BIG + k, -1) for k, t in enumerate(texts)] + [("no id", None, -1), ("a b", BIG, -1)]
    library = Tokenizer.from_file(path)
    expected = sorted((i or 0, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 1024) for t, i, _ in rows)
    docs = spark.createDataFrame(rows, "text string, doc_id long, n_tokens int")
    assert sorted((r[0] or 0, *r[1:]) for r in token_counts.token_counts(docs, path).collect()) == expected
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_long_texts_are_cut_without_changing_their_count():
    draw = random.Random(4)
    text = "".join(draw.choices(["ab", " ", "  ", "\n", "\x1d", "　", "!", "7"], k=5000))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for size in (1, 7, 100):
        parts = list(token_counts.segments(text, size))
        assert "".join(parts) == text and len(parts) > 20
        assert sum(len(library.encode(p)) for p in parts) == len(library.encode(text))


def test_whitening_equals_exact_fractions(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 4)) @ draw.normal(size=(4, 5)) + draw.normal(size=(300, 5)) * 0.3 + 9).astype("f4").tolist()
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0, 1.0], [1.0, math.inf, 1.0, 1.0, 1.0]]
    rows = [(BIG + k, v, "c") for k, v in enumerate([*vectors, *vectors[:100], *odd])] + [(None, vectors[0], "c")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(5)
    found = whitening.whiten(frame, components=3).collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(v, sums)] for v in x]
    v = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(v)
    by_key = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == 401 * 3 and len(by_key) == 401 * 3
    for c in (1, 2, 3):
        own = np.array([[float(e) for e in r] for r in centred]) @ axes[:, -c] / math.sqrt(values[-c])
        got = np.array([by_key[BIG + k, c]["whitened"] for k in range(300)])
        assert min(np.abs(own - got).max(), np.abs(own + got).max()) < 1e-9
        assert by_key[None, c]["whitened"] == got[0] == by_key[BIG + 300, c]["whitened"]
        assert by_key[BIG, c]["explained"] == pytest.approx(values[-c] / np.trace(v))
    for k in range(300):
        assert by_key[BIG + k, 1]["deviation"] == sum((n * e - s) ** 2 for e, s in zip(x[k], sums))
    assert {r["n"] for r in found} == {300} and max(r["identity_error"] for r in found) < 1e-9


def test_whitening_of_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
    pair = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [4.0, 3.0])], schema)).collect()
    assert sorted(abs(r["whitened"]) for r in pair) == [1.0, 1.0] and {r["deviation"] for r in pair} == {128 ** 2}
    huge = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 0.0])], schema)).collect()
    assert {r["deviation"] for r in huge if r["vec_id"] != 3} == {None} and all(math.isfinite(r["whitened"]) for r in huge)


def brute_force(docs, items, top):
    """Scores of all documents for all items, by the definition."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(words(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, total, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if c[t])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda r: (r[0], r[1], r[2] or 0))[:top])]
    return sorted(out)


@pytest.mark.parametrize("block_docs, held", [(1024, 48_000_000), (16, 3_000)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, block_docs, held):
    monkeypatch.setattr(lexical_search, "_BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "_HELD", held)
    draw = random.Random(6)
    words = ["The", "the", "of", "漢字", "É", "é", "x_y", "a-b", "7up"] + [f"w{k}" for k in range(150)]
    texts = [None, "", " -- ", "the", "the", "the " * 3000] + [" ".join(draw.choices(words, [30, 20, 20, *[1] * (len(words) - 3)], k=draw.choice([3, 20, 300]))) for _ in range(400)]
    docs = [(BIG + k, t) for k, t in enumerate(texts)] + [(None, texts[10]), (BIG + 11, texts[11])]
    items = [(k, " ".join(draw.choices(words, k=12))) for k in range(12)] + [(20, "the the of"), (21, "nowhere"), (22, "...")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([*items, items[0], (30, None), (None, "the")], "item_id long, text string")
    expected = brute_force(docs, items, 20)
    assert sorted(map(tuple, lexical_search.ranked_documents(frame, asked).collect())) == expected
    assert sorted(map(tuple, lexical_search.ranked_documents(frame, asked, characters=100).collect())) == expected
    assert lexical_search.ranked_documents(frame.limit(0), asked).count() == lexical_search.ranked_documents(frame, asked.limit(0)).count() == 0
