"""Scoring texts with a log-bilinear neural language model, beside a smoothed word-count model."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_documents
from tessera.llm.shingles import EMPTY, word_hashes

END = np.uint64(1)  # stands for the end of a text; no word hashes to it in practice
CONTEXT = 2
WIDTH = 16
GROUP = 256  # words in each group of the second choice
FIRST_STEP, FIRST_RATE = 1024, 0.5  # words learned from at once, and how far each step goes
GROUP_STEP, GROUP_RATE = 128, 4.0


class Choice:
    """A softmax over some symbols: p(symbol | state) is in proportion to exp(bias + output . state)."""

    def __init__(self, tally: np.ndarray, draw: np.random.Generator):
        self.share = tally / tally.sum()
        self.bias = np.log(self.share).astype(np.float32)
        self.output = draw.normal(0, 0.03, (len(tally), WIDTH)).astype(np.float32)

    def learn(self, symbols: np.ndarray, state: np.ndarray, draw: np.random.Generator, rate: float, noise: int = 64) -> np.ndarray:
        """One step of noise-contrastive estimation: tell each symbol from ``noise`` symbols drawn by frequency,
        shared by the batch so that all scores come from two matrix products.  Returns where the states should move."""
        drawn = draw.choice(len(self.bias), noise, p=self.share)
        level = self.bias - np.log(noise * self.share).astype(np.float32)
        true = 1 / (1 + np.exp(np.einsum("bd,bd->b", state, self.output[symbols]) + level[symbols]))
        false = state @ -self.output[drawn].T
        false -= level[drawn]
        np.exp(false, out=false)
        false += 1
        np.divide(-1, false, out=false)
        push = true[:, None] * self.output[symbols] + false @ self.output[drawn]
        size, n = np.float32(rate / len(symbols)), len(self.bias)
        both = np.concatenate([symbols, drawn])
        output = sums(both, np.concatenate([true[:, None] * state, false.T @ state]), n)
        bias = np.bincount(both, np.concatenate([true, false.sum(axis=0)]), n)
        self.output += np.clip(size * 20 * output, -0.1, 0.1).astype(np.float32)
        self.bias += np.clip(size * bias, -0.1, 0.1).astype(np.float32)
        return push

    def log_probabilities(self, symbols: np.ndarray, state: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities of symbols whose states are ``state[at]``."""
        total = np.empty(len(state), np.float32)
        for start in range(0, len(state), 256):  # few enough for the scores to stay in the processor's cache
            score = state[start:start + 256] @ self.output.T
            score += self.bias
            top = score.max(axis=1)
            score -= top[:, None]
            total[start:start + 256] = top + np.log(np.exp(score, out=score).sum(axis=1))
        return np.einsum("bd,bd->b", state[at], self.output[symbols]) + self.bias[symbols] - total[at]


class Model:
    """p(word | two words before), from the state sum(weight_k * input(word_k)), in two steps.

    Words are numbered by falling frequency; the last number stands for all words without one, and before the
    first token stand ends of text.  The first choice is between the ``first`` most frequent words, groups of
    ``GROUP`` words each, and the last number; the second is between the words of a group.  So a vocabulary
    that grows with the corpus costs little more for each token."""

    def __init__(self, tally: np.ndarray, first: int = 511, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.named = len(tally) - 1
        self.first = min(first, self.named)
        parts = [tally[k:min(k + GROUP, self.named)] for k in range(self.first, self.named, GROUP)]
        self.top = Choice(np.array([*tally[:self.first], *(p.sum() for p in parts), tally[-1]]), draw)
        self.groups = [Choice(p, draw) for p in parts]
        self.input = draw.normal(0, 0.3, (len(tally), WIDTH)).astype(np.float32)
        self.weight = np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.input, self.weight, *(x for c in (self.top, *self.groups) for x in (c.bias, c.output))]

    def _symbols(self, words: np.ndarray) -> np.ndarray:
        """What stands for each word in the first choice."""
        group = np.where(words < self.named, (words - self.first) // GROUP, len(self.groups))
        return np.where(words < self.first, words, self.first + group)

    def _grouped(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each group with the places of its words, in their order."""
        places = np.flatnonzero((words >= self.first) & (words < self.named))
        group = (words[places] - self.first) // GROUP
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(self.groups)))
        for g, part in enumerate(np.split(places[order], ends[:-1]) if self.groups else []):
            yield g, part

    def fit(self, words: np.ndarray, before: np.ndarray, draw: np.random.Generator) -> None:
        """Learn from words in random order: the inputs with the first choice, then the choices in groups."""
        symbols = self._symbols(words)
        for start in range(0, len(words), FIRST_STEP):
            near = before[start:start + FIRST_STEP]
            seen = self.input[near]
            push = self.top.learn(symbols[start:start + FIRST_STEP], np.einsum("bkd,kd->bd", seen, self.weight), draw, FIRST_RATE)
            size = np.float32(FIRST_RATE / len(near))
            distinct, at = np.unique(near.ravel(), return_inverse=True)
            change = sums(at, (push[:, None] * self.weight).reshape(-1, WIDTH), len(distinct))
            self.weight += size * np.einsum("bd,bkd->kd", push, seen)
            self.input[distinct] += np.clip(size * 20 * change, -0.1, 0.1).astype(np.float32)
        for g, places in self._grouped(words):
            for start in range(0, len(places), GROUP_STEP):
                at = places[start:start + GROUP_STEP]
                self.groups[g].learn(words[at] - self.first - g * GROUP, np.einsum("bkd,kd->bd", self.input[before[at]], self.weight), draw, GROUP_RATE)

    def log_probabilities(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities; each distinct context is normalised once."""
        n = len(self.input)
        key, at = np.unique(before[:, 0] * n + before[:, 1], return_inverse=True)
        state = self.input[key // n] * self.weight[0] + self.input[key % n] * self.weight[1]
        found = self.top.log_probabilities(self._symbols(words), state, at)
        for g, places in self._grouped(words):
            found[places] += self.groups[g].log_probabilities(words[places] - self.first - g * GROUP, state[at[places]], np.arange(len(places)))
        return found


def sums(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each key from 0 to n - 1."""
    width = rows.shape[1]
    return np.bincount((keys[:, None] * width + np.arange(width)).ravel(), rows.ravel(), n * width).reshape(n, width)


def contexts(words: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The two words before each word; ``starts`` marks where texts begin in ``words``."""
    before = np.full((len(words), CONTEXT), end, np.int64)
    for k in range(1, CONTEXT + 1):
        before[k:, k - 1] = words[:-k]
        for j in range(k):
            at = starts + j
            before[at[at < len(words)], k - 1] = end
    return before


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts in a row, each closed by END, and the number of each text."""
    parts = [x for t in texts for x in (word_hashes(t), np.array([END]))]
    lengths = np.array([len(x) + 1 for x in parts[::2]], np.int64)
    return np.concatenate([EMPTY, *parts]), lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, count = np.unique(_tokens(batch.column(0).to_pylist())[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["token", "count"])


class Lookup:
    """Counts of the most frequent tokens, and the numbers that the model knows the first of them by."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, vocabulary: int):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        number = np.full(len(tokens), vocabulary)
        number[:vocabulary] = np.arange(min(vocabulary, len(tokens)))
        self.number, self.other = number[order], vocabulary

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model number and count of each token; the count is -1 for tokens that are not in the table."""
        distinct, at = np.unique(tokens, return_inverse=True)
        place = np.minimum(np.searchsorted(self.tokens, distinct), len(self.tokens) - 1)
        known = self.tokens[place] == distinct
        return np.where(known, self.number[place], self.other)[at], np.where(known, self.counts[place], -1)[at]


def _average(parts: DataFrame) -> list[np.ndarray]:
    """Means of packed parameters, weighted by the tokens that they were fitted on; groups of tasks first."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = None, 0
        for batch in batches:
            for size, packed in zip(batch["n"], batch["packed"]):
                values = np.frombuffer(packed, np.float32).astype(np.float64) * size
                total, weight = values if total is None else total + values, weight + size
        if weight:
            yield pd.DataFrame({"n": [weight], "packed": [(total / weight).astype(np.float32).tobytes()]})

    schema = "n long, packed binary"
    for groups in (32, 1):
        parts = parts.repartition(groups).mapInPandas(merge, schema)
    return [np.frombuffer(r["packed"], np.float32) for r in parts.collect()]


def score_texts(docs: DataFrame, held_out: Column, vocabulary: int | None = None, head: int = 200_000) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with models learned from the rows that are not
    ``held_out`` (a boolean column expression over ``docs``).

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per text.  Returns
    doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (sum of
    log10((count + 1) / (N + V + 1)) over the tokens, with N tokens and V distinct ones in training) and
    score, the log10 probability of the text under the neural model.

    All training tokens are counted and all of them train the model: each task runs over its texts with
    noise-contrastive estimation from the same start, and the results are averaged.  The model predicts
    the ``vocabulary`` most frequent tokens (four times the square root of the number of training tokens,
    unless given) and one class for the rest; within that class a token has its share by count plus one,
    with one more for all that are unseen.

    The counts of the ``head`` most frequent tokens (16 bytes each; at least the vocabulary) go to every task,
    and so does the model, with 130 bytes for each word that it predicts; tokens beyond them
    are rare by definition and are looked up with a join.  Null texts count as empty: an end alone.
    Repeated rows are scored alike, each on its own; null doc_ids stay null, and a null in
    ``held_out`` means false.  Other columns are ignored.  No rows: an empty result.  Without any
    training row the scores are those of a single unseen token class."""
    held = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), F.col("text").cast("string").alias("text"))
    training = rows.where("not held_out").select("text")
    counts = training.mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).checkpoint()
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("count"), F.count("*")).first())
    vocabulary = vocabulary or 4 * math.isqrt(total)
    head = max(head, vocabulary)
    level = F.floor(16 * F.log2("count")).cast("int")
    least, held = None, 0
    for found, size in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):  # a thousand levels at most
        held += size
        if least is None or held <= head:
            least = found
    # about ``head`` rows are left now, so the tasks send no more than that together
    top = counts.where(level >= F.lit(least)).orderBy(F.desc("count"), "token").limit(head).toPandas()
    if not len(top):
        top = pd.DataFrame({"token": [1], "count": [0]})
    tokens, tally = top["token"].to_numpy().view(np.uint64), top["count"].to_numpy()
    vocabulary = min(vocabulary, len(tokens))
    lookup = Lookup(tokens, tally, vocabulary)
    end = int(np.flatnonzero(tokens == END)[0]) if (tokens[:vocabulary] == END).any() else vocabulary
    rest = float(total - tally[:vocabulary].sum() + distinct - vocabulary + 1)  # of the other class: counts plus one, and one for the unseen
    start = np.ones(vocabulary + 1)
    start[:-1] += tally[:vocabulary]
    start[-1] = max(1.0, total - tally[:vocabulary].sum())
    shared = docs.sparkSession.sparkContext.broadcast((lookup, start))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        lookup, start = shared.value
        model, draw, n = Model(start), np.random.default_rng(11), 0
        for batch in batches:
            found, lengths = _tokens(batch.column(0).to_pylist())
            words = lookup.find(found)[0]
            before = contexts(words, np.cumsum(lengths) - lengths, end)
            order = draw.permutation(len(words))
            for at in range(0, len(words), 2**20):
                model.fit(words[order[at:at + 2**20]], before[order[at:at + 2**20]], draw)
            n += len(words)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "packed": [np.concatenate([x.ravel() for x in model.parameters()]).astype(np.float32).tobytes()]})

    fitted = Model(start)
    for packed in _average(training.mapInArrow(train, "n long, packed binary")):
        at = 0
        for x in fitted.parameters():
            x[...] = packed[at:at + x.size].reshape(x.shape)
            at += x.size
    learned = docs.sparkSession.sparkContext.broadcast(fitted)
    scale = float(np.log10(total + distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (lookup, _), model = shared.value, learned.value
        for whole in batches:
            for k in range(0, len(whole), 1000):
                batch = whole.iloc[k:k + 1000]
                found, lengths = _tokens(batch["text"].tolist())
                words, count = lookup.find(found)
                starts = np.cumsum(lengths) - lengths
                own = np.log10(np.maximum(count, 0) + 1.0)
                chance = model.log_probabilities(words, contexts(words, starts, end)) / np.log(10)
                chance = chance + np.where(words == lookup.other, own - np.log10(rest), 0)
                tail = [found[a:a + n][count[a:a + n] < 0].view(np.int64) for a, n in zip(starts, lengths)]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": lengths, "n_known": np.add.reduceat(count > 0, starts, dtype=np.int64), "base": np.add.reduceat(own, starts) - lengths * scale, "neural": np.add.reduceat(chance, starts), "tail": tail})

    scored = map_documents(rows, score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, neural double, tail array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    more = scored.select("row", F.explode("tail").alias("token")).join(counts, "token").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain"))
    more = scored.drop("tail").join(more, "row", "left").na.fill(0, ["more", "gain"])
    return more.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("gain")).alias("base_score"), (F.col("neural") + F.col("gain")).alias("score"))
