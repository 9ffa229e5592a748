"""SentencePiece models of merge type: encoding over a table of prefixes, and decoding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_documents

SPACE = "▁"
_MARKS = ".,;:!?"
_UNKNOWN = -1
_HELD = 400_000  # words and pairs whose results a worker remembers


class PieceEncoder(dict):
    """Encodes texts as the merge-type model at ``path`` does.

    No piece crosses from a letter into a following space, so each word with its leading space is
    encoded alone; the object maps words to their packed ids and forgets them all when it is full.

    Within a word, the encoding of every prefix ends in exactly one token.  An automaton finds all pieces
    that end at a position, and the one that ends the prefix is the one that stays apart from the last
    token of the rest when the two are merged on their own.  Reading the table backwards gives the ids,
    in time that grows with the length of the word and not with its square."""

    __hash__ = object.__hash__  # one object per worker; its methods are cached by identity

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        self.pieces = [self.model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in normal}
        self.scores = {self.pieces[i]: self.model.get_score(i) for i in normal}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.gaps = {len(p) for p in self.ids if set(p) == {SPACE}}
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for piece, i in self.ids.items():
            if len(piece) > 1:
                whole = SPACE not in piece[1:] and self.merged(piece, 2)
                if not whole or len(whole) > 2 or "".join(whole) not in self.scores:
                    continue
                self.halves[piece] = tuple(whole)
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        inner = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = "".join(c for c in _MARKS if c not in inner)  # no piece joins one of these to a letter before it
        self.apart: dict[int, bool] = {}
        self.tails: dict[str, bytes] = {}

    def merged(self, text: str, until: int = 1) -> list[str]:
        """The pieces of a short text by plain merging, the best pair first and the leftmost of equals,
        down to ``until`` pieces."""
        parts = list(text)
        while len(parts) > until:
            best = max(range(len(parts) - 1), key=lambda k: (self.scores.get(parts[k] + parts[k + 1], -np.inf), -k))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    @cache
    def edge(self, token: int, side: int) -> list[tuple[str, float]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged: each piece with
        the score of the merge that takes it up, from the single character to the token itself."""
        piece, steps = self.pieces[token], []
        up = -np.inf
        while True:
            steps.append((piece, up))
            if piece not in self.halves:
                return steps[::-1]
            up, piece = self.scores[piece], self.halves[piece][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded: at no time is there a piece
        of both edges together that scores better than the merges inside the tokens."""
        if left < 0:
            return True
        key = left * len(self.pieces) + right
        if (known := self.apart.get(key)) is None:
            if len(self.apart) >= _HELD:
                self.apart.clear()
            a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
            known = True
            while known:
                (x, x_up), (y, y_up) = a[i], b[j]
                across = self.scores.get(x + y, -np.inf)
                if across > x_up and across >= y_up and across > -np.inf:
                    known = False
                elif x_up == y_up == -np.inf:
                    break
                elif x_up >= y_up:
                    i += 1
                else:
                    j += 1
            self.apart[key] = known
        return known

    def word(self, text: str) -> list[int]:
        """Ids of a text without inner spaces."""
        last, apart, total = [_UNKNOWN] * (len(text) + 1), self.apart, len(self.pieces)
        for end, (piece, size) in self.automaton.iter(text):
            if last[end + 1] == _UNKNOWN:
                before = last[end + 1 - size]
                fits = before < 0 or apart.get(before * total + piece)
                if fits or fits is None and self.fits(before, piece):
                    last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            if last[at] == _UNKNOWN:
                ids += [self.bytes[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                ids.append(last[at])
                at -= len(self.pieces[last[at]])
        return ids[::-1]

    def gap(self, n: int) -> list[int]:
        """Ids of ``n`` spaces in a row.  Their pieces all have one score, so the leftmost pair merges first."""
        parts: list[int] = []
        while n or len(parts) > 1 and parts[-2] + parts[-1] in self.gaps:
            if len(parts) > 1 and parts[-2] + parts[-1] in self.gaps:
                parts[-2:] = [parts[-2] + parts[-1]]
            elif parts and parts[-1] + 1 in self.gaps:
                parts[-1] += 1
                n -= 1
            else:
                parts.append(1)
                n -= 1
        return [self.ids[SPACE * k] for k in parts]

    def tail(self, marks: str) -> bytes:
        """Packed ids of the sentence marks behind a word."""
        if (found := self.tails.get(marks)) is None:
            found = np.array(self.word(marks), "<u4").tobytes()
            if len(marks) < 8:
                self.tails[marks] = found
        return found

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(self.marks)
        if core != word and core[-1:].isalpha():
            packed = self[core] + self.tail(word[len(core):])
        else:
            packed = np.array(self.word(SPACE + word), "<u4").tobytes()
        if len(word) < 64:
            if len(self) >= _HELD * 5 // 8:
                self.clear()
            self[word] = packed
        return packed

    def packed(self, text: str | None) -> bytes:
        """The ids of a text, without begin and end, as little-endian 32-bit integers."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return b"".join(map(self.__getitem__, words))
        out, spaces, lone = [], 0, self.ids[SPACE].to_bytes(4, "little")
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = self[word]
            if spaces and ids[:4] == lone:
                spaces, ids = spaces + 1, ids[4:]
            if spaces:
                out.append(np.array(self.gap(spaces), "<u4").tobytes())
            out.append(ids)
            spaces = 0
        if spaces:
            out.append(np.array(self.gap(spaces), "<u4").tobytes())
        return b"".join(out)


    def ends(self) -> tuple[bytes, bytes]:
        """The packed begin and end ids."""
        return self.model.bos_id().to_bytes(4, "little"), self.model.eos_id().to_bytes(4, "little")

    def text(self, packed: bytes) -> str:
        """The text that packed ids stand for."""
        return self.model.decode(np.frombuffer(packed, "<u4").tolist())


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, made once in each Python worker."""
    return PieceEncoder(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, ids): each whole text with begin and end ids, as packed
    little-endian 32-bit integers.  ``model`` is the path of a merge-type model with byte fallback.
    Null and empty texts give the begin and end ids alone."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model)
        first, last = own.ends()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [first + own.packed(t) + last for t in batch["text"]]})

    return map_documents(_rows(docs), encode, "doc_id long, ids binary")


def decoded(ids: DataFrame, model: str) -> DataFrame:
    """The texts of :func:`encoded` rows: (doc_id, ids, text)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model)
        for batch in batches:
            yield batch.assign(text=[own.text(x) for x in batch["ids"]])

    return map_documents(ids, decode, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every document: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    One row for each row of ``docs``, repeated and null doc_ids included; other columns are ignored.
    The digests are lower-case SHA-256 of the packed ids and of the decoded text in UTF-8."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, sha = encoder(model), lambda x: hashlib.sha256(x).hexdigest()
        first, last = own.ends()
        for batch in batches:
            ids = [first + own.packed(t) + last for t in batch["text"]]
            texts = [own.text(x).encode("utf-8", "replace") for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(x) // 4 for x in ids], "ids_sha256": [*map(sha, ids)], "decoded_sha256": [*map(sha, texts)]})

    return map_documents(_rows(docs), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
