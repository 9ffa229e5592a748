"""Words, shingles and sorted runs: small numpy helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

EMPTY = np.empty(0, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in order; a shorter text is one run."""
    if not len(hashes):
        return EMPTY
    width = min(width, len(hashes))
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        out = out * _STEP + hashes[k:k + len(out)]
    return mix(out)


def word_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct word shingles of a text, sorted; empty without words."""
    return np.unique(windows(word_hashes(text), width))


def char_shingles(text: str | None, width: int = 8) -> np.ndarray:
    """The distinct character shingles of a text in lower case, sorted; a shorter text is one shingle."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    return np.unique(windows(codes, width))


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of rows with equal ``keys`` from batches sorted by them, across batch borders."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            part = batch.iloc[start:end]
            yield pd.concat([*held, part], ignore_index=True) if held else part
            held = []
        held.append(batch.iloc[cuts[-2]:])
    if held:
        yield pd.concat(held, ignore_index=True)
