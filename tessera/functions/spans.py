"""Match positions of regular expressions, computed inside each task.

(No postponed annotations here: Arrow UDF types are read from the signature.)"""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,term:string>>"
# Matches that are held before they are handed on; more only when one text has more.
_HELD = 20_000


def _pattern(kind, pattern):
    found = re.compile(pattern, re.S).finditer
    return lambda text: ((kind, m.start(), m.end()) for m in found(text))


def word_cutter(runs: str, words: Iterable[str], word_kind: str, rest_kind: str) -> Callable[[str], Iterator[tuple[str, int, int]]]:
    """Finds every occurrence of every word inside the matches of ``runs``, overlaps included, and as ``rest_kind``
    each character there that no word covers."""
    found = re.compile(runs, re.S).finditer
    words = frozenset(w for w in words if w)
    lengths: dict[str, list[int]] = {}
    for first, n in sorted({(w[0], len(w)) for w in words}):
        lengths.setdefault(first, []).append(n)

    def cut(text):
        for m in found(text):
            run, start, covered = m.group(), m.start(), 0
            for k, c in enumerate(run):
                for n in lengths.get(c, ()):
                    if k + n <= len(run) and run[k:k + n] in words:
                        yield word_kind, start + k, start + k + n
                        covered = max(covered, k + n)
                if covered <= k:
                    yield rest_kind, start + k, start + k + 1

    return cut


def _matches(texts: Iterable[str | None], finders, once: frozenset[str]) -> Iterator[pa.Array]:
    kinds, starts, ends, terms, offsets, missing = [], [], [], [], [0], []

    def held() -> pa.Array:
        rows = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                                           pa.array(terms, pa.string())], ["kind", "start", "end", "term"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows, mask=pa.array(missing, pa.bool_()))

    for text in texts:
        missing.append(text is None)
        if text is not None:
            taken = set()
            for find in finders:
                for kind, start, end in find(text):
                    if kind in once:
                        if (start, end) in taken:
                            continue
                        taken.add((start, end))
                    kinds.append(kind)
                    starts.append(start)
                    ends.append(end)
                    terms.append(text[start:end])
        offsets.append(len(kinds))
        if len(kinds) >= _HELD:
            yield held()
            kinds, starts, ends, terms, offsets, missing = [], [], [], [], [0], []
    yield held()


def regex_spans(text, patterns, cutter=None, once=()) -> Column:
    """All leftmost-longest, non-overlapping matches of each pattern in each text, as an array
    of (kind, start, end, term) with code-point offsets, end exclusive.

    ``patterns`` is a list of (kind, regular expression); every pattern is scanned on its own,
    so matches of different patterns may overlap.  Of coinciding matches whose kinds are in ``once``
    the first pattern's stays.  ``cutter``, made by :func:`word_cutter`, adds its own.  Spark has no built-in that returns match
    positions, so this small Arrow-batched helper scans each text once per pattern inside the
    task that holds it, without any shuffle."""
    finders, once = [_pattern(kind, p) for kind, p in patterns] + ([cutter] if cutter else []), frozenset(once)

    @arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _matches((t.as_py() for t in texts), finders, once)

    return spans(F.col(text) if isinstance(text, str) else text)
