"""String helpers shared by the word, log and message jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Where the parts of a time stand in its text, 2024-05-01 07:08:09.123456.
_TIME_PARTS = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2), "SSS": (21, 3)}


def wall_text(time, pattern: str) -> Column:
    """A timestamp without zone as text; ``date_format`` would move it where the session's clocks change."""
    whole = _col(time).cast("timestamp_ntz").cast("string")
    padded = F.rpad(F.when(F.length(whole) == 19, F.concat(whole, F.lit("."))).otherwise(whole), 26, "0")
    parts = re.split("(" + "|".join(_TIME_PARTS) + ")", pattern)
    return F.concat(*[F.substring(padded, *_TIME_PARTS[p]) if p in _TIME_PARTS else F.lit(p) for p in parts if p])


def utc_text(time, pattern: str) -> Column:
    """A timestamp as text in UTC, whatever zone the session shows times in."""
    seconds = (F.unix_micros(_col(time)) / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    return wall_text(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds), pattern)


def epoch_millis(local_time, zone) -> Column:
    """Epoch milliseconds of a wall-clock time (timestamp without zone) at a UTC offset such as ``+0530``."""
    local, z = _col(local_time), _col(zone)
    seconds = F.datediff(local, F.lit("1970-01-01")) * F.lit(86_400).cast("bigint") + F.hour(local) * 3600 + F.minute(local) * 60 \
        + F.second(local)
    offset = (F.substring(z, 2, 2).try_cast("int") * 60 + F.substring(z, 4, 2).try_cast("int")) * 60
    return (seconds - F.when(z.startswith("-"), -offset).otherwise(offset)) * 1000


def split_keep_inner(value, sep: str = " ") -> Column:
    """Split on a literal separator like a classic ``String.split``: trailing empty fields are
    dropped, leading and inner empty fields are kept.  An empty string gives one empty field and a
    string made only of separators gives none.  Null stays null."""
    v = _col(value)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(v, rf"({esc})+\z", "")
    return (F.when(v.isNull(), F.lit(None))
            .when(v == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, esc, -1)))


def text_lines(text) -> Column:
    """Lines of a text split at every newline (a trailing newline gives a last empty line)."""
    return F.split(_col(text), "\n", -1)


def field(parts, i: int) -> Column:
    """Zero-based field of an array, null when absent (``i`` may be negative: from the end)."""
    idx = i + 1 if i >= 0 else i
    return F.try_element_at(_col(parts), F.lit(idx))


def is_unsigned_int(value) -> Column:
    """True when the text is one or more ASCII digits; null gives False."""
    return F.coalesce(_col(value).rlike(r"\A[0-9]+\z"), F.lit(False))


def full_match(value, pattern: str) -> Column:
    """True when the whole text matches; null or no match gives False."""
    return F.coalesce(_col(value).rlike(rf"\A(?:{pattern})\z"), F.lit(False))

