"""Parsing and cleaning of forum web-server log lines.

A line looks like ``IP - - [d/MMM/yyyy:HH:mm:ss ZONE] "METHOD PATH PROTOCOL" STATUS BYTES``.
Parsing never fails: a line that does not have that shape gets ``valid = false`` and null
fields.  Everything is column expressions, so parsing, cleaning and the reports built on them
run inside one whole-stage-codegen span per scan and push no Python into the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import wall_text

# English month abbreviations as they appear in log timestamps, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_TIME = r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})$"


def _month_number(name: Column) -> Column:
    m = F.create_map(*[x for i, mon in enumerate(MONTHS) for x in (F.lit(mon), F.lit(i + 1))])
    return F.try_element_at(m, name)


def parse_access_log(df: DataFrame, line: str = "line", need_status: bool = True) -> DataFrame:
    """Add ip, local_time (timestamp without zone, as written), zone, request, status, bytes
    and valid to every row; other columns are kept.  Without ``need_status``, a line is also valid
    when no whole number follows its request."""
    ln = F.col(line)
    # Stage 1: positions of the separators and the bracketed text, each computed once.
    open_b = F.instr(ln, "[")
    after_open = F.substring(ln, open_b + 1, F.lit(1 << 30))
    staged = df.withColumns({
        "_dash": F.instr(ln, "- -"),
        "_inner": F.when((open_b > 0) & (F.instr(after_open, "]") > 0), F.substring_index(after_open, "]", 1)),
        "_q1": F.instr(ln, '"'),
        "_ql": F.length(ln) - F.instr(F.reverse(ln), '"') + 1,
    })
    inner = F.col("_inner")
    has_quotes = (F.col("_q1") > 0) & (F.col("_ql") > F.col("_q1"))
    # Stage 2: the time parts (d, MMM, yyyy, HH, mm, ss, zone) and the fields after the request.
    staged = staged.withColumns({
        "_tparts": F.when(F.coalesce(inner.rlike(_TIME), F.lit(False)), F.split(inner, "[/: ]")),
        "_tail": F.when(has_quotes, F.split(F.trim(F.substring(ln, F.col("_ql") + 1, F.lit(1 << 30))), " +")),
        "_ip": F.when(F.col("_dash") > 0, F.trim(F.substring(ln, F.lit(1), F.col("_dash") - 1))),
        "_request": F.when(has_quotes, F.substring(ln, F.col("_q1") + 1, F.col("_ql") - F.col("_q1") - 1)),
    })
    tp = lambda i: F.col("_tparts")[i]
    sec = tp(5).cast("int")
    parsed = staged.withColumns({
        "_local_time": F.when(sec < 60, F.try_make_timestamp_ntz(
            tp(2).cast("int"), _month_number(tp(1)), tp(0).cast("int"), tp(3).cast("int"), tp(4).cast("int"), sec)),
        "_zone": tp(6),
        "_status": F.try_element_at("_tail", F.lit(1)).try_cast("int"),
        "_bytes": F.try_element_at("_tail", F.lit(2)).try_cast("bigint"),
    })
    valid = (F.coalesce(F.col("_ip") != "", F.lit(False)) & F.col("_local_time").isNotNull()
             & F.col("_request").isNotNull() & (F.col("_status").isNotNull() | F.lit(not need_status)))
    fields = [F.when(valid, F.col(f"_{c}")).alias(c) for c in ("ip", "local_time", "zone", "request", "status", "bytes")]
    # The parsed fields leave through a generator: filters on them (valid, request) then stay
    # above it instead of being pushed down and re-evaluating the whole parse a second time.
    return parsed.select(*df.columns, F.inline(F.array(F.struct(*fields, valid.alias("valid")))))


# Request prefixes of static files and avatar calls, which are not page views.
SKIPPED_PREFIXES = ("GET /static/", "GET /uc_server")
# A leading method prefix and a trailing protocol suffix removed from page requests.
METHOD_PREFIXES = ("GET /", "POST /")
PROTOCOL_SUFFIX = " HTTP/1.1"


def is_page_view(request: Column) -> Column:
    """True when the request is not a static-file or avatar request."""
    skip = None
    for p in SKIPPED_PREFIXES:
        c = request.startswith(p)
        skip = c if skip is None else skip | c
    return ~skip


def page_url(request: Column) -> Column:
    """The request with one leading method prefix and one trailing protocol suffix removed."""
    stripped = request
    for p in METHOD_PREFIXES:
        stripped = F.when(request.startswith(p), F.substring(request, len(p) + 1, 1 << 30)).otherwise(stripped)
    n = len(PROTOCOL_SUFFIX)
    return F.when(stripped.endswith(PROTOCOL_SUFFIX),
                  F.substring(stripped, F.lit(1), F.length(stripped) - n)).otherwise(stripped)


def clean_access_log(parsed: DataFrame) -> DataFrame:
    """Page requests of the parsed log as (ip, time, url): static and avatar requests dropped,
    compact wall-clock time ``yyyyMMddHHmmss``, repeats kept."""
    req = F.col("request")
    return (parsed.where(F.col("valid") & is_page_view(req))
                  .select("ip", wall_text("local_time", "yyyyMMddHHmmss").alias("time"),
                          page_url(req).alias("url")))
