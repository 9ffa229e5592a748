"""Flash-sale operators: stock allocation, order ids, outcomes, sale status, rate limits and
activity sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.operators.ranking import global_row_index
from tessera.operators.sessions import sessions

BUY_URI = "/flash/buy"
MAX_GOODS_BROADCAST = 1_000_000
_NO_TIME = -(1 << 62)
_ROWS_HELD = 5_000  # summaries that a task keeps before it hands them on


def purchases(requests: DataFrame, goods: DataFrame) -> DataFrame:
    """Purchase requests that may compete: buy URI, a user, a known item and a time inside the
    item's sale window; each request id once."""
    g = bounded_broadcast(goods.select("goods_id", "sale_price", "stock_count", "start_date", "end_date"),
                          MAX_GOODS_BROADCAST)
    buys = requests.where((F.col("uri") == BUY_URI) & F.col("user_id").isNotNull()) \
        .dropDuplicates(["request_id"])
    return (buys.join(g, "goods_id")
                .where((F.col("ts") >= F.col("start_date")) & (F.col("ts") <= F.col("end_date"))))


def allocate(purch: DataFrame, max_stock: int, order: tuple[str, ...] = ("ts", "request_id")) -> DataFrame:
    """First come, first served: per (user, item) only the first purchase competes; per item
    the first ``stock_count`` competitors win.

    The first purchase per pair is an aggregate (min over the order), reduced map-side.  The
    winners per item are a row_number over the item; filtering on the largest stock of any item
    lets Spark keep at most that many rows per item and task before the shuffle, so a hot item
    ships only a handful of rows."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("request_id").alias("_rid"), F.col("ts").alias("_ts")))
    competing = purch.groupBy("goods_id", "user_id").agg(
        first.alias("_first"), F.first("sale_price").alias("price"), F.first("stock_count").alias("stock_count"))
    competing = competing.select("goods_id", "user_id", F.col("_first._rid").alias("request_id"),
                                 F.col("_first._ts").alias("ts"), "price", "stock_count")
    w = Window.partitionBy("goods_id").orderBy(*[F.col(c) for c in order])
    ranked = competing.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.lit(max(max_stock, 0)))
    return ranked.where(F.col("_pos") <= F.col("stock_count")).select("goods_id", "user_id", "request_id", "ts", "price")


def competing_pairs(purch: DataFrame) -> DataFrame:
    """Distinct (item, user) pairs among the purchases."""
    return purch.select("goods_id", "user_id").distinct()


def with_order_ids(winners: DataFrame, base_max_id: int = 0) -> DataFrame:
    """Consecutive order ids after ``base_max_id`` in (ts, request_id) order."""
    return global_row_index(winners, ["ts", "request_id"], "order_id", start=base_max_id + 1)


def sale_status(goods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """0 with whole seconds left before the start, 1 while running (ends included), 2 after."""
    now = F.lit(as_of).cast("timestamp")
    start, end = F.col("start_date"), F.col("end_date")
    left = F.floor((F.unix_micros(start) - F.unix_micros(now)) / F.lit(1_000_000)).cast("bigint")
    status = F.when(now < start, 0).when(now <= end, 1).otherwise(2).cast("int")
    secs = F.when(now < start, left).when(now <= end, F.lit(0)).otherwise(F.lit(-1)).cast("bigint")
    return goods.select("goods_id", status.alias("status"), secs.alias("remaining_seconds"))


def _group_slices(batches, key_cols, value_cols):
    """Consecutive row groups of a partition sorted by ``key_cols``, as (key, {column: numpy
    array}) pairs; the rows of the last group of a batch are held back until the next batch
    shows whether the group goes on."""
    import numpy as np

    held_key, held = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(zip(*[pdf[k].tolist() for k in key_cols]))
        cols = {c: pdf[c].to_numpy() for c in value_cols}
        bounds = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
        for a, b in zip(bounds, bounds[1:]):
            part = {c: v[a:b] for c, v in cols.items()}
            if held is not None:
                if keys[a] == held_key:
                    part = {c: np.concatenate([held[c], part[c]]) for c in value_cols}
                else:
                    yield held_key, held
                held = None
            held_key, held = keys[a], part
    if held is not None:
        yield held_key, held


def rate_limit(requests: DataFrame, keys: list[str], seconds: int = 5, max_count: int = 5,
               chunk_seconds: int = 3600) -> DataFrame:
    """Per key, in (ts, request_id) order: a request opens a window [ts, ts + seconds) when none
    is open; the first ``max_count`` requests of a window pass, the rest are rejected and do not
    extend it.

    Each window depends on the one before, so a key is a fold over time.  It is split into time
    chunks of ``chunk_seconds`` and made exact in three steps:

    1. every (key, chunk) summarises how its fold ends for each way it can begin: a window
       carried in from the previous chunk ends within the first ``seconds`` of the chunk, so it
       only decides how many of the chunk's first requests it covers;
    2. per key, a scan over the small chunk summaries in time order fixes the state each chunk
       really begins with;
    3. every (key, chunk) is folded again from its true starting state.

    Steps 1 and 3 run per chunk in parallel; only step 2 sees a whole key, as one short
    summary row per chunk.  Requests without a time come first and count as simultaneous."""
    import numpy as np
    import pandas as pd

    if chunk_seconds < seconds:
        raise ValueError("chunk_seconds must be at least the window length")
    span, width = int(seconds) * 1_000_000, int(chunk_seconds) * 1_000_000
    group = list(keys) + ["_chunk"]
    rows = (requests.select("request_id", "uri", "user_id", "ts")
            .withColumn("_us", F.coalesce(F.unix_micros("ts"), F.lit(_NO_TIME)))
            .withColumn("_chunk", F.floor(F.col("_us") / F.lit(width)).cast("bigint")))
    key_ddl = ", ".join(f"`{k}` {requests.schema[k].dataType.simpleString()}" for k in keys)

    def summarise(batches):
        out = []
        for gkey, g in _group_slices(batches, group, ["_us"]):
            ts = g["_us"].astype("int64")
            n, chunk_start = len(ts), gkey[-1] * width
            nxt = np.searchsorted(ts, ts + span, side="left")
            exit_end, exit_used = np.full(n + 1, -1, dtype="int64"), np.zeros(n + 1, dtype="int64")
            for o in range(n - 1, -1, -1):
                if nxt[o] < n:
                    exit_end[o], exit_used[o] = exit_end[nxt[o]], exit_used[nxt[o]]
                elif ts[o] + span > chunk_start + width:
                    exit_end[o], exit_used[o] = ts[o] + span, min(max_count, n - o)
            heads = int(np.searchsorted(ts, chunk_start + span, side="left"))
            run_p, run_end, run_used = [], [], []
            for p in range(heads + 1):
                if not run_p or exit_end[p] != run_end[-1] or exit_used[p] != run_used[-1]:
                    run_p.append(p)
                    run_end.append(int(exit_end[p]))
                    run_used.append(int(exit_used[p]))
            out.append(list(gkey) + [ts[:heads].tolist(), run_p, run_end, run_used])
            if len(out) == _ROWS_HELD:
                yield pd.DataFrame(out, columns=group + ["heads", "run_p", "run_end", "run_used"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=group + ["heads", "run_p", "run_end", "run_used"])

    summary_ddl = f"{key_ddl}, _chunk bigint, heads array<bigint>, run_p array<int>, run_end array<bigint>, " \
                  "run_used array<int>"
    by_chunk = rows.repartition(*group).sortWithinPartitions(*group, "ts", "request_id")
    summaries = by_chunk.select(*group, "_us").mapInPandas(summarise, summary_ddl)

    def scan(batches):
        key_now, carry_end, carry_used, prev = None, -1, 0, None
        for pdf in batches:
            out = []
            for rd in pdf.to_dict("records"):
                k = tuple(rd[c] for c in keys)
                chunk = rd["_chunk"]
                if k != key_now:
                    key_now, carry_end, carry_used, prev = k, -1, 0, None
                if prev is None or chunk != prev + 1 or carry_end < 0:
                    entry_end, entry_used, p = -1, 0, 0
                else:
                    entry_end, entry_used = carry_end, carry_used
                    p = int(np.searchsorted(np.asarray(rd["heads"], dtype="int64"), carry_end, side="left"))
                run = int(np.searchsorted(np.asarray(rd["run_p"]), p, side="right")) - 1
                carry_end, carry_used = int(rd["run_end"][run]), int(rd["run_used"][run])
                out.append(list(k) + [chunk, entry_end, entry_used])
                prev = chunk
            yield pd.DataFrame(out, columns=list(keys) + ["_chunk", "_entry_end", "_entry_used"])

    entry_ddl = f"{key_ddl}, _chunk bigint, _entry_end bigint, _entry_used bigint"
    entries = (summaries.repartition(*keys).sortWithinPartitions(*keys, "_chunk")
               .mapInPandas(scan, entry_ddl))

    cols = ["request_id", "uri", "user_id", "_us"]  # microseconds: no session zone comes between

    def fold(batches):
        group_now, end, used = None, None, 0
        for pdf in batches:
            groups = list(zip(*[pdf[c].tolist() for c in group]))
            times = pdf["_us"].to_numpy(dtype="int64")
            entry_end, entry_used = pdf["_entry_end"].to_numpy(), pdf["_entry_used"].to_numpy()
            allowed = []
            for i, t in enumerate(times):
                if groups[i] != group_now:
                    group_now = groups[i]
                    end = None if entry_end[i] < 0 else int(entry_end[i])
                    used = int(entry_used[i])
                if end is None or t >= end:
                    end, used = t + span, 1
                    allowed.append(True)
                elif used < max_count:
                    used += 1
                    allowed.append(True)
                else:
                    allowed.append(False)
            out = pdf[cols].copy()
            out["allowed"] = allowed
            yield out

    joined = rows.join(entries, group)
    judged = (joined.repartition(*group).sortWithinPartitions(*group, "_us", "request_id")
                    .select(*cols, "_chunk", "_entry_end", "_entry_used")
                    .mapInPandas(fold, "request_id bigint, uri string, user_id bigint, _us bigint, allowed boolean"))
    return judged.select("request_id", "uri", "user_id", F.timestamp_micros(F.nullif("_us", F.lit(_NO_TIME))).alias("ts"), "allowed")


def activity_sessions(requests: DataFrame, key: str, ts: str, gap: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Sessions per key that end after ``gap`` of silence: start, end (first and last event)
    and event count.  An event exactly ``gap`` after the previous one starts a new session."""
    found = sessions(requests.select(key, F.unix_micros(ts).alias("_us")), key, "_us", gap // dt.timedelta(microseconds=1))
    return found.withColumns({c: F.timestamp_micros(c) for c in ("start", "end")})
