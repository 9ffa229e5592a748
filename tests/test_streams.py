"""Streams fed in several files: the final result equals the batch result, also when the query
is stopped after some files and restarted from its checkpoint."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import corpus, flash
from tessera.streaming import jobs, sinks
from tessera.streaming.sinks import VersionedTable, read_latest, run_available

from helpers import assert_same_bag


def _split_copy(src_dir, dst_dir, name, parts):
    """Copy table ``name`` into ``dst_dir`` as ``parts`` files in row order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture()
def staged(medium_dir):
    """A fresh folder with the static tables and an empty place for the streamed parts."""
    work = tempfile.mkdtemp(prefix="tessera-stream-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    for name in ("ip_rules", "flash_goods"):
        shutil.copy(os.path.join(medium_dir, f"{name}.parquet"), src)
    return work, src


def _stage_parts(medium_dir, work, src, name, parts):
    holding = os.path.join(work, "holding")
    os.makedirs(holding, exist_ok=True)
    return [os.path.join(holding, os.path.basename(f)) for f in _split_copy(medium_dir, holding, name, parts)]


def _release(files, src):
    for f in files:
        shutil.move(f, os.path.join(src, os.path.basename(f)))


def test_running_revenue_by_region_survives_restart(spark, medium_dir, staged):
    work, src = staged
    files = _stage_parts(medium_dir, work, src, "broker_messages", 4)
    # The schema comes from the first part; the stream reads parts as they appear.
    shutil.copy(files[0], os.path.join(src, "broker_messages.parquet"))
    os.remove(files[0])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_available(jobs.start_running_revenue(spark, src, out, ckpt, by="province"))
    _release(files[1:3], src)
    run_available(jobs.start_running_revenue(spark, src, out, ckpt, by="province"))
    _release(files[3:], src)
    run_available(jobs.start_running_revenue(spark, src, out, ckpt, by="province"))
    got = read_latest(spark, out, ["province"], ["revenue", "orders"]).collect()
    expected = jobs.running_revenue_by_region(spark, medium_dir).collect()
    assert_same_bag([tuple(r) for r in got], [tuple(r) for r in expected])


def test_stream_word_count_and_allocation_equal_batch_after_restart(spark, medium_dir, staged):
    work, src = staged
    files = _stage_parts(medium_dir, work, src, "flash_requests", 3)
    shutil.copy(files[0], os.path.join(src, "flash_requests.parquet"))
    os.remove(files[0])
    out, ckpt = os.path.join(work, "alloc"), os.path.join(work, "alloc_ckpt")
    run_available(jobs.start_stream_allocate_stock(spark, src, out, ckpt))
    _release(files[1:], src)
    run_available(jobs.start_stream_allocate_stock(spark, src, out, ckpt))
    got = spark.read.schema(jobs.ALLOCATION_SCHEMA).parquet(out)
    assert got.count() == got.select("goods_id", "user_id").distinct().count()
    expected = jobs.stream_allocate_stock(spark, medium_dir)
    assert_same_bag([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    stock = {r.goods_id: r.stock_count for r in spark.read.parquet(os.path.join(src, "flash_goods.parquet")).collect()}
    for r in got.groupBy("goods_id").count().collect():
        assert r["count"] <= max(stock[r.goods_id], 0)


def test_running_word_count_equals_batch(spark, medium_dir):
    assert_same_bag([tuple(r) for r in jobs.running_word_count(spark, medium_dir).collect()],
                    [tuple(r) for r in corpus.word_count(spark, medium_dir).collect()])


def test_versioned_sink_replay_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="tessera-versioned-")
    sink = VersionedTable(path, ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    b1 = spark.createDataFrame([("a", 5)], "k string, v long")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)
    assert sorted(tuple(r) for r in read_latest(spark, path, ["k"], ["v"]).collect()) == [("a", 5), ("b", 2)]


def test_long_streams_are_read_from_few_folders(spark):
    path = tempfile.mkdtemp(prefix="tessera-versioned-")
    sink, newest = VersionedTable(path, ["k"], every=5), {}
    for batch in range(23):
        rows = [(f"k{batch % 7}", batch), ("total", batch * 10)]
        for _ in range(1 + (batch % 5 == 0)):  # the first batch of each part is replayed
            sink(spark.createDataFrame(rows, "k string, v long"), batch)
        newest.update(rows)
        if batch in (4, 5, 22):
            found = read_latest(spark, path, ["k"], ["v"])
            assert dict(map(tuple, found.collect())) == newest
            assert len({os.path.dirname(f) for f in found.inputFiles()}) <= 6
    # A snapshot without a complete batch behind it is not used yet.
    spark.createDataFrame([("k0", -1)], "k string, v long").write.parquet(f"{path}/_part=5/_batch=24")
    assert dict(map(tuple, read_latest(spark, path, ["k"], ["v"]).collect())) == newest


def test_relay_and_archive_keep_each_message_once(spark, medium_dir):
    relayed = jobs.relay_topic(spark, medium_dir)
    assert relayed.count() == relayed.select("topic", "partition", "offset").distinct().count()
    archived = jobs.archive_messages(spark, medium_dir)
    assert archived.count() == relayed.count()


def _run_to_files(spark, start, data_dir):
    base = tempfile.mkdtemp(prefix="tessera-stream-out-")
    run_available(start(spark, data_dir, os.path.join(base, "out"), os.path.join(base, "ckpt")))
    return spark.read.parquet(os.path.join(base, "out"))


def test_stream_rate_limit_and_sessions_equal_batch_for_one_batch(spark, medium_dir):
    limited = _run_to_files(spark, jobs.start_rate_limit, medium_dir)
    assert_same_bag([tuple(r) for r in limited.select("request_id", "uri", "user_id", "ts", "allowed").collect()],
                    [tuple(r) for r in flash.rate_limit(spark, medium_dir).collect()])
    # In append mode a session is written once the watermark (latest time minus the allowed
    # lateness) has passed its end plus the gap; the sessions still open are not final yet.
    sessions = _run_to_files(spark, jobs.start_activity_sessions, medium_dir)
    from pyspark.sql import functions as F
    latest = spark.read.parquet(os.path.join(medium_dir, "flash_requests.parquet")).agg(F.max("ts")).first()[0]
    closed = flash.activity_sessions(spark, medium_dir).where(
        F.col("end") + F.expr("INTERVAL 2 DAYS") <= F.lit(latest) - F.expr("INTERVAL 1 HOUR"))
    assert_same_bag([tuple(r) for r in sessions.select("token", "start", "end", "events").collect()],
                    [tuple(r) for r in closed.collect()])


def test_bounded_dedupe_equals_exact_when_redeliveries_are_recent(spark, medium_dir):
    base = tempfile.mkdtemp(prefix="tessera-dedupe-")
    run_available(jobs.start_running_revenue(spark, medium_dir, os.path.join(base, "out"), os.path.join(base, "ck"),
                                             dedupe_within="2 days"))
    got = read_latest(spark, os.path.join(base, "out"), [], ["revenue", "orders"]).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in jobs.running_revenue(spark, medium_dir).collect()]


def test_small_files_share_a_batch(spark, medium_dir, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    spark.read.parquet(f"{medium_dir}/broker_messages.parquet").repartition(6).write.parquet(str(data / "broker_messages.parquet"))
    run_available(jobs.start_running_revenue(spark, str(data), str(tmp_path / "out"), str(tmp_path / "state"), by="category"))
    assert len(list((tmp_path / "state" / "commits").glob("[0-9]*"))) == 1
    got = read_latest(spark, str(tmp_path / "out"), ["category"], ["revenue", "orders"])
    assert_same_bag(map(tuple, got.collect()), map(tuple, jobs.running_revenue_by_category(spark, medium_dir).collect()))


def test_batches_grow_with_the_number_of_partitions(spark, tmp_path, monkeypatch):
    """Eight partitions take eight files at once, so sixteen files are two batches."""
    for k in range(16):
        pq.write_table(pa.table({"id": [k]}), tmp_path / f"t-{k:02d}.parquet")
    monkeypatch.setattr(sinks, "BATCH_BYTES", 1)
    monkeypatch.setattr(sinks, "PARTITION_BYTES", os.path.getsize(tmp_path / "t-00.parquet"))
    stream = sinks.table_stream(spark, str(tmp_path), "t", spark.range(0).schema)
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")) \
        .option("path", str(tmp_path / "out")).trigger(availableNow=True).start()
    run_available(query)
    assert query.lastProgress["batchId"] <= 2
    assert spark.read.parquet(str(tmp_path / "out")).count() == 16


def test_archive_writes_few_files_for_many_days(spark, tmp_path):
    """Messages made up for this test: 40 on each of five days, one file for each day and run of 100 offsets."""
    rows = spark.range(200).selectExpr(
        "'orders' AS topic", "0 AS partition", "id AS offset", "'k' AS key", "concat('made up ', id) AS value",
        "timestamp_seconds(1714521600 + 86400 * (id div 40)) AS timestamp")
    rows.coalesce(1).write.parquet(str(tmp_path / "broker_messages.parquet"))
    run_available(jobs.start_archive_messages(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"), 100))
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 6
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
