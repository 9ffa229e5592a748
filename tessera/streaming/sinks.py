"""Stream sources and replay-safe sinks.

Stateful results (running totals, counts) are written in update mode through
:class:`VersionedTable`: every micro-batch writes its changed rows to its own folder with
overwrite, so a batch replayed after a failure rewrites exactly the same folder and never
double-counts.  :func:`read_latest` takes the newest version of every key.
Offsets and state live in the query's checkpoint, so a restarted query resumes where the
last committed batch ended.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# Parquet bytes that a micro-batch takes in: at least so many in all, and so many for each state partition.
# Each batch opens and commits every state partition, so with batches of a fixed size the number of tasks
# would grow with the amount of data times the number of partitions.
BATCH_BYTES = 256 << 20
PARTITION_BYTES = 8 << 20


def batch_bytes(spark: SparkSession) -> int:
    """The size of a micro-batch that gives each shuffle partition of the session enough to do."""
    return max(BATCH_BYTES, PARTITION_BYTES * int(spark.conf.get("spark.sql.shuffle.partitions")))


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream, oldest file first: ``name.parquet``, a file or a
    folder of part files, and any later parts ``name-<suffix>.parquet`` dropped beside it.  A batch takes
    files up to ``max_bytes_per_trigger`` in all (:func:`batch_bytes` if not given), and one file at least."""
    max_bytes_per_trigger = max_bytes_per_trigger or batch_bytes(spark)
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(os.path.join(data_dir, f"{{{name}.parquet,{name}-*.parquet}}")))


def folder_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Every file of ``folder`` as a stream; files added later are picked up by later batches."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))


class VersionedTable:
    """``foreachBatch`` writer of a table that holds the newest values of each key.

    Each batch goes to its own folder, ``_part=<batch // every>/_batch=<batch>``, so a replayed batch
    replaces itself.  The first batch of a part stores the newest values of all keys before it
    there too, as the batch before it.  A reader therefore needs the last part alone: ``every``
    + 1 folders at most, however long the stream has run.  Earlier parts are history."""

    def __init__(self, path: str, keys: Sequence[str], every: int = 50):
        self.path, self.keys, self.every = path, list(keys), every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        part = os.path.join(self.path, f"_part={batch_id // self.every}")
        if batch_id and batch_id % self.every == 0:
            before = os.path.join(self.path, f"_part={batch_id // self.every - 1}")
            values = [c for c in batch.columns if c not in self.keys]
            _newest(batch.sparkSession.read.parquet(before), self.keys, values) \
                .write.mode("overwrite").parquet(os.path.join(part, f"_batch={batch_id - 1}"))
        batch.write.mode("overwrite").parquet(os.path.join(part, f"_batch={batch_id}"))


def _newest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    grouped = rows.groupBy(*keys).agg(latest) if keys else rows.agg(latest)
    return grouped.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_part(spark: SparkSession, path: str) -> str:
    """The folder of a :class:`VersionedTable` that holds the newest values of all keys.

    A part counts once a batch of its own is complete, for its first folder is then complete as well."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    parts = [f.getPath() for f in files.listStatus(root) if f.getPath().getName().startswith("_part=")]
    for part in sorted(parts, key=lambda p: int(p.getName()[6:]), reverse=True):
        done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(part, "_batch=*/_SUCCESS"))
        if len(done) > (part.getName() != "_part=0"):
            return part.toString()
    raise FileNotFoundError(f"no complete batch below {path}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest stored values of every key (all rows share one key when ``keys`` is empty)."""
    return _newest(spark.read.parquet(last_part(spark, path)), keys, values)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
