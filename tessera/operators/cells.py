"""A versioned wide-column table kept as a long table of cells
``(row_key, family, qualifier, version, value)``.

Writes, reads, scans, filters, deletes and family-policy changes are joins, aggregates and
per-cell rankings over that table; there is no store behind it.  Keys and values compare as
UTF-8 bytes, which is Spark's default string order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]

# Versions kept per family by default: info 1, stats 3, log unlimited (None).
DEFAULT_POLICY = {"info": 1, "stats": 3, "log": None}


def _policy_limit(policy: dict, family: Column) -> Column:
    """Version limit of the row's family; unlimited families get a very large limit and
    families missing from the policy get 0 (dropped)."""
    big = 2 ** 31 - 1
    expr = F.lit(0)
    for fam, limit in policy.items():
        expr = F.when(family == fam, F.lit(big if limit is None else limit)).otherwise(expr)
    return expr


def put_cells(writes: DataFrame, policy: dict = DEFAULT_POLICY) -> DataFrame:
    """Apply a write log: null values ignored, repeats once, the greatest value wins among writes
    of one version, and each cell keeps its newest allowed number of versions."""
    per_version = (writes.where(F.col("value").isNotNull())
                   .groupBy(*CELL, "version").agg(F.max("value").alias("value")))
    return retain_versions(per_version, policy)


def retain_versions(cells: DataFrame, policy: dict) -> DataFrame:
    """Keep per cell the newest versions its family's policy allows; families missing from the
    policy keep no version."""
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    ranked = cells.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= _policy_limit(policy, F.col("family"))).drop("_rank")


def current_cells(retained: DataFrame) -> DataFrame:
    """The newest retained version of every cell (a max_by aggregate per cell)."""
    latest = retained.groupBy(*CELL).agg(F.max_by(F.struct("version", "value"), "version").alias("_c"))
    return latest.select(*CELL, F.col("_c.version").alias("version"), F.col("_c.value").alias("value"))


def get_rows(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Requested rows as one (row_key, family, qualifier -> value map) row per family."""
    hit = current.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return hit.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))


def scan(current: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Current cells of rows with ``start <= row_key < stop`` (either end may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return current.where(cond)


_OPS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, "=": lambda a, b: a == b, "!=": lambda a, b: a != b}


def filter_rows_by_cell(current: DataFrame, family: str, qualifier: str, op: str, value: str,
                        keep_missing: bool = True) -> DataFrame:
    """All current cells of rows whose named cell passes ``op value`` (byte-wise), plus rows
    lacking the cell when ``keep_missing``."""
    named = current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    passing = _OPS[op](F.col("value"), F.lit(value))
    failing = named.where(~F.coalesce(passing, F.lit(False))).select("row_key")
    kept = current.join(failing, "row_key", "left_anti")
    if not keep_missing:
        kept = kept.join(named.select("row_key"), "row_key", "left_semi")
    return kept


def delete_cells(retained: DataFrame, row_deletes: DataFrame, family_deletes: DataFrame,
                 newest_deletes: DataFrame) -> DataFrame:
    """Remove whole rows, whole families of rows, and the newest retained version of cells."""
    out = retained.join(row_deletes.select("row_key"), "row_key", "left_anti")
    out = out.join(family_deletes.select("row_key", "family"), ["row_key", "family"], "left_anti")
    newest = (retained.join(newest_deletes.select(*CELL), CELL, "left_semi")
              .groupBy(*CELL).agg(F.max("version").alias("version")))
    return out.join(newest, CELL + ["version"], "left_anti")


def apply_family_policy(retained: DataFrame, policy: dict) -> DataFrame:
    """Data effect of new family settings: shrink version limits; families left out are
    dropped, so an empty policy truncates the table."""
    return retain_versions(retained, policy)
