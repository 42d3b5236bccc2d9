"""Whole-table rewrites that keep every row: reclustering, compaction, snapshots, upserts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.plans import files as cf
from fleetcare.plans import store
from fleetcare.plans.store import utc_now
from fleetcare.plans.deletes import import_table
from fleetcare.plans.rewrite import read_files
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import read_table


def recluster_table(spark: SparkSession, path: str, keys: Sequence[str], rows_per_file: int = 1_000_000) -> store.Manifest:
    """Rewrite the table fully packed and in key order.

    A range shuffle on the keys gives each task one contiguous key range, so
    files never overlap in key; rows are sorted within each file and files are
    capped at `rows_per_file`. The old files are replaced only after the new
    ones hold the same rows (count and content hash).
    """
    m = store.begin(spark, path, "recluster")
    try:
        rows = store.read(spark, path)
        before = store.checksum(rows)
        out = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        added = store.write_files(out, path, m.partition_by, max_records_per_file=rows_per_file)
        after = store.checksum(read_files(spark, path, m, added).drop("_file", "_row")) if added else (0, 0)
        if before != after:
            raise RuntimeError("reclustered rows differ from the originals; table unchanged")
        new = store.replace_files(spark, path, m, m.files, added)
        store.log(spark, path, "recluster", "commit", f"keys={list(keys)} files={len(added)}", new.version)
        return new
    finally:
        store.finish(spark, path)


def compact_table(spark: SparkSession, path: str, target_files: int, chunk_mb: int = 50,
                  max_file_mb: int = 1024) -> list[int]:
    """Reduce the table's file count to `target_files` in bounded steps.

    Refused when the target exceeds the current file count, is below what the
    live data needs at `max_file_mb` per file, or an earlier rewrite is
    unfinished. Each step merges the smallest files of one partition, at most
    `chunk_mb` of them, into one file, never going below the target; steps stop at the
    target or when a step can make no progress. Returns the file count after
    each step, which is also logged.
    """
    if store.unfinished(spark, path):
        raise store.RewriteRefused(f"an earlier rewrite of {path} is unfinished")
    m = store.manifest(spark, path)
    sizes = cf.file_sizes(spark, f"{path}/data")
    live = {f: sizes.get(f, 0) for f in m.files}
    needed = max(1, math.ceil(sum(live.values()) / (max_file_mb * 1024 * 1024)))
    if target_files > len(live):
        raise store.RewriteRefused(f"target {target_files} exceeds the {len(live)} current files")
    if target_files < needed:
        raise store.RewriteRefused(f"target {target_files} is below the {needed} files the data needs")
    m = store.begin(spark, path, "compact")
    counts: list[int] = []
    try:
        while len(m.files) > target_files:
            sizes = cf.file_sizes(spark, f"{path}/data")
            partitions: dict[tuple, list[str]] = {}
            for f in sorted(m.files, key=lambda f: (sizes.get(f, 0), f)):
                partitions.setdefault(tuple(p for p in f.split("/")[:-1] if "=" in p), []).append(f)
            ordered = min((p for p in partitions.values() if len(p) > 1), key=lambda p: sizes.get(p[1], 0), default=[])
            budget, step = chunk_mb * 1024 * 1024, []
            for f in ordered:
                if len(step) >= len(m.files) - target_files + 1 or (step and budget - sizes.get(f, 0) < 0):
                    break
                step.append(f)
                budget -= sizes.get(f, 0)
            if len(step) < 2:
                break
            rows = read_files(spark, path, m, step).drop("_file", "_row")
            before = store.checksum(rows)
            added = store.write_files(rows.coalesce(1), path, m.partition_by)
            if store.checksum(read_files(spark, path, m, added).drop("_file", "_row")) != before:
                raise RuntimeError("compacted rows differ from the originals")
            if len(added) >= len(step):
                break
            m = store.replace_files(spark, path, m, step, added)
            counts.append(len(m.files))
            store.log(spark, path, "compact", "step", f"merged={len(step)} files_now={len(m.files)}", m.version)
    finally:
        store.finish(spark, path)
    return counts


SNAPSHOT_HISTORY = ("taken_at TIMESTAMP_NTZ, table_name STRING, snapshot_name STRING, copy_only BOOLEAN, rows BIGINT, "
                    "verified BOOLEAN, snapshot_path STRING")


def snapshot_table(spark: SparkSession, df: DataFrame, snapshots: str, table_name: str, name: str,
                   copy_only: bool = True) -> DataFrame:
    """Write a named full copy of `df` under `snapshots`, verify it and append a
    history row. Earlier snapshots stay untouched; a name cannot be reused.
    A copy-only snapshot is recorded but never becomes the latest full copy."""
    path = f"{snapshots}/{name}"
    store.create(df, path)
    source, copy = store.checksum(df), store.checksum(store.read(spark, path))
    row = [(utc_now(), table_name, name, copy_only, source[0], source == copy, path)]
    hist = spark.createDataFrame(row, SNAPSHOT_HISTORY)
    hist.coalesce(1).write.mode("append").parquet(f"{snapshots}/_history")
    return hist.select("table_name", "snapshot_name", "copy_only", "rows", "verified")


def latest_full_snapshot(spark: SparkSession, snapshots: str, table_name: str) -> DataFrame:
    """The most recent verified snapshot of a table that is not copy-only."""
    hist = spark.read.schema(SNAPSHOT_HISTORY).parquet(f"{snapshots}/_history")
    return hist.filter((F.col("table_name") == table_name) & ~F.col("copy_only") & F.col("verified")).orderBy(
        F.desc("taken_at")).limit(1)


def merge_by_key(spark: SparkSession, export: DataFrame, target: str, keys: Sequence[str]) -> store.Manifest:
    """Upsert `export` into the table at `target` by key.

    Keys in the export take its values (repeats collapse); keys absent from it
    keep their rows. Running the same export again gives the same table.
    The target is created empty when it does not exist.
    """
    keys = list(keys)
    if store.latest_manifest(spark, target) is None:
        store.create(export.limit(0), target)
    m = store.begin(spark, target, "merge")
    try:
        current = store.read(spark, target)
        fresh = export.dropDuplicates(keys)
        merged = current.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh.select(*current.columns))
        added = store.write_files(merged, target)
        new = store.replace_files(spark, target, m, m.files, added)
        store.log(spark, target, "merge", "commit", f"files={len(added)}", new.version)
        return new
    finally:
        store.finish(spark, target)


def recluster_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    path = import_table(read_table(spark, root, "invoices"), "invoices_recluster")
    recluster_table(spark, path, ["invoice_date", "invoice_id"])
    return store.read(spark, path)


def snapshot_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_table(spark, read_table(spark, root, "invoices"), new_work_dir(spark, "snapshots"), "invoices",
                          "invoices_copy_1", copy_only=True)


def merge_database_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_work_dir(spark, "inventory_current")
    merge_by_key(spark, read_table(spark, root, "fleet_databases"), target, ["server_id", "database_id"])
    return store.read(spark, target)


# Reference SQL (DuckDB): the rows of the rewritten table are the input rows.
INVOICE_ROWS_SQL = "SELECT * FROM invoices"
RECLUSTER_INVOICES_SQL = INVOICE_ROWS_SQL

# Reference SQL (DuckDB): the snapshot history row.
SNAPSHOT_INVOICES_SQL = """
SELECT 'invoices' AS table_name, 'invoices_copy_1' AS snapshot_name, true AS copy_only, count(*) AS rows,
  true AS verified FROM invoices
"""

# Reference SQL (DuckDB): inventory after merging the export into an empty target.
MERGE_DATABASE_INVENTORY_SQL = "SELECT DISTINCT ON (server_id, database_id) * FROM fleet_databases"
