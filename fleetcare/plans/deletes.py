"""Deleting rows from stored tables: capped ordered batches, cascades, retention."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.times import ntz
from fleetcare.plans import store
from fleetcare.plans.rewrite import DOOMED, delete_rows, read_files
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import read_table

SUMMARY_SCHEMA = "rows_deleted BIGINT, batches INT, matching_remaining BIGINT"


def _pred(p: str | Column) -> Column:
    return F.coalesce(F.expr(p) if isinstance(p, str) else p, F.lit(False))


def cutoff_key(matches: DataFrame, key: str, limit: int, buckets: int = 4096) -> tuple[object, int]:
    """The key value at which the `limit`-th matching row (in key order) falls,
    and how many rows with that key fall within the limit.

    Found by narrowing a key range rather than by a global row number: the
    matching keys of the current range are counted per sub-range (at most
    `buckets` small rows reach the driver), the sub-range holding the limit
    becomes the next range, and so on until it is a single key. Each round
    divides the range by `buckets`, so a 64-bit key needs at most six rounds.
    """
    lo, hi = matches.agg(F.min(key), F.max(key)).first()
    seen = 0
    while True:
        width = -(-(hi - lo + 1) // buckets)
        in_range = matches.filter((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi)))
        per_range = in_range.groupBy(F.expr(f"(CAST(`{key}` AS DECIMAL(38,0)) - ({lo})) DIV {width}").alias("b")).count().orderBy("b").collect()
        for r in per_range:
            if seen + r["count"] >= limit:
                if width == 1:
                    return lo + r["b"], limit - seen
                lo, hi = lo + r["b"] * width, min(hi, lo + (r["b"] + 1) * width - 1)
                break
            seen += r["count"]
        else:
            raise ValueError("limit exceeds the number of matching rows")


def batch_delete(spark: SparkSession, path: str, predicate: str | Column, order_by: str, batch_size: int = 10_000,
                 max_rows: int = 2_000_000) -> DataFrame:
    """Delete matching rows in ascending `order_by` order, in whole batches,
    until none match or `max_rows` are gone; the total never exceeds the cap.

    Each batch takes the next `batch_size` rows in key order, so the rows
    deleted are the first min(matches, max_rows) matching rows in key order
    (copies of one key count as separate rows). They are removed in one
    rewrite of only the files that hold them; batches report how many
    batches that amounts to. Nothing is rewritten when nothing matches.
    """
    m = store.begin(spark, path, "batch_delete")
    try:
        rows = store.read(spark, path)
        matches = rows.filter(_pred(predicate)).select(order_by)
        total = matches.count()
        if total == 0:
            return spark.createDataFrame([(0, 0, 0)], SUMMARY_SCHEMA)
        take = min(total, max_rows)
        doomed = _pred(predicate)
        if take < total:
            cut, at_cut = cutoff_key(matches, order_by, take)
            place = F.struct("_file", "_row")
            # Where the last row to delete lies; found once, as a later pass sees fewer files.
            last = (read_files(spark, path, m, m.files).filter(_pred(predicate) & (F.col(order_by) == F.lit(cut)))
                    .select(place.alias("place")).orderBy("place").limit(at_cut).agg(F.max("place")).first()[0])
            upto = (F.col("_file") < last["_file"]) | ((F.col("_file") == last["_file"]) & (F.col("_row") <= last["_row"]))
            doomed = doomed & ((F.col(order_by) < F.lit(cut)) | ((F.col(order_by) == F.lit(cut)) & upto))

        def mark(df: DataFrame) -> DataFrame:
            return df.withColumn(DOOMED, doomed)

        result = delete_rows(spark, path, mark, "batch_delete", m)
        batches = math.ceil(result.rows_deleted / batch_size)
        store.log(spark, path, "batch_delete", "done", f"rows={result.rows_deleted} batches={batches}", result.version)
        return spark.createDataFrame([(result.rows_deleted, batches, total - result.rows_deleted)], SUMMARY_SCHEMA)
    finally:
        store.finish(spark, path)


def cascade_delete(spark: SparkSession, parent: str, predicate: str | Column, keys: Sequence[str],
                   children: Sequence[tuple[str, str]]) -> DataFrame:
    """Delete matching parent rows and every child row that references them,
    children first, so a failure never leaves children without a parent.

    `children` lists (name, path) of child tables that carry the parent's key
    columns. Children are matched with a semi-join on the doomed keys; each
    table rewrites only its files that hold doomed rows. Returns one row per
    table: rows deleted and matching rows remaining (0 when complete).
    """
    keys = list(keys)
    doomed_path = new_work_dir(spark, "cascade_keys")
    store.read(spark, parent).filter(_pred(predicate)).select(*keys).distinct().write.parquet(doomed_path)
    doomed = spark.read.parquet(doomed_path)

    def mark(df: DataFrame) -> DataFrame:
        flagged = df.join(doomed.withColumn(DOOMED, F.lit(True)), keys, "left")
        return flagged.withColumn(DOOMED, F.coalesce(F.col(DOOMED), F.lit(False)))

    out = []
    for name, path in [*children, ("parent", parent)]:
        result = delete_rows(spark, path, mark, "cascade_delete")
        left = store.read(spark, path).join(doomed, keys, "left_semi").count()
        out.append((name, path, result.rows_deleted, left))
    return spark.createDataFrame(out, "table_name STRING, table_path STRING, rows_deleted BIGINT, matching_remaining BIGINT")


def expire_rows(spark: SparkSession, path: str, time_col: str, as_of: dt.datetime, months: int | None = None,
                cutoff: dt.datetime | None = None) -> DataFrame:
    """Delete rows strictly older than the cut-off (as_of minus `months`, or
    `cutoff`); rows with a NULL time are kept.

    When the table is partitioned by day of `time_col`, partitions wholly
    before the cut-off day leave the manifest without being read, and only the
    day that straddles the cut-off is rewritten.
    """
    if cutoff is None:
        if months is None:
            raise ValueError("give months or cutoff")
        cutoff = as_of - relativedelta(months=months)
    limit = ntz(cutoff)
    m = store.begin(spark, path, "expire_rows")
    try:
        day_col = m.properties.get("day_partition_of") == time_col and m.partition_by and m.partition_by[0]
        if day_col:
            day = cutoff.strftime("%Y-%m-%d")
            part = lambda f: f.split(f"{day_col}=", 1)[1].split("/", 1)[0] if f"{day_col}=" in f else None
            whole = [f for f in m.files if part(f) not in (None, "__HIVE_DEFAULT_PARTITION__") and part(f) < day]
            straddle = [f for f in m.files if part(f) == day] if cutoff.time() != dt.time(0) else []
            added: list[str] = []
            if straddle:
                kept = read_files(spark, path, m, straddle).filter(~F.coalesce(F.col(time_col) < limit, F.lit(False)))
                added = store.write_files(kept.drop("_file", "_row"), path, m.partition_by)
            new = store.replace_files(spark, path, m, whole + straddle, added)
            store.log(spark, path, "expire_rows", "commit", f"cutoff={cutoff.isoformat()} dropped={len(whole)} "
                      f"rewritten={len(straddle)}", new.version)
        else:
            delete_rows(spark, path, lambda df: df.withColumn(DOOMED, F.coalesce(F.col(time_col) < limit, F.lit(False))),
                        "expire_rows", m)
    finally:
        store.finish(spark, path)
    return store.read(spark, path)


def import_table(df: DataFrame, purpose: str, day_of: str | None = None) -> str:
    """Store `df` as a versioned table in a fresh work folder; with `day_of`,
    partitioned by the day of that time column. Returns the table path."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    if day_of:
        day = F.date_format(F.col(day_of), "yyyy-MM-dd")
        store.create(df.withColumn(f"{day_of}_day", day), path, partition_by=[f"{day_of}_day"],
                     properties={"day_partition_of": day_of}, order_by=[day_of])
    else:
        store.create(df, path)
    return path


VOID = "lower(trim(status)) = 'void'"


def batch_delete_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete void invoices in id order from a stored copy of the invoices."""
    path = import_table(read_table(spark, root, "invoices"), "invoices_batch_delete")
    return batch_delete(spark, path, VOID, "invoice_id")


def expire_error_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Expire error events older than one month before 2024-04-15."""
    errors = read_table(spark, root, "error_events")
    path = import_table(errors, "error_events_retention", day_of="ts")
    return expire_rows(spark, path, "ts", dt.datetime(2024, 4, 15), months=1).select(*errors.columns)


def cascade_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove offline databases from the inventory, with their files and index rows."""
    parent = import_table(read_table(spark, root, "fleet_databases"), "inventory")
    children = [(t, import_table(read_table(spark, root, t), t)) for t in ("database_files", "index_catalog")]
    return cascade_delete(spark, parent, "state_desc = 'OFFLINE'", ["server_id", "database_id"], children).drop(
        "table_path")


# Reference SQL (DuckDB): outcome of deleting void invoices under the row cap.
BATCH_DELETE_INVOICES_SQL = """
WITH m AS (SELECT count(*) AS n FROM invoices WHERE lower(trim(status)) = 'void')
SELECT least(n, 2000000) AS rows_deleted, CAST(ceil(least(n, 2000000) / 10000) AS INT) AS batches,
  n - least(n, 2000000) AS matching_remaining FROM m
"""

# Reference SQL (DuckDB): error events kept by the retention cut-off.
EXPIRE_ERROR_EVENTS_SQL = """
SELECT * FROM error_events WHERE NOT coalesce(ts < TIMESTAMP '2024-03-15', false)
"""

# Reference SQL (DuckDB): rows removed by the cascade from offline databases.
CASCADE_DELETE_SQL = """
WITH k AS (SELECT DISTINCT server_id, database_id FROM fleet_databases WHERE state_desc = 'OFFLINE')
SELECT 'database_files' AS table_name, count(*) AS rows_deleted, 0::BIGINT AS matching_remaining
FROM database_files f SEMI JOIN k USING (server_id, database_id)
UNION ALL SELECT 'index_catalog', count(*), 0 FROM index_catalog c SEMI JOIN k USING (server_id, database_id)
UNION ALL SELECT 'parent', count(*), 0 FROM fleet_databases d SEMI JOIN k USING (server_id, database_id)
"""
