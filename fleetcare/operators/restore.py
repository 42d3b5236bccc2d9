"""Restore plans: which backups bring each database back to a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.times import ntz
from fleetcare.sources.tables import read_table

DATABASE = ["server_id", "name_key"]


def restore_plan(backups: DataFrame, target: dt.datetime = dt.datetime(2024, 3, 15, 12)) -> DataFrame:
    """The backups that bring each database back to `target`, in order of restoring, and the time they reach.

    A plan has the last full backup (not copy-only) that finished by then; the last
    differential one that started after it and finished by then, if any; and the log backups
    that started after these, up to the first that started at or after `target`. Of equal
    times the higher id is later. Backups that never finished are left out, and so are
    databases without a full backup to start from. Database names match in any case.

    Only one row per database meets the history in the joins. The last step numbers the
    backups of each plan, which are those of one backup cycle.
    """
    at = ntz(target)
    done = backups.where("backup_finish_date IS NOT NULL").withColumn("name_key", F.lower("database_name"))
    last = F.max(F.struct("backup_finish_date", "backup_set_id"))
    in_time = F.col("backup_finish_date") <= at
    full = done.where((F.col("type") == "D") & ~F.col("is_copy_only") & in_time).groupBy(*DATABASE).agg(last.alias("full"))
    since_full = F.col("backup_start_date") >= F.col("full.backup_finish_date")
    differential = done.where((F.col("type") == "I") & in_time).join(full, DATABASE).where(since_full).groupBy(*DATABASE).agg(
        last.alias("differential"))
    base = full.join(differential, DATABASE, "left").withColumn("base", F.coalesce("differential", "full"))
    since_base = F.col("backup_start_date") >= F.col("base.backup_finish_date")
    place = F.struct("backup_start_date", "backup_set_id")
    logs = done.where("type = 'L'").join(base, DATABASE).where(since_base).groupBy(*DATABASE).agg(
        F.min(F.when(F.col("backup_start_date") >= at, place)).alias("end"), F.max("backup_start_date").alias("last_start"))
    plan = base.join(logs, DATABASE, "left").withColumn(
        "recovers_to", F.when(F.col("end").isNotNull(), at).otherwise(F.coalesce("last_start", "base.backup_finish_date")))
    first_steps = F.col("backup_set_id").eqNullSafe(F.col("full.backup_set_id")) | F.col("backup_set_id").eqNullSafe(F.col("differential.backup_set_id"))
    log = (F.col("type") == "L") & since_base & (F.col("end").isNull() | (place <= F.col("end")))
    step = F.when(F.col("type") == "D", 0).when(F.col("type") == "I", 1).otherwise(2)
    in_order = Window.partitionBy(*DATABASE).orderBy(step, "backup_start_date", "backup_set_id")
    return done.join(plan, DATABASE).where(first_steps | log).select(
        "server_id", "database_name", F.row_number().over(in_order).alias("restore_order"), "backup_set_id", "type",
        "backup_start_date", "backup_finish_date", "physical_device_name", "recovers_to")


def restore_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return restore_plan(read_table(spark, root, "backup_history"))


# Reference SQL (DuckDB): backups to restore for 2024-03-15 12:00.
RESTORE_PLAN_SQL = """
WITH b AS (
  SELECT *, lower(database_name) AS k, TIMESTAMP '2024-03-15 12:00' AS target FROM backup_history WHERE backup_finish_date IS NOT NULL
), f AS (
  SELECT * FROM b WHERE type = 'D' AND NOT is_copy_only AND backup_finish_date <= target
  QUALIFY row_number() OVER (PARTITION BY server_id, k ORDER BY backup_finish_date DESC, backup_set_id DESC) = 1
), d AS (
  SELECT b.* FROM b JOIN f ON f.server_id = b.server_id AND f.k = b.k
  WHERE b.type = 'I' AND b.backup_finish_date <= b.target AND b.backup_start_date >= f.backup_finish_date
  QUALIFY row_number() OVER (PARTITION BY b.server_id, b.k ORDER BY b.backup_finish_date DESC, b.backup_set_id DESC) = 1
), s AS (
  SELECT f.server_id, f.k, coalesce(d.backup_finish_date, f.backup_finish_date) AS since
  FROM f LEFT JOIN d ON d.server_id = f.server_id AND d.k = f.k
), g AS (
  SELECT b.*, coalesce(sum((b.backup_start_date >= b.target)::INT) OVER (PARTITION BY b.server_id, b.k
    ORDER BY b.backup_start_date, b.backup_set_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS past
  FROM b JOIN s ON s.server_id = b.server_id AND s.k = b.k WHERE b.type = 'L' AND b.backup_start_date >= s.since
), a AS (
  SELECT 1 AS step, * FROM f UNION ALL SELECT 2, * FROM d UNION ALL SELECT 3, * EXCLUDE past FROM g WHERE past = 0
)
SELECT a.server_id, a.database_name,
  row_number() OVER (PARTITION BY a.server_id, a.k ORDER BY step, a.backup_start_date, a.backup_set_id) AS restore_order,
  a.backup_set_id, a.type, a.backup_start_date, a.backup_finish_date, a.physical_device_name,
  coalesce(max(CASE WHEN step = 3 THEN least(a.backup_start_date, a.target) END) OVER (PARTITION BY a.server_id, a.k), s.since) AS recovers_to
FROM a JOIN s ON s.server_id = a.server_id AND s.k = a.k
"""
