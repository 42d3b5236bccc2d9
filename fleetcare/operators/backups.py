"""Backup history reports: latest backups, gaps in coverage, encryption and copies.

Backups name their database by text, so they are matched to the inventory
on (server_id, lower(name)). Backups are aggregated per database before any
join, so each join sees one row per database rather than one per backup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.functions.times import ntz
from fleetcare.sources.tables import read_table

MB = 1048576
AS_OF = dt.datetime(2024, 4, 1)

# Major product version number and its release name.
VERSION_NAMES = {
    "16": "SQL Server 2022", "15": "SQL Server 2019", "14": "SQL Server 2017", "13": "SQL Server 2016",
    "12": "SQL Server 2014", "11": "SQL Server 2012", "10": "SQL Server 2008", "9": "SQL Server 2005",
}


def _ts(t: dt.datetime) -> Column:
    return ntz(t)


def inventory(databases: DataFrame) -> DataFrame:
    """One row per (server_id, database_id), with a lower-cased name key."""
    return databases.dropDuplicates(["server_id", "database_id"]).withColumn("name_key", F.lower("name"))


def _latest(cond: Column, *fields: str) -> Column:
    """The row with the highest backup_set_id among those meeting `cond`."""
    return F.max(F.when(cond, F.struct("backup_set_id", *fields)))


def latest_by_type(backups: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the latest full (not copy-only), differential and log backup by id."""
    fields = ("backup_start_date", "backup_size", "compressed_backup_size")
    t = F.col("type")
    return backups.groupBy(*keys).agg(
        _latest((t == "D") & ~F.col("is_copy_only"), *fields).alias("full"),
        _latest(t == "I", *fields).alias("diff"),
        _latest(t == "L", *fields).alias("log"),
    )


def database_sizes(databases: DataFrame, files: DataFrame) -> DataFrame:
    """Size in MB of each inventoried database, each file truncated before summing."""
    sizes = files.dropDuplicates(["server_id", "database_id", "file_id"]).groupBy("server_id", "database_id").agg(
        F.sum(int_div(F.col("size") * 8, 1024)).alias("db_size_mb")
    )
    return inventory(databases).join(sizes, ["server_id", "database_id"])


def _typed_columns(prefix: str) -> list[Column]:
    s = F.col(prefix)
    return [
        s["backup_set_id"].alias(f"{prefix}_id"),
        s["backup_start_date"].alias(f"{prefix}_start"),
        int_div(s["backup_size"], MB).alias(f"{prefix}_mb"),
        int_div(s["compressed_backup_size"], MB).alias(f"{prefix}_compressed_mb"),
    ]


def latest_backups(backups: DataFrame, databases: DataFrame, files: DataFrame,
                   as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Per database, the latest full, differential and log backup side by side.

    Latest means highest backup id. A database is listed when any of the three
    started in the last `days` days; the others may be older.
    """
    since = _ts(as_of - dt.timedelta(days=days))
    latest = latest_by_type(backups, ["server_id", "database_name"])
    recent = F.lit(False)
    for k in ("full", "diff", "log"):
        recent = recent | F.coalesce(F.col(k)["backup_start_date"] >= since, F.lit(False))
    sizes = database_sizes(databases, files).groupBy("server_id", "name_key").agg(F.sum("db_size_mb").alias("db_size_mb"))
    return latest.filter(recent).withColumn("name_key", F.lower("database_name")).join(
        sizes, ["server_id", "name_key"], "left"
    ).select(
        "server_id", "database_name", "db_size_mb",
        *_typed_columns("full"), *_typed_columns("diff"), *_typed_columns("log"),
    )


def missing_backups(databases: DataFrame, backups: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Databases with no full backup (copy-only counts) started in the last `days` days,
    with the start of their latest full backup ever."""
    since = _ts(as_of - dt.timedelta(days=days))
    fulls = backups.filter(F.col("type") == "D").groupBy("server_id", F.lower("database_name").alias("name_key")).agg(
        F.max("backup_start_date").alias("last_full_start")
    )
    dbs = databases.select("server_id", "database_id", "name").distinct().withColumn("name_key", F.lower("name"))
    return dbs.join(fulls, ["server_id", "name_key"], "left").filter(
        F.col("last_full_start").isNull() | (F.col("last_full_start") < since)
    ).select("server_id", "database_id", "name", "last_full_start")


def backup_encryption(databases: DataFrame, backups: DataFrame) -> DataFrame:
    """Algorithm and certificate thumbprint of each database's latest backup of any type.

    Latest is by start time, ties by higher id. Databases without backups are dropped.
    """
    latest = backups.groupBy("server_id", F.lower("database_name").alias("name_key")).agg(
        F.max(F.struct("backup_start_date", "backup_set_id", "type", "is_encrypted", "key_algorithm",
                       "encryptor_thumbprint")).alias("b")
    )
    dbs = databases.select("server_id", "database_id", "name").distinct().withColumn("name_key", F.lower("name"))
    b = F.col("b")
    return dbs.join(latest, ["server_id", "name_key"]).select(
        "server_id", "database_id", "name", b["backup_set_id"].alias("backup_set_id"), b["type"].alias("type"),
        b["backup_start_date"].alias("backup_start_date"), b["is_encrypted"].alias("is_encrypted"),
        b["key_algorithm"].alias("key_algorithm"),
        F.when(b["is_encrypted"], b["encryptor_thumbprint"]).alias("encryptor_thumbprint"),
    )


def backup_copies(backups: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Recent backups with primary and copy locations; `is_latest` marks the
    latest per database and type by start time (ties by higher id)."""
    since = _ts(as_of - dt.timedelta(days=days))
    w = Window.partitionBy("server_id", "database_name", "type").orderBy(
        F.desc("backup_start_date"), F.desc("backup_set_id")
    )
    return backups.filter(F.col("backup_start_date") >= since).select(
        "backup_set_id", "server_id", "database_name", "type", "backup_start_date",
        F.col("physical_device_name").alias("primary_location"),
        F.col("mirror_device_name").alias("copy_location"),
        int_div(F.col("backup_size"), MB).alias("size_mb"),
        (F.row_number().over(w) == 1).alias("is_latest"),
    )


def backup_health_report(databases: DataFrame, backups: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per server: databases, those lacking a full backup in 7 days, those in full
    recovery lacking a log backup in 1 day, and the latest backup start."""
    since_full, since_log = _ts(as_of - dt.timedelta(days=7)), _ts(as_of - dt.timedelta(days=1))
    per_db = backups.groupBy("server_id", F.lower("database_name").alias("name_key")).agg(
        F.count_if((F.col("type") == "D") & (F.col("backup_start_date") >= since_full)).alias("fulls"),
        F.count_if((F.col("type") == "L") & (F.col("backup_start_date") >= since_log)).alias("logs"),
        F.max("backup_start_date").alias("last_start"),
    )
    inv = inventory(databases)
    dbs = inv.filter(F.col("database_id") != 2).join(per_db, ["server_id", "name_key"], "left")
    per_server = dbs.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("databases"),
        F.count_if(F.coalesce(F.col("fulls"), F.lit(0)) == 0).alias("no_full_7d"),
        F.count_if((F.col("recovery_model_desc") == "FULL") & (F.coalesce(F.col("logs"), F.lit(0)) == 0)).alias("no_log_1d"),
        F.max("last_start").alias("last_backup_start"),
    )
    servers = inv.select("server_id").distinct()
    return servers.join(per_server, "server_id", "left").select(
        "server_id",
        F.coalesce("databases", F.lit(0)).alias("databases"),
        F.coalesce("no_full_7d", F.lit(0)).alias("no_full_7d"),
        F.coalesce("no_log_1d", F.lit(0)).alias("no_log_1d"),
        "last_backup_start",
    )


def version_label(version: Column) -> Column:
    """Release name of a product version string such as '15.0.4345.5'."""
    names = F.create_map(*[F.lit(x) for kv in VERSION_NAMES.items() for x in kv])
    return F.coalesce(F.element_at(names, F.split_part(version, F.lit("."), F.lit(1))), F.lit("Unknown"))


def backup_coverage(databases: DataFrame, backups: DataFrame, files: DataFrame,
                    as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Latest full, differential and log backups of every database (but tempdb
    and model), with its server's version label and the observed cadence of
    each backup type: the mean hours between consecutive backups of that type
    in the last `days` days. A database with no recent backup keeps its row,
    with NULL sizes and zero flags.
    """
    since = _ts(as_of - dt.timedelta(days=days))
    recent = backups.filter(F.col("backup_start_date") >= since)
    latest = latest_by_type(recent.withColumn("name_key", F.lower("database_name")), ["server_id", "name_key"])
    t = F.col("type")
    cadence = recent.groupBy("server_id", F.lower("database_name").alias("name_key")).agg(*[
        F.try_divide(
            F.timestamp_diff("SECOND", F.min(F.when(t == k, F.col("backup_start_date"))),
                             F.max(F.when(t == k, F.col("backup_start_date")))) / 3600.0,
            F.count_if(t == k) - 1,
        ).alias(f"{name}_every_hours")
        for k, name in (("D", "full"), ("I", "diff"), ("L", "log"))
    ])
    sizes = database_sizes(databases, files).select("server_id", "database_id", "db_size_mb")
    dbs = inventory(databases).filter(~F.col("database_id").isin(2, 3))
    out = dbs.join(latest, ["server_id", "name_key"], "left").join(cadence, ["server_id", "name_key"], "left").join(
        sizes, ["server_id", "database_id"], "left"
    )
    return out.select(
        "server_id", "server_name", "product_version", version_label(F.col("product_version")).alias("version_label"),
        "database_id", "name", "recovery_model_desc", "db_size_mb",
        *_typed_columns("full"), *_typed_columns("diff"), *_typed_columns("log"),
        F.col("full").isNotNull().cast("int").alias("has_recent_full"),
        F.col("diff").isNotNull().cast("int").alias("has_recent_diff"),
        F.col("log").isNotNull().cast("int").alias("has_recent_log"),
        "full_every_hours", "diff_every_hours", "log_every_hours",
    )


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def latest_backups_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_backups(*_read(spark, root, "backup_history", "fleet_databases", "database_files"))


def missing_backups_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_backups(*_read(spark, root, "fleet_databases", "backup_history"))


def backup_encryption_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_encryption(*_read(spark, root, "fleet_databases", "backup_history"))


def backup_copies_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_copies(read_table(spark, root, "backup_history"))


def backup_health_report_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_health_report(*_read(spark, root, "fleet_databases", "backup_history"))


def backup_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_coverage(*_read(spark, root, "fleet_databases", "backup_history", "database_files"))


# Reference SQL (DuckDB): latest full, differential and log backups per database.
LATEST_BACKUPS_SQL = """
WITH l AS (
  SELECT server_id, database_name,
    max(backup_set_id) FILTER (WHERE type = 'D' AND NOT is_copy_only) AS full_id,
    max(backup_set_id) FILTER (WHERE type = 'I') AS diff_id,
    max(backup_set_id) FILTER (WHERE type = 'L') AS log_id
  FROM backup_history GROUP BY ALL
), s AS (
  SELECT i.server_id, lower(i.name) AS k, sum(f.mb) AS db_size_mb
  FROM (SELECT DISTINCT server_id, database_id, name FROM fleet_databases) i
  JOIN (SELECT server_id, database_id, sum((size * 8) // 1024) AS mb FROM (SELECT DISTINCT * FROM database_files) GROUP BY ALL) f
    ON f.server_id = i.server_id AND f.database_id = i.database_id
  GROUP BY ALL
)
SELECT l.server_id, l.database_name, CAST(s.db_size_mb AS BIGINT) AS db_size_mb,
  l.full_id, f.backup_start_date AS full_start, f.backup_size // 1048576 AS full_mb, f.compressed_backup_size // 1048576 AS full_compressed_mb,
  l.diff_id, d.backup_start_date AS diff_start, d.backup_size // 1048576 AS diff_mb, d.compressed_backup_size // 1048576 AS diff_compressed_mb,
  l.log_id, g.backup_start_date AS log_start, g.backup_size // 1048576 AS log_mb, g.compressed_backup_size // 1048576 AS log_compressed_mb
FROM l
LEFT JOIN backup_history f ON f.backup_set_id = l.full_id
LEFT JOIN backup_history d ON d.backup_set_id = l.diff_id
LEFT JOIN backup_history g ON g.backup_set_id = l.log_id
LEFT JOIN s ON s.server_id = l.server_id AND s.k = lower(l.database_name)
WHERE f.backup_start_date >= TIMESTAMP '2024-03-02' OR d.backup_start_date >= TIMESTAMP '2024-03-02'
   OR g.backup_start_date >= TIMESTAMP '2024-03-02'
"""

# Reference SQL (DuckDB): databases without a full backup in seven days.
MISSING_BACKUPS_SQL = """
SELECT i.server_id, i.database_id, i.name,
  (SELECT max(b.backup_start_date) FROM backup_history b WHERE b.server_id = i.server_id
     AND lower(b.database_name) = lower(i.name) AND b.type = 'D') AS last_full_start
FROM (SELECT DISTINCT server_id, database_id, name FROM fleet_databases) i
WHERE NOT EXISTS (SELECT 1 FROM backup_history b WHERE b.server_id = i.server_id
  AND lower(b.database_name) = lower(i.name) AND b.type = 'D' AND b.backup_start_date >= TIMESTAMP '2024-03-25')
"""

# Reference SQL (DuckDB): encryption of each database's latest backup.
BACKUP_ENCRYPTION_SQL = """
WITH i AS (SELECT DISTINCT server_id, database_id, name FROM fleet_databases),
r AS (
  SELECT i.*, b.backup_set_id, b.type, b.backup_start_date, b.is_encrypted, b.key_algorithm,
    CASE WHEN b.is_encrypted THEN b.encryptor_thumbprint END AS encryptor_thumbprint,
    row_number() OVER (PARTITION BY i.server_id, i.database_id ORDER BY b.backup_start_date DESC, b.backup_set_id DESC) AS rn
  FROM i JOIN backup_history b ON b.server_id = i.server_id AND lower(b.database_name) = lower(i.name)
)
SELECT server_id, database_id, name, backup_set_id, type, backup_start_date, is_encrypted, key_algorithm, encryptor_thumbprint
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): recent backups with copy locations.
BACKUP_COPIES_SQL = """
SELECT backup_set_id, server_id, database_name, type, backup_start_date,
  physical_device_name AS primary_location, mirror_device_name AS copy_location, backup_size // 1048576 AS size_mb,
  row_number() OVER (PARTITION BY server_id, database_name, type ORDER BY backup_start_date DESC, backup_set_id DESC) = 1 AS is_latest
FROM backup_history WHERE backup_start_date >= TIMESTAMP '2024-03-02'
"""

# Reference SQL (DuckDB): backup health per server.
BACKUP_HEALTH_REPORT_SQL = """
WITH i AS (SELECT DISTINCT ON (server_id, database_id) * FROM fleet_databases),
d AS (
  SELECT i.server_id, i.database_id, i.recovery_model_desc,
    EXISTS (SELECT 1 FROM backup_history b WHERE b.server_id = i.server_id AND lower(b.database_name) = lower(i.name)
            AND b.type = 'D' AND b.backup_start_date >= TIMESTAMP '2024-03-25') AS has_full,
    EXISTS (SELECT 1 FROM backup_history b WHERE b.server_id = i.server_id AND lower(b.database_name) = lower(i.name)
            AND b.type = 'L' AND b.backup_start_date >= TIMESTAMP '2024-03-31') AS has_log,
    (SELECT max(backup_start_date) FROM backup_history b WHERE b.server_id = i.server_id
       AND lower(b.database_name) = lower(i.name)) AS last_start
  FROM i WHERE i.database_id <> 2
)
SELECT s.server_id, count(d.database_id) AS databases,
  count(d.database_id) FILTER (WHERE NOT d.has_full) AS no_full_7d,
  count(d.database_id) FILTER (WHERE d.recovery_model_desc = 'FULL' AND NOT d.has_log) AS no_log_1d,
  max(d.last_start) AS last_backup_start
FROM (SELECT DISTINCT server_id FROM fleet_databases) s LEFT JOIN d ON d.server_id = s.server_id
GROUP BY s.server_id
"""
