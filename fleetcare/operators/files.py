"""Database file and settings audits: growth policy, log size, capacity, desired state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div, ratio_half_up
from fleetcare.sources.tables import read_table

DB = ["server_id", "database_id"]
DATA, LOG = 0, 1


def _inventory(databases: DataFrame) -> DataFrame:
    return databases.dropDuplicates(DB)


def next_growth_mb(files: DataFrame) -> Column:
    """Megabytes the next auto-growth adds, exact and rounded half up to 2 decimals.
    Sizes and fixed growths are in 8 KB pages; percent growth is of the current size."""
    pct = ratio_half_up(F.col("size") * F.col("growth") * 8, 102400, 2, 20)
    fixed = ratio_half_up(F.col("growth") * 8, 1024, 2, 20)
    return F.when(F.col("is_percent_growth"), pct).otherwise(fixed)


def _findings(rules: dict[str, Column]) -> Column:
    return F.explode(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()])))


def file_growth_audit(files: DataFrame, databases: DataFrame) -> DataFrame:
    """Files whose growth settings break policy, one row per file and finding."""
    dbs = _inventory(databases).select(*DB, F.col("is_read_only").alias("db_read_only"), "is_auto_shrink_on")
    df = files.join(dbs, DB).withColumn("next_growth_mb", next_growth_mb(files))
    rules = {
        "percent_growth": F.col("is_percent_growth") & ~F.col("is_read_only") & ~F.col("db_read_only")
        & (F.col("database_id") != 1),
        "large_log_growth": (F.col("type") == LOG) & (F.col("next_growth_mb") > 1024),
        "one_mb_growth": ~F.col("is_percent_growth") & (F.col("next_growth_mb") == 1),
        "capped_autoshrink": (F.col("type") == DATA) & (F.col("max_size") != -1) & F.col("is_auto_shrink_on"),
    }
    return df.select(*DB, "file_id", _findings(rules).alias("finding"), "next_growth_mb", "size", "max_size").select(
        *DB, "file_id", "finding", "next_growth_mb",
        F.when(F.col("finding") == "capped_autoshrink", int_div(F.col("size") * 100, F.col("max_size"))).alias("pct_full"),
    )


def oversized_logs(files: DataFrame, databases: DataFrame) -> DataFrame:
    """Databases whose log files together are larger than their data files."""
    sizes = files.groupBy(*DB).agg(
        F.coalesce(F.sum(F.when(F.col("type") == DATA, F.col("size"))), F.lit(0)).alias("data_pages"),
        F.coalesce(F.sum(F.when(F.col("type") == LOG, F.col("size"))), F.lit(0)).alias("log_pages"),
    ).filter(F.col("log_pages") > F.col("data_pages"))
    names = _inventory(databases).select(*DB, "name")
    return sizes.join(names, DB, "left").select(*DB, "name", "data_pages", "log_pages")


def database_file_sizes(files: DataFrame, databases: DataFrame) -> DataFrame:
    """Per database: data and log size in MB (each file truncated) and file counts."""
    mb = int_div(F.col("size") * 8, 1024)
    sizes = files.groupBy(*DB).agg(
        F.count_if(F.col("type") == DATA).alias("data_files"),
        F.count_if(F.col("type") == LOG).alias("log_files"),
        F.sum(F.when(F.col("type") == DATA, mb)).alias("data_mb"),
        F.sum(F.when(F.col("type") == LOG, mb)).alias("log_mb"),
    )
    dbs = databases.select(*DB, "name").dropDuplicates(DB)
    return dbs.join(sizes, DB, "left").select(
        *DB, "name", F.coalesce("data_files", F.lit(0)).alias("data_files"),
        F.coalesce("log_files", F.lit(0)).alias("log_files"), "data_mb", "log_mb",
    )


# Desired-state rules on database settings: rule name and the predicate that breaks it.
DEFAULT_POLICIES: dict[str, str] = {
    "simple_recovery": "recovery_model_desc = 'SIMPLE'",
    "auto_shrink": "is_auto_shrink_on",
    "weak_page_verify": "page_verify_option < 2",
    "old_compatibility": "compatibility_level < 120",
}


def evaluate_policies(databases: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One findings table of database settings that break the desired state:
    one row per database and broken rule, from a single scan."""
    rules = DEFAULT_POLICIES if rules is None else rules
    exprs = {name: F.coalesce(F.expr(pred), F.lit(False)) for name, pred in rules.items()}
    return _inventory(databases).select(*DB, "name", _findings(exprs).alias("rule"))


def _read(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "database_files"), read_table(spark, root, "fleet_databases")


def file_growth_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return file_growth_audit(*_read(spark, root))


def oversized_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return oversized_logs(*_read(spark, root))


def database_file_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return database_file_sizes(*_read(spark, root))


def evaluate_policies_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluate_policies(read_table(spark, root, "fleet_databases"))


# Reference SQL (DuckDB): growth policy findings.
FILE_GROWTH_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (server_id, database_id) * FROM fleet_databases),
f AS (
  SELECT f.*, d.is_read_only AS db_ro, d.is_auto_shrink_on,
    CAST(CASE WHEN f.is_percent_growth THEN ((2 * f.size::HUGEINT * f.growth * 8 * 100 + 102400) // 204800) * 0.01
         ELSE ((2 * f.growth::HUGEINT * 8 * 100 + 1024) // 2048) * 0.01 END AS DECIMAL(20,2)) AS g
  FROM database_files f JOIN d ON d.server_id = f.server_id AND d.database_id = f.database_id
)
SELECT server_id, database_id, file_id, 'percent_growth' AS finding, g AS next_growth_mb, CAST(NULL AS BIGINT) AS pct_full
FROM f WHERE is_percent_growth AND NOT is_read_only AND NOT db_ro AND database_id <> 1
UNION ALL SELECT server_id, database_id, file_id, 'large_log_growth', g, NULL FROM f WHERE type = 1 AND g > 1024
UNION ALL SELECT server_id, database_id, file_id, 'one_mb_growth', g, NULL FROM f WHERE NOT is_percent_growth AND g = 1
UNION ALL SELECT server_id, database_id, file_id, 'capped_autoshrink', g, size * 100 // max_size
FROM f WHERE type = 0 AND max_size <> -1 AND is_auto_shrink_on
"""

# Reference SQL (DuckDB): databases with more log than data.
OVERSIZED_LOGS_SQL = """
WITH s AS (
  SELECT server_id, database_id, CAST(coalesce(sum(size) FILTER (WHERE type = 0), 0) AS BIGINT) AS data_pages,
    CAST(coalesce(sum(size) FILTER (WHERE type = 1), 0) AS BIGINT) AS log_pages
  FROM database_files GROUP BY ALL
)
SELECT s.server_id, s.database_id, d.name, s.data_pages, s.log_pages
FROM s LEFT JOIN (SELECT DISTINCT server_id, database_id, name FROM fleet_databases) d
  ON d.server_id = s.server_id AND d.database_id = s.database_id
WHERE s.log_pages > s.data_pages
"""

# Reference SQL (DuckDB): data and log sizes per database.
DATABASE_FILE_SIZES_SQL = """
SELECT d.server_id, d.database_id, d.name,
  count(f.file_id) FILTER (WHERE f.type = 0) AS data_files, count(f.file_id) FILTER (WHERE f.type = 1) AS log_files,
  CAST(sum((f.size * 8) // 1024) FILTER (WHERE f.type = 0) AS BIGINT) AS data_mb,
  CAST(sum((f.size * 8) // 1024) FILTER (WHERE f.type = 1) AS BIGINT) AS log_mb
FROM (SELECT DISTINCT server_id, database_id, name FROM fleet_databases) d
LEFT JOIN database_files f ON f.server_id = d.server_id AND f.database_id = d.database_id
GROUP BY d.server_id, d.database_id, d.name
"""

# Reference SQL (DuckDB): desired-state findings.
EVALUATE_POLICIES_SQL = """
WITH d AS (SELECT DISTINCT server_id, database_id, name, recovery_model_desc, is_auto_shrink_on,
  page_verify_option, compatibility_level FROM fleet_databases)
SELECT server_id, database_id, name, 'simple_recovery' AS rule FROM d WHERE recovery_model_desc = 'SIMPLE'
UNION ALL SELECT server_id, database_id, name, 'auto_shrink' FROM d WHERE is_auto_shrink_on
UNION ALL SELECT server_id, database_id, name, 'weak_page_verify' FROM d WHERE page_verify_option < 2
UNION ALL SELECT server_id, database_id, name, 'old_compatibility' FROM d WHERE compatibility_level < 120
"""
