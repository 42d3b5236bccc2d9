"""Data quality and profiling on the user's tables: constraint rechecks, key
checks, key headroom, row sizes and storage layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.functions.numeric import ratio_half_up
from fleetcare.sources.tables import read_table

# Declared row constraints on invoices: name and the predicate a row must not make FALSE.
INVOICE_CHECKS: dict[str, str] = {
    "amount_non_negative": "amount >= 0",
    "updated_not_before_date": "updated_at >= invoice_date",
    "month_matches_date": "invoice_month = date_format(invoice_date, 'yyyy-MM')",
    "status_known": "lower(trim(status)) IN ('open', 'paid', 'void', 'disputed')",
}


def validate_checks(df: DataFrame, checks: dict[str, str | Column]) -> DataFrame:
    """Rows violating each check, counted in one pass. Only FALSE violates;
    a check that is NULL for a row passes, as in a SQL CHECK constraint."""
    cols = {n: (F.expr(c) if isinstance(c, str) else c) for n, c in checks.items()}
    counts = df.agg(*[F.count_if(~F.coalesce(c, F.lit(True))).alias(n) for n, c in cols.items()])
    return counts.unpivot([], list(cols), "check_name", "violations")


def orphans(child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str],
            ignore_case: Sequence[bool] | None = None) -> DataFrame:
    """Child rows whose key has no parent row; keys with a NULL part are exempt.
    Parts flagged in `ignore_case` compare lower-cased."""
    ignore_case = list(ignore_case or [False] * len(child_keys))
    names = [f"_k{i}" for i in range(len(child_keys))]

    def keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(*[(F.lower(k) if lc else F.col(k)).alias(n) for k, lc, n in zip(keys, ignore_case, names)])

    c = keyed(child, child_keys).dropna()
    p = keyed(parent, parent_keys).dropna().distinct()
    return c.join(p, names, "left_anti")


def validate_foreign_keys(fks: Iterable[tuple[str, str, DataFrame, Sequence[str], DataFrame, Sequence[str], Sequence[bool] | None]]) -> DataFrame:
    """One row per foreign key: (fk_name, child_table, orphans)."""
    parts = [
        orphans(child, parent, ck, pk, lc).agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(name).alias("fk_name"), F.lit(table).alias("child_table"), "orphans"
        )
        for name, table, child, ck, parent, pk, lc in fks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row has one."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        (F.col("occurrences") > 1) | any_null
    )


# Largest value of each integer type that keys use.
TYPE_LIMITS = {"tinyint": 127, "smallint": 32767, "int": 2147483647, "bigint": 9223372036854775807}


def key_headroom(tables: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """How close each integer key column is to its type limit, highest first.
    The current value is the column maximum; NULL or an empty table is 0."""
    parts = []
    for table, df, col in tables:
        limit = TYPE_LIMITS[df.schema[col].dataType.simpleString()]
        cur = F.coalesce(F.max(col).cast("bigint"), F.lit(0).cast("bigint"))
        parts.append(df.agg(cur.alias("current_value")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "current_value",
            F.lit(limit).cast("bigint").alias("type_limit"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("percent_used", ratio_half_up(F.col("current_value").cast("decimal(38,0)") * 100, F.col("type_limit"), 2, 5)).orderBy(
        F.desc("percent_used"), "table_name", "column_name"
    )


_FIXED_WIDTH = {
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.IntegerType: 4,
    T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1, T.BooleanType: 1,
}


def row_size(schema: T.StructType) -> Column:
    """Stored size of a row in bytes, built from the schema: fixed widths for
    numbers and times, UTF-8 length for strings and binary, 1 byte for NULL."""
    terms = []
    for f in schema.fields:
        c = F.col(f.name)
        width = _FIXED_WIDTH.get(type(f.dataType))
        if width is not None:
            value = F.lit(width)
        elif isinstance(f.dataType, T.DecimalType):
            value = F.lit(5 if f.dataType.precision <= 9 else 9 if f.dataType.precision <= 19 else 13)
        elif isinstance(f.dataType, (T.StringType, T.BinaryType)):
            value = F.octet_length(c)
        else:
            value = F.octet_length(F.to_json(F.struct(c)))
        terms.append(F.when(c.isNull(), F.lit(1)).otherwise(value).cast("bigint"))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def row_size_profile(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """Smallest, mean and largest stored row size over all rows (or those matching)."""
    if predicate is not None:
        df = df.filter(predicate)
    size = row_size(df.schema)
    return df.select(size.alias("b")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("b").alias("min_bytes"), F.avg("b").alias("avg_bytes"),
        F.max("b").alias("max_bytes"),
    )


def row_size_estimate(df: DataFrame, fraction: float = 0.01, seed: int | None = 17) -> DataFrame:
    """Mean stored row size estimated from a Bernoulli sample of rows."""
    size = row_size(df.schema)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).select(size.alias("b")).agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.avg("b").alias("avg_bytes")
    )


def storage_profile(df: DataFrame, table_name: str, key: str, small_file_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Rows and bytes per file of a table, with the totals of its partition folder and of the
    table, the table's small-file share and how many files overlap in key.

    Per-file figures come from one grouped scan on the file metadata column.
    Within a partition folder, files are ordered by their lowest key: a file overlaps
    when its lowest key is not above the highest key of the files before it. Files of
    different partitions are not compared, since a reader skips whole partitions first.
    """
    files = df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_bytes"), key
    ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("file_bytes").alias("bytes"),
        F.min(key).alias("min_key"), F.max(key).alias("max_key"),
    )
    partition = Window.partitionBy("partition")
    by_min = partition.orderBy("min_key", "file_path")
    prior_max = F.max("max_key").over(by_min.rowsBetween(Window.unboundedPreceding, -1))
    judged = files.withColumn("table_name", F.lit(table_name)).withColumn(
        "partition", F.regexp_extract("file_path", r"/([^/]+=[^/]*)/[^/]+$", 1)
    ).withColumn("overlaps_previous", F.coalesce(F.col("min_key") <= prior_max, F.lit(False))).withColumn(
        "is_small", F.col("bytes") < small_file_bytes
    ).withColumn("partition_files", F.count(F.lit(1)).over(partition)).withColumn(
        "partition_rows", F.sum("rows").over(partition)).withColumn("partition_bytes", F.sum("bytes").over(partition))
    totals = judged.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("table_files"), F.sum("rows").alias("table_rows"), F.sum("bytes").alias("table_bytes"),
        (F.count_if("is_small") / F.count(F.lit(1))).alias("small_file_share"),
        F.count_if("overlaps_previous").alias("overlapping_files"),
    )
    return judged.join(F.broadcast(totals), "table_name").select(  # the totals are one row
        "table_name", "partition", "file_path", "rows", "bytes",
        F.col("min_key").cast("string").alias("min_key"), F.col("max_key").cast("string").alias("max_key"),
        "is_small", "overlaps_previous", "partition_files", "partition_rows", "partition_bytes",
        "table_files", "table_rows", "table_bytes", "small_file_share", "overlapping_files",
    )


def validate_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_checks(read_table(spark, root, "invoices"), INVOICE_CHECKS)


def validate_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    dbs = read_table(spark, root, "fleet_databases")
    db_key = ["server_id", "database_id"]
    fks = [
        ("trace_db", "trace_events", read_table(spark, root, "trace_events"), db_key, dbs, db_key, None),
        ("request_db", "request_samples", read_table(spark, root, "request_samples"), db_key, dbs, db_key, None),
        ("file_db", "database_files", read_table(spark, root, "database_files"), db_key, dbs, db_key, None),
        ("index_db", "index_catalog", read_table(spark, root, "index_catalog"), db_key, dbs, db_key, None),
        ("backup_db", "backup_history", read_table(spark, root, "backup_history"), ["server_id", "database_name"],
         dbs, ["server_id", "name"], [False, True]),
    ]
    return validate_foreign_keys(fks)


def validate_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_primary_key(read_table(spark, root, "invoices"), ["invoice_id"])


def key_headroom_job(spark: SparkSession, root: str) -> DataFrame:
    cols = [("invoices", "invoice_id"), ("trace_events", "event_sequence"), ("error_events", "event_id"),
            ("backup_history", "backup_set_id"), ("index_catalog", "object_id")]
    return key_headroom([(t, read_table(spark, root, t), c) for t, c in cols])


def row_size_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return row_size_profile(read_table(spark, root, "invoices"))


def row_size_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return row_size_estimate(read_table(spark, root, "invoices"))


def storage_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return storage_profile(read_table(spark, root, "invoices"), "invoices", "invoice_id")


# Reference SQL (DuckDB): constraint violations on invoices.
VALIDATE_CHECKS_SQL = """
SELECT * FROM (
  SELECT count(*) FILTER (WHERE NOT coalesce(amount >= 0, true)) AS amount_non_negative,
    count(*) FILTER (WHERE NOT coalesce(updated_at >= invoice_date, true)) AS updated_not_before_date,
    count(*) FILTER (WHERE NOT coalesce(invoice_month = strftime(invoice_date, '%Y-%m'), true)) AS month_matches_date,
    count(*) FILTER (WHERE NOT coalesce(lower(trim(status)) IN ('open', 'paid', 'void', 'disputed'), true)) AS status_known
  FROM invoices
) UNPIVOT (violations FOR check_name IN (amount_non_negative, updated_not_before_date, month_matches_date, status_known))
"""

# Reference SQL (DuckDB): orphan child rows per foreign key.
VALIDATE_FOREIGN_KEYS_SQL = """
SELECT 'trace_db' AS fk_name, 'trace_events' AS child_table, count(*) AS orphans FROM trace_events c
WHERE c.server_id IS NOT NULL AND c.database_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fleet_databases p WHERE p.server_id = c.server_id AND p.database_id = c.database_id)
UNION ALL SELECT 'request_db', 'request_samples', count(*) FROM request_samples c
WHERE c.server_id IS NOT NULL AND c.database_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fleet_databases p WHERE p.server_id = c.server_id AND p.database_id = c.database_id)
UNION ALL SELECT 'file_db', 'database_files', count(*) FROM database_files c
WHERE c.server_id IS NOT NULL AND c.database_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fleet_databases p WHERE p.server_id = c.server_id AND p.database_id = c.database_id)
UNION ALL SELECT 'index_db', 'index_catalog', count(*) FROM index_catalog c
WHERE c.server_id IS NOT NULL AND c.database_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fleet_databases p WHERE p.server_id = c.server_id AND p.database_id = c.database_id)
UNION ALL SELECT 'backup_db', 'backup_history', count(*) FROM backup_history c
WHERE c.server_id IS NOT NULL AND c.database_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fleet_databases p WHERE p.server_id = c.server_id AND lower(p.name) = lower(c.database_name))
"""

# Reference SQL (DuckDB): repeated or NULL invoice ids.
VALIDATE_PRIMARY_KEY_SQL = """
SELECT invoice_id, count(*) AS occurrences FROM invoices GROUP BY invoice_id
HAVING count(*) > 1 OR invoice_id IS NULL
"""

# Reference SQL (DuckDB): key headroom of the integer keys.
KEY_HEADROOM_SQL = """
WITH m AS (
  SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, coalesce(max(invoice_id), 0) AS current_value FROM invoices
  UNION ALL SELECT 'trace_events', 'event_sequence', coalesce(max(event_sequence), 0) FROM trace_events
  UNION ALL SELECT 'error_events', 'event_id', coalesce(max(event_id), 0) FROM error_events
  UNION ALL SELECT 'backup_history', 'backup_set_id', coalesce(max(backup_set_id), 0) FROM backup_history
  UNION ALL SELECT 'index_catalog', 'object_id', coalesce(max(object_id), 0) FROM index_catalog
)
SELECT table_name, column_name, current_value, 9223372036854775807 AS type_limit,
  CAST(((2 * current_value::HUGEINT * 10000 + 9223372036854775807) // (2 * 9223372036854775807::HUGEINT)) * 0.01 AS DECIMAL(5,2)) AS percent_used
FROM m
"""

# Reference SQL (DuckDB): stored invoice row sizes.
ROW_SIZE_PROFILE_SQL = """
WITH s AS (
  SELECT coalesce(8 * (invoice_id IS NOT NULL)::INT, 0) + (invoice_id IS NULL)::INT
    + CASE WHEN invoice_date IS NULL THEN 1 ELSE 8 END
    + coalesce(octet_length(encode(invoice_month)), 1)
    + coalesce(octet_length(encode(invoice_data)), 1)
    + CASE WHEN customer_id IS NULL THEN 1 ELSE 8 END
    + CASE WHEN amount IS NULL THEN 1 ELSE 8 END
    + coalesce(octet_length(encode(status)), 1)
    + CASE WHEN updated_at IS NULL THEN 1 ELSE 8 END AS b
  FROM invoices
)
SELECT count(*) AS rows, CAST(min(b) AS BIGINT) AS min_bytes, avg(b) AS avg_bytes, CAST(max(b) AS BIGINT) AS max_bytes FROM s
"""
