"""Index catalog audits across the fleet.

The catalog has one row per index column; index and object facts repeat on
each of them. Every audit first folds the rows of one index into one row, then
works per index or per table. All keys carry server_id and database_id, since
object and index ids repeat across databases and servers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div, ratio_half_up
from fleetcare.sources.tables import read_table

OBJECT = ["server_id", "database_id", "object_id"]
INDEX = [*OBJECT, "index_id"]
# Index types left out of key-signature audits: XML, columnstore and spatial kinds.
SPECIAL_INDEX_TYPES = (3, 5, 6, 7)


def index_rows(catalog: DataFrame) -> DataFrame:
    """One row per index with its object facts, its ordered key columns and its
    declared included columns."""
    key_row = ~F.coalesce(F.col("is_included_column"), F.lit(False)) & (F.col("key_ordinal") > 0)
    return catalog.groupBy(*INDEX).agg(
        F.min("schema_name").alias("schema_name"),
        F.min("object_name").alias("object_name"),
        F.min("object_type").alias("object_type"),
        F.min("is_ms_shipped").alias("is_ms_shipped"),
        F.min("index_name").alias("index_name"),
        F.min("index_type").alias("index_type"),
        F.min("filter_definition").alias("filter_definition"),
        F.min("fill_factor").alias("fill_factor"),
        F.min("is_disabled").alias("is_disabled"),
        F.min("is_hypothetical").alias("is_hypothetical"),
        F.min("row_count").alias("row_count"),
        F.min("used_pages").alias("used_pages"),
        F.sum("max_length").alias("declared_bytes"),
        F.array_sort(F.collect_list(F.when(key_row, F.struct(
            "key_ordinal", "column_name", F.coalesce("is_descending_key", F.lit(False)).alias("desc")
        )))).alias("key_cols"),
        F.collect_set(F.when(F.col("is_included_column"), F.col("column_name"))).alias("included"),
    )


def index_signatures(catalog: DataFrame) -> DataFrame:
    """Per index on a user table: ordered keys with direction, included columns,
    filter ('' when none) and size in KB.

    A clustered index (id 1) includes every other known column of its table;
    any other index includes its declared columns minus the clustered keys.
    """
    idx = index_rows(catalog)
    known = catalog.filter(F.col("column_name").isNotNull()).groupBy(*OBJECT).agg(
        F.collect_set("column_name").alias("known_cols")
    )
    clustered = idx.filter(F.col("index_id") == 1).select(*OBJECT, F.col("key_cols.column_name").alias("clustered_keys"))
    kept = idx.filter(
        (F.col("index_id") > 0) & ~F.col("index_type").isin(list(SPECIAL_INDEX_TYPES))
        & (F.col("object_type") == "U") & ~F.col("is_ms_shipped")
    )
    keys = F.col("key_cols.column_name")
    includes = F.when(
        F.col("index_id") == 1, F.array_except(F.coalesce("known_cols", F.array().cast("array<string>")), keys)
    ).otherwise(F.array_except(F.col("included"), F.coalesce("clustered_keys", F.array().cast("array<string>"))))
    return kept.join(known, OBJECT, "left").join(clustered, OBJECT, "left").select(
        *OBJECT, "object_name", "index_id", "index_name",
        keys.alias("keys"), F.col("key_cols.desc").alias("key_desc"),
        F.array_sort(includes).alias("includes"),
        F.coalesce("filter_definition", F.lit("")).alias("filter"),
        (F.col("used_pages") * 8).alias("size_kb"),
    )


def duplicate_indexes(signatures: DataFrame) -> DataFrame:
    """Pairs (A, B) of indexes on one table, A.index_id < B.index_id, with equal
    keys, directions and filter, and equal includes or a clustered A.

    The pair join is an equi-join on the whole signature, so only true
    duplicates ever meet.
    """
    a = signatures.alias("a")
    b = signatures.alias("b")
    on = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*OBJECT, "keys", "key_desc", "filter")]
    cond = (F.col("a.index_id") < F.col("b.index_id")) & (
        (F.col("a.includes") == F.col("b.includes")) | (F.col("a.index_id") == 1)
    )
    return a.join(b, on).filter(cond).select(
        *[F.col(f"a.{c}").alias(c) for c in OBJECT], F.col("a.object_name").alias("object_name"),
        F.col("a.index_id").alias("index_id"), F.col("b.index_id").alias("duplicate_index_id"),
        F.col("a.index_name").alias("index_name"), F.col("b.index_name").alias("duplicate_index_name"),
        F.col("b.size_kb").alias("duplicate_size_kb"),
    )


def redundant_indexes(signatures: DataFrame) -> DataFrame:
    """Indexes B whose key names are a leading prefix of another index A's key
    names on the same table, with equal filters.

    Each A lists its key prefixes (at most its key count), and B joins on equal
    key names: an exact equi-join, so no table's indexes are paired blindly.
    Exact duplicates, and a clustered A with the same key names, are skipped.
    """
    a = signatures.select(
        *OBJECT, "filter", F.col("index_id").alias("covering_index_id"), F.col("keys").alias("covering_keys"),
        F.col("key_desc").alias("covering_desc"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("keys"), F.lit(1)))).alias("n"),
    ).filter(F.size("covering_keys") > 0).withColumn("prefix", F.slice("covering_keys", 1, F.col("n")))
    b = signatures.filter(F.size("keys") > 0).select(
        *OBJECT, "filter", F.col("index_id").alias("redundant_index_id"), F.col("keys").alias("prefix"),
        F.col("key_desc").alias("redundant_desc"),
    )
    same_names = F.size("prefix") == F.size("covering_keys")
    pairs = a.join(b, [*OBJECT, "filter", "prefix"]).filter(
        (F.col("redundant_index_id") != F.col("covering_index_id"))
        & ~(same_names & (F.col("redundant_desc") == F.col("covering_desc")))
        & ~(same_names & (F.col("covering_index_id") == 1))
    )
    return pairs.select(
        *OBJECT, "redundant_index_id", "covering_index_id",
        F.col("prefix").alias("redundant_keys"), "covering_keys",
    )


def heap_tables(catalog: DataFrame, indexed: bool | None = None) -> DataFrame:
    """User tables and views with a heap entry and no clustered index, with row
    count and number of other indexes (0 means no index at all). `indexed`
    True keeps heaps with some other index, False those with none."""
    objs = catalog.filter(F.col("object_type").isin("U", "V") & ~F.col("is_ms_shipped"))
    per_obj = objs.groupBy(*OBJECT).agg(
        F.min("schema_name").alias("schema_name"),
        F.min("object_name").alias("object_name"),
        F.min("object_type").alias("object_type"),
        F.max(F.when(F.col("index_id") == 0, F.col("row_count"))).alias("rows"),
        F.count_if(F.col("index_id") == 0).alias("heap_rows"),
        F.count_if(F.col("index_id") == 1).alias("clustered_rows"),
        F.count_distinct(F.when(F.col("index_id") > 0, F.col("index_id"))).alias("other_indexes"),
    )
    heaps = per_obj.filter((F.col("heap_rows") > 0) & (F.col("clustered_rows") == 0))
    if indexed is not None:
        heaps = heaps.filter((F.col("other_indexes") > 0) == F.lit(indexed))
    return heaps.select(*OBJECT, "schema_name", "object_name", "object_type", "rows", "other_indexes")


def inactive_indexes(catalog: DataFrame) -> DataFrame:
    """Disabled and hypothetical indexes on user objects."""
    idx = index_rows(catalog)
    return idx.filter(
        (F.col("index_id") > 0) & ~F.col("is_ms_shipped") & (F.col("is_disabled") | F.col("is_hypothetical"))
    ).select(*OBJECT, "object_name", "index_id", "index_name", "is_disabled", "is_hypothetical")


def wide_index_keys(catalog: DataFrame, limit: int = 900) -> DataFrame:
    """Clustered and nonclustered indexes on tables and views whose declared
    column widths, included columns too, sum to more than `limit` bytes."""
    idx = index_rows(catalog.filter(F.col("index_type").isin(1, 2) & F.col("object_type").isin("U", "V")))
    return idx.filter(F.col("declared_bytes") > limit).select(
        *OBJECT, "object_name", "index_id", "index_name", F.col("declared_bytes").alias("key_bytes")
    )


def _distinct_indexes(catalog: DataFrame) -> DataFrame:
    return catalog.select(*INDEX, "fill_factor", "used_pages").dropDuplicates(INDEX)


def fill_factor_savings(catalog: DataFrame) -> DataFrame:
    """Per index with a fill factor and pages: size in MB and the megabytes a
    full fill factor would save, mb - mb * fill / 100 at 2 decimals."""
    idx = _distinct_indexes(catalog).filter((F.col("fill_factor") > 0) & (F.col("used_pages") > 0))
    mb = int_div(F.col("used_pages") * 8, 1024)
    return idx.select(*INDEX, "fill_factor", mb.alias("mb")).select(
        *INDEX, "fill_factor", "mb", ratio_half_up(F.col("mb") * (100 - F.col("fill_factor")), 100, 2, 18).alias("saving_mb")
    )


def fill_factor_savings_by_database(catalog: DataFrame) -> DataFrame:
    """Total fill-factor saving per database, NULL when no index qualifies."""
    per_index = fill_factor_savings(catalog).groupBy("server_id", "database_id").agg(
        F.count(F.lit(1)).alias("indexes"), F.sum("saving_mb").cast("decimal(28,2)").alias("saving_mb")
    )
    dbs = catalog.select("server_id", "database_id").distinct()
    return dbs.join(per_index, ["server_id", "database_id"], "left").select(
        "server_id", "database_id", F.coalesce("indexes", F.lit(0)).alias("indexes"), "saving_mb"
    )


def fill_factor_histogram(catalog: DataFrame) -> DataFrame:
    """Number of indexes per fill factor in each database (no heaps, no system objects)."""
    idx = _distinct_indexes(catalog.filter((F.col("index_id") > 0) & (F.col("object_id") > 100)))
    return idx.groupBy("server_id", "database_id", "fill_factor").agg(F.count(F.lit(1)).alias("indexes"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_catalog")


def index_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    return index_signatures(_catalog(spark, root))


def duplicate_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_indexes(index_signatures(_catalog(spark, root)))


def redundant_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    return redundant_indexes(index_signatures(_catalog(spark, root)))


def heap_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return heap_tables(_catalog(spark, root))


def inactive_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    return inactive_indexes(_catalog(spark, root))


def wide_index_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_index_keys(_catalog(spark, root))


def fill_factor_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_factor_savings(_catalog(spark, root))


def fill_factor_savings_by_database_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_factor_savings_by_database(_catalog(spark, root))


def fill_factor_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_factor_histogram(_catalog(spark, root))


# Reference SQL (DuckDB): index signatures.
INDEX_SIGNATURES_SQL = """
WITH i AS (
  SELECT server_id, database_id, object_id, index_id, min(object_name) AS object_name,
    min(index_name) AS index_name, min(index_type) AS index_type, min(object_type) AS object_type,
    min(is_ms_shipped) AS is_ms_shipped, min(filter_definition) AS filter_definition,
    min(used_pages) AS used_pages,
    coalesce(list(column_name ORDER BY key_ordinal) FILTER (WHERE NOT coalesce(is_included_column, false) AND key_ordinal > 0), []) AS keys,
    coalesce(list(coalesce(is_descending_key, false) ORDER BY key_ordinal) FILTER (WHERE NOT coalesce(is_included_column, false) AND key_ordinal > 0), []) AS key_desc,
    coalesce(list(DISTINCT column_name) FILTER (WHERE is_included_column AND column_name IS NOT NULL), []) AS inc
  FROM index_catalog GROUP BY ALL
), k AS (
  SELECT server_id, database_id, object_id, list(DISTINCT column_name) AS known
  FROM index_catalog WHERE column_name IS NOT NULL GROUP BY ALL
)
SELECT i.server_id, i.database_id, i.object_id, i.object_name, i.index_id, i.index_name, i.keys, i.key_desc,
  list_sort(CASE WHEN i.index_id = 1 THEN list_filter(list_distinct(coalesce(k.known, [])), lambda x: NOT list_contains(i.keys, x))
       ELSE list_filter(list_distinct(i.inc), lambda x: NOT list_contains(coalesce(c.keys, []), x)) END) AS includes,
  coalesce(i.filter_definition, '') AS filter, i.used_pages * 8 AS size_kb
FROM i
LEFT JOIN k ON k.server_id = i.server_id AND k.database_id = i.database_id AND k.object_id = i.object_id
LEFT JOIN i c ON c.server_id = i.server_id AND c.database_id = i.database_id AND c.object_id = i.object_id AND c.index_id = 1
WHERE i.index_id > 0 AND i.index_type NOT IN (3, 5, 6, 7) AND i.object_type = 'U' AND NOT i.is_ms_shipped
"""

# Reference SQL (DuckDB): duplicate index pairs.
DUPLICATE_INDEXES_SQL = f"""
WITH s AS ({INDEX_SIGNATURES_SQL})
SELECT a.server_id, a.database_id, a.object_id, a.object_name, a.index_id, b.index_id AS duplicate_index_id,
  a.index_name, b.index_name AS duplicate_index_name, b.size_kb AS duplicate_size_kb
FROM s a JOIN s b ON a.server_id = b.server_id AND a.database_id = b.database_id AND a.object_id = b.object_id
  AND a.index_id < b.index_id AND a.keys = b.keys AND a.key_desc = b.key_desc AND a.filter = b.filter
  AND (a.includes = b.includes OR a.index_id = 1)
"""

# Reference SQL (DuckDB): redundant (prefix) index pairs.
REDUNDANT_INDEXES_SQL = f"""
WITH s AS ({INDEX_SIGNATURES_SQL})
SELECT a.server_id, a.database_id, a.object_id, b.index_id AS redundant_index_id, a.index_id AS covering_index_id,
  b.keys AS redundant_keys, a.keys AS covering_keys
FROM s a JOIN s b ON a.server_id = b.server_id AND a.database_id = b.database_id AND a.object_id = b.object_id
  AND a.index_id <> b.index_id AND a.filter = b.filter AND len(b.keys) > 0 AND len(b.keys) <= len(a.keys)
  AND a.keys[1:len(b.keys)] = b.keys
WHERE NOT (a.keys = b.keys AND a.key_desc = b.key_desc) AND NOT (a.index_id = 1 AND a.keys = b.keys)
"""

# Reference SQL (DuckDB): heaps.
HEAP_TABLES_SQL = """
SELECT server_id, database_id, object_id, min(schema_name) AS schema_name, min(object_name) AS object_name,
  min(object_type) AS object_type, max(row_count) FILTER (WHERE index_id = 0) AS rows,
  count(DISTINCT index_id) FILTER (WHERE index_id > 0) AS other_indexes
FROM index_catalog WHERE object_type IN ('U', 'V') AND NOT is_ms_shipped
GROUP BY server_id, database_id, object_id
HAVING count(*) FILTER (WHERE index_id = 0) > 0 AND count(*) FILTER (WHERE index_id = 1) = 0
"""

# Reference SQL (DuckDB): disabled and hypothetical indexes.
INACTIVE_INDEXES_SQL = """
SELECT DISTINCT server_id, database_id, object_id, object_name, index_id, index_name, is_disabled, is_hypothetical
FROM index_catalog WHERE index_id > 0 AND NOT is_ms_shipped AND (is_disabled OR is_hypothetical)
"""

# Reference SQL (DuckDB): indexes with wide declared keys.
WIDE_INDEX_KEYS_SQL = """
SELECT server_id, database_id, object_id, min(object_name) AS object_name, index_id,
  min(index_name) AS index_name, CAST(sum(max_length) AS BIGINT) AS key_bytes
FROM index_catalog WHERE index_type IN (1, 2) AND object_type IN ('U', 'V')
GROUP BY server_id, database_id, object_id, index_id HAVING sum(max_length) > 900
"""

# Reference SQL (DuckDB): fill-factor savings per index.
FILL_FACTOR_SAVINGS_SQL = """
WITH i AS (
  SELECT DISTINCT server_id, database_id, object_id, index_id, fill_factor, used_pages * 8 // 1024 AS mb
  FROM index_catalog WHERE fill_factor > 0 AND used_pages > 0
)
SELECT server_id, database_id, object_id, index_id, fill_factor, mb,
  CAST(((2 * mb * (100 - fill_factor) * 100 + 100) // 200) * 0.01 AS DECIMAL(18,2)) AS saving_mb
FROM i
"""

# Reference SQL (DuckDB): fill-factor savings per database.
FILL_FACTOR_SAVINGS_BY_DATABASE_SQL = f"""
WITH s AS ({FILL_FACTOR_SAVINGS_SQL})
SELECT d.server_id, d.database_id, count(s.index_id) AS indexes, CAST(sum(s.saving_mb) AS DECIMAL(28,2)) AS saving_mb
FROM (SELECT DISTINCT server_id, database_id FROM index_catalog) d
LEFT JOIN s ON s.server_id = d.server_id AND s.database_id = d.database_id
GROUP BY d.server_id, d.database_id
"""

# Reference SQL (DuckDB): fill-factor histogram.
FILL_FACTOR_HISTOGRAM_SQL = """
SELECT server_id, database_id, fill_factor, count(*) AS indexes
FROM (SELECT DISTINCT server_id, database_id, object_id, index_id, fill_factor FROM index_catalog
      WHERE index_id > 0 AND object_id > 100)
GROUP BY ALL
"""
