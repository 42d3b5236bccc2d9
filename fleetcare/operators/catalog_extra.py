"""Catalog audits over host views: statistics, foreign keys, missing indexes, index usage.

Each function documents the input it expects as a DDL schema constant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.operators.indexes import OBJECT, index_rows
from fleetcare.sources.tables import read_items, read_table

# Column statistics per table: one row per statistic.
STATISTICS_SCHEMA = ("server_id BIGINT, database_id INT, object_id BIGINT, stats_id INT, name STRING, "
                     "rows BIGINT, modification_counter BIGINT, last_updated TIMESTAMP_NTZ")
# Declared foreign-key columns of the referencing tables.
FK_COLUMNS_SCHEMA = ("server_id BIGINT, database_id INT, fk_id BIGINT, fk_name STRING, parent_object_id BIGINT, "
                     "referenced_object_id BIGINT, constraint_column_id INT, column_name STRING")
# Missing-index suggestions with their usage statistics.
MISSING_INDEX_SCHEMA = ("server_id BIGINT, database_id INT, object_id BIGINT, equality_columns STRING, "
                        "inequality_columns STRING, included_columns STRING, avg_total_user_cost DOUBLE, "
                        "avg_user_impact DOUBLE, user_seeks BIGINT, user_scans BIGINT")


def _user_tables(catalog: DataFrame) -> DataFrame:
    return catalog.filter((F.col("object_type") == "U") & ~F.col("is_ms_shipped"))


def stale_statistics(stats: DataFrame, catalog: DataFrame, min_rows: int = 500, ratio: float = 0.2,
                     slack: int = 500) -> DataFrame:
    """User tables whose statistics saw more modifications than a size-based threshold.

    Per table the largest row count and the largest modification count are
    taken independently (NULL counts as 0); a table is stale when rows exceed
    `min_rows` and modifications exceed ratio * rows + slack. The result adds
    the storage kind, index, column and statistic counts, and the number of
    stale tables in the same database. Counts are aggregated before any join.
    """
    per_table = stats.groupBy(*OBJECT).agg(
        F.coalesce(F.max("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("modification_counter"), F.lit(0)).alias("modifications"),
        F.count(F.lit(1)).alias("statistics"),
    )
    tables = _user_tables(catalog).groupBy(*OBJECT).agg(
        F.min("schema_name").alias("schema_name"), F.min("object_name").alias("object_name"),
        F.when(F.max(F.col("index_id") == 1), F.lit("clustered")).otherwise(F.lit("heap")).alias("storage"),
        F.count_distinct(F.when(F.col("index_id") > 0, F.col("index_id"))).alias("indexes"),
        F.count_distinct("column_name").alias("columns"),
    )
    stale = per_table.join(tables, OBJECT).filter(
        (F.col("rows") > min_rows) & (F.col("modifications") > F.col("rows") * ratio + slack))
    per_db = Window.partitionBy("server_id", "database_id")
    return stale.withColumn("stale_in_database", F.count(F.lit(1)).over(per_db))


def unindexed_foreign_keys(fk_columns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Foreign keys between user tables whose columns, in declared order, lead no index of
    the referencing table. Any index with id above 0 counts, filtered or disabled.

    Index keys are expanded to their leading prefixes (at most their key count)
    and matched to the key's column list by an exact equi-join and anti-join.
    """
    fks = fk_columns.groupBy("server_id", "database_id", "fk_id", "fk_name", F.col("parent_object_id").alias("object_id"), "referenced_object_id").agg(
        F.array_sort(F.collect_list(F.struct("constraint_column_id", "column_name"))).alias("cols")
    ).withColumn("columns", F.col("cols.column_name")).drop("cols")
    idx = index_rows(catalog).filter(F.col("index_id") > 0).select(*OBJECT, F.col("key_cols.column_name").alias("keys"))
    prefixes = idx.filter(F.size("keys") > 0).select(
        *OBJECT, F.explode(F.sequence(F.lit(1), F.size("keys"))).alias("n"), "keys"
    ).select(*OBJECT, F.slice("keys", 1, F.col("n")).alias("columns")).distinct()
    user = _user_tables(catalog).select(*OBJECT).distinct()
    between = fks.join(user, OBJECT, "left_semi").join(
        user.withColumnRenamed("object_id", "referenced_object_id"), ["server_id", "database_id", "referenced_object_id"], "left_semi")
    return between.join(prefixes, [*OBJECT, "columns"], "left_anti").select("server_id", "database_id", "fk_id", "fk_name", "object_id", "columns")


def rank_missing_indexes(missing: DataFrame, min_score: float = 10, min_uses: int = 1000) -> DataFrame:
    """Missing-index suggestions ranked by cost * impact * (seeks + scans).

    The score is kept as decimal(28,1); suggestions whose rounded score is over
    `min_score` and whose uses exceed `min_uses` are listed, dearest first by
    the unrounded score.
    """
    uses = F.col("user_seeks") + F.col("user_scans")
    raw = F.col("avg_total_user_cost") * F.col("avg_user_impact") * uses
    return missing.withColumn("uses", uses).withColumn("raw_score", raw).withColumn(
        "score", F.col("raw_score").cast("decimal(28,1)")
    ).filter((F.col("score") > min_score) & (F.col("uses") > min_uses)).orderBy(F.desc("raw_score")).drop("raw_score")


def index_usage(tables: DataFrame, types: Iterable[int] = (1,), min_mb: int = 1000) -> DataFrame:
    """Allocation units over `min_mb` megabytes of indexes of the given types, with filegroup, rows, size and use.

    Use means the user and system seeks, scans, lookups and updates since the last restart,
    each with its last time. It is found within the table's own row. An index that was not
    used has no entry there; it is listed with zeros, since large unused indexes matter most.
    """
    counters = [f"{who}_{kind}" for who in ("user", "system") for kind in ("seek", "scan", "lookup", "update")]
    units = tables.select(*OBJECT, "object_name", "index_usage", F.explode("allocation_units").alias("unit")).withColumn(
        "size_mb", int_div(F.col("unit.total_pages") * 8, 1024)).where(F.col("unit.index_type").isin(list(types)) & (F.col("size_mb") > min_mb))
    use = F.get(F.filter("index_usage", lambda u: u["index_id"] == F.col("unit.index_id")), F.lit(0))
    return units.withColumn("use", use).select(
        *OBJECT, "object_name", "unit.allocation_unit_id", "unit.index_id", "unit.index_name", "unit.filegroup_name", F.col("unit.row_count").alias("rows"), "size_mb",
        *(c for name in counters for c in (F.coalesce(f"use.{name}s", F.lit(0)).alias(f"{name}s"), F.col(f"use.last_{name}").alias(f"last_{name}"))))


def stale_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables of the fleet with stale statistics."""
    return stale_statistics(read_items(spark, root, "table_reports", "statistics", OBJECT), read_table(spark, root, "index_catalog"))


def unindexed_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys of the fleet that no index supports."""
    columns = read_items(spark, root, "table_reports", "foreign_key_columns", OBJECT).withColumnRenamed("object_id", "parent_object_id")
    return unindexed_foreign_keys(columns, read_table(spark, root, "index_catalog"))


def index_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Use of the large clustered indexes of the fleet."""
    return index_usage(read_table(spark, root, "table_reports"))


def rank_missing_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    """Indexes that the optimizers of the fleet missed most."""
    return rank_missing_indexes(read_items(spark, root, "table_reports", "missing_indexes", OBJECT))
