"""Read one per-database catalog relation across the whole fleet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.sources.tables import SCHEMAS, read_table, table_path

def scope_filter(scope: str) -> Column:
    """Eligibility of an inventory row under a read scope.

    `user`: online user databases (ids above 4, which are the system ones);
    `online_non_distributor`: online databases that are not replication
    distributors; `online_not_tempdb`: online databases other than tempdb (id 2).
    """
    online = F.col("state_desc") == "ONLINE"
    if scope == "user":
        return online & (F.col("database_id") > 4)
    if scope == "online_non_distributor":
        return online & ~F.col("is_distributor")
    if scope == "online_not_tempdb":
        return online & (F.col("database_id") != 2)
    raise ValueError(f"unknown scope {scope!r}")


def read_fleet(spark: SparkSession, paths: str | Iterable[str], table: str, databases: DataFrame,
               scope: str = "user", fmt: str = "parquet") -> DataFrame:
    """Rows of `table` from every eligible database of the fleet.

    `paths` may list exports from several host versions; each is read with the
    declared schema (absent optional columns come back NULL) and they are
    unioned by name. A left-semi join to the eligible (server_id, database_id)
    keys keeps each row at most once, however often a database is inventoried.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = [spark.read.schema(SCHEMAS[table]).format(fmt).load(p) for p in paths]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p, allowMissingColumns=True)
    eligible = databases.filter(scope_filter(scope)).select("server_id", "database_id")
    return df.join(eligible, ["server_id", "database_id"], "left_semi")


def read_fleet_job(spark: SparkSession, root: str) -> DataFrame:
    """Index catalog rows of the fleet's online user databases."""
    return read_fleet(spark, table_path(root, "index_catalog"), "index_catalog",
                      read_table(spark, root, "fleet_databases"))


# Reference SQL (DuckDB): catalog rows of eligible user databases.
READ_FLEET_SQL = """
SELECT c.* FROM index_catalog c
WHERE EXISTS (SELECT 1 FROM fleet_databases d WHERE d.server_id = c.server_id AND d.database_id = c.database_id
              AND d.database_id > 4 AND d.state_desc = 'ONLINE')
"""
