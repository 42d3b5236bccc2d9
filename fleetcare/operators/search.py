"""Search the text of cached routines (procedures, triggers, views) across the fleet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.sources.tables import read_table

# Cached object types whose text belongs to a stored routine rather than an ad hoc batch.
ROUTINE_TYPES = ("Proc", "Trigger", "View")


def search_definitions(plans: DataFrame, pattern: str, types: Iterable[str] = ROUTINE_TYPES) -> DataFrame:
    """Distinct routines whose cached source text matches `pattern` ignoring case.

    A routine is identified by server, database, object type and its SQL
    handle; several cached plans of one routine give one row.
    """
    return plans.filter(F.col("objtype").isin(list(types)) & F.col("query_text").ilike(pattern)).select(
        "server_id", "database_id", "objtype", "sql_handle", "query_text"
    ).distinct()


def search_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Routines that touch the ledger table."""
    return search_definitions(read_table(spark, root, "plan_cache"), "%dbo.ledgerentry%")


# Reference SQL (DuckDB): routines whose text mentions the ledger table.
SEARCH_DEFINITIONS_SQL = """
SELECT DISTINCT server_id, database_id, objtype, sql_handle, query_text FROM plan_cache
WHERE objtype IN ('Proc', 'Trigger', 'View') AND query_text ILIKE '%dbo.ledgerentry%'
"""
