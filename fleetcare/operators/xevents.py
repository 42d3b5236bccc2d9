"""Reports over extended-event rows: statement events and page-split hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.sources.events import PARSED_EVENTS_SQL, distinct_parsed
from fleetcare.sources.tables import read_table

PAGE_SPLIT = 11


def statement_events(events: DataFrame, username: str | None = None, exclude_text: str | None = None) -> DataFrame:
    """Completed-statement events with time, user, full text, duration in ms and reads,
    oldest first. Optional filters keep one user and drop texts matching a pattern."""
    df = distinct_parsed(events.filter(F.col("object_name") != "transaction_log")).filter("well_formed")
    if username is not None:
        df = df.filter(F.col("username") == username)
    if exclude_text is not None:
        df = df.filter(~F.coalesce(F.col("sql_text").ilike(exclude_text), F.lit(False)))
    return df.select(
        "server_id", "event_time", "username", "sql_text",
        int_div(F.col("duration"), 1000).alias("duration_ms"), "logical_reads", "physical_reads",
    ).orderBy("event_time")


def page_splits(events: DataFrame) -> DataFrame:
    """Well-formed transaction-log events that record a page split, each row once."""
    parsed = distinct_parsed(events.filter(F.col("object_name") == "transaction_log"))
    return parsed.filter(F.col("well_formed") & (F.col("operation") == PAGE_SPLIT))


def database_names(databases: DataFrame) -> DataFrame:
    """(server_id, database_id, database_name), one row per database."""
    return databases.select("server_id", "database_id", F.col("name").alias("database_name")).dropDuplicates(
        ["server_id", "database_id"]
    )


def split_hotspots(events: DataFrame, databases: DataFrame) -> DataFrame:
    """Page splits per server, database and allocation unit, with database names.

    Splits are counted before the name lookup, so the join sees one row per
    group rather than one per event.
    """
    counts = page_splits(events).groupBy("server_id", "database_id", "alloc_unit_id").agg(
        F.count(F.lit(1)).alias("splits")
    )
    names = database_names(databases).withColumn("database_id", F.col("database_id").cast("bigint"))
    return counts.join(names, ["server_id", "database_id"], "left").select(
        "server_id", "database_id", "database_name", "alloc_unit_id", "splits"
    )


def statement_events_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_events(read_table(spark, root, "xe_events"))


def split_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return split_hotspots(read_table(spark, root, "xe_events"), read_table(spark, root, "fleet_databases"))


# Reference SQL (DuckDB): statement events from well-formed payloads.
STATEMENT_EVENTS_SQL = f"""
SELECT server_id, event_time, username, sql_text, CAST(trunc(duration / 1000) AS BIGINT) AS duration_ms,
  logical_reads, physical_reads
FROM ({PARSED_EVENTS_SQL}) p WHERE object_name <> 'transaction_log'
"""

# Reference SQL (DuckDB): page splits per database and allocation unit.
SPLIT_HOTSPOTS_SQL = f"""
WITH s AS (
  SELECT server_id, database_id, alloc_unit_id, count(*) AS splits
  FROM ({PARSED_EVENTS_SQL}) p WHERE object_name = 'transaction_log' AND operation = 11
  GROUP BY ALL
), n AS (SELECT DISTINCT server_id, database_id, name FROM fleet_databases)
SELECT s.server_id, s.database_id, n.name AS database_name, s.alloc_unit_id, s.splits
FROM s LEFT JOIN n ON s.server_id = n.server_id AND s.database_id = n.database_id
"""

# Reference SQL (DuckDB): page splits per server and database.
EVENT_HISTOGRAM_SQL = f"""
SELECT server_id, database_id, count(*) AS page_splits
FROM ({PARSED_EVENTS_SQL}) p WHERE object_name = 'transaction_log' AND operation = 11
GROUP BY ALL
"""
