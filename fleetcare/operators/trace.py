"""Reports over profiler trace rows: slow statements, summaries, percentiles, growth, load lag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.sources.tables import read_table

# Trace event classes of completed statements: RPC, batch, statement, procedure statement.
STATEMENT_CLASSES = (10, 12, 41, 45)
# Trace event classes of file auto-growth and their display names.
GROWTH_EVENT_NAMES = {92: "Data File Auto Grow", 93: "Log File Auto Grow"}


def distinct_events(trace: DataFrame) -> DataFrame:
    """One row per event_sequence; repeated export rows of an event are identical."""
    return trace.dropDuplicates(["event_sequence"])


def statements(trace: DataFrame, classes: Iterable[int] = STATEMENT_CLASSES) -> DataFrame:
    """Completed statement events, each once. The class filter runs before the
    de-duplicating shuffle so that only statement rows are exchanged."""
    return distinct_events(trace.filter(F.col("event_class").isin(list(classes))))


def slow_statements(trace: DataFrame, min_duration: int = 1_000_000, k: int | None = None) -> DataFrame:
    """Events that ran strictly longer than `min_duration` microseconds.

    Rows are ordered by duration, then reads, descending; `k` keeps only the
    slowest k (a top-k report), and the default keeps them all.
    """
    df = distinct_events(trace.filter(F.col("duration") > min_duration)).select(
        "event_sequence", "server_id", "event_class", "database_name", "login_name",
        "start_time", "duration", "reads", "cpu", "text_data",
    )
    ordered = df.orderBy(F.desc("duration"), F.desc("reads"), "event_sequence")
    return ordered.limit(k) if k is not None else ordered


def _int_avg(c: str) -> Column:
    return int_div(F.sum(c), F.count(c))


def trace_summary(trace: DataFrame, text_contains: str | None = "usp_getorder", by: Iterable[str] = ("server_id",),
                  text_like: str | None = None) -> DataFrame:
    """Minimum, integer average and maximum of duration, reads and CPU for
    events whose text contains `text_contains` ignoring case (taken literally,
    so `_` and `%` are plain characters), or matches the LIKE pattern
    `text_like` ignoring case, per group."""
    by = list(by)
    text = F.col("text_data")
    match = text.ilike(text_like) if text_like is not None else F.lower(text).contains(text_contains.lower())
    df = distinct_events(trace.filter(match))
    aggs = [F.count(F.lit(1)).alias("statements")]
    for c in ("duration", "reads", "cpu"):
        aggs += [F.min(c).alias(f"min_{c}"), _int_avg(c).alias(f"avg_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs)


def duration_percentiles(trace: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile duration per server and event class.

    `percentile_approx` keeps a mergeable sketch per group, so a server holding a
    large share of the rows is summarised map-side rather than in one task.
    Rank error is at most count / accuracy.
    """
    df = statements(trace.filter(F.col("duration").isNotNull()))
    p = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("server_id", "event_class").agg(
        F.count(F.lit(1)).alias("statements"), p.alias("p")
    ).select(
        "server_id", "event_class", "statements",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"),
    )


def growth_events(trace: DataFrame, event_names: dict[int, str] = GROWTH_EVENT_NAMES) -> DataFrame:
    """Data and log file auto-growth events, newest first."""
    name = F.element_at(F.create_map(*[F.lit(x) for kv in event_names.items() for x in kv]), F.col("event_class"))
    df = distinct_events(trace.filter(F.col("event_class").isin(list(event_names))))
    return df.select(
        "event_sequence", "server_id", name.alias("event_name"), "database_name", "file_name",
        "start_time", "end_time", int_div(F.col("duration"), 1000).alias("duration_ms"),
    ).orderBy(F.desc("start_time"), "event_sequence")


def workload_by_application(trace: DataFrame) -> DataFrame:
    """Daily statement count, duration, CPU and reads per server and application."""
    return statements(trace).groupBy(
        "server_id", "application_name", F.to_date("start_time").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum(int_div(F.col("duration"), 1000)).alias("duration_ms"),
        F.sum("cpu").alias("cpu_ms"),
        F.sum("reads").alias("reads"),
    )


def late_arrivals(trace: DataFrame, lateness_s: int = 3600) -> DataFrame:
    """Rows that reached the export more than `lateness_s` after the event ended,
    per server and day of start."""
    end = F.coalesce("end_time", "start_time")
    delay = F.timestamp_diff("SECOND", end, F.col("loaded_at"))
    late = F.col("loaded_at") > end + F.expr(f"INTERVAL {lateness_s} SECONDS")
    return distinct_events(trace).groupBy("server_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(delay).alias("max_delay_s"),
    )


def slow_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return slow_statements(read_table(spark, root, "trace_events"))


def trace_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return trace_summary(read_table(spark, root, "trace_events"))


def duration_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_percentiles(read_table(spark, root, "trace_events"))


def growth_events_job(spark: SparkSession, root: str) -> DataFrame:
    return growth_events(read_table(spark, root, "trace_events"))


def workload_by_application_job(spark: SparkSession, root: str) -> DataFrame:
    return workload_by_application(read_table(spark, root, "trace_events"))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table(spark, root, "trace_events"))


# Reference SQL (DuckDB): statements slower than one second.
SLOW_STATEMENTS_SQL = """
SELECT DISTINCT event_sequence, server_id, event_class, database_name, login_name, start_time,
  duration, reads, cpu, text_data
FROM trace_events WHERE duration > 1000000
"""

# Reference SQL (DuckDB): duration, reads and CPU summary of matching statements.
TRACE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM trace_events WHERE contains(lower(text_data), 'usp_getorder'))
SELECT server_id, count(*) AS statements,
  min(duration) AS min_duration, CAST(trunc(sum(duration) / count(duration)) AS BIGINT) AS avg_duration, max(duration) AS max_duration,
  min(reads) AS min_reads, CAST(trunc(sum(reads) / count(reads)) AS BIGINT) AS avg_reads, max(reads) AS max_reads,
  min(cpu) AS min_cpu, CAST(trunc(sum(cpu) / count(cpu)) AS BIGINT) AS avg_cpu, max(cpu) AS max_cpu
FROM d GROUP BY server_id
"""

# Reference SQL (DuckDB): file auto-growth events.
GROWTH_EVENTS_SQL = """
SELECT DISTINCT event_sequence, server_id,
  CASE event_class WHEN 92 THEN 'Data File Auto Grow' ELSE 'Log File Auto Grow' END AS event_name,
  database_name, file_name, start_time, end_time, CAST(trunc(duration / 1000) AS BIGINT) AS duration_ms
FROM trace_events WHERE event_class IN (92, 93)
"""

# Reference SQL (DuckDB): daily workload per server and application.
WORKLOAD_BY_APPLICATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM trace_events WHERE event_class IN (10, 12, 41, 45))
SELECT server_id, application_name, CAST(start_time AS DATE) AS day, count(*) AS statements,
  CAST(sum(trunc(duration / 1000)) AS BIGINT) AS duration_ms, CAST(sum(cpu) AS BIGINT) AS cpu_ms,
  CAST(sum(reads) AS BIGINT) AS reads
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB): rows loaded more than an hour after the event ended.
LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trace_events)
SELECT server_id, CAST(start_time AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at > coalesce(end_time, start_time) + INTERVAL 1 HOUR) AS late_rows,
  max(CAST(trunc((epoch_us(loaded_at) - epoch_us(coalesce(end_time, start_time))) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM d GROUP BY ALL
"""
