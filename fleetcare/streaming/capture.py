"""Capture chosen statement events and columns from the trace stream to rolling files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.session import new_work_dir
from fleetcare.streaming.common import event_time, export_glob, export_stream, run_available

CAPTURE_COLUMNS = ("event_sequence", "server_id", "event_class", "database_id", "text_data", "application_name",
                   "login_name", "start_time", "duration", "reads", "cpu")
STATEMENT_KINDS = (10, 12, 41, 45)


def capture_filter(events: DataFrame, kinds: Iterable[int] = STATEMENT_KINDS, columns: Iterable[str] = CAPTURE_COLUMNS,
                   database_id: int | None = None, text_like: str | None = None,
                   exclude_app: str | None = None, dedupe_within: str | None = None,
                   text_contains: str | None = None) -> DataFrame:
    """Chosen event kinds and columns, filtered by database, case-insensitive
    text match (a LIKE pattern, or a literal substring with `text_contains`)
    and an excluded application (a NULL application is kept).

    Each event is kept once. In a stream the seen event ids are checkpointed
    state; by default it is kept forever, so repeats that arrive much later
    are still dropped. `dedupe_within` (such as "3 days") bounds that state
    to repeats exported within that time of each other, by export time.
    """
    df = events.filter(F.col("event_class").isin(list(kinds)) & F.col("text_data").isNotNull())
    if database_id is not None:
        df = df.filter(F.col("database_id") == database_id)
    if text_like is not None:
        df = df.filter(F.col("text_data").ilike(text_like))
    if text_contains is not None:
        df = df.filter(F.lower("text_data").contains(text_contains.lower()))
    if exclude_app is not None:
        df = df.filter(F.col("application_name").isNull() | (F.col("application_name") != exclude_app))
    if dedupe_within and df.isStreaming:
        return df.withColumn("_loaded", event_time("loaded_at")).withWatermark("_loaded", dedupe_within) \
            .dropDuplicatesWithinWatermark(["event_sequence"]).select(*columns)
    return df.select(*columns).dropDuplicates(["event_sequence"])


def capture_events(events: DataFrame, target: str, checkpoint: str, trigger: str | None = "30 seconds", **filters):
    """Start the capture stream: Parquet files under `target`, flushed every
    `trigger` interval (None runs what is available now and stops). The file
    sink and its checkpoint make restarts lose nothing and repeat nothing."""
    out = capture_filter(events, **filters).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    out = out.trigger(processingTime=trigger) if trigger else out.trigger(availableNow=True)
    return out.start(target)


def capture_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Capture order-table statements, except health probes, from the trace export."""
    work = new_work_dir(spark, "capture")
    q = capture_events(export_stream(spark, export_glob(root, "trace_events"), "trace_events"), f"{work}/out",
                       f"{work}/checkpoint", trigger=None, text_contains="dbo.orders", exclude_app="HealthProbe")
    run_available(q)
    return spark.read.parquet(f"{work}/out")


# Reference SQL (DuckDB): captured statement events.
CAPTURE_EVENTS_SQL = """
SELECT DISTINCT event_sequence, server_id, event_class, database_id, text_data, application_name, login_name,
  start_time, duration, reads, cpu
FROM trace_events
WHERE event_class IN (10, 12, 41, 45) AND contains(lower(text_data), 'dbo.orders')
  AND (application_name IS NULL OR application_name <> 'HealthProbe')
"""
