"""Running counts over event streams: page-split histogram and hourly error summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators.xevents import PAGE_SPLIT
from fleetcare.session import new_work_dir
from fleetcare.sources.events import event_element, iso_utc, parse_events
from fleetcare.streaming.common import (
    KeyedSnapshotSink, event_time, export_glob, export_stream, run_available, wall_clock,
)

HISTOGRAM_KEY = ["server_id", "database_id"]
HOURLY_KEY = ["server_id", "window_start", "message_id"]


def page_split_counts(events: DataFrame, dedupe_within: str | None = None,
                      by: tuple[str, ...] = tuple(HISTOGRAM_KEY), database_id: int | None = None,
                      window: str | None = None, lateness: str = "1 hour") -> DataFrame:
    """Running count of page splits per server and database.

    Rows equal in all columns count once: the stream keeps the place and payload hash
    of every page split as checkpointed de-duplication state, so a repeat arriving later, even after a
    restart, is not counted again. Late rows count like any other. By default
    that state is kept forever; `dedupe_within` bounds it to repeats within
    that time of the event, by event time. `by` picks the key, for instance
    ("server_id", "alloc_unit_id") with `database_id` set to one database.
    With `window` (such as "1 hour") counts are per tumbling event-time window
    and a window's state is dropped once the watermark, `lateness` behind the
    newest event, passes its end.
    """
    splits = events.filter(F.col("object_name") == "transaction_log")
    if dedupe_within and events.isStreaming:
        stamp = iso_utc(event_element()["_timestamp"])
        timed = splits.withColumn("_stamp", stamp).withColumn("_t", event_time("_stamp"))
        once = timed.withWatermark("_t", dedupe_within).dropDuplicatesWithinWatermark(list(events.columns))
        splits = once.drop("_t", "_stamp")
    parsed = parse_events(splits).filter(F.col("well_formed") & (F.col("operation") == PAGE_SPLIT))
    if not (dedupe_within and events.isStreaming):
        parsed = parsed.dropDuplicates(["server_id", "file_name", "file_offset", "payload_hash"])
    if database_id is not None:
        parsed = parsed.filter(F.col("database_id") == database_id)
    if window is None:
        return parsed.groupBy(*by).agg(F.count(F.lit(1)).alias("page_splits"))
    timed = parsed.withColumn("_t", event_time("event_time"))
    if parsed.isStreaming:
        timed = timed.withWatermark("_t", lateness)
    return timed.groupBy(*by, F.window("_t", window).alias("w")).agg(F.count(F.lit(1)).alias("page_splits")).select(
        *by, wall_clock(F.col("w.start")).alias("window_start"), "page_splits")


def hourly_errors(errors: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Events per server, hour of `ts` and message, with the highest severity.

    Repeated event ids count once. Rows later than `lateness` behind the
    newest event time are dropped, which bounds the state kept per window.
    """
    t = errors.withColumn("event_ts", event_time("ts"))
    if errors.isStreaming:
        t = t.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    else:
        t = t.dropDuplicates(["event_id"])
    return t.groupBy("server_id", F.window("event_ts", "1 hour").alias("w"), "message_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("severity").alias("max_severity")
    ).select("server_id", wall_clock(F.col("w.start")).alias("window_start"), "message_id", "events", "max_severity")


def run_keyed(df: DataFrame, path: str, keys: list[str], trigger: str | None = None) -> KeyedSnapshotSink:
    """Run an aggregate stream into a keyed snapshot sink under `path`."""
    sink = KeyedSnapshotSink(f"{path}/result", keys)
    w = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{path}/checkpoint")
    q = (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()
    if not trigger:
        run_available(q)
    return sink


def event_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "page_split_histogram")
    counts = page_split_counts(export_stream(spark, export_glob(root, "xe_events"), "xe_events"))
    return run_keyed(counts, work, HISTOGRAM_KEY).read(spark, [*HISTOGRAM_KEY, "page_splits"])


def error_summary_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "hourly_errors")
    hourly = hourly_errors(export_stream(spark, export_glob(root, "error_events"), "error_events"))
    return run_keyed(hourly, work, HOURLY_KEY).read(spark, [*HOURLY_KEY, "events", "max_severity"])


# Reference SQL (DuckDB): hourly error counts.
ERROR_SUMMARY_HOURLY_SQL = """
SELECT server_id, date_trunc('hour', ts) AS window_start, message_id, count(*) AS events, max(severity) AS max_severity
FROM (SELECT DISTINCT ON (event_id) * FROM error_events) GROUP BY ALL
"""
