"""Sampled active requests: activity listing, progress, and blocking chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.session import shared_dir
from fleetcare.sources.tables import read_table

SAMPLE = ["server_id", "sample_seq"]
DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS = 86_400_000, 3_600_000, 60_000, 1_000


def request_activity(requests: DataFrame) -> DataFrame:
    """Each sampled request with its session, blocker, waits, CPU, reads and text.
    Requests without statement text are dropped."""
    return requests.filter(F.col("sql_text").isNotNull()).select(
        "server_id", "sample_seq", "captured_at", "session_id", "request_id", "blocking_session_id",
        "status", "command", "wait_type", "wait_time", "cpu_time", "logical_reads",
        "total_elapsed_time", "host_name", "program_name", "login_name", "sql_text",
    )


def _split_ms(c: str, prefix: str) -> list:
    ms = F.col(c)
    return [
        int_div(ms, DAY_MS).alias(f"{prefix}_days"),
        int_div(ms % DAY_MS, HOUR_MS).alias(f"{prefix}_hours"),
        int_div(ms % HOUR_MS, MINUTE_MS).alias(f"{prefix}_minutes"),
        int_div(ms % MINUTE_MS, SECOND_MS).alias(f"{prefix}_seconds"),
    ]


def request_progress(requests: DataFrame, only_reporting: bool = False) -> DataFrame:
    """Percent complete with remaining and elapsed time split into days, hours,
    minutes and seconds. `only_reporting` keeps requests that
    report progress (percent_complete > 0)."""
    df = requests.filter(F.col("percent_complete") > 0) if only_reporting else requests
    return df.select(
        "server_id", "sample_seq", "session_id", "request_id", "command", "captured_at", "percent_complete",
        *_split_ms("estimated_completion_time", "remaining"), *_split_ms("total_elapsed_time", "elapsed"),
    )


def head_blockers(requests: DataFrame) -> DataFrame:
    """Per sample, the sessions at the head of blocking chains and how many
    sessions they block directly or indirectly, at any depth.

    Every session points at its blockers. Each round replaces a pointer by the
    pointers of the session it leads to, so its reach doubles, until it ends at a
    session that nothing blocks. The rounds needed follow from the largest number
    of blocked sessions in one sample. Each round is checkpointed to the shared
    folder. Sessions that are only in cycles have no head.
    """
    shared_dir(requests.sparkSession)
    edges = requests.filter(F.col("blocking_session_id") != 0).select(
        *SAMPLE, "session_id", F.col("blocking_session_id").alias("blocker")
    ).distinct().checkpoint()
    blocked = edges.select(*SAMPLE, F.col("session_id").alias("blocker"), F.lit(False).alias("is_head")).distinct()
    pointers = edges.join(blocked, [*SAMPLE, "blocker"], "left").select(
        *SAMPLE, "session_id", "blocker", F.coalesce("is_head", F.lit(True)).alias("is_head"))
    longest = edges.groupBy(*SAMPLE).agg(F.count_distinct("session_id").alias("n")).agg(F.max("n")).first()[0] or 0
    for _ in range(longest.bit_length()):
        onward = pointers.select(*SAMPLE, F.col("session_id").alias("via"), "blocker", "is_head")
        further = pointers.filter(~F.col("is_head")).select(*SAMPLE, "session_id", F.col("blocker").alias("via")).join(
            onward, [*SAMPLE, "via"]).select(*SAMPLE, "session_id", "blocker", "is_head")
        pointers = pointers.filter("is_head").unionByName(further).distinct().checkpoint()
        if pointers.filter(~F.col("is_head")).isEmpty():
            break
    return pointers.filter("is_head").distinct().groupBy(*SAMPLE, F.col("blocker").alias("head_session_id")).agg(
        F.count(F.lit(1)).alias("blocked_sessions")
    )


def request_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return request_activity(read_table(spark, root, "request_samples"))


def request_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return request_progress(read_table(spark, root, "request_samples"))


def head_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    return head_blockers(read_table(spark, root, "request_samples"))


# Reference SQL (DuckDB): requests with statement text.
REQUEST_ACTIVITY_SQL = """
SELECT server_id, sample_seq, captured_at, session_id, request_id, blocking_session_id, status, command,
  wait_type, wait_time, cpu_time, logical_reads, total_elapsed_time, host_name, program_name, login_name, sql_text
FROM request_samples WHERE sql_text IS NOT NULL
"""

# Reference SQL (DuckDB): request progress split into time units.
REQUEST_PROGRESS_SQL = """
SELECT server_id, sample_seq, session_id, request_id, command, captured_at, percent_complete,
  estimated_completion_time // 86400000 AS remaining_days,
  (estimated_completion_time % 86400000) // 3600000 AS remaining_hours,
  (estimated_completion_time % 3600000) // 60000 AS remaining_minutes,
  (estimated_completion_time % 60000) // 1000 AS remaining_seconds,
  total_elapsed_time // 86400000 AS elapsed_days,
  (total_elapsed_time % 86400000) // 3600000 AS elapsed_hours,
  (total_elapsed_time % 3600000) // 60000 AS elapsed_minutes,
  (total_elapsed_time % 60000) // 1000 AS elapsed_seconds
FROM request_samples
"""

# Reference SQL (DuckDB): head blockers by recursive reachability per sample.
HEAD_BLOCKERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT server_id, sample_seq, session_id, blocking_session_id AS blocker
  FROM request_samples WHERE blocking_session_id <> 0
), h AS (
  SELECT DISTINCT server_id, sample_seq, blocker AS head FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.server_id = e.server_id AND b.sample_seq = e.sample_seq
                    AND b.session_id = e.blocker)
), r(server_id, sample_seq, head, session_id) AS (
  SELECT h.server_id, h.sample_seq, h.head, e.session_id FROM h
  JOIN e ON e.server_id = h.server_id AND e.sample_seq = h.sample_seq AND e.blocker = h.head
  UNION
  SELECT r.server_id, r.sample_seq, r.head, e.session_id FROM r
  JOIN e ON e.server_id = r.server_id AND e.sample_seq = r.sample_seq AND e.blocker = r.session_id
)
SELECT server_id, sample_seq, head AS head_session_id, count(DISTINCT session_id) AS blocked_sessions
FROM r GROUP BY ALL
"""
