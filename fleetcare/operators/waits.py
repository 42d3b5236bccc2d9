"""Wait statistics: which waits dominate each server, and what accrued between snapshots."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.numeric import ratio_half_up
from fleetcare.sources.tables import read_table

# Idle and background wait types that say nothing about workload pressure.
BENIGN_WAITS = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "CHECKPOINT_QUEUE",
    "CHKPT", "CLR_AUTO_EVENT", "CXCONSUMER", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FT_IFTS_SCHEDULER_IDLE_WAIT", "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "LAZYWRITER_SLEEP", "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE", "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "REQUEST_FOR_DEADLOCK_SEARCH", "SLEEP_TASK", "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH", "WAITFOR", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

SNAPSHOT_KEY = ["server_id", "captured_at", "wait_type"]


def latest_snapshot(waits: DataFrame) -> DataFrame:
    """Each server's most recent wait snapshot, one row per wait type.

    The latest capture time is found by a grouped aggregate (one small row per
    server) and joined back, so no task ever holds a whole server's history.
    """
    latest = waits.groupBy("server_id").agg(F.max("captured_at").alias("captured_at"))
    return waits.join(latest, ["server_id", "captured_at"], "left_semi").dropDuplicates(SNAPSHOT_KEY)


def top_waits(waits: DataFrame, ignore: Iterable[str] = BENIGN_WAITS, threshold: int = 95) -> DataFrame:
    """Per server, the wait types that make up the first `threshold` percent of wait time.

    Types are ranked by wait time (ties by name); a type is kept while the share
    of the types ranked before it is still below the threshold. The running
    share is compared in whole numbers (100 * before < threshold * total), so the
    cut never depends on rounding.
    """
    snap = latest_snapshot(waits).filter(
        (F.col("waiting_tasks_count") > 0) & ~F.col("wait_type").isin(list(ignore))
    )
    per_server = Window.partitionBy("server_id")
    ranked = per_server.orderBy(F.desc("wait_time_ms"), F.asc("wait_type"))
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    ms, sig, n = F.col("wait_time_ms"), F.col("signal_wait_time_ms"), F.col("waiting_tasks_count")
    res = ms - sig
    return (
        snap.withColumn("total_ms", F.sum(ms).over(per_server))
        .withColumn("before_ms", F.coalesce(F.sum(ms).over(before), F.lit(0)))
        .filter(F.col("before_ms") * 100 < F.col("total_ms") * threshold)
        .select(
            "server_id",
            "wait_type",
            ratio_half_up(ms, 1000, 2, 16).alias("wait_s"),
            ratio_half_up(res, 1000, 2, 16).alias("resource_s"),
            ratio_half_up(sig, 1000, 2, 16).alias("signal_s"),
            n.alias("wait_count"),
            ratio_half_up(ms * 100, F.col("total_ms"), 2, 5).alias("percentage"),
            ratio_half_up(ms, n * 1000, 4, 16).alias("avg_wait_s"),
            ratio_half_up(res, n * 1000, 4, 16).alias("avg_res_s"),
            ratio_half_up(sig, n * 1000, 4, 16).alias("avg_sig_s"),
        )
    )


def wait_deltas(waits: DataFrame) -> DataFrame:
    """Wait time accrued between consecutive snapshots of each server and wait type.

    Counters are cumulative since the last restart; when any of them goes down
    the pair spans a restart and its deltas are NULL.
    """
    w = Window.partitionBy("server_id", "wait_type").orderBy("captured_at")
    cols = {"tasks_delta": "waiting_tasks_count", "wait_ms_delta": "wait_time_ms",
            "signal_ms_delta": "signal_wait_time_ms"}
    df = waits.dropDuplicates(SNAPSHOT_KEY).select(
        "server_id", "wait_type", "captured_at",
        F.lag("captured_at").over(w).alias("prev_captured_at"),
        *[F.col(c) for c in cols.values()],
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols.values()],
    ).filter(F.col("prev_captured_at").isNotNull())
    restarted = F.lit(False)
    for c in cols.values():
        restarted = restarted | (F.col(c) < F.col(f"prev_{c}"))
    return df.select(
        "server_id", "wait_type", "prev_captured_at", "captured_at",
        *[F.when(~restarted, F.col(c) - F.col(f"prev_{c}")).alias(name) for name, c in cols.items()],
    )


def top_waits_job(spark: SparkSession, root: str) -> DataFrame:
    """Top waits of every server's latest snapshot in the export at `root`."""
    return top_waits(read_table(spark, root, "wait_snapshots"))


def wait_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    """Wait deltas between consecutive snapshots in the export at `root`."""
    return wait_deltas(read_table(spark, root, "wait_snapshots"))


# Reference SQL (DuckDB) for the top-waits report, exact in integer arithmetic.
TOP_WAITS_SQL = """
WITH snap AS (
  SELECT DISTINCT w.* FROM wait_snapshots w
  JOIN (SELECT server_id, max(captured_at) m FROM wait_snapshots GROUP BY server_id) l
    ON w.server_id = l.server_id AND w.captured_at = l.m
  WHERE waiting_tasks_count > 0 AND wait_type NOT IN (
    'BROKER_EVENTHANDLER','BROKER_RECEIVE_WAITFOR','BROKER_TASK_STOP','CHECKPOINT_QUEUE',
    'CHKPT','CLR_AUTO_EVENT','CXCONSUMER','DIRTY_PAGE_POLL','DISPATCHER_QUEUE_SEMAPHORE',
    'EXECSYNC','FT_IFTS_SCHEDULER_IDLE_WAIT','HADR_FILESTREAM_IOMGR_IOCOMPLETION',
    'LAZYWRITER_SLEEP','LOGMGR_QUEUE','ONDEMAND_TASK_QUEUE','PWAIT_ALL_COMPONENTS_INITIALIZED',
    'REQUEST_FOR_DEADLOCK_SEARCH','SLEEP_TASK','SP_SERVER_DIAGNOSTICS_SLEEP',
    'SQLTRACE_BUFFER_FLUSH','WAITFOR','XE_DISPATCHER_WAIT','XE_TIMER_EVENT')
), r AS (
  SELECT *, sum(wait_time_ms) OVER (PARTITION BY server_id) AS total_ms,
    coalesce(sum(wait_time_ms) OVER (PARTITION BY server_id ORDER BY wait_time_ms DESC, wait_type
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_ms
  FROM snap
)
SELECT server_id, wait_type,
  CAST(((2 * wait_time_ms::HUGEINT * 100 + 1000) // 2000) * 0.01 AS DECIMAL(16,2)) AS wait_s,
  CAST(((2 * (wait_time_ms - signal_wait_time_ms)::HUGEINT * 100 + 1000) // 2000) * 0.01 AS DECIMAL(16,2)) AS resource_s,
  CAST(((2 * signal_wait_time_ms::HUGEINT * 100 + 1000) // 2000) * 0.01 AS DECIMAL(16,2)) AS signal_s,
  waiting_tasks_count AS wait_count,
  CAST(((2 * wait_time_ms::HUGEINT * 10000 + total_ms) // (2 * total_ms)) * 0.01 AS DECIMAL(5,2)) AS percentage,
  CAST(((2 * wait_time_ms::HUGEINT * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) * 0.0001 AS DECIMAL(16,4)) AS avg_wait_s,
  CAST(((2 * (wait_time_ms - signal_wait_time_ms)::HUGEINT * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) * 0.0001 AS DECIMAL(16,4)) AS avg_res_s,
  CAST(((2 * signal_wait_time_ms::HUGEINT * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) * 0.0001 AS DECIMAL(16,4)) AS avg_sig_s
FROM r WHERE before_ms * 100 < total_ms * 95
"""

# Reference SQL (DuckDB) for wait deltas between consecutive snapshots.
WAIT_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT * FROM wait_snapshots), l AS (
  SELECT server_id, wait_type, captured_at,
    lag(captured_at) OVER w AS prev_captured_at,
    waiting_tasks_count t, lag(waiting_tasks_count) OVER w pt,
    wait_time_ms m, lag(wait_time_ms) OVER w pm,
    signal_wait_time_ms s, lag(signal_wait_time_ms) OVER w ps
  FROM d WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at)
)
SELECT server_id, wait_type, prev_captured_at, captured_at,
  CASE WHEN t < pt OR m < pm OR s < ps THEN NULL ELSE t - pt END AS tasks_delta,
  CASE WHEN t < pt OR m < pm OR s < ps THEN NULL ELSE m - pm END AS wait_ms_delta,
  CASE WHEN t < pt OR m < pm OR s < ps THEN NULL ELSE s - ps END AS signal_ms_delta
FROM l WHERE prev_captured_at IS NOT NULL
"""
