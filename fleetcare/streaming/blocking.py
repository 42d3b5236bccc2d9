"""Sustained blocking: alert when consecutive request samples of a server all show blocking."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.session import new_work_dir
from fleetcare.streaming.common import append, export_glob, export_stream, run_to_end, timed, wall_clock

ALERTS = "server_id BIGINT, first_sample_seq BIGINT, last_sample_seq BIGINT, alert_us BIGINT"
ALERT_LOG = "server_id BIGINT, first_sample_seq BIGINT, last_sample_seq BIGINT, alert_time TIMESTAMP_NTZ"
ALERT_COLS = ["server_id", "first_sample_seq", "last_sample_seq", "alert_time"]
# The samples that still count: number, whether it shows blocking, whether on a secondary replica, and its latest time.
STATE = "newest BIGINT, seqs ARRAY<BIGINT>, blocked ARRAY<BOOLEAN>, secondary ARRAY<BOOLEAN>, us ARRAY<BIGINT>, judged ARRAY<BOOLEAN>"


def _watch(samples: int, overlap_us: int):
    """State step per server: samples that the watermark has passed are final, and runs of final blocked ones alert once."""
    import pandas as pd

    def step(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        newest, *held = state.get if state.exists else (-1, *[[]] * 5)
        seen = {s: list(values) for s, *values in zip(*held)}
        for frame in frames:
            per_sample = frame.groupby("sample_seq").agg({"blocked": "max", "secondary": "max", "us": "max"})
            for s, blocked, secondary, us in per_sample.itertuples(name=None):
                b, x, t, _ = seen.get(s, (False, False, us, False))
                seen[s] = [b or bool(blocked), x or bool(secondary), max(t, us), False]
        watermark = state.getCurrentWatermarkMs() * 1000
        final = [s for s, v in seen.items() if not v[3] and v[2] <= watermark]
        for s in final:
            seen[s][3] = True
        newest = max([newest, *final])
        counts = {s for s, v in seen.items() if v[3] and v[0] and not v[1]}
        starts = sorted({start for s in final for start in range(s - samples + 1, s + 1) if counts.issuperset(range(start, start + samples))})
        alerts = [(key[0], start, start + samples - 1, seen[start + samples - 1][2]) for start in starts]
        seen = {s: v for s, v in seen.items() if not v[3] or s in counts and (s > newest - samples or v[2] > watermark - overlap_us)}
        waiting = [v[2] for v in seen.values() if not v[3]]
        state.update((newest, list(seen), *(map(list, zip(*seen.values())) if seen else [[]] * 4)))
        if waiting:
            state.setTimeoutTimestamp(max(min(waiting) // 1000, watermark // 1000 + 1))
        yield pd.DataFrame(alerts, columns=["server_id", "first_sample_seq", "last_sample_seq", "alert_us"])

    return step


def sustained_blocking(requests: DataFrame, clock: str, samples: int = 4, lateness: str = "2 days", overlap_s: int = 86_400) -> DataFrame:
    """Alerts of a stream of request samples: `ALERT_COLS`, each one final when it comes.

    An alert says that `samples` samples with consecutive numbers each show a blocked
    request and none comes from a secondary replica; five in a row give two alerts. Rows
    may come in any order within `lateness`. A sample is final once the watermark has passed
    it, so alerts are never withdrawn; later rows are left out.

    The state of a server holds samples that are not final, its newest ones, which the next
    sampling may continue after any pause, and blocked ones of the last `overlap_s` seconds,
    as samplings that overlap in time may fill a gap in the numbers. `clock` is a folder of
    times that moves quiet streams on, see `timed`.
    """
    rows = timed(requests, "captured_at", clock, lateness).select(
        "server_id", "sample_seq", (F.col("blocking_session_id") != 0).alias("blocked"),
        F.coalesce(F.col("replica_role") == 2, F.lit(False)).alias("secondary"), F.unix_micros("event_ts").alias("us"), "event_ts")
    alerts = rows.where("server_id IS NOT NULL OR event_ts IS NULL").groupBy("server_id").applyInPandasWithState(
        _watch(samples, overlap_s * 1_000_000), ALERTS, STATE, "append", "EventTimeTimeout")
    return alerts.withColumn("alert_time", wall_clock(F.timestamp_micros("alert_us"))).select(*ALERT_COLS)


def sustained_blocking_job(spark: SparkSession, root: str) -> DataFrame:
    """Every alert over the exported request samples."""
    work = new_work_dir(spark, "sustained_blocking")
    requests = export_stream(spark, export_glob(root, "request_samples"), "request_samples")
    run_to_end(lambda: append(sustained_blocking(requests, f"{work}/clock"), work), spark, f"{work}/clock")
    return spark.read.parquet(f"{work}/log")


# Reference SQL (DuckDB): runs of four blocked primary samples.
SUSTAINED_BLOCKING_SQL = """
WITH s AS (
  SELECT server_id, sample_seq, bool_or(blocking_session_id <> 0) AS b, bool_or(coalesce(replica_role = 2, false)) AS sec,
    max(captured_at) AS t
  FROM request_samples GROUP BY ALL
), k AS (SELECT server_id, sample_seq, b AND NOT sec AS blocked, t FROM s)
SELECT a.server_id, a.sample_seq AS first_sample_seq, a.sample_seq + 3 AS last_sample_seq, d.t AS alert_time
FROM k a
JOIN k b ON b.server_id = a.server_id AND b.sample_seq = a.sample_seq + 1
JOIN k c ON c.server_id = a.server_id AND c.sample_seq = a.sample_seq + 2
JOIN k d ON d.server_id = a.server_id AND d.sample_seq = a.sample_seq + 3
WHERE a.blocked AND b.blocked AND c.blocked AND d.blocked
"""
