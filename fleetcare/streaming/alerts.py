"""Throttled alerts: route error events to rules that stay quiet for a cooldown after firing."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.session import new_work_dir
from fleetcare.streaming.common import append, export_glob, export_stream, run_to_end, timed, wall_clock

# Error numbers with a rule of their own; they win over the severity rules.
ERROR_RULES = (823, 824, 825)
# Severities with a rule each.
SEVERITY_RULES = tuple(range(16, 26))
FIRINGS = "server_id BIGINT, rule STRING, fired_us BIGINT, event_id BIGINT, message_id INT, severity INT, message STRING"
FIRING_LOG = "server_id BIGINT, rule STRING, fired_at TIMESTAMP_NTZ, event_id BIGINT, message_id INT, severity INT, message STRING"
FIRING_COLS = ["server_id", "rule", "fired_at", "event_id", "message_id", "severity", "message"]
# The last firing, and the events that late ones may still come before.
STATE = "last BIGINT, us ARRAY<BIGINT>, ids ARRAY<BIGINT>, numbers ARRAY<INT>, severities ARRAY<INT>, messages ARRAY<STRING>"


def rule_of() -> Column:
    """The one rule an event matches: its error number's rule, else its severity's; NULL if none."""
    return F.when(F.col("message_id").isin(list(ERROR_RULES)), F.concat(F.lit("Error "), F.col("message_id"))).when(
        F.col("severity").isin(list(SEVERITY_RULES)), F.concat(F.lit("Severity "), F.col("severity")))


def _fire(cooldown_us: int):
    """State step per (server, rule): events wait until the watermark has passed them, then fire or not in order of time and id."""
    import pandas as pd

    columns = ["us", "event_id", "message_id", "severity", "message"]

    def step(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, *held = state.get if state.exists else (None, *[[]] * len(columns))
        waiting = {event[1]: event for event in zip(*held)}
        for frame in frames:
            waiting.update((event[1], event) for event in frame[columns].itertuples(index=False, name=None))
        watermark = state.getCurrentWatermarkMs() * 1000
        fired = []
        for event in sorted((e for e in waiting.values() if e[0] <= watermark), key=lambda e: e[:2]):
            del waiting[event[1]]
            if last is None or event[0] - last >= cooldown_us:
                last = event[0]
                fired.append((*key, *event))
        state.update((last, *(map(list, zip(*waiting.values())) if waiting else [[]] * len(columns))))
        if waiting:
            state.setTimeoutTimestamp(max(min(e[0] for e in waiting.values()) // 1000, watermark // 1000 + 1))
        yield pd.DataFrame(fired, columns=["server_id", "rule", "fired_us", *columns[1:]])

    return step


def throttled_alerts(errors: DataFrame, clock: str, cooldown_s: int = 60, lateness: str = "2 days") -> DataFrame:
    """Firings of a stream of error events: `FIRING_COLS`, each one final when it comes.

    Per server and rule, the first event fires, and a later one fires when it is at least
    `cooldown_s` after the last firing. Events may come in any order and repeatedly within
    `lateness`. They are judged once the watermark has passed them, so a firing is never
    withdrawn; later ones are left out. The state of a rule holds its last firing and the
    events of the allowed lateness, however long the stream runs. `clock` is a folder of
    times that moves quiet streams on, see `timed`.
    """
    routed = timed(errors, "ts", clock, lateness).withColumn("rule", rule_of()).where("rule IS NOT NULL OR event_ts IS NULL")
    events = routed.select("server_id", "rule", F.unix_micros("event_ts").alias("us"), "event_id", "message_id", "severity", "message", "event_ts")
    fired = events.groupBy("server_id", "rule").applyInPandasWithState(
        _fire(cooldown_s * 1_000_000), FIRINGS, STATE, "append", "EventTimeTimeout")
    return fired.withColumn("fired_at", wall_clock(F.timestamp_micros("fired_us"))).select(*FIRING_COLS)


def throttled_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every firing over the exported error events."""
    work = new_work_dir(spark, "throttled_alerts")
    errors = export_stream(spark, export_glob(root, "error_events"), "error_events")
    run_to_end(lambda: append(throttled_alerts(errors, f"{work}/clock"), work), spark, f"{work}/clock")
    return spark.read.parquet(f"{work}/log").drop("message")


# Reference SQL (DuckDB): firings by a recursive walk over each rule's events.
THROTTLED_ALERTS_SQL = """
WITH RECURSIVE e AS (
  SELECT server_id, CASE WHEN message_id IN (823, 824, 825) THEN 'Error ' || message_id
    WHEN severity BETWEEN 16 AND 25 THEN 'Severity ' || severity END AS rule,
    ts, event_id, message_id, severity, epoch_us(ts) AS t
  FROM (SELECT DISTINCT ON (event_id) * FROM error_events)
), r AS (SELECT *, row_number() OVER (PARTITION BY server_id, rule ORDER BY t, event_id) AS n FROM e WHERE rule IS NOT NULL),
f(server_id, rule, n, last, fired) AS (
  SELECT server_id, rule, n, t, true FROM r WHERE n = 1
  UNION ALL
  SELECT r.server_id, r.rule, r.n, CASE WHEN r.t - f.last >= 60000000 THEN r.t ELSE f.last END,
    r.t - f.last >= 60000000
  FROM f JOIN r ON r.server_id = f.server_id AND r.rule = f.rule AND r.n = f.n + 1
)
SELECT r.server_id, r.rule, r.ts AS fired_at, r.event_id, r.message_id, r.severity
FROM f JOIN r USING (server_id, rule, n) WHERE f.fired
"""
