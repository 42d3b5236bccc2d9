"""Statements that became slower or faster, whatever literals they ran with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.times import ntz
from fleetcare.operators.trace import statements
from fleetcare.sources.tables import read_table


def without_literals(text: Column) -> Column:
    """`text` in lower case, with ? for quoted parts and whole numbers, and single blanks."""
    quoted = F.regexp_replace(F.lower(text), "'[^']*'", "?")
    numbers = F.regexp_replace(quoted, r"(?<![\p{L}\p{Nd}_@])[0-9]+(?![\p{L}\p{Nd}_@])", "?")
    return F.trim(F.regexp_replace(numbers, r"[ \t\r\n]+", " "))


def statement_speed_change(trace: DataFrame, since: dt.datetime = dt.datetime(2024, 3, 25)) -> DataFrame:
    """Mean duration of each statement before and from `since` on, per server, and how they compare.

    Statements that differ only in literals, case or blanks are one. Those that ran in only one
    of the two periods are left out. `change` is the later mean divided by the earlier one,
    NULL if that is 0.
    """
    ran = statements(trace.where("text_data IS NOT NULL AND duration IS NOT NULL").select(
        "event_sequence", "event_class", "server_id", "text_data", "duration", (F.col("start_time") >= ntz(since)).alias("recent")))
    earlier, recent = (F.when(F.col("recent") == later, F.col("duration")) for later in (False, True))
    return ran.groupBy("server_id", without_literals(F.col("text_data")).alias("statement")).agg(
        F.count(earlier).alias("earlier_runs"), F.count(recent).alias("recent_runs"),
        F.sum(earlier).alias("earlier_us"), F.sum(recent).alias("recent_us"),
    ).where("earlier_runs > 0 AND recent_runs > 0").select(
        "server_id", "statement", "earlier_runs", "recent_runs", (F.col("earlier_us") / F.col("earlier_runs")).alias("earlier_mean_us"),
        (F.col("recent_us") / F.col("recent_runs")).alias("recent_mean_us"),
    ).withColumn("change", F.try_divide("recent_mean_us", "earlier_mean_us"))


def statement_speed_change_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_speed_change(read_table(spark, root, "trace_events"))


# Reference SQL (DuckDB): mean duration per statement before and from 2024-03-25 on.
# Numbers are replaced twice, as neighbours share the character between them.
STATEMENT_SPEED_CHANGE_SQL = r"""
WITH e AS (
  SELECT DISTINCT event_sequence, server_id, duration, start_time >= TIMESTAMP '2024-03-25' AS recent,
    regexp_replace(lower(text_data), '''[^'']*''', '?', 'g') AS t
  FROM trace_events WHERE event_class IN (10, 12, 41, 45) AND text_data IS NOT NULL AND duration IS NOT NULL
), n AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(t, '(^|[^\pL\p{Nd}_@])[0-9]+($|[^\pL\p{Nd}_@])', '\1?\2', 'g'),
    '(^|[^\pL\p{Nd}_@])[0-9]+($|[^\pL\p{Nd}_@])', '\1?\2', 'g') AS t) FROM e
), m AS (
  SELECT server_id, trim(regexp_replace(t, '[ \t\r\n]+', ' ', 'g')) AS statement,
    count(*) FILTER (NOT recent) AS earlier_runs, count(*) FILTER (recent) AS recent_runs,
    avg(duration) FILTER (NOT recent) AS earlier_mean_us, avg(duration) FILTER (recent) AS recent_mean_us
  FROM n GROUP BY ALL
)
SELECT *, recent_mean_us / nullif(earlier_mean_us, 0) AS change FROM m WHERE earlier_runs > 0 AND recent_runs > 0
"""
