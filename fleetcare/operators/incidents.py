"""Blocking incidents: how long a server was blocked without a break, how badly, and by whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.operators.requests import SAMPLE, head_blockers
from fleetcare.sources.tables import read_table

INCIDENT = ["server_id", "first_sample_seq"]


def consecutive_runs(samples: DataFrame, block: int = 4096) -> DataFrame:
    """The longest runs of consecutive numbers in distinct (server_id, sample_seq): server_id, first_sample_seq, last_sample_seq.

    Runs are found within blocks of `block` numbers, so that a server with very many samples is
    spread over many tasks. Only runs that touch the edge of a block, two per block at most, are
    then joined up per server.
    """
    in_block = F.floor(F.col("sample_seq") / block)
    place = F.row_number().over(Window.partitionBy("server_id", in_block).orderBy("sample_seq"))
    parts = samples.select(*SAMPLE, in_block.alias("part"), (F.col("sample_seq") - place).alias("run")).groupBy("server_id", "part", "run").agg(
        F.min("sample_seq").alias("first"), F.max("sample_seq").alias("last")).drop("run")
    at_edge = (F.col("first") == F.col("part") * block) | (F.col("last") == F.col("part") * block + block - 1)
    in_order = Window.partitionBy("server_id").orderBy("first")
    starts = F.coalesce(F.lag("last").over(in_order) + 1 != F.col("first"), F.lit(True)).cast("int")
    joined = parts.where(at_edge).withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy("server_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return parts.where(~at_edge).select("server_id", "first", "last").unionByName(joined.drop("run")).toDF("server_id", "first_sample_seq", "last_sample_seq")


def _best(value: Column, *order: Column) -> Column:
    return F.min(F.struct(*order, value.alias("value")))["value"]


def blocking_incidents(requests: DataFrame, samples: int = 4) -> DataFrame:
    """One row per incident: at least `samples` consecutive samples of a server that all show a blocked request.

    Samples of secondary replicas do not count, and a missing sample ends an incident. Each
    row has the first and last sample with their times, the most sessions blocked at once,
    and the session that blocked most others over the whole incident, directly or through
    others, with its latest statement. That session is NULL where sessions only block each
    other in a circle. Of equal ones the lowest session id is taken.
    """
    blocked = F.col("blocking_session_id") != 0
    seen = requests.groupBy(*SAMPLE).agg(
        F.max(blocked).alias("blocked"), F.max(F.coalesce(F.col("replica_role") == 2, F.lit(False))).alias("secondary"))
    runs = consecutive_runs(seen.where("blocked AND NOT secondary").select(*SAMPLE)).where(
        F.col("last_sample_seq") - F.col("first_sample_seq") + 1 >= samples)
    members = runs.select("*", F.explode(F.sequence("first_sample_seq", "last_sample_seq")).alias("sample_seq"))
    rows = requests.select(*SAMPLE, "captured_at", "session_id", "blocking_session_id", "sql_text").join(members, SAMPLE)
    per_sample = rows.groupBy(*INCIDENT, "last_sample_seq", "sample_seq").agg(
        F.min("captured_at").alias("from"), F.max("captured_at").alias("to"), F.count_distinct(F.when(blocked, F.col("session_id"))).alias("n"))
    extent = per_sample.groupBy(*INCIDENT, "last_sample_seq").agg(
        F.min(F.when(F.col("sample_seq") == F.col("first_sample_seq"), F.col("from"))).alias("started_at"),
        F.max(F.when(F.col("sample_seq") == F.col("last_sample_seq"), F.col("to"))).alias("ended_at"), F.max("n").alias("blocked_peak"))
    heads = head_blockers(rows).join(members, SAMPLE).groupBy(*INCIDENT, "head_session_id").agg(F.sum("blocked_sessions").alias("total")).groupBy(
        *INCIDENT).agg(_best(F.col("head_session_id"), -F.col("total"), F.col("head_session_id")).alias("head_session_id"))
    said = rows.where("sql_text IS NOT NULL").join(heads.withColumnRenamed("head_session_id", "session_id"), [*INCIDENT, "session_id"])
    texts = said.groupBy(*INCIDENT).agg(_best(F.col("sql_text"), -F.unix_micros(F.col("captured_at").cast("timestamp"))).alias("head_text"))
    return extent.join(heads, INCIDENT, "left").join(texts, INCIDENT, "left").select(
        *INCIDENT, "last_sample_seq", "started_at", "ended_at", "blocked_peak", "head_session_id", "head_text")


def blocking_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return blocking_incidents(read_table(spark, root, "request_samples"))


# Reference SQL (DuckDB): runs of four or more blocked samples with their worst head blocker.
BLOCKING_INCIDENTS_SQL = """
WITH RECURSIVE s AS (
  SELECT server_id, sample_seq, min(captured_at) AS t0, max(captured_at) AS t1,
    count(DISTINCT session_id) FILTER (blocking_session_id <> 0) AS n
  FROM request_samples GROUP BY ALL HAVING n > 0 AND NOT bool_or(coalesce(replica_role = 2, false))
), g AS (SELECT *, sample_seq - row_number() OVER (PARTITION BY server_id ORDER BY sample_seq) AS run FROM s),
i AS (
  SELECT server_id, run, min(sample_seq) AS first_seq, max(sample_seq) AS last_seq, arg_min(t0, sample_seq) AS t0,
    arg_max(t1, sample_seq) AS t1, max(n) AS peak
  FROM g GROUP BY ALL HAVING count(*) >= 4
), e AS (SELECT DISTINCT server_id, sample_seq, session_id, blocking_session_id AS blocker FROM request_samples WHERE blocking_session_id <> 0),
r(server_id, sample_seq, head, session_id) AS (
  SELECT server_id, sample_seq, blocker, session_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.server_id = e.server_id AND b.sample_seq = e.sample_seq AND b.session_id = e.blocker)
  UNION
  SELECT r.server_id, r.sample_seq, r.head, e.session_id FROM r
  JOIN e ON e.server_id = r.server_id AND e.sample_seq = r.sample_seq AND e.blocker = r.session_id
), h AS (
  SELECT i.server_id, i.first_seq, i.last_seq, r.head FROM r
  JOIN i ON i.server_id = r.server_id AND r.sample_seq BETWEEN i.first_seq AND i.last_seq
  GROUP BY i.server_id, i.first_seq, i.last_seq, r.head QUALIFY row_number() OVER (PARTITION BY i.server_id, i.first_seq ORDER BY count(*) DESC, r.head) = 1
), x AS (
  SELECT h.server_id, h.first_seq, q.sql_text FROM h JOIN request_samples q
    ON q.server_id = h.server_id AND q.session_id = h.head AND q.sample_seq BETWEEN h.first_seq AND h.last_seq
  WHERE q.sql_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.server_id, h.first_seq ORDER BY q.captured_at DESC, q.sql_text) = 1
)
SELECT i.server_id, i.first_seq AS first_sample_seq, i.last_seq AS last_sample_seq, i.t0 AS started_at, i.t1 AS ended_at,
  i.peak AS blocked_peak, h.head AS head_session_id, x.sql_text AS head_text
FROM i LEFT JOIN h ON h.server_id = i.server_id AND h.first_seq = i.first_seq
LEFT JOIN x ON x.server_id = i.server_id AND x.first_seq = i.first_seq
"""
