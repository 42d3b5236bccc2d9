"""Performance counters: per-second rates of cumulative counters and a baseline selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.sources.tables import read_table

# Counter type whose raw value is a cumulative count, read as a per-second rate.
PER_SECOND = 272696576

# Server performance baseline: (object, counter, instance); None matches any value.
# Memory, page splits, batch response times, disk, compilations and waits.
BASELINE_COUNTERS = (
    ("Buffer Manager", "Page life expectancy", None),
    ("Buffer Manager", "Lazy writes/sec", None),
    ("Buffer Manager", "Free list stalls/sec", None),
    ("Memory Manager", "Memory Grants Pending", None),
    ("Buffer Manager", "Checkpoint pages/sec", None),
    ("Memory Manager", "Stolen Server Memory (KB)", None),
    ("Memory Manager", "Lock Blocks", None),
    ("Access Methods", "Page Splits/sec", None),
    ("Batch Resp Statistics", None, "Elapsed Time:Requests"),
    ("Buffer Manager", "Page reads/sec", None),
    ("Buffer Manager", "Page writes/sec", None),
    ("SQL Statistics", "SQL Compilations/sec", None),
    ("SQL Statistics", "SQL Re-Compilations/sec", None),
    ("Wait Statistics", None, None),
)


def normalize_counters(counters: DataFrame) -> DataFrame:
    """Trim the blank padding and drop the instance prefix (`SQLServer:` or
    `MSSQL$NAME:`) from the object name, so one series spans instance names."""
    return counters.select(
        "server_id", "captured_at",
        F.regexp_replace(F.rtrim("object_name"), "^[^:]*:", "").alias("object"),
        F.rtrim("counter_name").alias("counter"),
        F.rtrim("instance_name").alias("instance"),
        "cntr_type", F.col("cntr_value").alias("value"),
    )


def counter_rates(counters: DataFrame) -> DataFrame:
    """Raw value per snapshot, with a per-second rate for cumulative counters.

    The rate is NULL for other counter types, for a series' first snapshot and
    after a reset (the value went down).
    """
    df = normalize_counters(counters)
    w = Window.partitionBy("server_id", "object", "counter", "instance").orderBy("captured_at")
    prev_v, prev_t = F.lag("value").over(w), F.lag("captured_at").over(w)
    secs = F.timestamp_diff("MICROSECOND", prev_t, F.col("captured_at")) / 1e6
    rate = F.when(
        (F.col("cntr_type") == PER_SECOND) & prev_v.isNotNull() & (F.col("value") >= prev_v) & (secs > 0),
        (F.col("value") - prev_v) / secs,
    )
    return df.select("server_id", "captured_at", "object", "counter", "instance", "cntr_type", "value",
                     rate.alias("per_second"))


def counter_baseline(counters: DataFrame, selectors=BASELINE_COUNTERS) -> DataFrame:
    """The baseline counters of every server, with per-second rates.

    The selector list is fixed and tiny, so it is broadcast to the scan.
    """
    spark = counters.sparkSession
    sel = spark.createDataFrame(list(selectors), "sel_object STRING, sel_counter STRING, sel_instance STRING")
    rates = counter_rates(counters)
    cond = (
        (F.col("object") == F.col("sel_object"))
        & (F.col("sel_counter").isNull() | (F.col("counter") == F.col("sel_counter")))
        & (F.col("sel_instance").isNull() | (F.col("instance") == F.col("sel_instance")))
    )
    return rates.join(F.broadcast(sel), cond, "left_semi")


def counter_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_rates(read_table(spark, root, "perf_counters"))


def counter_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_baseline(read_table(spark, root, "perf_counters"))


# Reference SQL (DuckDB): counter values with per-second rates.
COUNTER_RATES_SQL = """
WITH n AS (
  SELECT server_id, captured_at, regexp_replace(rtrim(object_name), '^[^:]*:', '') AS object,
    rtrim(counter_name) AS counter, rtrim(instance_name) AS instance, cntr_type, cntr_value AS value
  FROM perf_counters
), l AS (
  SELECT *, lag(value) OVER w AS pv, lag(captured_at) OVER w AS pt
  FROM n WINDOW w AS (PARTITION BY server_id, object, counter, instance ORDER BY captured_at)
)
SELECT server_id, captured_at, object, counter, instance, cntr_type, value,
  CASE WHEN cntr_type = 272696576 AND pv IS NOT NULL AND value >= pv AND captured_at > pt
    THEN (value - pv) / ((epoch_us(captured_at) - epoch_us(pt)) / 1e6) END AS per_second
FROM l
"""
