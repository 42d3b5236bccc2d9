"""Load rolled trace exports into a clean, day-partitioned trace table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.plans import store
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import SCHEMAS, read_table

# Event classes a trace export may carry: statements, growth, login and logout.
KNOWN_CLASSES = (10, 12, 14, 15, 41, 45, 92, 93)
DAY = "event_date"


def read_trace_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder or glob of rolled trace exports with the declared schema."""
    return spark.read.schema(SCHEMAS["trace_events"]).format(fmt).load(path)


def invalid(classes: Iterable[int] = KNOWN_CLASSES) -> Column:
    """Rows that cannot be right: ending before they start, negative duration,
    or an event class the trace does not define."""
    bad = (F.col("end_time") < F.col("start_time")) | (F.col("duration") < 0) | ~F.col("event_class").isin(list(classes))
    return F.coalesce(bad, F.lit(False))


def _append_new(df: DataFrame, path: str, key: str, order: list[str], partition_by: list[str]) -> None:
    """Append the rows of `df` whose key the table does not hold yet.

    Copies of an event share their start day, so when the table is split by
    day only the days present in the input are read for the check (the list
    of days is small control data), not the whole history.
    """
    spark = df.sparkSession
    m = store.latest_manifest(spark, path)
    if m is None:
        store.create(df, path, partition_by=partition_by, order_by=order)
        return
    existing = store.read(spark, path)
    if partition_by:
        days = [r[0] for r in df.select(*partition_by).distinct().collect()]
        existing = existing.filter(F.col(partition_by[0]).isin(days))
    fresh = df.join(existing.select(key), key, "left_anti")
    added = store.write_files(fresh.repartitionByRange(*order).sortWithinPartitions(*order), path, partition_by)
    store.replace_files(spark, path, m, [], added)


def load_trace(trace: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load trace rows: each event once, invalid rows to `quarantine`, valid rows
    to `target` partitioned by day and sorted by start time within files.

    Events already in either table are skipped, so a rerun after a stop adds
    nothing twice and yields the same tables.
    """
    spark = trace.sparkSession
    distinct = trace.dropDuplicates(["event_sequence"]).withColumn("_invalid", invalid())
    good = distinct.filter(~F.col("_invalid")).drop("_invalid").withColumn(DAY, F.date_format("start_time", "yyyy-MM-dd"))
    bad = distinct.filter(F.col("_invalid")).drop("_invalid")
    _append_new(good, target, "event_sequence", [DAY, "start_time"], [DAY])
    _append_new(bad, quarantine, "event_sequence", ["start_time"], [])
    return store.read(spark, target).withColumn(DAY, F.to_date(DAY))


def load_trace_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "trace_load")
    return load_trace(read_table(spark, root, "trace_events"), f"{work}/trace", f"{work}/quarantine")


# Reference SQL (DuckDB): distinct valid trace events with their day.
LOAD_TRACE_SQL = """
SELECT *, CAST(start_time AS DATE) AS event_date FROM (SELECT DISTINCT * FROM trace_events)
WHERE NOT coalesce(end_time < start_time OR duration < 0 OR event_class NOT IN (10, 12, 14, 15, 41, 45, 92, 93), false)
"""
