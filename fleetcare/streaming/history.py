"""Append newly exported backup sets to a history table, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.session import new_work_dir
from fleetcare.streaming.common import event_time, export_glob, export_stream, run_available


def new_backup_sets(backups: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Each backup set once, with the date it started. In a stream the ids seen
    so far are checkpointed state, so a set exported again is not appended;
    `dedupe_within` bounds that state to re-exports within that time of the
    backup's start."""
    if dedupe_within and backups.isStreaming:
        once = backups.withColumn("_start", event_time("backup_start_date")).withWatermark("_start", dedupe_within) \
            .dropDuplicatesWithinWatermark(["backup_set_id"]).drop("_start")
    else:
        once = backups.dropDuplicates(["backup_set_id"])
    return once.withColumn("backup_date", F.to_date("backup_start_date"))


def load_backup_history(backups: DataFrame, target: str, checkpoint: str, trigger: str | None = None,
                        dedupe_within: str | None = None, files_per_day: int = 1):
    """Start the append stream into a Parquet table partitioned by backup date.
    The file sink commits each micro-batch once, so stopping and restarting at
    any point gives the same final table. Each batch writes at most `files_per_day`
    files for a day; raise it where one day is too much for one task."""
    part = F.pmod(F.xxhash64("backup_set_id"), F.lit(files_per_day))
    w = new_backup_sets(backups, dedupe_within).repartition("backup_date", part).writeStream.format("parquet").partitionBy("backup_date").option(
        "checkpointLocation", checkpoint)
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start(target)


def load_backup_history_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "backup_history")
    run_available(load_backup_history(export_stream(spark, export_glob(root, "backup_history"), "backup_history"),
                                      f"{work}/history", f"{work}/checkpoint"))
    cols = [f.name for f in export_stream(spark, export_glob(root, "backup_history"), "backup_history").schema.fields]
    return spark.read.parquet(f"{work}/history").select(*cols, "backup_date")


# Reference SQL (DuckDB): one row per backup set with its start date.
LOAD_BACKUP_HISTORY_SQL = """
SELECT *, CAST(backup_start_date AS DATE) AS backup_date FROM (SELECT DISTINCT ON (backup_set_id) * FROM backup_history)
"""
