"""One stream of notifications from blocking and error alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.session import new_work_dir
from fleetcare.sources.tables import read_table
from fleetcare.streaming.alerts import FIRING_LOG, throttled_alerts
from fleetcare.streaming.blocking import ALERT_LOG, sustained_blocking
from fleetcare.streaming.common import append, export_glob, export_stream, run_available, run_to_end


def notifications(blocked: DataFrame, fired: DataFrame, databases: DataFrame) -> DataFrame:
    """A notification for every alert: server_id, alert, source_id, raised_at, subject, body.

    `blocked` and `fired` are streams of blocking and error alerts, or tables of them. A
    blocking alert carries the number of its first sample, an error alert the id of its
    event. Subjects name the server as the inventory `databases` does (the first of several
    names), or by its number.
    """
    blocked = blocked.select("server_id", F.lit("Blocking").alias("alert"), F.col("first_sample_seq").alias("source_id"),
                             F.col("alert_time").alias("raised_at"), F.lit(None).cast("string").alias("message"))
    fired = fired.select("server_id", F.col("rule").alias("alert"), F.col("event_id").alias("source_id"), F.col("fired_at").alias("raised_at"), "message")
    names = databases.groupBy("server_id").agg(F.min("server_name").alias("server_name"))
    server, blocking = F.coalesce("server_name", F.col("server_id").cast("string")), F.col("alert") == "Blocking"
    return blocked.unionByName(fired).join(names, "server_id", "left").select(
        "server_id", "alert", "source_id", "raised_at",
        F.concat(F.when(blocking, "Blocking Alert").otherwise(F.col("alert")), F.lit(" - "), server).alias("subject"),
        F.when(blocking, F.concat(F.lit("Blocking has been detected on "), server, F.lit(" - investigate immediately."))).otherwise(F.col("message")).alias("body"))


def send_notifications(requests: DataFrame, errors: DataFrame, databases: DataFrame, path: str, to_end: bool = False) -> str:
    """Read what is new in the two streams and append the notifications that are due; returns the folder of their log.

    Each alert stream appends to a log of its own, and the notifications are a stream over
    both logs. A run that was stopped goes on where it was, and none is lost or sent twice.
    Notifiers read the returned folder as a stream. `to_end` also sends what late rows
    might still have changed; it is for inputs that have ended.
    """
    spark = databases.sparkSession
    streams = {"blocking": lambda: sustained_blocking(requests, f"{path}/clock/blocking"),
               "errors": lambda: throttled_alerts(errors, f"{path}/clock/errors")}
    for name, alerts in streams.items():
        if to_end:
            run_to_end(lambda: append(alerts(), f"{path}/{name}"), spark, f"{path}/clock/{name}")
        else:
            run_available(append(alerts(), f"{path}/{name}"))
    blocked = spark.readStream.schema(ALERT_LOG).parquet(f"{path}/blocking/log")
    fired = spark.readStream.schema(FIRING_LOG).parquet(f"{path}/errors/log")
    run_available(append(notifications(blocked, fired, databases), f"{path}/notifications"))
    return f"{path}/notifications/log"


def alert_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    """Every notification over the exported request samples and error events."""
    requests, errors = (export_stream(spark, export_glob(root, name), name) for name in ("request_samples", "error_events"))
    return spark.read.parquet(send_notifications(requests, errors, read_table(spark, root, "fleet_databases"), new_work_dir(spark, "notifications"), True))
