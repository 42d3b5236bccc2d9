"""Host-level reports: CPU, buffer pool, agent jobs and the ETL catalog.

CPU records and the ETL catalog come as lists within one row per server. What can be
answered inside a row is, without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div
from fleetcare.functions.times import ntz
from fleetcare.sources.tables import read_items, read_table

RESOURCE_DATABASE_ID = 32767
AS_OF = dt.datetime(2024, 4, 1)


def cpu_utilization(servers: DataFrame) -> DataFrame:
    """CPU use of each server in its newest record: idle, database process, other and total, in percent.

    A record's time is counted back from the export by the server's uptime at both.
    Repeated records do no harm. Servers without records are left out.
    """
    newest = F.array_max(F.transform("cpu_records", lambda r: F.struct(
        r["record_id"].alias("record_id"), r["captured_at"].alias("captured_at"), (r["timestamp_ms"] - r["ms_ticks"]).alias("ago"),
        r["system_idle"].alias("idle"), r["process_utilization"].alias("db_process"))))
    return servers.select("server_id", newest.alias("r")).where("r IS NOT NULL").select(
        "server_id", "r.record_id", F.timestamp_add("MILLISECOND", F.col("r.ago"), F.col("r.captured_at")).alias("event_time"), "r.idle", "r.db_process",
        (100 - F.col("r.idle") - F.col("r.db_process")).alias("other"), (100 - F.col("r.idle")).alias("total"))


def buffer_usage(buffer_pages: DataFrame, databases: DataFrame) -> DataFrame:
    """Buffer pool megabytes used (pages * 8 div 1024) and empty (free bytes div
    1 MB) per database; pages are counted map-side before the name lookup."""
    per_db = buffer_pages.groupBy("server_id", "database_id").agg(
        int_div(F.count(F.lit(1)) * 8, 1024).alias("used_mb"),
        int_div(F.sum("free_space_in_bytes"), 1048576).alias("empty_mb"),
    )
    names = databases.select("server_id", "database_id", "name").dropDuplicates(["server_id", "database_id"])
    return per_db.join(names, ["server_id", "database_id"], "left").select(
        "server_id", "database_id",
        F.when(F.col("database_id") == RESOURCE_DATABASE_ID, F.lit("Resource Database")).otherwise(F.col("name")).alias("database_name"),
        "used_mb", "empty_mb",
    )


def job_cadence(jobs: DataFrame) -> DataFrame:
    """For each enabled job, the day and minute boundaries from the start of its latest run to the next scheduled one.

    Boundaries are counted, not durations: from 23:59:59 to 00:00:01 is one day. The latest
    run is the one that started last; runs that never started do not count, and ids are in no
    order of time. Without a next run the counts are NULL; jobs that never ran are left out.
    """
    started = F.filter("runs", lambda r: r["start_execution_date"].isNotNull())
    latest = F.array_max(F.transform(started, lambda r: F.struct(r["start_execution_date"].alias("started"), r["next_scheduled_run_date"].alias("next"))))

    def boundaries(unit: str):
        at = lambda c: F.date_trunc(unit, c).cast("timestamp_ntz")
        return F.timestamp_diff(unit, at("latest.started"), at("latest.next"))

    return jobs.where("enabled").withColumn("latest", latest).where("latest IS NOT NULL").select(
        "server_id", "job_id", "name", F.col("latest.started").alias("start_execution_date"), F.col("latest.next").alias("next_scheduled_run_date"),
        boundaries("DAY").alias("days_to_next_run"), boundaries("MINUTE").alias("minutes_to_next_run"),
        F.date_format("latest.next", "HH:mm:ss").alias("next_run_time"))


def upcoming_jobs(jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Enabled jobs with a run scheduled after `as_of`, one row per run that announces it."""
    return jobs.where("enabled").select("server_id", "job_id", "name", "description", F.inline("runs")).where(
        F.col("next_scheduled_run_date") > ntz(as_of)).select("server_id", "job_id", "name", "description", "activity_id", "next_scheduled_run_date")


def _projects(servers: DataFrame) -> DataFrame:
    """Every ETL project with its folder, found within the server's row; the folder is NULL if it is unknown."""
    rows = servers.select("server_id", "etl_folders", F.explode("etl_projects").alias("p"))
    folder = F.filter("etl_folders", lambda f: f["folder_id"] == F.col("p.folder_id"))
    return rows.select("server_id", F.get(folder, F.lit(0))["name"].alias("folder_name"), "p.*")


def search_parameters(servers: DataFrame, pattern: str) -> DataFrame:
    """Environment values and package parameter defaults that match `pattern`, ignoring case, with folder and project.

    A project refers to its environments by name, whatever the case, so all environments of
    that name belong to it, and a name that no environment has leads nowhere. Columns:
    server_id, folder_name, project_name, kind, object_name (environment or package), name,
    design_value (parameters only) and value. A value that a project refers to twice is listed once.
    """
    projects = _projects(servers).select("server_id", "project_id", "folder_name", F.col("name").alias("project_name"))
    values = servers.select("server_id", F.inline("etl_environments")).where(F.col("value").ilike(pattern)).withColumn("key", F.lower("environment_name"))
    references = servers.select("server_id", F.inline("etl_references")).select("server_id", "project_id", F.lower("environment_name").alias("key")).distinct()
    shown = ["server_id", "folder_name", "project_name", "kind", "object_name", "name", "design_value", "value"]
    environments = values.join(references, ["server_id", "key"]).join(projects, ["server_id", "project_id"]).select(
        "*", F.lit("environment").alias("kind"), F.col("environment_name").alias("object_name"), F.col("variable_name").alias("name"),
        F.lit(None).cast("string").alias("design_value")).select(*shown)
    found = servers.select("server_id", F.inline("etl_parameters")).where(F.col("design_default_value").ilike(pattern) | F.col("default_value").ilike(pattern))
    parameters = found.join(projects, ["server_id", "project_id"]).select(
        "*", F.lit("parameter").alias("kind"), F.col("parameter_name").alias("name"), F.col("design_default_value").alias("design_value"),
        F.col("default_value").alias("value")).select(*shown)
    return environments.unionByName(parameters)


def changed_since(servers: DataFrame, since: dt.datetime) -> DataFrame:
    """ETL projects created after `since`, and those created before it and deployed again after it.

    Comparisons are strict, so a project created exactly then is in neither group.
    """
    t = ntz(since)
    change = F.when(F.col("created_time") > t, "created").when((F.col("created_time") < t) & (F.col("last_deployed_time") > t), "redeployed")
    return _projects(servers).select("server_id", "folder_name", F.col("name").alias("project_name"), "created_time", "last_deployed_time",
                                     change.alias("change")).where("change IS NOT NULL")


def buffer_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Buffer pool use of every database of the fleet."""
    pages = read_items(spark, root, "server_exports", "buffer_pages", ["server_id"])
    return buffer_usage(pages, read_table(spark, root, "fleet_databases"))


def cpu_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return cpu_utilization(read_table(spark, root, "server_exports"))


def job_cadence_job(spark: SparkSession, root: str) -> DataFrame:
    return job_cadence(read_table(spark, root, "agent_jobs"))


def upcoming_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    return upcoming_jobs(read_table(spark, root, "agent_jobs"), AS_OF)


def search_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    """Connection settings of the fleet's ETL projects."""
    return search_parameters(read_table(spark, root, "server_exports"), "%server=%")


def changed_since_job(spark: SparkSession, root: str) -> DataFrame:
    """ETL projects that are new or deployed again since the start of 2023."""
    return changed_since(read_table(spark, root, "server_exports"), dt.datetime(2023, 1, 1))
