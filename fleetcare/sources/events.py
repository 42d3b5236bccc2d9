"""Extended-event file rows: parse each XML payload into typed fields.

An event row carries one `<event>` element with a `timestamp` attribute,
`<data name=...>` fields (duration, reads, operation, database and allocation
unit ids) and `<action name=...>` fields (user, statement text, database id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.xml import is_well_formed, named_value, parse_element
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import SCHEMAS, read_table

EVENT_FIELDS = (
    "server_id", "file_name", "file_offset", "object_name", "event_time", "username", "sql_text",
    "database_id", "duration", "logical_reads", "physical_reads", "operation", "alloc_unit_id",
)


def read_event_files(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False) -> DataFrame:
    """Read rolled event-file exports (a folder or glob) with the declared schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SCHEMAS["xe_events"]).format(fmt).load(path)


def iso_utc(text: Column) -> Column:
    """ISO-8601 text ending in `Z` as a zone-less UTC timestamp."""
    return F.to_timestamp_ntz(F.regexp_replace(text, "Z$", ""))


def event_element(payload: str = "event_data") -> Column:
    """An event's timestamp and named values, NULL for a malformed payload."""
    named = "ARRAY<STRUCT<_name: STRING, value: STRING>>"
    return parse_element(F.col(payload), "event", f"STRUCT<_timestamp: STRING, data: {named}, action: {named}>")


def parse_events(events: DataFrame) -> DataFrame:
    """Typed fields of every event row, plus `well_formed` and the payload's SHA-256.

    Absent elements give NULL; numbers that do not parse give NULL too.
    """
    data, action = (lambda name: named_value(F.col("event.data"), name)), (lambda name: named_value(F.col("event.action"), name))
    return events.withColumn("event", event_element()).select(
        "server_id", "file_name", "file_offset", "object_name",
        iso_utc(F.col("event._timestamp")).alias("event_time"),
        action("username").alias("username"),
        action("sql_text").alias("sql_text"),
        F.coalesce(data("database_id"), action("database_id")).try_cast("bigint").alias("database_id"),
        data("duration").try_cast("bigint").alias("duration"),
        data("logical_reads").try_cast("bigint").alias("logical_reads"),
        data("physical_reads").try_cast("bigint").alias("physical_reads"),
        data("operation").try_cast("int").alias("operation"),
        data("alloc_unit_id").try_cast("bigint").alias("alloc_unit_id"),
        F.col("event").isNotNull().alias("well_formed"), F.sha2("event_data", 256).alias("payload_hash"),
    )


def distinct_parsed(events: DataFrame) -> DataFrame:
    """De-duplicate whole rows, then parse; copies of a row are exact repeats."""
    return parse_events(events.dropDuplicates())


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed well-formed events, quarantined malformed rows with file and offset)."""
    distinct = events.dropDuplicates()
    flagged = distinct.withColumn("well_formed", is_well_formed(F.col("event_data"), "event"))
    good = parse_events(flagged.filter("well_formed").drop("well_formed")).drop("well_formed")
    bad = flagged.filter(~F.col("well_formed")).drop("well_formed")
    return good.select(*EVENT_FIELDS), bad


def ingest_event_files(events: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write typed events to `target` and malformed rows to `quarantine`; both
    are Parquet tables. Returns the typed table as written."""
    good, bad = split_events(events)
    good.write.mode("overwrite").parquet(target)
    bad.write.mode("overwrite").parquet(quarantine)
    return good.sparkSession.read.parquet(target)


def ingest_event_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the export's event-file rows into a typed table in a fresh work folder."""
    work = new_work_dir(spark, "xe_ingest")
    return ingest_event_files(read_table(spark, root, "xe_events"), f"{work}/events", f"{work}/quarantine")


# Reference SQL (DuckDB): typed events of the well-formed distinct rows.
def _duck_value(element: str, name: str) -> str:
    raw = f"""regexp_extract(event_data, '<{element}\\s+name="{name}"[^>]*>\\s*<value>([^<]*)</value>', 1)"""
    dec = f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    return f"""CASE WHEN regexp_matches(event_data, '<{element}\\s+name="{name}"[^>]*>\\s*<value>([^<]*)</value>') THEN {dec} END"""


PARSED_EVENTS_SQL = f"""
SELECT server_id, file_name, file_offset, object_name,
  CAST(regexp_extract(event_data, 'timestamp="([^"]*)Z"', 1) AS TIMESTAMP) AS event_time,
  {_duck_value('action', 'username')} AS username,
  {_duck_value('action', 'sql_text')} AS sql_text,
  TRY_CAST(coalesce({_duck_value('data', 'database_id')}, {_duck_value('action', 'database_id')}) AS BIGINT) AS database_id,
  TRY_CAST({_duck_value('data', 'duration')} AS BIGINT) AS duration,
  TRY_CAST({_duck_value('data', 'logical_reads')} AS BIGINT) AS logical_reads,
  TRY_CAST({_duck_value('data', 'physical_reads')} AS BIGINT) AS physical_reads,
  TRY_CAST({_duck_value('data', 'operation')} AS INT) AS operation,
  TRY_CAST({_duck_value('data', 'alloc_unit_id')} AS BIGINT) AS alloc_unit_id
FROM (SELECT DISTINCT * FROM xe_events) d
WHERE regexp_matches(event_data, '</event>\\s*$')
"""

INGEST_EVENT_FILES_SQL = PARSED_EVENTS_SQL
