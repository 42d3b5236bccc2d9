"""Helpers shared by the streaming jobs: event time, sinks, running a bounded stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcare.plans import files as cf
from fleetcare.sources.tables import SCHEMAS

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(col: str) -> Column:
    """A zone-less UTC wall-clock column as an instant, which watermarks and
    event-time windows need; independent of the session time zone."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})"))


def wall_clock(c: Column) -> Column:
    """The inverse of `event_time`: an instant as zone-less UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))


def export_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of an export (a folder or a glob) with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def export_glob(root: str, table: str) -> str:
    """Glob that names the one exported file of `table` under `root`, so a file
    stream can read it (a stream source takes a folder or a pattern)."""
    return f"{root.rstrip('/')}/{table}.[p]arquet"


def timed(rows: DataFrame, col: str, clock: str, lateness: str) -> DataFrame:
    """A stream with its event time as `event_ts`, and a watermark that also follows the times in folder `clock`.

    The clock tells a quiet stream how late it is: `tick` adds a time, which moves the
    watermark on. Its rows have NULL in every column but `event_ts`, so a state step must
    pass over NULL keys.
    """
    spark = rows.sparkSession
    spark.range(0).selectExpr("CAST(NULL AS TIMESTAMP) AS event_ts").write.mode("append").parquet(clock)
    ticks = spark.readStream.schema("event_ts TIMESTAMP").parquet(clock)
    stream = rows.withColumn("event_ts", event_time(col))
    return stream.unionByName(ticks, allowMissingColumns=True).withWatermark("event_ts", lateness)


def tick(spark: SparkSession, clock: str, time: str) -> None:
    """Tell the streams that follow `clock` that it is `time` (UTC)."""
    spark.range(1).select(F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, TIMESTAMP_NTZ'{time}')")).alias("event_ts")
                          ).write.mode("append").parquet(clock)


def run_to_end(start: Callable[[], StreamingQuery], spark: SparkSession, *clocks: str) -> None:
    """Run a bounded stream to its very end.

    `start` starts the query on what is available. A first run leaves the newest rows in
    the state, as later ones might still change their result. Then the clocks are set far
    ahead, and another run judges these too; no row can follow.
    """
    run_available(start())
    for _ in range(2):  # the watermark of one micro-batch holds in the next
        for clock in clocks:
            tick(spark, clock, "9000-01-01")
        run_available(start())


def run_available(query: StreamingQuery) -> None:
    """Wait for a stream started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append(rows: DataFrame, path: str) -> StreamingQuery:
    """Append a stream's new rows to the log at `path/log`, each once, also across restarts."""
    return rows.writeStream.option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start(f"{path}/log")


class KeyedSnapshotSink:
    """Sink for update-mode aggregates: the current value of each key.

    Each micro-batch writes its updated rows to a folder of its own and then
    commits a marker named by the batch id with a create-if-absent write. A
    batch replayed after a restart finds its marker and writes nothing, so no
    update is lost or applied twice. The current result is, for every key, the
    row of the highest committed batch.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marker = f"{self.path}/_commits/{batch_id:012d}.json"
        if cf.exists(spark, marker):
            return
        folder = f"{self.path}/batches/b{batch_id:012d}-{uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(folder)
        cf.write_json(spark, marker, {"folder": folder})

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The current row of every key: the markers are read in one JSON scan
        and the batch folders in one recursive Parquet scan, keeping only rows
        of committed folders, so the cost does not grow with driver-side work
        per batch on a stream that has run for a long time."""
        commits = f"{self.path}/_commits"
        if not any(n.endswith(".json") for n in cf.list_names(spark, commits)):
            return None
        committed = spark.read.schema("folder STRING").json(commits).select(
            F.regexp_extract("folder", r"([^/]+)/?$", 1).alias("_folder"))
        rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{self.path}/batches").withColumn(
            "_folder", F.regexp_extract(F.col("_metadata.file_path"), r"/batches/([^/]+)/", 1))
        live = rows.join(committed, "_folder", "left_semi")
        w = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return live.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").select(*columns)
