"""Streams equal their batch forms across several micro-batches and a restart,
and the stateful rules follow their golden cases."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcare.sources.tables import read_table
from fleetcare.streaming import capture, counts, history
from fleetcare.streaming.common import KeyedSnapshotSink, export_stream, run_available

from .conftest import data_root

def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def split_export(spark, table, folder, parts=4, arrival=None):
    """Copy one exported table into `parts` files, to feed a stream in pieces:
    in arrival order when an arrival column is given, else at random."""
    df = read_table(spark, data_root("0.01"), table)
    if arrival:
        tiled = df.withColumn("_tile", F.ntile(parts).over(Window.orderBy(arrival, *df.columns[:2])))
        chunks = [tiled.filter(F.col("_tile") == i + 1).drop("_tile") for i in range(parts)]
    else:
        chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part{i}")
        c.coalesce(1).write.parquet(p)
        paths.append(p)
    return df, paths


def feed(spark, table, paths, src):
    """Move files into the stream's source folder one at a time."""
    os.makedirs(src, exist_ok=True)
    for i, p in enumerate(paths):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(src, f"f{i}.parquet"))


def test_capture_stream_equals_batch_across_restart(spark, scratch_dir):
    df, paths = split_export(spark, "trace_events", scratch_dir)
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("src", "out", "ck"))
    kw = dict(text_like="%dbo.orders%", exclude_app="HealthProbe")
    feed(spark, "trace_events", paths[:2], src)
    run_available(capture.capture_events(export_stream(spark, src, "trace_events", 1), out, ck, None, **kw))
    feed(spark, "trace_events", paths[2:], src + "2")
    for i, f in enumerate(sorted(os.listdir(src + "2"))):
        os.link(os.path.join(src + "2", f), os.path.join(src, f"g{i}.parquet"))
    run_available(capture.capture_events(export_stream(spark, src, "trace_events", 1), out, ck, None, **kw))
    assert multiset(spark.read.parquet(out)) == multiset(capture.capture_filter(df, **kw))


@pytest.mark.parametrize("kind", ["histogram", "hourly"])
def test_keyed_streams_equal_batch(spark, scratch_dir, kind):
    table, build, keys, cols = {
        "histogram": ("xe_events", counts.page_split_counts, counts.HISTOGRAM_KEY, ["page_splits"]),
        "hourly": ("error_events", counts.hourly_errors, counts.HOURLY_KEY, ["events", "max_severity"]),
    }[kind]
    df, paths = split_export(spark, table, scratch_dir, arrival="received_at" if kind == "hourly" else None)
    src = os.path.join(scratch_dir, "src")
    feed(spark, table, paths[:2], src)
    counts.run_keyed(build(export_stream(spark, src, table, 1)), scratch_dir, keys)
    for i, p in enumerate(paths[2:]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(src, f"late{i}.parquet"))
    sink = counts.run_keyed(build(export_stream(spark, src, table, 1)), scratch_dir, keys)
    got = sink.read(spark, [*keys, *cols])
    assert multiset(got) == multiset(build(df).select(*keys, *cols))


def test_backup_history_stream_is_exactly_once(spark, scratch_dir):
    df, paths = split_export(spark, "backup_history", scratch_dir)
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("src", "out", "ck"))
    feed(spark, "backup_history", paths + paths[:1], src)
    run_available(history.load_backup_history(export_stream(spark, src, "backup_history", 1), out, ck))
    run_available(history.load_backup_history(export_stream(spark, src, "backup_history", 1), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == df.select("backup_set_id").distinct().count()
    assert got.groupBy("backup_set_id").count().filter("count > 1").count() == 0
    batches = len(os.listdir(src))  # one export file a batch
    assert len(got.inputFiles()) <= batches * got.select("backup_date").distinct().count()


def test_bounded_dedupe_options_keep_results_on_ordered_input(spark, scratch_dir):
    df, paths = split_export(spark, "xe_events", scratch_dir, parts=2)
    src = os.path.join(scratch_dir, "src")
    feed(spark, "xe_events", paths, src)
    sink = counts.run_keyed(counts.page_split_counts(export_stream(spark, src, "xe_events", 1), dedupe_within="40 days"),
                            scratch_dir, counts.HISTOGRAM_KEY)
    got = sink.read(spark, [*counts.HISTOGRAM_KEY, "page_splits"])
    assert multiset(got) == multiset(counts.page_split_counts(df))
    out, ck = os.path.join(scratch_dir, "cap"), os.path.join(scratch_dir, "cap_ck")
    tsrc = os.path.join(scratch_dir, "tsrc")
    tdf, tpaths = split_export(spark, "trace_events", os.path.join(scratch_dir, "t"), parts=2)
    feed(spark, "trace_events", tpaths, tsrc)
    kw = dict(text_like="%dbo.orders%", exclude_app="HealthProbe")
    run_available(capture.capture_events(export_stream(spark, tsrc, "trace_events", 1), out, ck, None,
                                         dedupe_within="60 days", **kw))
    assert multiset(spark.read.parquet(out)) == multiset(capture.capture_filter(tdf, **kw))


def test_snapshot_sink_reads_latest_committed_rows_only(spark, scratch_dir):
    sink = KeyedSnapshotSink(os.path.join(scratch_dir, "snap"), ["k"])
    sink(spark.createDataFrame([(1, 10), (2, 20)], "k INT, v INT"), 0)
    sink(spark.createDataFrame([(1, 11)], "k INT, v INT"), 1)
    sink(spark.createDataFrame([(1, 99)], "k INT, v INT"), 1)
    # A batch that wrote its rows but failed before its marker was committed.
    spark.createDataFrame([(2, 77, 2)], "k INT, v INT, _batch BIGINT").write.parquet(
        os.path.join(scratch_dir, "snap", "batches", "b000000000002-lost"))
    assert multiset(sink.read(spark, ["k", "v"])) == [(1, 11), (2, 20)]
