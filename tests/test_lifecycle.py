"""Table lifecycle plans on small tables built by the tests, plus odd rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcare.operators import quality
from fleetcare.plans import  partitions

D = dt.datetime
SCHEMA = "id BIGINT, day TIMESTAMP_NTZ, status STRING, amount DOUBLE"
BOUNDS = [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]


def rows():
    # Made-up rows: repeats, NULL dates and a date equal to a boundary.
    return [
        (1, D(2019, 12, 5), "void", 1.0), (2, D(2020, 1, 1), "open", 2.0), (3, D(2020, 1, 20), " VOID ", 3.0),
        (3, D(2020, 1, 20), " VOID ", 3.0), (4, D(2020, 2, 10), "paid", None), (5, None, "void", 5.0),
        (6, D(2020, 3, 1), "void", 6.0), (7, D(2020, 3, 15), None, 7.0), (8, D(2020, 2, 29, 23, 59), "void", 8.0),
    ]


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    partitions.create_partitioned(spark.createDataFrame(rows(), SCHEMA), path, "day", BOUNDS)
    return path


def test_partition_numbers_right_and_left(spark):
    df = spark.createDataFrame([(D(2020, 1, 1),), (D(2019, 1, 1),), (None,), (D(2020, 3, 2),)], "day TIMESTAMP_NTZ")
    right = [r[0] for r in df.select(partitions.partition_number(F.col("day"), BOUNDS, "right")).collect()]
    left = [r[0] for r in df.select(partitions.partition_number(F.col("day"), BOUNDS, "left")).collect()]
    assert right == [2, 1, 1, 4]
    assert left == [1, 1, 1, 4]


def test_partition_report_lists_empty_partitions(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    rep = partitions.partition_report(df, "day", BOUNDS).orderBy("partition_number").collect()
    assert [r.partition_number for r in rep] == [1, 2, 3, 4]
    assert [r.rows for r in rep] == [2, 3, 2, 2]
    assert rep[0].range_label == "day >= Min and < 2020-01-01 00:00:00.000"
    assert rep[3].range_label == "day >= 2020-03-01 00:00:00.000 and < Max"
    assert sum(r.rows for r in rep) == len(rows())


def test_merge_unites_neighbours_and_renumbers(spark, table):
    partitions.merge_partitions(spark, table, D(2020, 2, 1))
    rep = partitions.table_report(spark, table).orderBy("partition_number").collect()
    assert [r.rows for r in rep] == [2, 5, 2]
    assert rep[2].lower_boundary == D(2020, 3, 1)


def test_storage_profile_totals_and_overlap(spark, scratch_dir):
    path = os.path.join(scratch_dir, "profile")
    for part, keys in (("a", [1, 5]), ("a", [3, 9]), ("b", [4])):
        spark.createDataFrame([(k,) for k in keys], "k BIGINT").coalesce(1).write.mode("append").parquet(f"{path}/p={part}")
    got = quality.storage_profile(spark.read.parquet(path), "t", "k").orderBy("partition", "min_key").collect()
    assert [(r.partition, r.rows, r.min_key, r.max_key, r.overlaps_previous) for r in got] == [
        ("p=a", 2, "1", "5", False), ("p=a", 2, "3", "9", True), ("p=b", 1, "4", "4", False)]
    assert [(r.partition_files, r.partition_rows) for r in got] == [(2, 4), (2, 4), (1, 1)]
    assert {(r.table_files, r.table_rows, r.small_file_share, r.overlapping_files) for r in got} == {(3, 5, 1.0, 1)}
    assert got[0].partition_bytes == got[0].bytes + got[1].bytes
