"""Integrity audit: damaged files, rules and retention. All rows are made up, and one file is damaged on purpose."""

import datetime as dt
import glob

from fleetcare.plans import audit

NOW = dt.datetime(2024, 4, 1)


def three_files(spark, folder):
    rows = spark.range(3000).selectExpr("id", "cast(id * 1.5 AS double) AS amount", "repeat(md5(cast(id AS string)), 3) AS note")
    rows.repartitionByRange(3, "id").write.parquet(f"{folder}/t")
    return sorted(glob.glob(f"{folder}/t/part-*.parquet"))


def table(spark, folder):
    return audit.AuditTarget("t", spark.read.schema("id BIGINT, amount DOUBLE, note STRING").parquet(f"{folder}/t"),
                             not_null=["note"], checks={"small": "id < 2999"}, key=["id"], non_negative=["id"])


def test_one_damaged_file_is_named_and_the_others_are_checked(spark, scratch_dir):
    damaged = three_files(spark, scratch_dir)[1]
    lost = spark.read.parquet(damaged).count()
    with open(damaged, "r+b") as file:  # spoil the pages and leave the footer as it is
        file.seek(4)
        file.write(b"\xff" * 4000)
    run = audit.integrity_audit(spark, [table(spark, scratch_dir)], f"{scratch_dir}/history", NOW).first()
    assert (run.verdict, run.rows_checked, run.files_checked, run.error_findings) == ("errors", 3000 - lost, 2, 2)
    assert damaged.rsplit("/", 1)[1] in run.detail and "check:small=1" in run.detail and run.duration_s is not None
    errors = spark.read.parquet(f"{scratch_dir}/history/errors").collect()
    assert sorted(e.level for e in errors) == [16, 24]


def test_table_without_an_intact_file(spark, scratch_dir):
    for path in three_files(spark, scratch_dir):
        with open(path, "r+b") as file:
            file.truncate(100)
    run = audit.integrity_audit(spark, [table(spark, scratch_dir)], f"{scratch_dir}/history", NOW, physical_only=True).first()
    assert (run.verdict, run.rows_checked, run.files_checked, run.findings) == ("errors", 0, 0, 3)
