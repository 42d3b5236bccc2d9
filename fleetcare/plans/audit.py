"""Integrity audit: check tables for decode errors and rule violations, keep an audit history.

Per table the audit runs one decoding scan and one grouped key scan:

* physical: every value of every column of every file is decoded (a content
  hash over all columns per file); damaged files are named, and the others are
  still checked;
* rules (the default adds them): declared NOT NULL columns, row constraints,
  and a key whose repeated rows are not identical copies;
* data purity (instead of rules): NaN and infinite doubles, negative counters
  and times outside the supported range.

Each table gets one verdict and its duration; findings above level 10 go to
an error table; audit rows older than the retention are expired at the end.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.operators.quality import INVOICE_CHECKS
from fleetcare.plans import store
from fleetcare.plans.deletes import expire_rows
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import read_table

AUDIT_SCHEMA = ("audited_at TIMESTAMP_NTZ, table_name STRING, verdict STRING, rows_checked BIGINT, "
                "files_checked BIGINT, findings BIGINT, error_findings BIGINT, duration_s DOUBLE, detail STRING")
FINDING_SCHEMA = "audited_at TIMESTAMP_NTZ, table_name STRING, check_name STRING, level INT, violations BIGINT"


@dataclass
class AuditTarget:
    name: str
    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    checks: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    non_negative: list[str] = field(default_factory=list)


def _scan(df: DataFrame, rules: dict[tuple[str, int], Column]) -> Row:
    """Decode all values of `df` and count what violates each rule, in one scan: rows, files, and r0, r1, ... per rule.

    The content hash is returned too, since columns that nothing needs would not be read.
    """
    counts = [f"r{i}" for i in range(len(rules))]
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*map(F.col, df.columns))).alias("content"),
        *[count.alias(name) for name, count in zip(counts, rules.values())])
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.bit_xor("content").alias("content"),
                        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ["rows", *counts]]).first()


def _of_files(df: DataFrame, files: list[str]) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(*files)


def damaged_files(df: DataFrame, files: list[str]) -> list[str]:
    """Those of `files` that cannot be decoded.

    Files are read together, and halves are read again only where that fails, so a table
    with one damaged file is read about three times.
    """
    try:
        _scan(_of_files(df, files), {})
        return []
    except Exception as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
    if len(files) == 1:
        return files
    half = len(files) // 2
    return damaged_files(df, files[:half]) + damaged_files(df, files[half:])


def _rule_counts(t: AuditTarget, data_purity: bool) -> dict[tuple[str, int], Column]:
    rules: dict[tuple[str, int], Column] = {}
    if not data_purity:
        for c in t.not_null:
            rules[(f"not_null:{c}", 16)] = F.count_if(F.col(c).isNull())
        for name, pred in t.checks.items():
            rules[(f"check:{name}", 16)] = F.count_if(~F.coalesce(F.expr(pred), F.lit(True)))
    else:
        for f in t.df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                rules[(f"finite:{f.name}", 16)] = F.count_if(F.isnan(c) | (F.abs(c) == float("inf")))
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                rules[(f"time_range:{f.name}", 16)] = F.count_if((F.year(c) < 1753) | (F.year(c) > 9999))
        for name in t.non_negative:
            rules[(f"non_negative:{name}", 16)] = F.count_if(F.col(name) < 0)
    return rules


def _key_findings(df: DataFrame, key: list[str]) -> list[tuple[str, int, int]]:
    content = F.xxhash64(*map(F.col, df.columns))
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi"))
    r = per_key.agg(F.count_if(F.col("lo") != F.col("hi")).alias("conflicts"),
                    F.count_if(F.col("n") > 1).alias("repeated")).first()
    return [(f"key_conflict:{','.join(key)}", 16, int(r["conflicts"] or 0)),
            (f"key_repeated:{','.join(key)}", 10, int(r["repeated"] or 0))]


def _damage(files: list[str]) -> list[tuple[str, int, int]]:
    return [(f"damaged_file:{file}", 24, 1) for file in files]


def audit_table(t: AuditTarget, physical_only: bool, data_purity: bool) -> tuple[int, int, list[tuple[str, int, int]]]:
    """Rows and files that could be read, and findings: name, level and number of violations.

    Each damaged file is a finding of its own. The other files are still checked in full.
    """
    rules = {} if physical_only else _rule_counts(t, data_purity)
    df, damaged = t.df, []
    try:
        got = _scan(df, rules)
    except Exception as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        files = sorted(df.inputFiles())
        damaged = damaged_files(df, files)
        intact = sorted(set(files) - set(damaged))
        if not intact:
            return 0, 0, _damage(damaged)
        df = _of_files(df, intact)
        got = _scan(df, rules)
    findings = _damage(damaged)
    findings += [(name, level, int(got[f"r{i}"])) for i, (name, level) in enumerate(rules)]
    if t.key and not physical_only and not data_purity:
        findings += _key_findings(df, t.key)
    return int(got["rows"]), int(got["files"]), [f for f in findings if f[2] > 0]


def integrity_audit(spark: SparkSession, targets: list[AuditTarget], audit_path: str, as_of: dt.datetime,
                    physical_only: bool = False, data_purity: bool = False, keep_months: int = 3) -> DataFrame:
    """Audit each table and append one audit row per table to `audit_path`;
    returns this run's audit rows. Damaged files are findings. A table whose check fails
    for another reason, such as a missing folder, gets a 'failed' verdict with NULL duration. The two modes exclude each other."""
    if physical_only and data_purity:
        raise ValueError("physical_only and data_purity exclude each other")
    audits, errors = [], []
    for t in targets:
        start = time.perf_counter()
        try:
            rows, files, findings = audit_table(t, physical_only, data_purity)
        except Exception as exc:
            audits.append((as_of, t.name, "failed", None, None, None, None, None, repr(exc)))
            continue
        serious = [f for f in findings if f[1] > 10]
        errors += [(as_of, t.name, n, lvl, v) for n, lvl, v in serious]
        verdict = "errors" if serious else "clean"
        detail = "; ".join(f"{n}={v}" for n, _, v in findings)
        audits.append((as_of, t.name, verdict, rows, files, len(findings), len(serious),
                       round(time.perf_counter() - start, 3), detail))
    run = spark.createDataFrame(audits, AUDIT_SCHEMA)
    history = f"{audit_path}/audit"
    if store.latest_manifest(spark, history) is None:
        store.create(run, history)
    else:
        m = store.manifest(spark, history)
        store.replace_files(spark, history, m, [], store.write_files(run.coalesce(1), history))
    if errors:
        spark.createDataFrame(errors, FINDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{audit_path}/errors")
    expire_rows(spark, history, "audited_at", as_of, months=keep_months)
    return run


def fleet_audit_targets(spark: SparkSession, root: str) -> list[AuditTarget]:
    """The exported tables the audit covers, with their declared rules."""
    return [
        AuditTarget("invoices", read_table(spark, root, "invoices"),
                    ["customer_id", "invoice_date", "invoice_id", "status", "updated_at"], INVOICE_CHECKS,
                    ["invoice_id"]),
        AuditTarget("trace_events", read_table(spark, root, "trace_events"),
                    ["event_class", "event_sequence", "host_name", "loaded_at", "login_name", "server_id", "spid",
                     "start_time", "trace_file"],
                    {"ends_after_start": "end_time >= start_time", "duration_non_negative": "duration >= 0"},
                    ["event_sequence"], ["duration", "reads", "writes", "cpu"]),
        AuditTarget("error_events", read_table(spark, root, "error_events"),
                    ["event_id", "message", "message_id", "received_at", "server_id", "severity", "state", "ts"],
                    {"severity_range": "severity BETWEEN 0 AND 25"}, ["event_id"]),
        AuditTarget("backup_history", read_table(spark, root, "backup_history"),
                    ["backup_set_id", "backup_size", "backup_start_date", "database_name", "server_id", "type"],
                    {"finish_after_start": "backup_finish_date >= backup_start_date",
                     "known_type": "type IN ('D', 'I', 'L', 'F', 'G')"},
                    ["backup_set_id"], ["backup_size", "compressed_backup_size"]),
    ]


def integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity_audit(spark, fleet_audit_targets(spark, root), new_work_dir(spark, "integrity_audit"),
                           dt.datetime(2024, 4, 1))
