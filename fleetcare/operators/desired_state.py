"""The desired-state checks of the fleet in one report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators.backups import missing_backups
from fleetcare.operators.files import DEFAULT_POLICIES, evaluate_policies, file_growth_audit, oversized_logs
from fleetcare.operators.plancache import adhoc_bloat
from fleetcare.operators.security import privileged_members
from fleetcare.sources.tables import read_table

GROWTH_CHECKS = ("percent_growth", "large_log_growth", "one_mb_growth")
CHECKS = ("missing_backups", "oversized_logs", *DEFAULT_POLICIES, *GROWTH_CHECKS, "adhoc_plans", "sysadmin_members", "no_password_policy")


def desired_state_report(databases: DataFrame, backups: DataFrame, files: DataFrame, plans: DataFrame, principals: DataFrame) -> DataFrame:
    """Findings per server of the inventory and check, zeros included: server_id, check_name, findings.

    Each check counts the rows that the report behind it has for the server.
    `no_password_policy` counts server logins with a password that no policy checks, but
    for those that the server made for itself.
    """
    def check(rows: DataFrame, name) -> DataFrame:
        return rows.select("server_id", (F.lit(name) if isinstance(name, str) else name).alias("check_name"))

    findings = [
        check(missing_backups(databases, backups), "missing_backups"),
        check(oversized_logs(files, databases), "oversized_logs"),
        check(evaluate_policies(databases), F.col("rule")),
        check(file_growth_audit(files, databases).where(F.col("finding").isin(*GROWTH_CHECKS)), F.col("finding")),
        check(adhoc_bloat(plans).where("flagged"), "adhoc_plans"),
        check(privileged_members(principals).where("role_name = 'sysadmin'"), "sysadmin_members"),
        check(principals.where("database_id IS NULL AND type = 'S' AND NOT is_policy_checked AND NOT startswith(name, '##MS_')"), "no_password_policy"),
    ]
    counts = reduce(DataFrame.unionByName, findings).groupBy("server_id", "check_name").agg(F.count("*").alias("findings"))
    every = databases.select("server_id").distinct().select("server_id", F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    return every.join(counts, ["server_id", "check_name"], "left").select("server_id", "check_name", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))


def desired_state_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = ("fleet_databases", "backup_history", "database_files", "plan_cache", "principals")
    return desired_state_report(*(read_table(spark, root, name) for name in tables))
