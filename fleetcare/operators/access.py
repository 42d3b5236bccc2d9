"""Access review: what each login and user may do, roles within roles included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.graphs import reach
from fleetcare.operators.security import SCOPE
from fleetcare.sources.tables import read_table

PERMISSION = ["class_desc", "major_id", "permission_name"]


def effective_permissions(principals: DataFrame) -> DataFrame:
    """One row per user and permission that it holds itself or through roles.

    Roles within roles count at any depth, and circles of roles are allowed. A denial
    anywhere beats every grant. `is_direct` says that the user itself has an entry. Built-in
    roles have no powers beyond their listed entries, and dropped roles have none.

    What a role conveys is worked out once per role, then handed to its members.
    """
    entries = principals.select("principal_id", F.inline("permissions")).select(
        "principal_id", *PERMISSION, F.coalesce(F.col("state_desc") == "DENY", F.lit(False)).alias("denied"))
    member_of = principals.select("principal_id", F.explode("role_principal_ids").alias("role_id")).distinct()
    within = reach(member_of.select(F.col("role_id").alias("item"), F.col("role_id").alias("node")),
                   member_of.select(F.col("principal_id").alias("node"), F.col("role_id").alias("next")))
    conveyed = within.join(entries, F.col("node") == F.col("principal_id")).groupBy(F.col("item").alias("role_id"), *PERMISSION).agg(
        F.max("denied").alias("denied"))
    through_roles = member_of.join(conveyed, "role_id").select("principal_id", *PERMISSION, "denied", F.lit(False).alias("direct"))
    held = entries.withColumn("direct", F.lit(True)).unionByName(through_roles)
    users = principals.where("type <> 'R'").select(*SCOPE, "principal_id", "name")
    return users.join(held, "principal_id").groupBy(*SCOPE, "principal_id", "name", *PERMISSION).agg(
        F.when(F.max("denied"), "DENY").otherwise("GRANT").alias("state"), F.max("direct").alias("is_direct"))


def effective_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_permissions(read_table(spark, root, "principals"))


# Reference SQL (DuckDB): permissions of every user through roles at any depth.
EFFECTIVE_PERMISSIONS_SQL = """
WITH RECURSIVE m AS (SELECT principal_id, unnest(role_principal_ids) AS role_id FROM principals),
h(user_id, holder) AS (
  SELECT principal_id, principal_id FROM principals WHERE type <> 'R'
  UNION
  SELECT h.user_id, m.role_id FROM h JOIN m ON m.principal_id = h.holder
), p AS (SELECT principal_id, unnest(permissions, recursive := true) FROM principals)
SELECT u.server_id, u.database_id, u.principal_id, u.name, p.class_desc, p.major_id, p.permission_name,
  CASE WHEN bool_or(p.state_desc = 'DENY') THEN 'DENY' ELSE 'GRANT' END AS state, bool_or(h.holder = h.user_id) AS is_direct
FROM h JOIN p ON p.principal_id = h.holder JOIN principals u ON u.principal_id = h.user_id
GROUP BY ALL
"""
