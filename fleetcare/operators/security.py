"""Security reports: role memberships, privileged members and permissions.

Principals are logins, users and roles, each with the ids of its roles and its
permissions. Those with a NULL database_id belong to the server, the others to one
database. Memberships are followed one hop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.sources.tables import read_table

SCOPE = ["server_id", "database_id"]


def _named(principals: DataFrame, prefix: str) -> DataFrame:
    return principals.select(F.col("server_id").alias("of_server"), F.col("database_id").alias("of_database"),
                             F.col("principal_id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))


def _same_scope() -> Column:
    return (F.col("server_id") == F.col("of_server")) & F.col("database_id").eqNullSafe(F.col("of_database"))


def role_memberships(principals: DataFrame, keep_unassigned: bool = False) -> DataFrame:
    """Member and role pairs of every server and database: server_id, database_id, member_name, member_type, role_name.

    Members may be roles themselves. A role that was dropped has no name any more, and its
    pairs are left out. With `keep_unassigned`, every principal that is not a role is
    listed instead, with a NULL role if it has none.
    """
    members = principals.select(*SCOPE, "principal_id", F.col("name").alias("member_name"), F.col("type").alias("member_type"), "role_principal_ids")
    pairs = members.select("*", F.explode("role_principal_ids").alias("member_of")).join(
        _named(principals, "role"), (F.col("member_of") == F.col("role_id")) & _same_scope())
    out = [*SCOPE, "member_name", "member_type", "role_name"]
    if not keep_unassigned:
        return pairs.select(*out)
    return members.where("member_type <> 'R'").join(pairs.select("principal_id", "role_name"), "principal_id", "left").select(*out)


def privileged_members(principals: DataFrame) -> DataFrame:
    """Members of the server administrator role, and of the database owner roles other than the built-in owners themselves."""
    administrator = F.col("database_id").isNull() & (F.col("role_name") == "sysadmin")
    owner = F.col("database_id").isNotNull() & F.col("role_name").isin("dbo", "db_owner") & ~F.col("member_name").isin("db", "dbo", "db_owner")
    return role_memberships(principals).where(administrator | owner)


def permission_report(principals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each permission with grantee, grantor, class, state and target.

    What the target id means depends on the class. A permission on an object has the schema
    and name of the object, both NULL once it was dropped. One on a schema has the schema's
    id alone, since the catalog names no schema by id. Others apply to the whole server or
    database and have no target.
    """
    granted = principals.select(*SCOPE, F.col("name").alias("grantee_name"), F.col("type").alias("grantee_type"), F.inline("permissions"))
    objects = catalog.groupBy(F.col("server_id").alias("o_server"), F.col("database_id").alias("o_database"), "object_id").agg(
        F.min("schema_name").alias("schema_name"), F.min("object_name").alias("object_name"))
    on_object = F.col("class_desc") == "OBJECT_OR_COLUMN"
    target = on_object & (F.col("major_id") == F.col("object_id")) & (F.col("server_id") == F.col("o_server")) & (F.col("database_id") == F.col("o_database"))
    return granted.join(_named(principals, "grantor"), (F.col("grantor_principal_id") == F.col("grantor_id")) & _same_scope(), "left").join(
        objects, target, "left").select(
        *SCOPE, "permission_id", "grantee_name", "grantee_type", "grantor_name", "class_desc", "permission_name", "state_desc",
        F.when(F.col("major_id") != 0, F.col("major_id")).alias("target_id"), "schema_name", "object_name")


def role_memberships_job(spark: SparkSession, root: str) -> DataFrame:
    return role_memberships(read_table(spark, root, "principals"))


def privileged_members_job(spark: SparkSession, root: str) -> DataFrame:
    return privileged_members(read_table(spark, root, "principals"))


def permission_report_job(spark: SparkSession, root: str) -> DataFrame:
    return permission_report(read_table(spark, root, "principals"), read_table(spark, root, "index_catalog"))
