"""Plan cache reports: root operator costs, plan reuse, single-use bloat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div, ratio_half_up
from fleetcare.functions.xml import is_well_formed
from fleetcare.sources.tables import read_table

MB = 1048576

# Root operators of every statement plan, at any depth, under the plan's default namespace.
ROOT_COST_PATH = '//RelOp[@NodeId="0"]/@EstimatedTotalSubtreeCost'


def plan_costs(plans: DataFrame, database_id: int | None = None) -> DataFrame:
    """Estimated subtree cost of each statement's root operator, dearest first.

    Plans that are NULL or not well-formed are screened out before the XPath
    runs, since XPath fails the whole job on broken markup.
    """
    df = plans.filter(is_well_formed(F.col("query_plan"), "ShowPlanXML"))
    if database_id is not None:
        df = df.filter(F.col("database_id") == database_id)
    costs = F.explode(F.xpath("query_plan", F.lit(ROOT_COST_PATH)))
    return df.select("server_id", "plan_handle", "database_id", "query_text", costs.alias("c")).select(
        "server_id", "plan_handle", "database_id", "query_text", F.col("c").cast("double").alias("subtree_cost")
    ).orderBy(F.desc("subtree_cost"))


def cached_plans(plans: DataFrame, database_id: int | None = None) -> DataFrame:
    """Cached plans with use count, size in KB, cache object type and text,
    most used first; optionally only those of one database."""
    df = plans if database_id is None else plans.filter(F.col("database_id") == database_id)
    return df.select(
        "server_id", "plan_handle", "database_id", "cacheobjtype", "usecounts",
        int_div(F.col("size_in_bytes"), 1024).alias("size_kb"), "query_text",
    ).orderBy(F.desc("usecounts"))


def plan_reuse(plans: DataFrame) -> DataFrame:
    """Cached plans per identical statement text on each server, most plans first."""
    return plans.filter(F.col("query_text").isNotNull()).groupBy("server_id", "query_text").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sum("usecounts").alias("total_use"),
        int_div(F.sum("size_in_bytes"), 1024).alias("size_kb"),
    ).orderBy(F.desc("plans"))


def plan_cache_profile(plans: DataFrame) -> DataFrame:
    """Per server and object type: plans used once, twice and more; sizes; mean
    uses; and single-use fractions of the plan count and of the rounded size."""
    single = F.col("usecounts") == 1
    g = plans.groupBy("server_id", "objtype").agg(
        F.count(F.lit(1)).alias("total_plans"),
        F.count_if(single).alias("plans_1_use"),
        F.count_if(F.col("usecounts") == 2).alias("plans_2_use"),
        F.count_if(F.col("usecounts") > 2).alias("plans_3plus_use"),
        F.sum("size_in_bytes").alias("bytes"),
        F.sum(F.when(single, F.col("size_in_bytes")).otherwise(0)).alias("bytes_1"),
        F.sum("usecounts").alias("uses"),
        F.sum(F.when(F.col("usecounts") > 1, F.col("usecounts"))).alias("multi_uses"),
        F.count_if(F.col("usecounts") > 1).alias("multi_plans"),
    )
    total_mb = ratio_half_up(F.col("bytes"), MB, 2, 12)
    mb_1 = ratio_half_up(F.col("bytes_1"), MB, 2, 18)
    return g.select(
        "server_id", "objtype", "total_plans", "plans_1_use", "plans_2_use", "plans_3plus_use",
        total_mb.alias("total_mb"), mb_1.alias("mb_1_use"),
        ratio_half_up(F.col("uses"), F.col("total_plans"), 2, 12).alias("avg_use"),
        ratio_half_up(F.col("multi_uses"), F.col("multi_plans"), 2, 12).alias("avg_multi_use"),
        ratio_half_up(F.col("plans_1_use"), F.col("total_plans"), 2, 18).alias("pct_plan_1_use"),
        ratio_half_up(mb_1 * 100, total_mb * 100, 2, 18).alias("pct_mb_1_use"),
    )


def adhoc_bloat(plans: DataFrame, max_mb: int = 200, max_pct: int = 25) -> DataFrame:
    """Cache memory held by single-use ad hoc plans per server, flagged when it
    exceeds `max_mb` megabytes or `max_pct` percent of the cache."""
    adhoc = (F.col("usecounts") == 1) & (F.lower("objtype") == "adhoc")
    g = plans.groupBy("server_id").agg(
        F.sum("size_in_bytes").alias("bytes"),
        F.sum(F.when(adhoc, F.col("size_in_bytes")).otherwise(0)).alias("adhoc_bytes"),
    )
    adhoc_mb = ratio_half_up(F.col("adhoc_bytes"), MB, 2, 14)
    return g.select(
        "server_id",
        ratio_half_up(F.col("bytes"), MB, 2, 14).alias("total_mb"),
        adhoc_mb.alias("adhoc_mb"),
        ratio_half_up(F.col("adhoc_bytes") * 100, F.col("bytes"), 2, 14).alias("adhoc_pct"),
        ((F.col("adhoc_bytes") > max_mb * MB) | (F.col("adhoc_bytes") * 100 > F.col("bytes") * max_pct)).alias("flagged"),
    )


def cached_plans_job(spark: SparkSession, root: str) -> DataFrame:
    return cached_plans(read_table(spark, root, "plan_cache"))


def plan_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_costs(read_table(spark, root, "plan_cache"))


def plan_reuse_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_reuse(read_table(spark, root, "plan_cache"))


def plan_cache_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_cache_profile(read_table(spark, root, "plan_cache"))


def adhoc_bloat_job(spark: SparkSession, root: str) -> DataFrame:
    return adhoc_bloat(read_table(spark, root, "plan_cache"))


# Reference SQL (DuckDB): root operator costs, found by pattern in well-formed plans.
PLAN_COSTS_SQL = """
SELECT server_id, plan_handle, database_id, query_text, CAST(c AS DOUBLE) AS subtree_cost
FROM (
  SELECT *, unnest(regexp_extract_all(query_plan, '<RelOp NodeId="0"[^>]*EstimatedTotalSubtreeCost="([^"]*)"', 1)) AS c
  FROM plan_cache WHERE regexp_matches(query_plan, '</ShowPlanXML>\\s*$')
)
"""

# Reference SQL (DuckDB): plans per identical statement text.
PLAN_REUSE_SQL = """
SELECT server_id, query_text, count(*) AS plans, CAST(sum(usecounts) AS BIGINT) AS total_use,
  CAST(sum(size_in_bytes) // 1024 AS BIGINT) AS size_kb
FROM plan_cache WHERE query_text IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): plan cache profile per object type.
PLAN_CACHE_PROFILE_SQL = """
WITH g AS (
  SELECT server_id, objtype, count(*) AS total_plans,
    count(*) FILTER (WHERE usecounts = 1) AS plans_1_use,
    count(*) FILTER (WHERE usecounts = 2) AS plans_2_use,
    count(*) FILTER (WHERE usecounts > 2) AS plans_3plus_use,
    sum(size_in_bytes)::HUGEINT AS b, coalesce(sum(size_in_bytes) FILTER (WHERE usecounts = 1), 0)::HUGEINT AS b1,
    sum(usecounts)::HUGEINT AS u, sum(usecounts) FILTER (WHERE usecounts > 1)::HUGEINT AS mu,
    count(*) FILTER (WHERE usecounts > 1) AS mp
  FROM plan_cache GROUP BY ALL
), r AS (
  SELECT *, ((2 * b * 100 + 1048576) // 2097152) AS tmb100, ((2 * b1 * 100 + 1048576) // 2097152) AS mb1100 FROM g
)
SELECT server_id, objtype, total_plans, plans_1_use, plans_2_use, plans_3plus_use,
  CAST(tmb100 * 0.01 AS DECIMAL(12,2)) AS total_mb, CAST(mb1100 * 0.01 AS DECIMAL(18,2)) AS mb_1_use,
  CAST(((2 * u * 100 + total_plans) // (2 * total_plans)) * 0.01 AS DECIMAL(12,2)) AS avg_use,
  CAST(CASE WHEN mp > 0 THEN ((2 * mu * 100 + mp) // (2 * mp)) * 0.01 END AS DECIMAL(12,2)) AS avg_multi_use,
  CAST(((2 * plans_1_use::HUGEINT * 100 + total_plans) // (2 * total_plans)) * 0.01 AS DECIMAL(18,2)) AS pct_plan_1_use,
  CAST(CASE WHEN tmb100 > 0 THEN ((2 * mb1100 * 100 + tmb100) // (2 * tmb100)) * 0.01 END AS DECIMAL(18,2)) AS pct_mb_1_use
FROM r
"""

# Reference SQL (DuckDB): single-use ad hoc plan memory per server.
ADHOC_BLOAT_SQL = """
WITH g AS (
  SELECT server_id, sum(size_in_bytes)::HUGEINT AS b,
    coalesce(sum(size_in_bytes) FILTER (WHERE usecounts = 1 AND lower(objtype) = 'adhoc'), 0)::HUGEINT AS a
  FROM plan_cache GROUP BY server_id
)
SELECT server_id,
  CAST(((2 * b * 100 + 1048576) // 2097152) * 0.01 AS DECIMAL(14,2)) AS total_mb,
  CAST(((2 * a * 100 + 1048576) // 2097152) * 0.01 AS DECIMAL(14,2)) AS adhoc_mb,
  CAST(CASE WHEN b > 0 THEN ((2 * a * 10000 + b) // (2 * b)) * 0.01 END AS DECIMAL(14,2)) AS adhoc_pct,
  (a > 200 * 1048576 OR a * 100 > b * 25) AS flagged
FROM g
"""
