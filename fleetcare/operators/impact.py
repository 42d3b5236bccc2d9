"""Impact of changing a table: the cached routines that use it or a table that refers to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.graphs import reach
from fleetcare.operators.indexes import OBJECT
from fleetcare.sources.tables import read_table

SCOPE = ["server_id", "database_id"]
ROUTINE = [*SCOPE, "plan_handle"]
# A character that may stand within a name.
LETTER = r"[\p{L}\p{Nd}_@#$]"
# Names and texts are compared by their words, and by their other characters for names without a word.
PIECE = rf"{LETTER}+|[^\p{{L}}\p{{Nd}}_@#$\s]"


def table_uses(tables: DataFrame, plans: DataFrame) -> DataFrame:
    """Which routine names which table as a whole word, in any case, in its text: `ROUTINE` and object_id, repeated rows included.

    Words of the texts meet the names by key. Names of several words meet them by their first
    one, and are then looked up in the text.
    """
    name = F.lower("object_name")
    names = tables.select(*OBJECT, name.alias("name"), F.regexp_extract(name, PIECE, 0).alias("word")).distinct()
    texts = plans.where("database_id IS NOT NULL AND query_text IS NOT NULL").select(*ROUTINE, F.lower("query_text").alias("text"))
    words = texts.select(*ROUTINE, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)))).alias("word"))
    hits = words.join(names, [*SCOPE, "word"])
    one_word = F.col("name").rlike(f"^{LETTER}+$")
    whole = F.concat(F.lit(rf"(?<!{LETTER})\Q"), F.col("name"), F.lit(rf"\E(?!{LETTER})"))
    looked_up = hits.where(~one_word).join(texts, ROUTINE).where(F.regexp_like("text", whole))
    return hits.where(one_word).select(*ROUTINE, "object_id").union(looked_up.select(*ROUTINE, "object_id"))


def routine_impact(tables: DataFrame, plans: DataFrame) -> DataFrame:
    """Per table, the number of cached routines that use it, and of those that use it or any table that refers to it.

    References are foreign keys, followed at any depth; they may form circles. Tables that no
    routine uses are listed with zeros. Only routines and tables of the same database relate.

    Routines that use the same tables are counted together before references are followed,
    so the work depends on how many such sets there are, not on how many routines.
    """
    used = table_uses(tables, plans).groupBy(*ROUTINE).agg(F.array_sort(F.collect_set("object_id")).alias("used"))
    alike = used.groupBy(*SCOPE, "used").agg(F.count(F.lit(1)).alias("routines")).withColumn(
        "item", F.struct(*SCOPE, F.md5(F.array_join(F.col("used").cast("array<string>"), ",").cast("binary")).alias("used")))
    start = alike.select("item", *SCOPE, F.explode("used").alias("object_id")).select("item", F.struct(*OBJECT).alias("node"))
    refers = tables.select(*OBJECT, F.explode("foreign_key_columns.referenced_object_id").alias("referenced")).select(
        F.struct(*OBJECT).alias("node"), F.struct(*SCOPE, F.col("referenced").alias("object_id")).alias("next"))
    affected = reach(start, refers).join(alike.select("item", "used", "routines"), "item").select("node.*", "used", "routines")
    direct = F.when(F.array_contains("used", F.col("object_id")), F.col("routines")).otherwise(0)
    counts = affected.groupBy(*OBJECT).agg(F.sum(direct).alias("direct"), F.sum("routines").alias("all"))
    return tables.select(*OBJECT, "object_name").dropDuplicates(OBJECT).join(counts, OBJECT, "left").select(
        *OBJECT, "object_name", F.coalesce("direct", F.lit(0)).alias("direct_routines"), F.coalesce("all", F.lit(0)).alias("all_routines"))


def routine_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return routine_impact(read_table(spark, root, "table_reports"), read_table(spark, root, "plan_cache"))


# Reference SQL (DuckDB): routines per table, directly and through foreign keys.
ROUTINE_IMPACT_SQL = r"""
WITH RECURSIVE f AS (
  SELECT DISTINCT server_id, database_id, object_id, unnest(foreign_key_columns).referenced_object_id AS referenced FROM table_reports
), r(server_id, database_id, object_id, via) AS (
  SELECT server_id, database_id, object_id, object_id FROM table_reports
  UNION
  SELECT r.server_id, r.database_id, r.object_id, f.object_id FROM r
  JOIN f ON f.server_id = r.server_id AND f.database_id = r.database_id AND f.referenced = r.via
), u AS (
  SELECT DISTINCT t.server_id, t.database_id, t.object_id, p.plan_handle FROM table_reports t
  JOIN plan_cache p ON p.server_id = t.server_id AND p.database_id = t.database_id
    AND regexp_matches(p.query_text, '(^|[^\pL\p{Nd}_@#$])' || regexp_escape(t.object_name) || '($|[^\pL\p{Nd}_@#$])', 'i')
)
SELECT t.server_id, t.database_id, t.object_id, t.object_name,
  count(DISTINCT u.plan_handle) FILTER (r.via = t.object_id) AS direct_routines, count(DISTINCT u.plan_handle) AS all_routines
FROM table_reports t
JOIN r ON r.server_id = t.server_id AND r.database_id = t.database_id AND r.object_id = t.object_id
LEFT JOIN u ON u.server_id = r.server_id AND u.database_id = r.database_id AND u.object_id = r.via
GROUP BY ALL
"""
