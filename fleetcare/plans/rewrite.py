"""File-granular rewrites: delete marked rows by rewriting only the files that hold them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetcare.plans import store

DOOMED = "_doomed"


def read_files(spark: SparkSession, path: str, m: store.Manifest, files: list[str]) -> DataFrame:
    """Rows of the given live files only, with `_file` and `_row` (row index in the file)."""
    schema = store.table_schema(m)
    parts = [StructField(c, StringType()) for c in m.partition_by]
    base = f"{path}/data"
    df = spark.read.option("basePath", base).schema(
        StructType(schema.fields + [StructField(store.WRITE_COL, StringType())] + parts)
    ).parquet(*store.scan_paths(path, m, files))
    return df.select(
        *schema.fieldNames(), *m.partition_by,
        F.regexp_extract(F.col("_metadata.file_path"), r"/data/(write=.*)$", 1).alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


@dataclass
class DeleteResult:
    rows_deleted: int
    files_dropped: int
    files_rewritten: int
    version: int


def delete_rows(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame], operation: str,
                m: store.Manifest | None = None) -> DeleteResult:
    """Delete the rows that `mark` flags (it adds a boolean `_doomed` column).

    A first pass counts flagged rows per file on the table's columns; files
    whose rows are all flagged leave the manifest without being rewritten, and
    only files holding some flagged rows are read again and rewritten without
    them. The new version is committed after its row count is verified.
    `mark` must be deterministic, since it runs on both passes.
    """
    own = m is None
    m = store.begin(spark, path, operation) if own else m
    try:
        if not m.files:
            return DeleteResult(0, 0, 0, m.version)
        flagged = mark(read_files(spark, path, m, m.files))
        per_file = flagged.groupBy("_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(DOOMED)).alias("doomed")
        ).filter(F.col("doomed") > 0).collect()
        if not per_file:
            return DeleteResult(0, 0, 0, m.version)
        whole = [r["_file"] for r in per_file if r["doomed"] == r["rows"]]
        partial = [r["_file"] for r in per_file if r["doomed"] < r["rows"]]
        deleted = sum(r["doomed"] for r in per_file)
        added: list[str] = []
        if partial:
            kept_rows = sum(r["rows"] - r["doomed"] for r in per_file if r["_file"] in set(partial))
            kept = mark(read_files(spark, path, m, partial)).filter(~F.col(DOOMED))
            out = kept.select(*store.table_schema(m).fieldNames(), *m.partition_by)
            added = store.write_files(out, path, m.partition_by)
            written = _count_files(spark, path, m, added)
            if written != kept_rows:
                raise RuntimeError(f"rewrite of {path} wrote {written} rows, expected {kept_rows}")
        new = store.replace_files(spark, path, m, whole + partial, added)
        store.log(spark, path, operation, "commit", f"deleted={deleted} dropped={len(whole)} rewritten={len(partial)}",
                  new.version)
        return DeleteResult(deleted, len(whole), len(partial), new.version)
    finally:
        if own:
            store.finish(spark, path)


def _count_files(spark: SparkSession, path: str, m: store.Manifest, files: list[str]) -> int:
    return read_files(spark, path, m, files).count() if files else 0
