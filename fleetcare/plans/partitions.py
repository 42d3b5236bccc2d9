"""Range-partitioned tables: assign, report, split, merge, switch out and purge.

A range-partitioned table stores its boundary list in the manifest and its
rows in folders named by each partition's lower boundary (`range_lower`,
'MIN' for the first partition). Folder names never change when partitions
are renumbered, so the boundary list is the source of truth for numbers.
With `right` boundaries a value equal to a boundary goes to the upper
partition; with `left` to the lower one. NULL goes to partition 1.
"""

from __future__ import annotations

import datetime as dt

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.times import ntz
from fleetcare.plans import store
from fleetcare.plans.rewrite import read_files
from fleetcare.session import new_work_dir
from fleetcare.sources.tables import read_table

KEY = "range_lower"
MIN_KEY = "MIN"
REPORT_SCHEMA = ("partition_number INT, rows BIGINT, lower_boundary TIMESTAMP_NTZ, upper_boundary TIMESTAMP_NTZ, "
                 "boundary_type STRING, range_label STRING")


def monthly_boundaries(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """First instant of every month from `first` to `last`, inclusive."""
    out, cur = [], dt.datetime(first.year, first.month, 1)
    while cur <= last:
        out.append(cur)
        cur += relativedelta(months=1)
    return out


# The invoice table's boundaries: every month start from 2015-09 to 2024-12 (112 values).
INVOICE_BOUNDARIES = monthly_boundaries(dt.datetime(2015, 9, 1), dt.datetime(2024, 12, 1))


def key_of(b: dt.datetime | None) -> str:
    return MIN_KEY if b is None else b.strftime("%Y%m%dT%H%M%S")


def _count_at_or_below(col: Column, bounds: list, side: str, lo: int, hi: int) -> Column:
    """Number of bounds[lo:hi] that lie below the value (at or below for
    `right`), as a balanced tree of comparisons: log2(n) per row, all plain
    expressions that stay inside generated code."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    b = ntz(bounds[mid])
    below = b <= col if side == "right" else b < col
    return F.when(below, _count_at_or_below(col, bounds, side, mid + 1, hi)).otherwise(
        _count_at_or_below(col, bounds, side, lo, mid))


def partition_number(col: Column, boundaries: list[dt.datetime], side: str = "right") -> Column:
    """1 + the number of boundaries at or below the value (`right`), or strictly
    below it (`left`). NULL values are in partition 1."""
    bounds = sorted(boundaries)
    n = _count_at_or_below(col, bounds, side, 0, len(bounds))
    return F.when(col.isNull(), F.lit(1)).otherwise(n + 1).cast("int")


def assign_partitions(df: DataFrame, col: str, boundaries: list[dt.datetime], side: str = "right") -> DataFrame:
    """Add `partition_number`, `lower_boundary` and the folder key `range_lower`.

    The number comes from a comparison tree; the boundary and key are looked up
    by that number in literal arrays of the boundary list, so the whole
    assignment is plain expressions with no join.
    """
    bounds = sorted(boundaries)
    n = partition_number(F.col(col), bounds, side)
    lowers = F.array(F.lit(None).cast("timestamp_ntz"), *[ntz(b) for b in bounds])
    keys = F.array(*[F.lit(key_of(b)) for b in [None, *bounds]])
    return df.withColumn("partition_number", n).withColumn(
        "lower_boundary", F.element_at(lowers, F.col("partition_number"))).withColumn(
        KEY, F.element_at(keys, F.col("partition_number")))


def _fmt(b: dt.datetime | None, open_end: str) -> str:
    return open_end if b is None else b.strftime("%Y-%m-%d %H:%M:%S.") + f"{b.microsecond // 1000:03d}"


def report_rows(spark: SparkSession, counts: DataFrame, col: str, boundaries: list[dt.datetime],
                side: str = "right") -> DataFrame:
    """One report row per partition, empty ones included, from (range_lower, rows) counts.

    The partition list is built from the boundary list (n + 1 rows) and left
    joined to the counts, which are one small row per non-empty partition.
    """
    parts = []
    for i in range(len(boundaries) + 1):
        lo = boundaries[i - 1] if i > 0 else None
        hi = boundaries[i] if i < len(boundaries) else None
        if side == "right":
            label = f"{col} >= {_fmt(lo, 'Min')} and < {_fmt(hi, 'Max')}"
        else:
            label = f"{col} > {_fmt(lo, 'Min')} and <= {_fmt(hi, 'Max')}"
        parts.append((i + 1, key_of(lo), lo, hi, side.upper(), label))
    listed = spark.createDataFrame(
        parts, "partition_number INT, range_lower STRING, lower_boundary TIMESTAMP_NTZ, "
               "upper_boundary TIMESTAMP_NTZ, boundary_type STRING, range_label STRING")
    return listed.join(counts, KEY, "left").select(
        "partition_number", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "lower_boundary",
        "upper_boundary", "boundary_type", "range_label",
    )


def partition_report(df: DataFrame, col: str, boundaries: list[dt.datetime], side: str = "right") -> DataFrame:
    """Rows per range partition of a DataFrame, empty partitions included."""
    counts = assign_partitions(df.select(col), col, boundaries, side).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    return report_rows(df.sparkSession, counts, col, boundaries, side)


def boundaries_of(m: store.Manifest) -> list[dt.datetime]:
    return [dt.datetime.fromisoformat(b) for b in m.properties.get("boundaries", [])]


def _props(col: str, boundaries: list[dt.datetime], side: str) -> dict:
    return {"column": col, "side": side, "boundaries": [b.isoformat() for b in sorted(boundaries)]}


def create_partitioned(df: DataFrame, path: str, col: str, boundaries: list[dt.datetime],
                       side: str = "right") -> store.Manifest:
    """Write `df` as a range-partitioned table, clustered by `col` within folders,
    and store the boundary list with it."""
    out = assign_partitions(df, col, boundaries, side).drop("partition_number", "lower_boundary")
    m = store.create(out, path, partition_by=[KEY], properties=_props(col, boundaries, side), order_by=[col])
    store.log(df.sparkSession, path, "range_partition", "create", f"boundaries={len(boundaries)}", m.version)
    return m


def table_report(spark: SparkSession, path: str) -> DataFrame:
    """Partition report of a stored range-partitioned table."""
    m = store.manifest(spark, path)
    counts = store.read(spark, path).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    return report_rows(spark, counts, m.properties["column"], boundaries_of(m), m.properties["side"])


def _files_of(m: store.Manifest, keys: set[str]) -> list[str]:
    return [f for f in m.files if any(f"/{KEY}={k}/" in f"/{f}" for k in keys)]


def _moved(spark: SparkSession, path: str, m: store.Manifest, keys: set[str], boundaries: list[dt.datetime],
           operation: str) -> tuple[list[str], list[str]]:
    """Write the partitions named by `keys` anew under another boundary list: their old and new files."""
    col, side = m.properties["column"], m.properties["side"]
    old = _files_of(m, keys)
    added: list[str] = []
    if old:
        rows = read_files(spark, path, m, old).drop("_file", "_row", KEY)
        before = store.checksum(rows)
        moved = assign_partitions(rows, col, boundaries, side).drop("partition_number", "lower_boundary")
        added = store.write_files(moved.repartitionByRange(col).sortWithinPartitions(col), path, [KEY])
        after = store.checksum(read_files(spark, path, m, added).drop("_file", "_row", KEY)) if added else (0, 0)
        if before != after:
            raise RuntimeError(f"{operation}: rewritten rows differ from the originals")
        store.log(spark, path, operation, "rewrite", f"partitions={sorted(keys)} rows={before[0]}", m.version)
    return old, added


def _rehome(spark: SparkSession, path: str, m: store.Manifest, keys: set[str], boundaries: list[dt.datetime],
            operation: str) -> store.Manifest:
    """Rewrite the partitions named by `keys` under a new boundary list and commit."""
    old, added = _moved(spark, path, m, keys, boundaries, operation)
    new = store.replace_files(spark, path, m, old, added, _props(m.properties["column"], boundaries, m.properties["side"]))
    store.log(spark, path, operation, "boundaries", f"count={len(boundaries)}", new.version)
    return new


def split_partition(spark: SparkSession, path: str, boundary: dt.datetime | None = None) -> store.Manifest:
    """Add a boundary (by default the highest plus one month) and re-home only
    the rows of the partition it cuts."""
    m = store.begin(spark, path, "split_partition")
    try:
        bounds = boundaries_of(m)
        if not bounds:
            raise store.RewriteRefused("the table has no boundary to split after")
        new_b = boundary or (max(bounds) + relativedelta(months=1))
        if new_b in bounds:
            raise store.RewriteRefused(f"boundary {new_b} exists")
        store.log(spark, path, "split_partition", "add boundary", new_b.isoformat(), m.version)
        cut = max((b for b in bounds if b < new_b), default=None)
        return _rehome(spark, path, m, {key_of(cut)}, sorted(bounds + [new_b]), "split_partition")
    finally:
        store.finish(spark, path)


def merge_partitions(spark: SparkSession, path: str, boundary: dt.datetime) -> store.Manifest:
    """Remove one boundary; the partitions on either side become one and later
    partitions are renumbered down by one. Only those two are rewritten."""
    m = store.begin(spark, path, "merge_partitions")
    try:
        bounds = boundaries_of(m)
        if boundary not in bounds:
            raise store.RewriteRefused(f"no boundary {boundary}")
        below = max((b for b in bounds if b < boundary), default=None)
        store.log(spark, path, "merge_partitions", "remove boundary", boundary.isoformat(), m.version)
        return _rehome(spark, path, m, {key_of(below), key_of(boundary)}, [b for b in bounds if b != boundary],
                       "merge_partitions")
    finally:
        store.finish(spark, path)


def switch_out(spark: SparkSession, path: str, before: dt.datetime, staging: str) -> DataFrame:
    """Move every partition whose lower boundary is before `before` to a staging
    table of the same layout, verify the staged counts, and drop the moved
    partitions from the source. Returns (partition_number, lower_boundary, rows)."""
    m = store.begin(spark, path, "switch_out")
    try:
        return _switch_out(spark, path, m, before, staging)
    finally:
        store.finish(spark, path)


def _switch_out(spark: SparkSession, path: str, m: store.Manifest, before: dt.datetime, staging: str) -> DataFrame:
    bounds = boundaries_of(m)
    col, side = m.properties["column"], m.properties["side"]
    moved_parts = [(i + 2, b) for i, b in enumerate(bounds) if b < before]
    keys = {key_of(b) for _, b in moved_parts}
    files = _files_of(m, keys)
    rows = read_files(spark, path, m, files).drop("_file", "_row") if files else None
    staged_counts: dict[str, int] = {}
    if rows is not None:
        source_counts = {r[KEY]: r["n"] for r in rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).collect()}
        sm = store.latest_manifest(spark, staging)
        data = rows.repartitionByRange(KEY, col).sortWithinPartitions(KEY, col)
        added = store.write_files(data, staging, [KEY])
        if sm is None:
            sm = store.commit(spark, staging, added, store.table_schema(m), None, [KEY], _props(col, bounds, side))
        else:
            sm = store.replace_files(spark, staging, sm, [], added)
        staged_counts = {r[KEY]: r["n"] for r in read_files(spark, staging, sm, added).groupBy(KEY).agg(
            F.count(F.lit(1)).alias("n")).collect()}
        if staged_counts != source_counts:
            raise RuntimeError("staged partition counts differ from the source")
        store.log_steps(spark, path, "switch_out", [
            (f"partition {n}", f"lower={b.isoformat()} rows={staged_counts.get(key_of(b), 0)}") for n, b in moved_parts
        ])
        store.replace_files(spark, path, m, files, [])
    out = [(n, b, staged_counts.get(key_of(b), 0)) for n, b in moved_parts]
    return spark.createDataFrame(out, "partition_number INT, lower_boundary TIMESTAMP_NTZ, rows BIGINT")


def _purge_month(spark: SparkSession, path: str, purge_date: dt.datetime, as_of: dt.datetime, keep_years: int) -> dt.datetime:
    """The month to purge before; refused without a table or if rows must still be kept."""
    floored = dt.datetime(purge_date.year, purge_date.month, 1)
    if store.latest_manifest(spark, path) is None:
        raise store.RewriteRefused(f"no table at {path}")
    limit = dt.datetime(as_of.year - keep_years, 1, 1)
    if floored > limit:
        raise store.RewriteRefused(f"purge date {floored:%Y-%m-%d} is later than {limit:%Y-%m-%d}")
    return floored


def _refuse_purge(spark: SparkSession, path: str, m: store.Manifest, floored: dt.datetime) -> None:
    """Refuse to purge a table with rows below all boundaries, or with nothing to purge."""
    first = read_files(spark, path, m, _files_of(m, {MIN_KEY})).count() if _files_of(m, {MIN_KEY}) else 0
    if first:
        raise store.RewriteRefused(f"partition 1 holds {first} rows")
    if not any(b < floored for b in boundaries_of(m)):
        raise store.RewriteRefused("no boundary lies before the purge date")


def purge_partitions(spark: SparkSession, path: str, purge_date: dt.datetime, requestor: str, approver: str,
                     as_of: dt.datetime, keep_years: int = 6) -> DataFrame:
    """Purge partitions older than `purge_date` (floored to its month) after guards.

    Guards, each refusing the job: the table exists; the floored date is no
    later than 1 January of year(as_of) - keep_years; partition 1 is empty; some
    boundary lies before the floored date. The files of the old partitions are
    counted and leave the table without being copied, the table is checked to
    hold no row before the floored date, and then the boundaries before it are removed.
    Every step is logged with the requestor, approver and runner.
    """
    op = "purge_partitions"
    floored = _purge_month(spark, path, purge_date, as_of, keep_years)
    m = store.begin(spark, path, op)
    try:
        store.log(spark, path, op, "request", f"purge_date={floored.isoformat()}", m.version, requestor, approver)
        bounds = boundaries_of(m)
        col = m.properties["column"]
        _refuse_purge(spark, path, m, floored)
        rows_before = store.read(spark, path).count()
        old = [(i + 2, b) for i, b in enumerate(bounds) if b < floored]
        files = _files_of(m, {key_of(b) for _, b in old})
        counts = {r[KEY]: r["count"] for r in read_files(spark, path, m, files).groupBy(KEY).count().collect()} if files else {}
        removed_rows = sum(counts.values())
        m2 = store.replace_files(spark, path, m, files, [])
        store.log_steps(spark, path, op, [(f"discard partition {n}", f"lower={b.isoformat()} rows={counts.get(key_of(b), 0)}")
                                          for n, b in old], m2.version, requestor, approver)
        left = store.read(spark, path).filter(F.col(col) < ntz(floored)).count()
        if left:
            raise RuntimeError(f"{left} rows before {floored} remain; boundaries kept")
        kept = [b for b in bounds if b >= floored]
        m3 = store.replace_files(spark, path, m2, [], [], _props(col, kept, m.properties["side"]))
        store.log(spark, path, op, "remove boundaries", f"removed={len(bounds) - len(kept)}", m3.version,
                  requestor, approver)
        remaining = rows_before - removed_rows
        row = [(floored, len(bounds) - len(kept), int(removed_rows), int(remaining), len(kept) + 1, requestor, approver)]
        return spark.createDataFrame(row, "purge_date TIMESTAMP_NTZ, partitions_removed INT, rows_removed BIGINT, "
                                          "rows_remaining BIGINT, partitions_remaining INT, requestor STRING, approver STRING")
    finally:
        store.finish(spark, path)


def monthly_maintenance(spark: SparkSession, path: str, purge_date: dt.datetime, requestor: str, approver: str,
                        as_of: dt.datetime, keep_years: int = 6) -> DataFrame:
    """Monthly upkeep: add the next monthly boundary, purge before `purge_date`, and free the space.

    All guards of `purge_partitions` come first; if one fails, the table stays as it is. The
    new boundary and the purge become visible in one version, which also records the month
    that it was purged to. So a run may stop anywhere: a repeat with the same date either
    does all of it or only frees the space, and never adds a second boundary. Call it again
    only when no run is at work on the table, since it gives up what a dead one left.
    Returns the partition report; the operation log has a row per step.
    """
    op = "monthly_maintenance"
    store.give_up_rewrite(spark, path)
    try:
        floored = _purge_month(spark, path, purge_date, as_of, keep_years)
        m = store.manifest(spark, path)
        if m.properties.get("purged_to") != floored.isoformat():
            _refuse_purge(spark, path, m, floored)
            _purge_and_extend(spark, path, floored, op, requestor, approver)
    except store.RewriteRefused as reason:
        store.log(spark, path, op, "refused", str(reason), requestor=requestor, approver=approver)
        return table_report(spark, path)
    store.free_space(spark, path)
    return table_report(spark, path)


def _purge_and_extend(spark: SparkSession, path: str, floored: dt.datetime, op: str, requestor: str, approver: str) -> None:
    m = store.begin(spark, path, op)
    try:
        bounds = boundaries_of(m)
        added = max(bounds) + relativedelta(months=1)
        kept = [b for b in bounds if b >= floored] + [added]
        purged = _files_of(m, {key_of(b) for b in bounds if b < floored})
        rows = read_files(spark, path, m, purged).count() if purged else 0
        old, new = _moved(spark, path, m, {key_of(max(bounds))} if max(bounds) >= floored else set(), kept, op)
        props = _props(m.properties["column"], kept, m.properties["side"]) | {"purged_to": floored.isoformat()}
        m = store.replace_files(spark, path, m, purged + old, new, props)
        store.log_steps(spark, path, op, [("add boundary", added.isoformat()), ("purge", f"before={floored.isoformat()} rows={rows}"),
                                          ("remove boundaries", f"removed={len(bounds) + 1 - len(kept)}")], m.version, requestor, approver)
    finally:
        store.finish(spark, path)


def _invoice_table(spark: SparkSession, root: str) -> str:
    path = new_work_dir(spark, "invoices_partitioned")
    create_partitioned(read_table(spark, root, "invoices"), path, "invoice_date", INVOICE_BOUNDARIES)
    return path


def range_partition_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the invoices partitioned by month and return each row's partition."""
    path = _invoice_table(spark, root)
    m = store.manifest(spark, path)
    rows = store.read(spark, path)
    return assign_partitions(rows, "invoice_date", boundaries_of(m)).select(
        "invoice_id", "invoice_date", "partition_number", "lower_boundary")


def partition_report_job(spark: SparkSession, root: str) -> DataFrame:
    return partition_report(read_table(spark, root, "invoices"), "invoice_date", INVOICE_BOUNDARIES)


def split_partition_job(spark: SparkSession, root: str) -> DataFrame:
    path = _invoice_table(spark, root)
    split_partition(spark, path)
    return table_report(spark, path)


def merge_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    path = _invoice_table(spark, root)
    merge_partitions(spark, path, dt.datetime(2020, 1, 1))
    return table_report(spark, path)


def switch_out_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    path = _invoice_table(spark, root)
    return switch_out(spark, path, dt.datetime(2017, 1, 1), new_work_dir(spark, "invoices_staging"))


def purge_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    path = _invoice_table(spark, root)
    return purge_partitions(spark, path, dt.datetime(2016, 4, 20), "ops_a", "ops_b", dt.datetime(2024, 4, 1))


def monthly_partition_maintenance_job(spark: SparkSession, root: str) -> DataFrame:
    """The invoices' partitions after one monthly upkeep."""
    path = _invoice_table(spark, root)
    return monthly_maintenance(spark, path, dt.datetime(2016, 4, 20), "ops_a", "ops_b", dt.datetime(2024, 4, 1))


# Reference SQL (DuckDB): partition number and lower boundary of every invoice.
RANGE_PARTITION_INVOICES_SQL = """
WITH b AS (SELECT unnest(generate_series(TIMESTAMP '2015-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS lo)
SELECT i.invoice_id, i.invoice_date,
  CAST(1 + (SELECT count(*) FROM b WHERE b.lo <= i.invoice_date) AS INT) AS partition_number,
  (SELECT max(lo) FROM b WHERE b.lo <= i.invoice_date) AS lower_boundary
FROM invoices i
"""

def report_sql(last: str = "2024-12-01", without: str | None = None, first: str = "2015-09-01") -> str:
    """Reference SQL (DuckDB): partition report of the invoices under monthly
    boundaries from `first` to `last`, optionally without one boundary."""
    drop = f"WHERE lo <> TIMESTAMP '{without}'" if without else ""
    return f"""
WITH b AS (SELECT lo, row_number() OVER (ORDER BY lo) AS n FROM (
  SELECT unnest(generate_series(TIMESTAMP '{first}', TIMESTAMP '{last}', INTERVAL 1 MONTH)) AS lo) {drop}),
p AS (
  SELECT 1 AS partition_number, NULL::TIMESTAMP AS lower_boundary, (SELECT min(lo) FROM b) AS upper_boundary
  UNION ALL SELECT b.n + 1, b.lo, (SELECT min(c.lo) FROM b c WHERE c.lo > b.lo) FROM b
), c AS (
  SELECT 1 + (SELECT count(*) FROM b WHERE b.lo <= i.invoice_date) AS pn, count(*) AS rows FROM invoices i GROUP BY 1
)
SELECT CAST(p.partition_number AS INT) AS partition_number, coalesce(c.rows, 0) AS rows, p.lower_boundary,
  p.upper_boundary, 'RIGHT' AS boundary_type,
  'invoice_date >= ' || coalesce(strftime(p.lower_boundary, '%Y-%m-%d %H:%M:%S.000'), 'Min') || ' and < '
    || coalesce(strftime(p.upper_boundary, '%Y-%m-%d %H:%M:%S.000'), 'Max') AS range_label
FROM p LEFT JOIN c ON c.pn = p.partition_number
"""


PARTITION_REPORT_SQL = report_sql()
SPLIT_PARTITION_SQL = report_sql(last="2025-01-01")
MONTHLY_PARTITION_MAINTENANCE_SQL = report_sql(last="2025-01-01", first="2016-04-01").replace(
    "FROM invoices i GROUP", "FROM invoices i WHERE i.invoice_date >= TIMESTAMP '2016-04-01' GROUP")
MERGE_PARTITIONS_SQL = report_sql(without="2020-01-01")

# Reference SQL (DuckDB): partitions moved out before 2017-01-01.
SWITCH_OUT_PARTITIONS_SQL = """
WITH b AS (SELECT lo, row_number() OVER (ORDER BY lo) AS n FROM (
  SELECT unnest(generate_series(TIMESTAMP '2015-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS lo))
SELECT CAST(b.n + 1 AS INT) AS partition_number, b.lo AS lower_boundary,
  (SELECT count(*) FROM invoices i WHERE i.invoice_date >= b.lo AND i.invoice_date < b.lo + INTERVAL 1 MONTH) AS rows
FROM b WHERE b.lo < TIMESTAMP '2017-01-01'
"""

# Reference SQL (DuckDB): outcome of purging partitions before 2016-04-01.
PURGE_PARTITIONS_SQL = """
SELECT TIMESTAMP '2016-04-01' AS purge_date, 7 AS partitions_removed,
  count(*) FILTER (WHERE invoice_date < TIMESTAMP '2016-04-01') AS rows_removed,
  count(*) FILTER (WHERE NOT coalesce(invoice_date < TIMESTAMP '2016-04-01', false)) AS rows_remaining,
  106 AS partitions_remaining, 'ops_a' AS requestor, 'ops_b' AS approver
FROM invoices
"""
