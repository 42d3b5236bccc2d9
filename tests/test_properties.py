"""Golden cases and properties of the operators that have no reference SQL."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcare.functions.numeric import int_div, ratio_half_up
from fleetcare.operators import quality, requests, trace
from fleetcare.plans import deletes
from fleetcare.sources import fleet
from fleetcare.sources.tables import read_table, schema_of

from .conftest import data_root


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**7, 10**7).filter(lambda d: d != 0)),
                min_size=1, max_size=20))
def test_ratio_half_up_is_exact(spark_session_for_props, pairs):
    df = spark_session_for_props.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, 38)).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
    divs = [r[0] for r in df.select(int_div(F.col("n"), F.col("d"))).collect()]
    assert divs == [int(Decimal(n) / Decimal(d)) for n, d in pairs]


def test_head_blockers_chains_and_cycles(spark):
    # Made-up sample: 1 blocks 2 and 3, 3 blocks 4; 7 and 8 block each other (a cycle, no head);
    # 9 is blocked by 20, which is not in the sample and so is a head.
    edges = [(2, 1), (3, 1), (4, 3), (7, 8), (8, 7), (9, 20), (1, 0), (5, 0)]
    df = spark.createDataFrame([(1, 1, s, b) for s, b in edges],
                               "server_id BIGINT, sample_seq BIGINT, session_id INT, blocking_session_id INT")
    got = sorted((r.head_session_id, r.blocked_sessions) for r in requests.head_blockers(df).collect())
    assert got == [(1, 3), (20, 1)]


def test_duration_percentiles_within_rank_error(spark):
    root = data_root("0.01")
    t = read_table(spark, root, "trace_events")
    got = {(r.server_id, r.event_class): r for r in trace.duration_percentiles(t).collect()}
    exact = trace.statements(t.filter(F.col("duration").isNotNull())).select("server_id", "event_class", "duration")
    groups = {}
    for r in exact.collect():
        groups.setdefault((r.server_id, r.event_class), []).append(r.duration)
    assert set(groups) == set(got)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].statements == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[k], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_row_size_estimate_is_close(spark):
    root = data_root("0.1")
    inv = read_table(spark, root, "invoices")
    exact = quality.row_size_profile(inv).first()
    est = quality.row_size_estimate(inv, 0.01, seed=3).first()
    assert abs(est.sampled_rows - 0.01 * exact.rows) <= 0.2 * 0.01 * exact.rows
    if est.sampled_rows >= 1000:
        assert abs(est.avg_bytes - exact.avg_bytes) <= 0.1 * exact.avg_bytes


def test_row_size_counts_null_as_one_byte(spark):
    df = spark.createDataFrame([(None, "ab", 1.0), (5, None, None)], "a BIGINT, s STRING, d DOUBLE")
    r = quality.row_size_profile(df).first()
    assert (r.min_bytes, r.max_bytes) == (10, 11)


def test_read_fleet_ignores_other_servers_and_repeats(spark):
    root = data_root("0.01")
    cat = read_table(spark, root, "index_catalog")
    dbs = read_table(spark, root, "fleet_databases")
    base = fleet.read_fleet(spark, f"{root}/index_catalog.parquet", "index_catalog", dbs)
    first = base.filter("server_id = 1").count()
    extra = dbs.unionByName(dbs).unionByName(dbs.withColumn("server_id", F.lit(999).cast("bigint")))
    again = fleet.read_fleet(spark, f"{root}/index_catalog.parquet", "index_catalog", extra)
    assert again.filter("server_id = 1").count() == first
    assert base.count() <= cat.count()


def test_validate_checks_null_passes(spark):
    df = spark.createDataFrame([(1, None), (2, -1.0), (3, 4.0)], "id BIGINT, amount DOUBLE")
    got = {r.check_name: r.violations for r in quality.validate_checks(df, {"pos": "amount >= 0"}).collect()}
    assert got == {"pos": 1}


def test_statement_text_keeps_line_breaks(spark):
    from fleetcare.sources.events import parse_events

    # Made-up event payloads: one with CR LF and escapes in its text, one truncated.
    good = ('<event name="rpc_completed" timestamp="2024-03-01T00:00:01.500Z"><data name="duration"><value>2500'
            '</value></data><action name="sql_text"><value>  a &lt; b\r\n &amp;lt; c  </value></action></event>')
    bad = good[:60]
    df = spark.createDataFrame([(1, "f", 1, "rpc_completed", good), (1, "f", 2, "rpc_completed", bad)],
                               schema_of("xe_events"))
    rows = {r.file_offset: r for r in parse_events(df).collect()}
    assert rows[1].well_formed and not rows[2].well_formed
    assert rows[1].sql_text == "  a < b\r\n &lt; c  "
    assert rows[1].event_time == dt.datetime(2024, 3, 1, 0, 0, 1, 500000) and rows[1].duration == 2500


def test_heap_filter_and_plan_listing(spark):
    from fleetcare.operators import indexes, plancache

    root = data_root("0.01")
    cat = read_table(spark, root, "index_catalog")
    all_heaps = indexes.heap_tables(cat).count()
    with_idx = indexes.heap_tables(cat, indexed=True).count()
    without = indexes.heap_tables(cat, indexed=False).count()
    assert with_idx + without == all_heaps
    plans = plancache.cached_plans(read_table(spark, root, "plan_cache"), database_id=5).collect()
    assert all(p.database_id == 5 for p in plans)
    assert [p.usecounts for p in plans] == sorted((p.usecounts for p in plans), reverse=True)


def test_page_splits_per_allocation_unit_in_one_database(spark):
    from fleetcare.streaming import counts

    xe = read_table(spark, data_root("0.01"), "xe_events")
    per_db = {r.database_id: r.page_splits for r in counts.page_split_counts(xe).filter("server_id = 1").collect()}
    db = next(iter(per_db))
    units = counts.page_split_counts(xe, by=("server_id", "alloc_unit_id"), database_id=db).filter("server_id = 1")
    assert sum(r.page_splits for r in units.collect()) == per_db[db]


def test_windowed_page_splits_sum_to_totals(spark):
    from fleetcare.streaming import counts

    xe = read_table(spark, data_root("0.01"), "xe_events")
    total = {(r.server_id, r.database_id): r.page_splits for r in counts.page_split_counts(xe).collect()}
    hourly = counts.page_split_counts(xe, window="1 hour").groupBy("server_id", "database_id").sum("page_splits")
    assert {(r[0], r[1]): r[2] for r in hourly.collect()} == total


def test_a_second_server_with_the_same_ids_changes_nothing(spark):
    from fleetcare.operators import indexes, waits

    root = data_root("0.01")
    w = read_table(spark, root, "wait_snapshots")
    cat = read_table(spark, root, "index_catalog")
    shifted = lambda df: df.withColumn("server_id", F.col("server_id") + 10**9)
    one = sorted(tuple(r) for r in waits.top_waits(w).filter("server_id < 1000000000").collect())
    two = sorted(tuple(r) for r in waits.top_waits(w.unionByName(shifted(w))).filter("server_id < 1000000000").collect())
    assert one == two
    sig = indexes.index_signatures
    a = sorted(str(tuple(r)) for r in sig(cat).collect())
    b = sorted(str(tuple(r)) for r in sig(cat.unionByName(shifted(cat))).filter("server_id < 1000000000").collect())
    assert a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 10**9), min_size=1, max_size=60), st.data())
def test_cutoff_key_matches_sorted_order(spark_session_for_props, keys, data):
    # Keys include repeats and a wide, sparse range, so the search narrows over several rounds.
    limit = data.draw(st.integers(1, len(keys)))
    buckets = data.draw(st.sampled_from([2, 3, 16]))
    df = spark_session_for_props.createDataFrame([(k,) for k in keys], "k BIGINT")
    cut, at_cut = deletes.cutoff_key(df, "k", limit, buckets)
    ordered = sorted(keys)
    assert cut == ordered[limit - 1]
    assert at_cut == limit - ordered.index(cut)
