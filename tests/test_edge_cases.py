"""Inputs at the edge of what the jobs must take: deep chains, odd XML, full keys, repeated cut-off keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetcare.functions.xml import is_well_formed
from fleetcare.operators import backups, plancache, quality, requests
from fleetcare.plans import deletes
from fleetcare.sources.events import parse_events
from fleetcare.sources.tables import schema_of


def test_head_blocker_of_a_long_chain(spark):
    rows = [(1, 1, k, k - 1) for k in range(1, 101)] + [(1, 2, 5, 6), (1, 2, 6, 5), (1, 2, 7, 6), (1, 2, 7, 8)]
    df = spark.createDataFrame(rows, "server_id BIGINT, sample_seq BIGINT, session_id INT, blocking_session_id INT")
    df = df.unionByName(spark.createDataFrame([(1, 1, 1, 200)], df.schema)).where("blocking_session_id <> 0")
    got = {(r.sample_seq, r.head_session_id, r.blocked_sessions) for r in requests.head_blockers(df).collect()}
    assert got == {(1, 200, 100), (2, 8, 1)}


def test_xml_screen_takes_one_root_and_a_declaration(spark):
    rows = [("<event a='1'><v>x</v></event>", True), ('<?xml version="1.0"?>\n<event/>', True), ("<event></event><event></event>", False),
            ('<?xml version="1.0" encoding="utf-8"?><event><v/></event>', True), ("<event><v></event>", False), ("<events></events>", False),
            ("<event>&lt;</event>\n", True), ("<!-- a --><event/>", True), ("<event></event><x/>", False), (None, False), ("", False)]
    df = spark.createDataFrame(rows, "p STRING, good BOOLEAN").withColumn("got", is_well_formed(F.col("p"), "event"))
    assert [(r.p, r.got) for r in df.collect()] == rows


def test_event_xml_is_read_as_written(spark):
    # Made-up payloads: quotes of both kinds, attributes in any order, CDATA, comments, references and line breaks.
    event = lambda text, around="{}": around.format(f"""<event name='x' timestamp='2024-03-01T00:00:00Z'><data type="a" name='duration'><value>5</value></data>"""
                                                    f"""<action name="sql_text" package='p'><value>{text}</value></action></event>""")
    payloads = [(event("&#38;lt; a\r\n b "), "&lt; a\r\n b "), (event("<![CDATA[1 < 2]]>", "<!-- first --> {}\r\n"), "1 < 2"), (event("&#x1F389;null"), "🎉null"),
                (event("x", "{}<!-- last -->"), "x"), (event("null"), "null"), (event("x") + event("y"), None), (event("x")[:-9], None)]
    rows = spark.createDataFrame([(1, "f", k, "sql_batch_completed", p) for k, (p, _) in enumerate(payloads)], schema_of("xe_events"))
    found = {r.file_offset: r for r in parse_events(rows).collect()}
    assert [(found[k].well_formed, found[k].sql_text, found[k].duration) for k in range(len(payloads))] == [(t is not None, t, t and 5) for _, t in payloads]


def test_a_plan_with_two_roots_does_not_fail_the_report(spark):
    good = '<ShowPlanXML xmlns="urn:x"><RelOp NodeId="0" EstimatedTotalSubtreeCost="1.5"/></ShowPlanXML>'
    rows = [(1, "h1", 5, "q", good), (1, "h2", 5, "q", good + good), (1, "h3", 5, "q", "<ShowPlanXML>")]
    df = spark.createDataFrame(rows, "server_id BIGINT, plan_handle STRING, database_id INT, query_text STRING, query_plan STRING")
    assert [(r.plan_handle, r.subtree_cost) for r in plancache.plan_costs(df).collect()] == [("h1", 1.5)]


def test_headroom_of_a_nearly_full_key(spark):
    df = spark.createDataFrame([(9131138316486228049,)], "id BIGINT")
    assert str(quality.key_headroom([("t", df, "id")]).first().percent_used) == "99.00"


def test_cutoff_key_over_the_widest_range(spark):
    keys = [-(2**63), -5, 0, 7, 7, 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "id BIGINT")
    assert [deletes.cutoff_key(df, "id", n, buckets=16) for n in range(1, 7)] == [
        (-(2**63), 1), (-5, 1), (0, 1), (7, 1), (7, 2), (2**63 - 1, 1)]


def test_one_coverage_row_for_a_database_in_two_spellings(spark, scratch_dir):
    day = dt.datetime(2024, 3, 30)
    history = spark.createDataFrame(
        [(1, 1, "Sales", "D", False, day, 10, 5), (2, 1, "SALES", "D", False, day, 20, 6)],
        "backup_set_id BIGINT, server_id BIGINT, database_name STRING, type STRING, is_copy_only BOOLEAN, "
        "backup_start_date TIMESTAMP_NTZ, backup_size BIGINT, compressed_backup_size BIGINT")
    databases = spark.createDataFrame(
        [(1, 5, "sales", "s1", "15.0.1", "ONLINE", "FULL")],
        "server_id BIGINT, database_id INT, name STRING, server_name STRING, product_version STRING, state_desc STRING, recovery_model_desc STRING")
    files = spark.createDataFrame([(1, 5, 1, 128)], "server_id BIGINT, database_id INT, file_id INT, size BIGINT")
    rows = backups.backup_coverage(databases, history, files).collect()
    assert [(r.name, r.full_id) for r in rows] == [("sales", 2)]
