"""Operators over nested exports of servers, tables, jobs and principals.

All rows below are made up for the tests.
"""

import datetime as dt
from collections import Counter

from pyspark.sql.types import ArrayType, StructType

from fleetcare.operators import backups, catalog_extra, desired_state, files, host, security
from fleetcare.sources.tables import read_table, schema_of

from .conftest import data_root

D = dt.datetime


def catalog_rows(spark, rows):
    base = dict(server_id=1, database_id=5, schema_name="dbo", object_name="t", object_type="U", is_ms_shipped=False,
                index_name="ix", index_type=2, is_unique=False, filter_definition=None, fill_factor=0,
                is_disabled=False, is_hypothetical=False, max_length=4, is_descending_key=False,
                is_included_column=False, row_count=1000, used_pages=10)
    out = []
    for r in rows:
        d = {**base, **r}
        out.append(tuple(d.get(f.name) for f in schema_of("index_catalog").fields))
    return spark.createDataFrame(out, schema_of("index_catalog"))


def test_stale_statistics_threshold(spark):
    stats = spark.createDataFrame([
        (1, 5, 10, 1, "s1", 10000, 2600, None), (1, 5, 10, 2, "s2", 9000, None, None),
        (1, 5, 11, 1, "s1", 10000, 2400, None), (1, 5, 12, 1, "s1", 400, 5000, None),
    ], catalog_extra.STATISTICS_SCHEMA)
    cat = catalog_rows(spark, [
        dict(object_id=10, index_id=1, index_type=1, column_id=1, column_name="a", key_ordinal=1),
        dict(object_id=11, index_id=0, index_type=0, column_id=None, column_name=None, key_ordinal=0),
        dict(object_id=12, index_id=0, index_type=0, column_id=None, column_name=None, key_ordinal=0),
    ])
    got = [(r.object_id, r.storage, r.stale_in_database) for r in catalog_extra.stale_statistics(stats, cat).collect()]
    assert got == [(10, "clustered", 1)]


def test_unindexed_foreign_keys_needs_leading_columns(spark):
    cat = catalog_rows(spark, [
        dict(object_id=10, index_id=2, column_id=1, column_name="a", key_ordinal=1),
        dict(object_id=10, index_id=2, column_id=2, column_name="b", key_ordinal=2),
        dict(object_id=20, index_id=0, index_type=0), dict(object_id=21, index_id=0, index_type=0, is_ms_shipped=True),
    ])
    fks = spark.createDataFrame([
        (1, 5, 100, "fk_a", 10, 20, 1, "a"), (1, 5, 101, "fk_b", 10, 20, 1, "b"),
        (1, 5, 102, "fk_ab", 10, 20, 1, "a"), (1, 5, 102, "fk_ab", 10, 20, 2, "b"),
        (1, 5, 103, "fk_ba", 10, 20, 1, "b"), (1, 5, 103, "fk_ba", 10, 20, 2, "a"),
        (1, 5, 104, "fk_to_system", 10, 21, 1, "b"), (1, 5, 105, "fk_of_system", 21, 10, 1, "b"),
    ], catalog_extra.FK_COLUMNS_SCHEMA)
    got = sorted(r.fk_name for r in catalog_extra.unindexed_foreign_keys(fks, cat).collect())
    assert got == ["fk_b", "fk_ba"]


def test_rank_missing_indexes(spark):
    rows = [(1, 5, 10, "[a]", None, None, 2.0, 50.0, 1000, 1), (1, 5, 11, "[b]", None, None, 0.001, 10.0, 5000, 0),
            (1, 5, 12, "[c]", None, None, 9.0, 90.0, 900, 0)]
    df = spark.createDataFrame(rows, catalog_extra.MISSING_INDEX_SCHEMA)
    got = [(r.object_id, str(r.score)) for r in catalog_extra.rank_missing_indexes(df).collect()]
    assert got == [(10, "100100.0"), (11, "50.0")]


def test_buffer_usage(spark):
    pages = spark.createDataFrame([(1, 5, i, 1048576) for i in range(256)] + [(1, 32767, 1, 0)], "server_id BIGINT, database_id INT, page_id BIGINT, free_space_in_bytes BIGINT")
    dbs = spark.createDataFrame([(1, 5, "sales")], "server_id BIGINT, database_id INT, name STRING")
    got = sorted(tuple(r) for r in host.buffer_usage(pages, dbs).collect())
    assert got == [(1, 5, "sales", 2, 256), (1, 32767, "Resource Database", 0, 0)]


def nested(spark, table, *rows):
    """Rows of an export that has lists, with NULL for whatever a row does not name."""
    def value(kind, given):
        if isinstance(kind, ArrayType) and given is not None:
            return [value(kind.elementType, x) for x in given]
        return tuple(value(f.dataType, given.get(f.name)) for f in kind.fields) if isinstance(kind, StructType) else given

    return spark.createDataFrame([value(schema_of(table), r) for r in rows], schema_of(table))


def test_index_usage_matches_within_the_table(spark):
    units = [dict(allocation_unit_id=1, index_id=1, index_type=1, index_name="pk", filegroup_name="PRIMARY", row_count=9, total_pages=200_000),
             dict(allocation_unit_id=2, index_id=1, index_type=1, total_pages=128_000), dict(allocation_unit_id=3, index_id=2, index_type=2, total_pages=999_999)]
    use = [dict(index_id=2, user_seeks=5), dict(index_id=1, user_scans=7, last_user_scan=D(2024, 3, 1), system_updates=2)]
    tables = nested(spark, "table_reports", dict(server_id=1, database_id=5, object_id=10, allocation_units=units, index_usage=use),
                    dict(server_id=1, database_id=5, object_id=11, allocation_units=units[:1], index_usage=[]), dict(server_id=2, allocation_units=[], index_usage=use))
    got = sorted((r.object_id, r.allocation_unit_id, r.size_mb, r.user_scans, r.last_user_scan, r.user_seeks, r.system_updates) for r in catalog_extra.index_usage(tables).collect())
    assert got == [(10, 1, 1562, 7, D(2024, 3, 1), 0, 2), (11, 1, 1562, 0, None, 0, 0)]
    assert catalog_extra.index_usage(tables, (1, 2)).count() == 3


def test_cpu_utilization_takes_the_newest_record(spark):
    at = D(2024, 3, 1, 12)
    record = lambda k, ms, idle, used: dict(record_id=k, captured_at=at, timestamp_ms=ms, ms_ticks=10_000, system_idle=idle, process_utilization=used)
    servers = nested(spark, "server_exports", dict(server_id=1, cpu_records=[record(7, 9_000, 60, 30), record(7, 9_000, 60, 30), record(6, 9_900, 80, 10)]),
                     dict(server_id=2, cpu_records=[]), dict(server_id=3))
    assert [tuple(r) for r in host.cpu_utilization(servers).collect()] == [(1, 7, at - dt.timedelta(seconds=1), 60, 30, 10, 40)]


def test_job_cadence_and_upcoming(spark):
    run = lambda k, start, then: dict(activity_id=k, run_requested_date=start, start_execution_date=start, next_scheduled_run_date=then)
    jobs = nested(
        spark, "agent_jobs",
        dict(job_id=1, server_id=1, name="backup", enabled=True, runs=[run(9, D(2024, 2, 1), D(2024, 2, 8)), run(3, D(2024, 3, 1, 23, 59, 59), D(2024, 3, 2, 0, 0, 1)),
                                                                     run(99, None, D(2024, 3, 9))]),
        dict(job_id=2, server_id=1, name="off", enabled=False, runs=[run(1, D(2024, 3, 1), D(2024, 3, 9))]),
        dict(job_id=3, server_id=1, name="no next", enabled=True, runs=[run(1, D(2024, 3, 1), None)]),
        dict(job_id=4, server_id=1, name="never ran", enabled=True, runs=[run(1, None, None)]))
    got = sorted((r.job_id, r.days_to_next_run, r.minutes_to_next_run, r.next_run_time) for r in host.job_cadence(jobs).collect())
    assert got == [(1, 1, 1, "00:00:01"), (3, None, None, None)]
    assert sorted((r.job_id, r.activity_id) for r in host.upcoming_jobs(jobs, D(2024, 3, 2)).collect()) == [(1, 3), (1, 99)]


def test_changed_since_is_strict(spark):
    since, day = D(2024, 3, 1), dt.timedelta(days=1)
    project = lambda k, name, made, deployed, folder=1: dict(project_id=k, folder_id=folder, name=name, created_time=made, last_deployed_time=deployed)
    servers = nested(spark, "server_exports", dict(server_id=1, etl_folders=[dict(folder_id=1, name="etl")], etl_projects=[
        project(1, "new", since + day, None, 2), project(2, "redeployed", since - day, since + day), project(3, "exact", since, since + day),
        project(4, "old", since - 5 * day, since - day), project(5, "unknown", None, since + day)]))
    assert sorted((r.project_name, r.folder_name, r.change) for r in host.changed_since(servers, since).collect()) == [
        ("new", None, "created"), ("redeployed", "etl", "redeployed")]


def test_search_parameters_resolves_names(spark):
    variable = lambda k, env, name, value: dict(variable_id=k, environment_id=k, environment_name=env, variable_name=name, value=value)
    reference = lambda project, name: dict(reference_id=0, project_id=project, environment_name=name)
    server = dict(
        etl_folders=[dict(folder_id=1, name="etl")], etl_projects=[dict(project_id=7, folder_id=1, name="load"), dict(project_id=8, folder_id=1, name="load")],
        etl_environments=[variable(1, "Prod", "conn", "Server=db01"), variable(2, "PROD", "other", "server=db02"), variable(3, "Test", "conn", "Server=db03"),
                          variable(4, "Prod", "none", None)],
        etl_references=[reference(7, "prod"), reference(7, "Prod"), reference(8, "gone")],
        etl_parameters=[dict(parameter_id=1, project_id=8, object_name="pkg", parameter_name="p", design_default_value="server=x", default_value=None),
                        dict(parameter_id=2, project_id=8, object_name="pkg", parameter_name="p", design_default_value=None, default_value="SERVER=y")])
    servers = nested(spark, "server_exports", dict(server_id=1, **server), dict(server_id=2, **server | dict(etl_references=[], etl_parameters=[])))
    got = sorted((tuple(r) for r in host.search_parameters(servers, "%server=%").collect()), key=str)
    assert got == sorted([
        (1, "etl", "load", "environment", "Prod", "conn", None, "Server=db01"), (1, "etl", "load", "environment", "PROD", "other", None, "server=db02"),
        (1, "etl", "load", "parameter", "pkg", "p", "server=x", None), (1, "etl", "load", "parameter", "pkg", "p", None, "SERVER=y")], key=str)


def test_security_reports(spark):
    grant = lambda k, kind, target, by=3: dict(permission_id=k, class_desc=kind, major_id=target, permission_name="SELECT", state_desc="GRANT", grantor_principal_id=by)
    who = lambda k, database, name, kind="S", roles=(), permissions=(): dict(
        principal_id=k, server_id=1, database_id=database, name=name, type=kind, role_principal_ids=list(roles), permissions=list(permissions))
    principals = nested(
        spark, "principals", who(1, None, "sysadmin", "R"), who(2, None, "alice", roles=[1], permissions=[grant(1, "SERVER", 0, 1)]), who(3, 5, "db_owner", "R"),
        who(4, 5, "dbo", roles=[3]), who(5, 5, "bob", roles=[3, 77], permissions=[grant(2, "OBJECT_OR_COLUMN", 99), grant(3, "OBJECT_OR_COLUMN", 98), grant(4, "SCHEMA", 99)]),
        who(6, 5, "team", "R", [3]), who(7, 5, "carol", roles=[77]), who(8, 6, "eve", roles=[3]))
    pairs = sorted((r.member_name, r.role_name) for r in security.role_memberships(principals).collect())
    assert pairs == [("alice", "sysadmin"), ("bob", "db_owner"), ("dbo", "db_owner"), ("team", "db_owner")]  # role 77 was dropped, and eve's is elsewhere
    everyone = sorted((r.member_name, r.role_name or "") for r in security.role_memberships(principals, keep_unassigned=True).collect())
    assert everyone == [("alice", "sysadmin"), ("bob", "db_owner"), ("carol", ""), ("dbo", "db_owner"), ("eve", "")]
    assert sorted(r.member_name for r in security.privileged_members(principals).collect()) == ["alice", "bob", "team"]
    catalog = catalog_rows(spark, [dict(object_id=99, object_name="orders", index_id=1), dict(object_id=99, object_name="orders", index_id=2)])
    got = sorted((r.permission_id, r.grantee_name, r.grantor_name, r.target_id, r.schema_name, r.object_name) for r in security.permission_report(principals, catalog).collect())
    assert got == [(1, "alice", "sysadmin", None, None, None), (2, "bob", "db_owner", 99, "dbo", "orders"), (3, "bob", "db_owner", 98, None, None),
                   (4, "bob", "db_owner", 99, None, None)]


def test_desired_state_report_counts_what_the_reports_list(spark):
    root = data_root("0.01")
    got = {(r.server_id, r.check_name): r.findings for r in desired_state.desired_state_report_job(spark, root).collect()}
    servers = {r.server_id for r in read_table(spark, root, "fleet_databases").collect()}
    assert set(got) == {(s, c) for s in servers for c in desired_state.CHECKS} and len(desired_state.CHECKS) == 12
    for name, job, where in [("missing_backups", backups.missing_backups_job, "true"), ("auto_shrink", files.evaluate_policies_job, "rule = 'auto_shrink'"),
                             ("percent_growth", files.file_growth_audit_job, "finding = 'percent_growth'"), ("sysadmin_members", security.privileged_members_job, "role_name = 'sysadmin'")]:
        rows = Counter(r.server_id for r in job(spark, root).where(where).collect() if r.server_id in servers)
        assert rows == Counter({s: n for (s, c), n in got.items() if c == name and n}), name
