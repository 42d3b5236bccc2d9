"""Access review, restore plans, statement speed, blocking incidents and the impact of table changes.

Each job equals its reference SQL, also over tables with repeated rows and NULLs. All rows built below are made up.
"""

import datetime as dt
import os

import pytest

from fleetcare.operators import access, impact, incidents, restore, speed
from fleetcare.sources.tables import schema_of

from .oracle import assert_matches

CASES = [
    (access.effective_permissions_job, access.EFFECTIVE_PERMISSIONS_SQL),
    (restore.restore_plan_job, restore.RESTORE_PLAN_SQL),
    (speed.statement_speed_change_job, speed.STATEMENT_SPEED_CHANGE_SQL),
    (incidents.blocking_incidents_job, incidents.BLOCKING_INCIDENTS_SQL),
    (impact.routine_impact_job, impact.ROUTINE_IMPACT_SQL),
]


def rows_of(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_matches(job(spark, root), root, sql) > 0


def test_roles_in_a_circle_convey_once_and_denials_win(spark):
    def entry(name, state):
        return (1, "DATABASE", 0, name, state, 9)

    principals = rows_of(spark, "principals", [
        dict(principal_id=1, server_id=1, database_id=5, name="ann", type="S", role_principal_ids=[10, 99], permissions=[entry("SELECT", "GRANT_WITH_GRANT_OPTION")]),
        dict(principal_id=2, server_id=1, name="bo", type="U", role_principal_ids=[], permissions=[]),
        dict(principal_id=10, server_id=1, database_id=5, name="a", type="R", role_principal_ids=[11], permissions=[entry("INSERT", "GRANT")]),
        dict(principal_id=11, server_id=1, database_id=5, name="b", type="R", role_principal_ids=[10, 12], permissions=[entry("INSERT", "GRANT")]),
        dict(principal_id=12, server_id=1, database_id=5, name="c", type="R", role_principal_ids=[], permissions=[entry("SELECT", "DENY")]),
    ])
    got = {(r.name, r.permission_name, r.state, r.is_direct) for r in access.effective_permissions(principals).collect()}
    assert got == {("ann", "SELECT", "DENY", True), ("ann", "INSERT", "GRANT", False)}


def test_restore_plan_ends_with_the_first_log_backup_after_the_target(spark):
    def backup(i, kind, start, minutes=10, name="Sales", copy=False):
        begin = dt.datetime(2024, 3, 15, start)
        return dict(backup_set_id=i, server_id=1, database_name=name, type=kind, is_copy_only=copy, backup_start_date=begin,
                    backup_finish_date=None if minutes is None else begin + dt.timedelta(minutes=minutes))

    history = rows_of(spark, "backup_history", [
        backup(1, "D", 1), backup(2, "D", 5, copy=True), backup(3, "L", 2), backup(4, "I", 6, name="SALES"), backup(5, "I", 8, minutes=None),
        backup(6, "L", 7), backup(7, "L", 12), backup(8, "L", 13), backup(9, "D", 3, name="alone"), backup(10, "L", 4, name="logs only"),
    ])
    got = sorted((r.database_name.lower(), r.restore_order, r.backup_set_id, r.recovers_to.hour) for r in restore.restore_plan(history).collect())
    assert got == [("alone", 1, 9, 3), ("sales", 1, 1, 12), ("sales", 2, 4, 12), ("sales", 3, 6, 12), ("sales", 4, 7, 12)]


def test_statements_lose_literals_only(spark):
    texts = {
        "SELECT 1,2 , 'It' FROM\r\n t1 ": "select ?,? , ? from t1",
        "where a=@1 and b_2=3.50 or x='open": "where a=@1 and b_2=?.? or x='open",
        "''": "?",
    }
    rows = spark.createDataFrame(list(texts.items()), "t STRING, want STRING")
    assert rows.where(speed.without_literals(rows.t) != rows.want).collect() == []


def test_runs_join_up_across_blocks(spark):
    numbers = [(1, n) for n in [0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 17, 18]] + [(2, 13)]
    samples = spark.createDataFrame(numbers, "server_id BIGINT, sample_seq BIGINT")
    got = sorted(map(tuple, incidents.consecutive_runs(samples, block=4).collect()))
    assert got == [(1, 0, 1), (1, 3, 12), (1, 15, 15), (1, 17, 18), (2, 13, 13)]


def test_names_of_several_words_and_of_none_are_found_whole(spark):
    tables = rows_of(spark, "table_reports", [
        dict(server_id=1, database_id=5, object_id=i, object_name=name, foreign_key_columns=[(1, "fk", other, 1, "c")] if other else [])
        for i, name, other in [(1, "Order Details", 2), (2, "Orders", 1), (3, "--!", None), (4, "Détail", 3), (5, "Unused", None)]])
    plans = rows_of(spark, "plan_cache", [
        dict(server_id=1, database_id=d, plan_handle=h, query_text=t) for d, h, t in [
            (5, "a", "select * from [order details]"), (5, "a", "select * from [order details]"), (5, "b", "select order, xorders, orders_1, details"),
            (5, "c", "select /* --! */ 1"), (5, "d", "FROM DÉTAIL"), (None, "e", "orders"), (6, "f", "orders"), (5, "g", None)]])
    got = {r.object_id: (r.direct_routines, r.all_routines) for r in impact.routine_impact(tables, plans).collect()}
    assert got == {1: (1, 1), 2: (0, 1), 3: (1, 2), 4: (1, 1), 5: (0, 0)}
