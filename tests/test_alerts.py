"""Alert streams in several pieces, with late and repeated rows and restarts, against a plain walk over all rows.

All rows are made up for the tests.
"""

import datetime as dt
import os
import random

from fleetcare.sources.tables import schema_of
from fleetcare.streaming.alerts import throttled_alerts
from fleetcare.streaming.blocking import sustained_blocking
from fleetcare.streaming.common import append, export_stream, run_available, run_to_end
from fleetcare.streaming.notifications import send_notifications

START = dt.datetime(2024, 3, 1)


def error(k, seconds, server=1, number=823, severity=20, text="made up"):
    return (k, server, START + dt.timedelta(seconds=seconds), number, severity, 1, None, f"{text} {k}", START)


def request(server, seq, seconds, blocker=0, role=None):
    values = dict(server_id=server, sample_seq=seq, captured_at=START + dt.timedelta(seconds=seconds), blocking_session_id=blocker, replica_role=role)
    return tuple(values.get(f.name) for f in schema_of("request_samples").fields)


def add(spark, rows, table, folder):
    """Deliver rows as one more file of a folder that a stream reads."""
    spark.createDataFrame(rows, schema_of(table)).coalesce(1).write.mode("append").parquet(folder)


def walk_errors(rows, cooldown=60):
    last, fired = {}, set()
    for k, server, ts, number, severity, *_ in sorted(set(rows), key=lambda r: (r[2], r[0])):
        rule = f"Error {number}" if number in (823, 824, 825) else f"Severity {severity}" if 16 <= severity <= 25 else None
        if rule and ((server, rule) not in last or (ts - last[server, rule]).total_seconds() >= cooldown):
            last[server, rule] = ts
            fired.add((server, rule, ts, k))
    return fired


def walk_requests(rows):
    names = schema_of("request_samples").names
    samples = {}
    for r in (dict(zip(names, row)) for row in rows):
        s = samples.setdefault((r["server_id"], r["sample_seq"]), [False, False, r["captured_at"]])
        s[0] |= r["blocking_session_id"] != 0
        s[1] |= r["replica_role"] == 2
        s[2] = max(s[2], r["captured_at"])
    good = {k for k, v in samples.items() if v[0] and not v[1]}
    return {(server, seq, seq + 3, samples[server, seq + 3][2]) for server, seq in good if all((server, seq + i) in good for i in range(4))}


def test_error_alerts_are_sent_once_and_never_withdrawn(spark, scratch_dir):
    rng = random.Random(1)
    rows = [error(k, 20 * k + rng.choice([0, 0, 40]), rng.randrange(1, 3), rng.choice([823, 824, 50000, 50001]), rng.choice([9, 16, 25])) for k in range(500)]
    rows += [error(900 + k, s) for k, s in enumerate([20_000, 20_040, 20_080, 20_120, 20_140, 20_200])]
    rows.sort(key=lambda r: (r[2] + dt.timedelta(seconds=rng.randrange(600)), r[0]))  # up to ten minutes late
    source, work, sent = f"{scratch_dir}/in", f"{scratch_dir}/out", []
    alerts = lambda: append(throttled_alerts(export_stream(spark, source, "error_events", 1), f"{work}/clock", lateness="10 minutes"), work)
    for part in range(4):
        add(spark, rows[part * 130: part * 130 + 140], "error_events", source)  # ten rows come twice
        run_available(alerts())
        log = [(r.server_id, r.rule, r.fired_at, r.event_id) for r in spark.read.parquet(f"{work}/log").collect()]
        assert len(set(log)) == len(log) and set(sent) <= set(log) <= walk_errors(rows)
        sent = log
    assert len(sent) > 50
    run_to_end(alerts, spark, f"{work}/clock")
    log = [(r.server_id, r.rule, r.fired_at, r.event_id) for r in spark.read.parquet(f"{work}/log").collect()]
    assert len(log) == len(set(log)) and set(log) == walk_errors(rows)


def test_blocking_alerts_follow_pauses_gaps_and_replicas(spark, scratch_dir):
    rng = random.Random(2)
    rows = []
    for server in (1, 2):
        seconds = 0
        for seq in range(1, 260):
            seconds += 400_000 if seq in (101, 190) else 10  # a pause of days amid a run of blocked samples
            if rng.random() > 0.03:
                blocked = rng.random() < 0.8 or 96 < seq < 106
                rows += [request(server, seq, seconds, 7 if blocked and k == 0 else 0, 2 if rng.random() < 0.02 else rng.choice([1, None])) for k in range(3)]
    source, work = f"{scratch_dir}/in", f"{scratch_dir}/out"
    alerts = lambda: append(sustained_blocking(export_stream(spark, source, "request_samples", 1), f"{work}/clock", lateness="5 minutes", overlap_s=3600), work)
    order = sorted(rows, key=lambda r: (r[2], rng.random()))
    for part in range(4):
        piece = order[part * 400: part * 400 + 400]
        rng.shuffle(piece)
        add(spark, piece, "request_samples", source)
        run_available(alerts())
    run_to_end(alerts, spark, f"{work}/clock")
    log = [tuple(r) for r in spark.read.parquet(f"{work}/log").collect()]
    assert len(log) == len(set(log)) > 20 and set(log) == walk_requests(rows)
    assert any(first < 101 <= last for _, first, last, _ in log)


def test_notifications_go_out_once(spark, scratch_dir):
    requests, errors, work = (os.path.join(scratch_dir, x) for x in ("requests", "errors", "work"))
    databases = spark.createDataFrame([(1, "beta"), (1, "alpha")], "server_id BIGINT, server_name STRING")
    blocked = [request(server, seq, 10 * seq, 5) for server in (1, 2) for seq in range(1, 6)]
    streams = lambda: (export_stream(spark, requests, "request_samples"), export_stream(spark, errors, "error_events"), databases, work)
    add(spark, blocked[:5], "request_samples", requests)
    add(spark, [error(1, 0), error(2, 30), error(3, 3 * 86_400)], "error_events", errors)
    first = [tuple(r) for r in spark.read.parquet(send_notifications(*streams())).collect()]
    assert first == [(1, "Error 823", 1, START, "Error 823 - alpha", "made up 1")]  # the rest may still change
    add(spark, blocked[5:], "request_samples", requests)
    found = sorted(tuple(r) for r in spark.read.parquet(send_notifications(*streams(), to_end=True)).collect())
    assert [(r[0], r[1], r[2], r[4]) for r in found] == [
        (1, "Blocking", 1, "Blocking Alert - alpha"), (1, "Blocking", 2, "Blocking Alert - alpha"), (1, "Error 823", 1, "Error 823 - alpha"),
        (1, "Error 823", 3, "Error 823 - alpha"), (2, "Blocking", 1, "Blocking Alert - 2"), (2, "Blocking", 2, "Blocking Alert - 2")]
    assert found[0][5] == "Blocking has been detected on alpha - investigate immediately."
