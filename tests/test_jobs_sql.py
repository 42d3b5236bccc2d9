"""Each table-changing job and each stream, run end to end over the exported
tables, equals its reference SQL run by DuckDB over the same tables."""

import pytest

from fleetcare.operators import search, xevents
from fleetcare.plans import deletes, layout, partitions
from fleetcare.sources import trace as trace_load
from fleetcare.streaming import alerts, blocking, capture, counts, history

from .conftest import data_root
from .oracle import assert_matches

CASES = [
    (trace_load.load_trace_job, trace_load.LOAD_TRACE_SQL),
    (history.load_backup_history_job, history.LOAD_BACKUP_HISTORY_SQL),
    (capture.capture_events_job, capture.CAPTURE_EVENTS_SQL),
    (layout.snapshot_invoices_job, layout.SNAPSHOT_INVOICES_SQL),
    (layout.merge_database_inventory_job, layout.MERGE_DATABASE_INVENTORY_SQL),
    (partitions.range_partition_invoices_job, partitions.RANGE_PARTITION_INVOICES_SQL),
    (partitions.partition_report_job, partitions.PARTITION_REPORT_SQL),
    (partitions.split_partition_job, partitions.SPLIT_PARTITION_SQL),
    (partitions.merge_partitions_job, partitions.MERGE_PARTITIONS_SQL),
    (partitions.switch_out_partitions_job, partitions.SWITCH_OUT_PARTITIONS_SQL),
    (partitions.purge_partitions_job, partitions.PURGE_PARTITIONS_SQL),
    (partitions.monthly_partition_maintenance_job, partitions.MONTHLY_PARTITION_MAINTENANCE_SQL),
    (deletes.batch_delete_invoices_job, deletes.BATCH_DELETE_INVOICES_SQL),
    (deletes.cascade_delete_job, deletes.CASCADE_DELETE_SQL),
    (deletes.expire_error_events_job, deletes.EXPIRE_ERROR_EVENTS_SQL),
    (layout.recluster_invoices_job, layout.RECLUSTER_INVOICES_SQL),
    (search.search_definitions_job, search.SEARCH_DEFINITIONS_SQL),
    (counts.event_histogram_job, xevents.EVENT_HISTOGRAM_SQL),
    (blocking.sustained_blocking_job, blocking.SUSTAINED_BLOCKING_SQL),
    (alerts.throttled_alerts_job, alerts.THROTTLED_ALERTS_SQL),
    (counts.error_summary_hourly_job, counts.ERROR_SUMMARY_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql):
    root = data_root("0.01")
    assert_matches(job(spark, root), root, sql)
