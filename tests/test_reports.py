"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from fleetcare.operators import backups, counters, files, indexes, plancache, quality, requests, trace, waits, xevents
from fleetcare.sources import events, fleet

from .conftest import data_root
from .oracle import assert_matches

CASES = [
    (fleet.read_fleet_job, fleet.READ_FLEET_SQL),
    (events.ingest_event_files_job, events.INGEST_EVENT_FILES_SQL),
    (quality.validate_checks_job, quality.VALIDATE_CHECKS_SQL),
    (quality.validate_foreign_keys_job, quality.VALIDATE_FOREIGN_KEYS_SQL),
    (quality.validate_primary_key_job, quality.VALIDATE_PRIMARY_KEY_SQL),
    (quality.key_headroom_job, quality.KEY_HEADROOM_SQL),
    (quality.row_size_profile_job, quality.ROW_SIZE_PROFILE_SQL),
    (waits.top_waits_job, waits.TOP_WAITS_SQL),
    (waits.wait_deltas_job, waits.WAIT_DELTAS_SQL),
    (xevents.statement_events_job, xevents.STATEMENT_EVENTS_SQL),
    (xevents.split_hotspots_job, xevents.SPLIT_HOTSPOTS_SQL),
    (trace.slow_statements_job, trace.SLOW_STATEMENTS_SQL),
    (trace.trace_summary_job, trace.TRACE_SUMMARY_SQL),
    (trace.growth_events_job, trace.GROWTH_EVENTS_SQL),
    (trace.workload_by_application_job, trace.WORKLOAD_BY_APPLICATION_SQL),
    (trace.late_arrivals_job, trace.LATE_ARRIVALS_SQL),
    (counters.counter_rates_job, counters.COUNTER_RATES_SQL),
    (plancache.plan_costs_job, plancache.PLAN_COSTS_SQL),
    (plancache.plan_reuse_job, plancache.PLAN_REUSE_SQL),
    (plancache.plan_cache_profile_job, plancache.PLAN_CACHE_PROFILE_SQL),
    (plancache.adhoc_bloat_job, plancache.ADHOC_BLOAT_SQL),
    (requests.request_activity_job, requests.REQUEST_ACTIVITY_SQL),
    (requests.request_progress_job, requests.REQUEST_PROGRESS_SQL),
    (requests.head_blockers_job, requests.HEAD_BLOCKERS_SQL),
    (backups.latest_backups_job, backups.LATEST_BACKUPS_SQL),
    (backups.missing_backups_job, backups.MISSING_BACKUPS_SQL),
    (backups.backup_encryption_job, backups.BACKUP_ENCRYPTION_SQL),
    (backups.backup_copies_job, backups.BACKUP_COPIES_SQL),
    (backups.backup_health_report_job, backups.BACKUP_HEALTH_REPORT_SQL),
    (indexes.index_signatures_job, indexes.INDEX_SIGNATURES_SQL),
    (indexes.duplicate_indexes_job, indexes.DUPLICATE_INDEXES_SQL),
    (indexes.redundant_indexes_job, indexes.REDUNDANT_INDEXES_SQL),
    (indexes.heap_tables_job, indexes.HEAP_TABLES_SQL),
    (indexes.inactive_indexes_job, indexes.INACTIVE_INDEXES_SQL),
    (indexes.wide_index_keys_job, indexes.WIDE_INDEX_KEYS_SQL),
    (indexes.fill_factor_savings_job, indexes.FILL_FACTOR_SAVINGS_SQL),
    (indexes.fill_factor_savings_by_database_job, indexes.FILL_FACTOR_SAVINGS_BY_DATABASE_SQL),
    (indexes.fill_factor_histogram_job, indexes.FILL_FACTOR_HISTOGRAM_SQL),
    (files.file_growth_audit_job, files.FILE_GROWTH_AUDIT_SQL),
    (files.oversized_logs_job, files.OVERSIZED_LOGS_SQL),
    (files.database_file_sizes_job, files.DATABASE_FILE_SIZES_SQL),
    (files.evaluate_policies_job, files.EVALUATE_POLICIES_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf) if sf != "odd" else data_root("0.01").rsplit("/", 1)[0] + "/odd"
    assert_matches(job(spark, root), root, sql)
