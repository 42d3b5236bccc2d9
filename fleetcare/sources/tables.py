"""Declared schemas of the exported tables and a reader that applies them.

Times are wall-clock UTC without a zone, so they are read as TIMESTAMP_NTZ and
never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "trace_events": (
        "event_sequence BIGINT, server_id BIGINT, trace_file STRING, event_class INT, "
        "text_data STRING, database_id INT, database_name STRING, file_name STRING, "
        "application_name STRING, login_name STRING, host_name STRING, spid INT, "
        "start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, duration BIGINT, reads BIGINT, "
        "writes BIGINT, cpu BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "xe_events": (
        "server_id BIGINT, file_name STRING, file_offset BIGINT, object_name STRING, "
        "event_data STRING"
    ),
    "wait_snapshots": (
        "server_id BIGINT, captured_at TIMESTAMP_NTZ, wait_type STRING, "
        "waiting_tasks_count BIGINT, wait_time_ms BIGINT, max_wait_time_ms BIGINT, "
        "signal_wait_time_ms BIGINT"
    ),
    "request_samples": (
        "server_id BIGINT, sample_seq BIGINT, captured_at TIMESTAMP_NTZ, session_id INT, "
        "request_id INT, blocking_session_id INT, status STRING, command STRING, "
        "database_id INT, start_time TIMESTAMP_NTZ, wait_type STRING, wait_time BIGINT, "
        "cpu_time BIGINT, total_elapsed_time BIGINT, logical_reads BIGINT, "
        "percent_complete DOUBLE, estimated_completion_time BIGINT, sql_handle STRING, "
        "sql_text STRING, host_name STRING, program_name STRING, login_name STRING, "
        "replica_role INT"
    ),
    "perf_counters": (
        "server_id BIGINT, captured_at TIMESTAMP_NTZ, object_name STRING, "
        "counter_name STRING, instance_name STRING, cntr_value BIGINT, cntr_type INT"
    ),
    "error_events": (
        "event_id BIGINT, server_id BIGINT, ts TIMESTAMP_NTZ, message_id INT, "
        "severity INT, state INT, database_name STRING, message STRING, "
        "received_at TIMESTAMP_NTZ"
    ),
    "plan_cache": (
        "server_id BIGINT, captured_at TIMESTAMP_NTZ, plan_handle STRING, "
        "sql_handle STRING, objtype STRING, cacheobjtype STRING, usecounts BIGINT, "
        "size_in_bytes BIGINT, database_id INT, statement_start_offset INT, "
        "statement_end_offset INT, query_text STRING, query_plan STRING"
    ),
    "backup_history": (
        "backup_set_id BIGINT, server_id BIGINT, media_set_id BIGINT, "
        "database_name STRING, type STRING, is_copy_only BOOLEAN, "
        "backup_start_date TIMESTAMP_NTZ, backup_finish_date TIMESTAMP_NTZ, "
        "backup_size BIGINT, compressed_backup_size BIGINT, is_compressed BOOLEAN, "
        "is_encrypted BOOLEAN, key_algorithm STRING, encryptor_thumbprint STRING, "
        "physical_device_name STRING, mirror_device_name STRING"
    ),
    "fleet_databases": (
        "server_id BIGINT, database_id INT, name STRING, server_name STRING, "
        "product_version STRING, state_desc STRING, recovery_model_desc STRING, "
        "page_verify_option INT, compatibility_level INT, is_auto_shrink_on BOOLEAN, "
        "is_read_only BOOLEAN, is_distributor BOOLEAN, create_date TIMESTAMP_NTZ"
    ),
    "database_files": (
        "server_id BIGINT, database_id INT, file_id INT, name STRING, type INT, "
        "physical_name STRING, size BIGINT, max_size BIGINT, growth BIGINT, "
        "is_percent_growth BOOLEAN, is_read_only BOOLEAN"
    ),
    "index_catalog": (
        "server_id BIGINT, database_id INT, schema_name STRING, object_id BIGINT, "
        "object_name STRING, object_type STRING, is_ms_shipped BOOLEAN, index_id INT, "
        "index_name STRING, index_type INT, is_unique BOOLEAN, filter_definition STRING, "
        "fill_factor INT, is_disabled BOOLEAN, is_hypothetical BOOLEAN, column_id INT, "
        "column_name STRING, max_length INT, key_ordinal INT, is_descending_key BOOLEAN, "
        "is_included_column BOOLEAN, row_count BIGINT, used_pages BIGINT"
    ),
    "invoices": (
        "invoice_id BIGINT, invoice_date TIMESTAMP_NTZ, invoice_month STRING, "
        "invoice_data STRING, customer_id BIGINT, amount DOUBLE, status STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "agent_jobs": (
        "job_id BIGINT, server_id BIGINT, name STRING, description STRING, enabled BOOLEAN, "
        "runs ARRAY<STRUCT<activity_id: BIGINT, run_requested_date: TIMESTAMP_NTZ, start_execution_date: TIMESTAMP_NTZ, "
        "stop_execution_date: TIMESTAMP_NTZ, next_scheduled_run_date: TIMESTAMP_NTZ>>"
    ),
    "principals": (
        "principal_id BIGINT, server_id BIGINT, database_id INT, name STRING, type STRING, is_policy_checked BOOLEAN, "
        "modify_date TIMESTAMP_NTZ, role_principal_ids ARRAY<BIGINT>, "
        "permissions ARRAY<STRUCT<permission_id: BIGINT, class_desc: STRING, major_id: BIGINT, permission_name: STRING, "
        "state_desc: STRING, grantor_principal_id: BIGINT>>"
    ),
    "table_reports": (
        "server_id BIGINT, database_id INT, object_id BIGINT, object_name STRING, is_ms_shipped BOOLEAN, "
        "statistics ARRAY<STRUCT<stats_id: INT, rows: BIGINT, modification_counter: BIGINT, last_updated: TIMESTAMP_NTZ>>, "
        "foreign_key_columns ARRAY<STRUCT<fk_id: BIGINT, fk_name: STRING, referenced_object_id: BIGINT, "
        "constraint_column_id: INT, column_name: STRING>>, "
        "missing_indexes ARRAY<STRUCT<index_handle: BIGINT, statement: STRING, equality_columns: STRING, "
        "inequality_columns: STRING, included_columns: STRING, avg_total_user_cost: DOUBLE, avg_user_impact: DOUBLE, "
        "user_seeks: BIGINT, user_scans: BIGINT, last_user_seek: TIMESTAMP_NTZ>>, "
        "allocation_units ARRAY<STRUCT<allocation_unit_id: BIGINT, index_id: INT, index_name: STRING, index_type: INT, "
        "filegroup_name: STRING, row_count: BIGINT, total_pages: BIGINT>>, index_usage ARRAY<STRUCT<index_id: INT, "
        + ", ".join(f"{who}_{kind}s: BIGINT, last_{who}_{kind}: TIMESTAMP_NTZ"
                    for who in ("user", "system") for kind in ("seek", "scan", "lookup", "update")) + ">>"
    ),
    "server_exports": (
        "server_id BIGINT, "
        "cpu_records ARRAY<STRUCT<record_id: BIGINT, captured_at: TIMESTAMP_NTZ, timestamp_ms: BIGINT, ms_ticks: BIGINT, "
        "system_idle: INT, process_utilization: INT>>, "
        "buffer_pages ARRAY<STRUCT<database_id: INT, page_id: BIGINT, free_space_in_bytes: INT>>, "
        "etl_folders ARRAY<STRUCT<folder_id: BIGINT, name: STRING>>, "
        "etl_projects ARRAY<STRUCT<project_id: BIGINT, folder_id: BIGINT, name: STRING, created_time: TIMESTAMP_NTZ, "
        "last_deployed_time: TIMESTAMP_NTZ>>, "
        "etl_environments ARRAY<STRUCT<variable_id: BIGINT, environment_id: BIGINT, environment_name: STRING, "
        "variable_name: STRING, value: STRING>>, "
        "etl_references ARRAY<STRUCT<reference_id: BIGINT, project_id: BIGINT, environment_name: STRING>>, "
        "etl_parameters ARRAY<STRUCT<parameter_id: BIGINT, project_id: BIGINT, object_name: STRING, parameter_name: STRING, "
        "design_default_value: STRING, default_value: STRING>>"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of an exported table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of table `name` under an export root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema.

    Columns missing from older exports come back as NULL, since the reader
    is given the declared schema rather than inferring one from the files.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_items(spark: SparkSession, root: str, name: str, items: str, keys: list[str]) -> DataFrame:
    """The elements of list column `items` of one exported table, a row each, with the `keys` of their row."""
    return read_table(spark, root, name).selectExpr(*keys, f"inline({items})")
