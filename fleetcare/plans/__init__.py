"""Table-lifecycle plans: partitioning, deletes, rewrites and snapshots of the
user's Parquet tables, each staged, verified and committed as a new version."""
