"""fleetcare: table maintenance and database-fleet telemetry analytics on Spark.

The library reads catalog, history and event exports gathered from a fleet of
database servers, and turns them into reports, validations, table-lifecycle
jobs and streaming alerts. Every job is a DataFrame plan; nothing is collected
to the driver except small control results (boundary lists, file lists, counts).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
