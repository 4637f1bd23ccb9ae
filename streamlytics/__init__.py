"""Keyed event analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions for sensor readings, orders and
line streams: validated ingestion, threshold routing, rolling per-key
aggregates and changelogs, event-time windows with late-data handling,
stateful alerts, SQL functions, and file and topic pipelines that resume from
checkpoints.

Subpackages:

* ``sources``   -- reading tables, parsing raw lines and topic records, file sinks.
* ``functions`` -- column expressions and SQL-registered functions.
* ``operators`` -- routing, rolling aggregates, windows, lateness and alerts.
* ``streaming`` -- Structured Streaming jobs with checkpointed, exactly-once sinks.
* ``plans``     -- ready-made jobs over the standard tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
