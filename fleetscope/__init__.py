"""fleetscope: Spark jobs for database-fleet telemetry.

The library turns exported telemetry of many databases (session samples,
cumulative counters, statement statistics, session captures, catalogs,
backup and redo-log records) into load profiles, trends, rankings, blocking
reports, space audits and recoverability checks. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so Catalyst prunes columns, pushes filters to the Parquet scan and
plans the shuffles.

Layout:

- ``sources``: table schemas and readers.
- ``functions``: shared column expressions (nearest-time buckets, top-N,
  shares, reset-aware deltas).
- ``operators``: the analytics, one module per subject.
- ``sinks``: jobs that write tables (ingest, export, partition publishing).
- ``streaming``: Structured Streaming versions of the batch operators.
- ``plans``: runnable jobs of ``(spark, root)`` that read the tables under a
  root folder and run an operator with its default arguments.
"""

__version__ = "0.1.0"
