"""cartwright: Spark jobs that turn raw retail JSON deliveries into analytics tables.

Sub-packages: ``functions`` (Column-level cleaning rules), ``sources`` (reads,
writes, workspace), ``operators`` (table operators), ``plans`` (the pipeline
tables, reports, checks and jobs) and ``streaming`` (Structured Streaming jobs).
"""
