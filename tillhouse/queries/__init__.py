"""Expose every job and report as a function of `(spark, source_dir)` that returns its result.

Use these to try a job on a set of source files. A query that writes tables creates a new lake in
shared scratch space and first loads the job's prerequisite state. To persist the tables, call the
jobs in `tillhouse.plans` and `tillhouse.streaming` with your own lake.

The `sql` directory defines the expected results independently, in plain DuckDB SQL.
"""
