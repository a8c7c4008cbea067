"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

Plans only connect inputs to operators and jobs. Plans that write tables use a new location in the
shared scratch directory; call the job directly to choose the output location.

Where a plan can be expressed in SQL, an adjacent `_SQL` constant holds a DuckDB reference query,
written for clarity rather than scale. The tests compare each plan's output with its reference query.
"""
