"""Named queries that run each job, audit and measure on a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it. To publish to a
permanent location, call the jobs in :mod:`troygram.plans` and :mod:`troygram.streaming`.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference
implementation, written for clarity rather than speed. The tests compare the two.
"""
