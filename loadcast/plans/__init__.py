"""End-to-end jobs, from input tables to results.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with equivalent DuckDB queries. Jobs never run that SQL;
it is an independent reference implementation that the tests compare job results against.
"""
