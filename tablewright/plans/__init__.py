"""Batch jobs for the employee tables.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write
files take an ``output_dir``. Each module has a ``<module>_sql`` counterpart in DuckDB SQL, an
independent reference implementation that the tests compare the jobs against.
"""
