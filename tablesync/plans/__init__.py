"""Predefined queries over a deployment or an export, each a function of ``(spark, data_dir)``.

``data_dir`` holds the tables of ``tablesync.schemas`` as a ``TableSet`` and is never modified.
A plan that runs a job is a dry run: it works on writable copies in the shared checkpoint directory
and returns the results read back from them. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as a reference.
"""
