"""Jobs: each reads the tables of a folder and returns its result DataFrame.

A job takes ``(spark, tables_dir)`` and, where it writes files, an output
folder (by default a fresh folder under the cluster's checkpoint root).
Constants ending in ``_SQL`` state what a job returns as DuckDB SQL over
views named like the tables; the test suite compares the two.
"""
