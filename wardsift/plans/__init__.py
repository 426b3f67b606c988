"""Batch jobs, grouped by subject area.

Each job takes a warehouse, a mart or DataFrames, plus its parameters. Each area's `queries` module
wraps the jobs as functions of `(spark, folder)` over a directory of Parquet tables. Queries that
write use a scratch mart and leave the input directory unchanged. A `.sql` file next to the code
holds the DuckDB reference implementation of the query with the same name, and the tests check
that their results match.
"""
