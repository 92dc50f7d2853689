"""Built-in analyses. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Itemsets are returned as their items in byte order, joined by single spaces. Analyses that write
files or tables use a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a constant next to the analysis holds a simple DuckDB
reference query. It documents the expected result, and the tests compare the two.
"""
