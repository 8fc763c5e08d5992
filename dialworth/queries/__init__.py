"""Named queries over a folder of tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that can be expressed in SQL
are paired with a DuckDB reference query, and the tests compare the two results.
"""
