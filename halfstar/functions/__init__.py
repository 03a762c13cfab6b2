"""Row-level and aggregate Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``, ``where`` or
``spark.sql``. The expressions use only built-in functions and do not depend on the session time zone.
"""
