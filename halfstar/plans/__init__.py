"""End-to-end jobs over the input tables. Each is called as ``job(spark, data_dir)`` and returns a DataFrame.

Jobs that publish tables, models or reports also accept ``out_dir``. If it is omitted, the job writes to a new
directory under ``spark.checkpoint.dir`` and logs the path.

Each module has a companion ``*_sql`` module that computes the same results in plain DuckDB SQL. It is the simple,
unoptimised reference implementation that the tests compare the Spark jobs against.
"""
