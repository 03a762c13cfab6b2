"""Film-rating analytics, prediction and recommendation on Apache Spark.

The package is layered, and each layer builds on the ones listed before it:

``functions``  Row-level and aggregate SQL expressions.
``sources``    Input tables, job outputs and the shared working directory.
``operators``  DataFrame transformations.
``models``     Rating models, including training, tuning and persistence.
``streaming``  Structured Streaming jobs over live ratings and requests.
``plans``      End-to-end jobs, each called as ``job(spark, data_dir)``.
"""
