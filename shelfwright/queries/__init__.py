"""Predefined queries over a folder of crawl tables, each taking ``(spark, data_dir)``.

Queries that write output also accept ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, ``sql/<query>.sql`` provides a
DuckDB reference implementation that the tests compare it against.
"""
