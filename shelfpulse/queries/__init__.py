"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results
also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent statement in ``sql/``.
"""
