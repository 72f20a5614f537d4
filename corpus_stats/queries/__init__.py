"""Built-in queries over a data directory that contains the tables in ``schemas.INPUT_TABLES``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, a new directory, which defaults to one under ``spark.checkpoint.dir``.

Most queries have a matching constant with the equivalent DuckDB SQL. It is written for clarity
rather than scale, and the tests use it as the reference implementation.
"""
