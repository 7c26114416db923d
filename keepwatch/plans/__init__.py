"""End-to-end jobs and reports that run on a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that publish output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds DuckDB SQL reference implementations of the jobs with exact results, used by the tests.
"""
