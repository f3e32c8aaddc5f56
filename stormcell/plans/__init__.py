"""Batch jobs, one package per domain.

In each package, the modules define DataFrame transformations and ``jobs`` binds them to the stored
tables: a job takes ``(spark, data_dir)`` and returns its result. A job that writes output also
takes ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
