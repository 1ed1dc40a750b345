"""Runnable jobs.

Every job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its
result as a DataFrame. Jobs that write output also take ``out_dir``; rerun them with the same
``out_dir`` to resume. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
