"""Batch jobs: functions that take ``(spark, source, output)`` and publish tables or models.

Each job returns its main result and is safe to rerun after an interruption. If ``output`` is omitted, the job
writes to a new folder under ``spark.checkpoint.dir``.
"""
