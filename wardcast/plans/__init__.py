"""Reports: functions that take ``(spark, source)`` and return a DataFrame without writing any output.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB queries that the tests compare against.
"""
