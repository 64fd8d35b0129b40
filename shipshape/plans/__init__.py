"""Runnable jobs.

Each job is ``job(spark, source_dir, **parameters) -> DataFrame``: it reads the
extracts under ``source_dir`` and returns a lazy DataFrame (jobs that must
store tables say so).  ``sql_equivalents`` holds, for the jobs whose result a
plain SQL statement can state, that statement over the raw extracts; the
test-suite runs it on DuckDB and compares.
"""
