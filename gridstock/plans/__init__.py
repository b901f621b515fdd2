"""Runnable jobs and reports over a folder of stored tables.

Every function here takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; jobs that write tables create a fresh folder under the session's
shared checkpoint folder unless an output folder is passed.
"""
