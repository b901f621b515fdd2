"""Spark-native pipeline for monthly installed electricity generation capacity.

The package ingests the capacity feed (paged JSON responses or staged landing
rows), loads it into a typed fact table in full or incrementally from a stored
high-water mark, enriches it with municipality and region names, derives
thermal and renewable totals and shares at municipal, regional and national
level, and gates publication on data-quality checks.

Layout:

* ``functions``  - column expressions (lenient number parsing, month keys, shares)
* ``sources``    - readers for the stored tables, the feed bodies and web pages
* ``operators``  - DataFrame -> DataFrame building blocks (joins, models, checks)
* ``sinks``      - table writers (overwrite, append, CSV seed, load statistics)
* ``plans``      - runnable jobs and reports over a folder of tables
* ``streaming``  - Structured Streaming jobs over landing feed responses
"""

__all__ = ["schemas", "session"]
