"""Listing tables in web pages.

Each page is parsed by a small Arrow-batched helper (``functions.html_rows``); it returns the rows of the first ``<table>`` whose
class attribute, split on white space, contains the wanted class. Header
mapping, de-duplication and joins run in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstock.functions.html_rows import rows_udf


def extract_table_rows(pages: DataFrame, css_class: str = "wikitable", keep=("page_id",)) -> DataFrame:
    """One row per data row of each page's first listing table: kept columns, ``row_no`` and ``cells`` map."""
    exploded = pages.select(*keep, F.explode(rows_udf(css_class)(F.col("html"))).alias("r"))
    return exploded.select(
        *keep,
        F.col("r.row_no").alias("row_no"),
        F.map_from_arrays(F.col("r.keys"), F.col("r.values")).alias("cells"),
    )
