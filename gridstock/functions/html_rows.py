"""Reading the first listing table of a web page into header -> cell rows.

Executed inside Arrow-batched pandas UDFs, built on the standard library's
``html.parser``. The module is serialised by value together with the UDF, so
executors need nothing but PySpark, pandas and the standard library.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_ROW = T.StructType(
    [
        T.StructField("row_no", T.IntegerType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)

_SPACE = re.compile(r"\s+")


class _FirstTable(HTMLParser):
    """Collects the cell texts of the first table carrying ``css_class``."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0  # nesting depth of <table> elements
        self.target_depth = None  # depth of the captured table while inside it
        self.done = False
        self.rows: list[list[str]] = []
        self.cell: list[str] | None = None
        self.skip = 0  # inside <script>/<style>

    def _close_cell(self):
        if self.cell is not None and self.rows:
            self.rows[-1].append(_SPACE.sub(" ", "".join(self.cell)).strip())
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            if self.target_depth is None:
                classes = (dict(attrs).get("class") or "").split()
                if self.css_class in classes:
                    self.target_depth = self.depth
            return
        if self.target_depth is None:
            return
        if tag in ("script", "style"):
            self.skip += 1
        elif self.depth == self.target_depth:
            if tag == "tr":
                self._close_cell()
                self.rows.append([])
            elif tag in ("td", "th"):
                self._close_cell()
                if not self.rows:
                    self.rows.append([])
                self.cell = []
        if tag == "br" and self.cell is not None:
            self.cell.append(" ")

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            if self.target_depth is not None and self.depth == self.target_depth:
                self._close_cell()
                self.done = True
            self.depth = max(self.depth - 1, 0)
            return
        if self.target_depth is None:
            return
        if tag in ("script", "style"):
            self.skip = max(self.skip - 1, 0)
        elif self.depth == self.target_depth and tag in ("td", "th", "tr"):
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and not self.skip and not self.done:
            self.cell.append(data)


def first_table_rows(html: str | None, css_class: str) -> list[dict]:
    """Rows after the header row of the first matching table, as header -> cell maps (later header wins)."""
    if not html:
        return []
    parser = _FirstTable(css_class)
    parser.feed(html)
    parser.close()
    if parser.target_depth is None:
        return []
    parser._close_cell()
    rows = parser.rows
    if not rows:
        return []
    headers = rows[0]
    out = []
    for i, cells in enumerate(rows[1:], start=1):
        mapped = {}
        for header, value in zip(headers, cells):
            mapped[header] = value
        out.append({"row_no": i, "keys": list(mapped.keys()), "values": list(mapped.values())})
    return out


def rows_udf(css_class: str):
    @F.pandas_udf(T.ArrayType(TABLE_ROW))
    def rows(html: pd.Series) -> pd.Series:
        return pd.Series([first_table_rows(h, css_class) for h in html])

    # Non-deterministic only to keep the optimizer from evaluating it more than once per page.
    return rows.asNondeterministic()
