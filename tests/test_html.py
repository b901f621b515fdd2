"""Listing-table extraction and the scraped lookup, on pages made up for the test."""

import datetime as dt

from gridstock.functions.html_rows import first_table_rows
from gridstock.plans.mapping import scraped_lookup

PAGE = """<html><body>
<table class="infobox"><tr><th>Code</th><th>Region</th></tr><tr><td>R1</td><td>X</td></tr></table>
<table class="sortable wikitable  mw-collapsible">
<tr><th>Danish name</th><th> Code </th><th>Municipality</th><th>Region</th></tr>
<tr><td>K&oslash;ge &amp; Omegn</td><td>0000259</td><td><a href="/k">Koege</a></td><td>
   Zealand
   Region</td></tr>
<tr><td>&#197;rhus</td><td>0000751</td><td>Aarhus</td><td>Central</td></tr>
<tr><td>Ny</td><td>0000259</td><td>Koege New</td><td>Zealand Region</td></tr>
</table>
<table class="wikitable"><tr><th>Code</th><th>Municipality</th></tr><tr><td>999</td><td>Former</td></tr></table>
</body></html>"""


def test_first_matching_table_only():
    rows = first_table_rows(PAGE, "wikitable")
    assert [r["row_no"] for r in rows] == [1, 2, 3]
    first = dict(zip(rows[0]["keys"], rows[0]["values"]))
    assert first == {"Danish name": "Køge & Omegn", "Code": "0000259", "Municipality": "Koege", "Region": "Zealand Region"}
    assert dict(zip(rows[1]["keys"], rows[1]["values"]))["Danish name"] == "Århus"


def test_page_without_listing():
    assert first_table_rows("<html><table class='infobox'><tr><td>1</td></tr></table></html>", "wikitable") == []
    assert first_table_rows(None, "wikitable") == []
    assert first_table_rows(PAGE, "wiki") == []


def test_scraped_lookup_last_row_and_latest_page_win(spark):
    older = PAGE.replace("Koege New", "Koege Old")
    pages = spark.createDataFrame(
        [
            (1, "https://example.test/a", dt.datetime(2024, 1, 1), older),
            (2, "https://example.test/b", dt.datetime(2024, 2, 1), PAGE),
            (3, "https://example.test/c", dt.datetime(2024, 3, 1), "<html>nothing here</html>"),
        ],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    got = {r["municipality_code"]: r for r in scraped_lookup(pages).collect()}
    assert set(got) == {"0000259", "0000751"}
    assert got["0000259"]["municipality_name"] == "Koege New"
    assert got["0000751"]["municipality_name_danish"] == "Århus"
