"""Municipality lookup: scraping listing pages, comparing with the stored seed, publishing the seed.

Codes are text everywhere (leading zeros matter) and are never read as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.operators.quality import require_non_empty
from gridstock.schemas import MAPPING_COLUMNS
from gridstock.session import materialize, new_work_dir
from gridstock.sinks.tables import NULL_TEXT, write_csv_seed
from gridstock.sources import tables as S
from gridstock.sources.html_tables import extract_table_rows

# Listing headers and the lookup columns they fill.
HEADER_COLUMNS = {
    "Code": "municipality_code",
    "Municipality": "municipality_name",
    "Danish name": "municipality_name_danish",
    "Region": "region_name",
}


def project_mapping(rows: DataFrame, column_map: dict[str, str], keep=()) -> DataFrame:
    """Pick listing cells by header text and name them as lookup columns (absent headers give null)."""
    return rows.select(*keep, *[F.col("cells")[header].alias(column) for header, column in column_map.items()])


def extract_html_tables(spark: SparkSession, tables_dir: str, css_class: str = "wikitable") -> DataFrame:
    """Rows of each page's first listing table as header -> cell text maps."""
    return extract_table_rows(S.mapping_pages(spark, tables_dir), css_class)


def scraped_lookup(pages: DataFrame, css_class: str = "wikitable") -> DataFrame:
    """One lookup row per code from the listing pages.

    Within a table a later row wins; across pages the page fetched later (then
    the greater page_id) wins. Rows without a code are dropped.
    """
    rows = extract_table_rows(pages, css_class, keep=("page_id", "fetched_at"))
    projected = project_mapping(rows, HEADER_COLUMNS, keep=("page_id", "fetched_at", "row_no")).where(
        F.col("municipality_code").isNotNull()
    )
    names = [c for c in HEADER_COLUMNS.values() if c != "municipality_code"]
    latest = projected.groupBy("municipality_code").agg(
        F.max_by(F.struct(*names), F.struct("fetched_at", "page_id", "row_no")).alias("v")
    )
    return latest.select("municipality_code", *[F.col(f"v.{c}").alias(c) for c in names])


def scrape_municipality_mapping(spark: SparkSession, tables_dir: str, seed_path: str | None = None) -> DataFrame:
    """Scrape the lookup from the listing pages and write it as a UTF-8 CSV seed with a header row."""
    seed_path = seed_path or new_work_dir(spark, "scraped_seed")
    lookup = scraped_lookup(S.mapping_pages(spark, tables_dir))
    write_csv_seed(lookup, seed_path)
    return lookup


def mapping_seed_vs_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes missing from one side or named differently between the stored lookup and the scraped pages."""
    seed = S.municipality_mapping(spark, tables_dir).select(
        "municipality_code",
        F.struct("municipality_name", "municipality_name_danish", "region_name").alias("s"),
    )
    pages = scraped_lookup(S.mapping_pages(spark, tables_dir)).select(
        "municipality_code",
        F.struct("municipality_name", "municipality_name_danish", "region_name").alias("p"),
    )
    both = seed.join(pages, "municipality_code", "full_outer")
    same = F.lit(True)
    for c in ("municipality_name", "municipality_name_danish", "region_name"):
        same = same & F.coalesce(F.col(f"s.{c}") == F.col(f"p.{c}"), F.lit(False))
    status = (
        F.when(F.col("p").isNull(), F.lit("only_seed"))
        .when(F.col("s").isNull(), F.lit("only_pages"))
        .when(~same, F.lit("differs"))
    )
    return both.select(
        "municipality_code",
        status.alias("status"),
        F.col("s.municipality_name").alias("seed_name"),
        F.col("p.municipality_name").alias("page_name"),
    ).where(F.col("status").isNotNull())


def validate_lookup(mapping: DataFrame) -> None:
    """Fail unless every code is present and unique, and no value is the text that stands for null in the seed file."""
    as_null = F.lit(False)
    for c in mapping.columns:
        as_null = as_null | F.coalesce(F.col(c) == NULL_TEXT, F.lit(False))
    stats = mapping.agg(
        F.count_if(as_null).alias("as_null"),
        F.count_if(F.col("municipality_code").isNull()).alias("nulls"),
        (F.count("municipality_code") - F.count_distinct("municipality_code")).alias("repeats"),
    ).first()
    if stats["nulls"] or stats["repeats"]:
        raise ValueError(f"lookup codes must be unique and present: {stats['nulls']} null, {stats['repeats']} repeated")
    if stats["as_null"]:
        raise ValueError(f"{stats['as_null']} lookup rows hold the text {NULL_TEXT}, which the seed file reads as null")


def refreshed_lookup(stored: DataFrame, scraped: DataFrame) -> DataFrame:
    """The six-column lookup brought up to date: ``scraped`` names and regions win where they hold text, codes only in ``stored`` stay.

    The pages lack a region's code and Danish name. Scraped codes take those that most stored rows of their region have (the
    least text on ties), else keep their own.
    """
    pages = scraped.where("municipality_code <> ''").select("municipality_code", F.struct(*scraped.columns[1:]).alias("page"))
    own = stored.select("municipality_code", F.struct(*MAPPING_COLUMNS[1:]).alias("own"))
    both = own.join(pages, "municipality_code", "full")
    name = lambda c: F.coalesce(F.when(F.col(f"page.{c}") != "", F.col(f"page.{c}")), F.col(f"own.{c}")).alias(c)
    lookup = both.select("municipality_code", "own", F.col("page").isNotNull().alias("on_page"), *map(name, ("municipality_name", "municipality_name_danish", "region_name")))
    for c in ("region_code", "region_name_danish"):
        counted = stored.where(F.col(c).isNotNull()).groupBy("region_name", c).agg(F.count("*").alias("n"))
        usual = counted.groupBy("region_name").agg(F.min_by(c, F.struct(-F.col("n"), F.col(c))).alias("usual"))
        lookup = lookup.join(usual, "region_name", "left")
        lookup = lookup.withColumn(c, F.when(F.col("on_page"), F.coalesce("usual", f"own.{c}")).otherwise(F.col(f"own.{c}"))).drop("usual")
    return lookup.select(*MAPPING_COLUMNS)


def refresh_municipality_lookup(spark: SparkSession, tables_dir: str, seed_path: str | None = None) -> DataFrame:
    """Bring the lookup up to date from the listing pages and write it as the CSV seed.

    Fails before writing, so that the old seed stays, if the pages list no municipality or a code is missing or repeated.
    """
    seed_path = seed_path or new_work_dir(spark, "refreshed_seed")
    scraped = materialize(scraped_lookup(S.mapping_pages(spark, tables_dir)))
    require_non_empty(scraped.where("municipality_code <> ''"), "the listing of municipalities")
    lookup = materialize(refreshed_lookup(S.municipality_mapping(spark, tables_dir), scraped))
    validate_lookup(lookup)
    write_csv_seed(lookup, seed_path)
    return lookup


def publish_mapping_seed(spark: SparkSession, tables_dir: str, seed_path: str | None = None) -> DataFrame:
    """Check the lookup's codes and write it as the CSV seed the models join to; returns the seed as read back."""
    seed_path = seed_path or new_work_dir(spark, "mapping_seed")
    mapping = S.municipality_mapping(spark, tables_dir).select(*MAPPING_COLUMNS)
    validate_lookup(mapping)
    write_csv_seed(mapping, seed_path)
    from gridstock.schemas import MAPPING_SCHEMA
    from gridstock.sinks.tables import read_csv_seed

    return read_csv_seed(spark, seed_path, MAPPING_SCHEMA)


PUBLISH_MAPPING_SEED_SQL = """
SELECT municipality_code, municipality_name, municipality_name_danish, region_code, region_name, region_name_danish
FROM municipality_mapping
"""
