"""URL allow and block lists looked up in Bloom filter cascades.

A plain Bloom filter errs on some unlisted keys. The cascade removes these errors for a known universe: level 1 encodes
the listed keys, level 2 the unlisted corpus keys that level 1 lets through, level 3 the listed keys that level 2 lets
through, and so on until nothing is left. For every key of the universe the answer is then exact, so pages are judged by
bit tests inside a projection, without a join. The filters' size follows the lists, not the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table


class UrlRule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class Level(NamedTuple):
    bits: int
    hashes: int
    words: list[int]


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PAGE_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every list entry that could fit: each parent domain of the host with each listed length of path prefix."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(lengths, lambda n: F.concat(d, F.substring(path, F.lit(1), n)))))


def _positions(key: Column, depth: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(depth), F.lit(i)), F.lit(bits).cast("long")) for i in range(hashes)]


def _build_level(keys: DataFrame, depth: int, count: int, error: float) -> Level:
    """A Bloom filter over ``keys(key)``; only its bits reach the driver, about 1.44 * log2(1 / error) for each key."""
    bits = max(64, math.ceil(count * math.log(1 / error) / math.log(2) ** 2))
    hashes = max(1, round(bits / max(count, 1) * math.log(2))) if bits > 64 else 4
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), depth, bits, hashes))).alias("p"))
    filled = at.groupBy(F.expr("p div 64").alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, int(p % 64))")).alias("v")).collect()
    words = [0] * (-(-bits // 64))
    for row in filled:
        words[row.w] = row.v
    return Level(bits, hashes, words)


def _passes(key: Column, depth: int, level: Level) -> Column:
    words = F.split(F.lit(",".join(map(str, level.words))), ",").cast("array<bigint>")  # folded into one constant
    hit = F.lit(True)
    for p in _positions(key, depth, level.bits, level.hashes):
        word = F.get(words, F.shiftright(p, 6).cast("int"))
        hit = hit & (F.getbit(word, F.pmod(p, F.lit(64)).cast("int")) == 1)
    return hit


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that answer exactly, for every ``key`` of ``universe``, whether it is in ``listed``. Both hold distinct keys."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[Level] = []
    many, few = outside.count(), inside.count()
    error = min(0.5, max(few, 1) / max(many, 1))
    while few:
        level = _build_level(inside, len(levels), few, error)
        wrong = outside.where(_passes(F.col("key"), len(levels), level))
        levels.append(level)
        inside, outside, error = wrong, inside, 0.5
        few = inside.count()
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: true if it passes an odd number of levels in a row."""
    found = F.lit(False)
    for depth in reversed(range(len(levels))):
        found = _passes(key, depth, levels[depth]) & ~found
    return found


def _listed_keys(keys: Column, verdict: str, levels: list[Level]) -> Column:
    """The listed ones among a url's keys, in a form whose greatest element is the longest key."""
    return F.transform(
        F.filter(keys, lambda k: in_cascade(k, levels)),
        lambda k: F.struct(F.length(k).alias("n"), k.alias("key"), F.lit(verdict).alias("verdict")),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` (starting with ``/``); a page that no rule fits gets ``default``.
    Null or malformed urls have empty host and path and fit no rule. Columns of ``pages`` with these names are replaced.
    """
    spark = pages.sparkSession
    keys = rules.select("verdict", F.concat("host", "path").alias("key"), F.length("path").alias("path_length")).distinct()
    lengths = sorted(r[0] for r in keys.select("path_length").distinct().collect())
    parts = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    store = f"{new_work_dir(spark, 'url-keys')}/universe"
    parts.select(F.explode(candidate_keys(F.col("host"), F.col("path"), lengths)).alias("key")).distinct().write.parquet(store)
    universe = spark.read.parquet(store)
    cascades = {v: build_cascade(keys.where(F.col("verdict") == v).select("key"), universe) for v in ("allow", "block")}
    fitting = F.concat(*[_listed_keys(F.col("url_keys"), v, levels) for v, levels in cascades.items()])
    judged = parts.withColumn("url_keys", candidate_keys(F.col("host"), F.col("path"), lengths)).withColumn("url_best", F.array_max(fitting))
    return judged.withColumns({"rule": F.col("url_best.key"), "verdict": F.coalesce("url_best.verdict", F.lit(default))}).drop("url_keys", "url_best")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
