"""Vector search, url lists, the web archive and the pipeline."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from gridstock.llm import url_filter, vector_search, warc_store


def test_top_k_matches_brute_force_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=40).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (403, [])]
    vectors = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=64)
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows[:330]} | {403: np.zeros(40)}
    want = set()
    for q in (i for i in usable if i % 20 == 0):
        scored = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20).collect()} == want


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where(F.crc32(F.col("key").cast("binary")) % 9 == 0)
    levels = url_filter.build_cascade(listed, universe)
    found = universe.where(url_filter.in_cascade(F.col("key"), levels))
    assert len(levels) > 2 and found.exceptAll(listed).isEmpty() and listed.exceptAll(found).isEmpty()


def test_longest_rule_wins(spark):
    urls = {
        "http://example.com/en/x": ("example.com/en/", "block"), "http://WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "https://a.net/es/1?q": ("net/es/", "block"), "https://a.net/de/": (None, "allow"), "http://b.com": (None, "allow"),
        "http://b.com/?x": ("com/", "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, host string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "verdict string, host string, path string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == urls


def test_archive_round_trip(spark, workdir):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "http://d/", ""), (5, "http://e/", "größer")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_store.write_archive(pages, f"{workdir}/archive", "2025-01-01T00:00:00Z")
    records = warc_store.read_archive(spark, f"{workdir}/archive").withColumn("raw", warc_store.record_bytes(F.col("header"), F.col("payload"))).collect()
    by_id = {int(r.header.split("<urn:page:")[1].split(">")[0]): r for r in records}
    for page_id, _, html in rows:
        r, payload = by_id[page_id], (html or "").encode()
        assert bytes(r.payload) == payload and r.payload_sha1 == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = b"" if page_id in (1, 3) else payload
        assert bytes(r.raw) == r.header.encode() + own + b"\r\n\r\n" and ("WARC-Type: revisit" in r.header) == (page_id in (1, 3))
    assert spark.read.parquet(f"{workdir}/archive/payloads").count() == 3


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_docs, workdir):
    docs = odd_docs.withColumn("language", F.lit("mine")).withColumn("n_chars", F.length("text").cast("long"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        result = spark.read.parquet(f"{workdir}/{number}")
        assert number == len(corpus_pipeline.STAGES) - 1 or result.dtypes == docs.dtypes
        docs = result
    assert docs.count() > 0
