"""Language identification by compression.

For each language, a bounded sample of labelled text becomes the raw-content dictionary of a Zstandard compressor. A text
is lower-cased, compressed with each dictionary, piece by piece, and gets the language whose dictionary makes it smallest. When the
best two sizes are nearly equal, the answer is marked as rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstock.llm.words import utf8
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_DOCS = 160
SAMPLE_CHARS = 1000
PIECE_BYTES = 8192
# Short matches tell languages apart by their syllables; the tables are large enough to hold a whole dictionary.
MATCHER = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "window_log": 18, "hash_log": 17, "chain_log": 17, "search_log": 3, "write_content_size": 0}
LEAST_MARGIN = 0.005
UNKNOWN = "und"


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary text per ``lang`` from at most 160 documents of ``labelled(doc_id, text, lang)``, 1,000 characters of each.

    Documents are drawn by a hash of their id, so the sample is the same at every run. Its size depends only on the
    number of languages. Another hash says where in the text the characters start, as openings are often shared.
    """
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    usable = labelled.where("lang is not null and text is not null").select("lang", "doc_id", F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    rows = usable.withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= SAMPLE_DOCS).orderBy("lang", "rank").collect()
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row.lang, []).append(row.text.lower().encode())
    return {lang: b"\n".join(parts) for lang, parts in texts.items()}


def has_letter(text: str) -> bool:
    """Whether the text holds any Unicode letter."""
    return any(unicodedata.category(c)[0] == "L" for c in text)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs(text, ...)`` with struct ``language``: ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    ``score`` is the share of bytes the best dictionary saves over the second best. Null texts and texts without a letter
    are ``und`` with score 0 and are rejected; with no dictionary at all, every text is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(dictionaries)
        packers = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(**MATCHER)
            content.precompute_compress(compression_params=settings)
            packers.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
        for batch in batches:
            found = []
            for value in batch.column("utf8_text"):
                lowered = value.as_py().decode("utf-8", "replace").lower()
                if not names or not has_letter(lowered):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                text = lowered.encode()
                pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
                sizes = sorted((sum(len(p.compress(piece)) for piece in pieces), name) for name, p in zip(names, packers))
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                found.append((sizes[0][1], margin, margin < LEAST_MARGIN))
            columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in (pa.string(), pa.float64(), pa.bool_())]
            verdict = pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], verdict], names=[*batch.schema.names[1:], "language"])

    rest = docs.drop("language")
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema], "language struct<lang_pred: string, score: double, rejected: boolean>"])
    return rest.select(utf8("text").alias("utf8_text"), "*").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored document, learned from those whose id's CRC-32 is not 2 modulo 4."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    known = language_dictionaries(docs.where(~held_out))
    judged = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), known)
    return judged.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.rejected")
