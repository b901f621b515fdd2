"""From raw documents to packed training sequences.

``run`` applies the stages in order; each stage's result is stored as Parquet and read again by the next one, so a lost
executor costs at most one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.llm.language import identify_language, language_dictionaries
from gridstock.llm.packing import pack_pieces, token_pieces
from gridstock.llm.quality import judge_quality
from gridstock.llm.simhash import near_duplicate_groups
from gridstock.llm.substrings import remove_repeated_passages
from gridstock.llm.words import default_tokenizer
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table


def _others(docs: DataFrame) -> Column:
    """All columns but the text as one struct, so that added columns can't clash with them."""
    return F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("others")


def _columns_of(docs: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without a letter and texts between two languages go."""
    judged = identify_language(docs.select("text", _others(docs)), language_dictionaries(docs))
    return judged.where("not language.rejected").select(_columns_of(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    judged = judge_quality(docs.select("text", "lang", "source", _others(docs)), keep=["text", "others"])
    return judged.where("quality.kept").select(_columns_of(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies; repeated rows count as copies."""
    keyed = docs.select("text", _others(docs), F.xxhash64("doc_id", "text").alias("row_key"))
    groups = near_duplicate_groups(keyed, shingle=4, max_bits=4, id_column="row_key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(_columns_of(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur more than once; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs.select("doc_id", "text", _others(docs)), width=35)
    changed = F.col("passages.n_removed") > 0
    text = F.when(changed, F.col("passages.kept").cast("string")).otherwise(F.col("text"))
    columns = {c: e for c, e in zip(docs.columns, _columns_of(docs))} | {"text": text.alias("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(F.col("others.n_chars")).alias("n_chars")
    return cut.select(*columns.values())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = token_pieces(docs, default_tokenizer("word_bpe_49k.json"), capacity=4096)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity=4096)


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    work, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
