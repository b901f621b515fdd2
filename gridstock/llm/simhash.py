"""Near-duplicate groups from 64-bit SimHash fingerprints, with pivot distance tables.

Every fingerprint stores its Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, two fingerprints within ``max_bits`` differ by at most ``max_bits`` in each of these distances, so most
pairs are discarded by the largest coordinate difference and only the survivors are compared bit by bit. Pairs come
from groups that agree on enough bit blocks: with b blocks and at most d differing bits, b - d blocks are equal, so
no link is missed. Copies share one fingerprint and are never paired; links connect distinct fingerprints only.
"""

from __future__ import annotations

import itertools
import math
import random
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridstock.llm.components import connected_components
from gridstock.llm.words import utf8
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
VOTES_AT_ONCE = 1 << 16
PIVOTS = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 of every ``shingle`` consecutive lower-cased words.

    Fewer words count as one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    n = len(words) - width + 1
    spans = zip(starts[:n].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, VOTES_AT_ONCE):
        votes += np.unpackbits(hashes[i : i + VOTES_AT_ONCE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["doc_id", "mark"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("text")).mapInArrow(run, "doc_id long, mark long")


def bit_blocks(rows: int, max_bits: int) -> list[int]:
    """Masks of the blocks the 64 bits are cut into: enough of them that groups stay small for this many fingerprints."""
    count = max_bits + 2
    while count < max_bits + 4 and 64 * (count - max_bits) / count < math.log2(max(rows, 2)) - 3:
        count += 1
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def pivot_distances(mark: Column) -> Column:
    """Distances to the reference fingerprints, one byte each in a long."""
    draw = random.Random(64)
    packed = F.lit(0).cast("long")
    for i in range(PIVOTS):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(mark.bitwiseXOR(_signed(draw.getrandbits(64)))).cast("long"), 8 * i))
    return packed


def links(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``mark``) that differ in at most ``max_bits`` bits, each once."""
    blocks = bit_blocks(marks.count(), max_bits)
    chosen = list(itertools.combinations(blocks, len(blocks) - max_bits))
    mark = F.col("mark")
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("choice"), mark.bitwiseAND(_signed(sum(c))).alias("bits")) for i, c in enumerate(chosen)])
    keyed = marks.select("mark", pivot_distances(mark).alias("far"), F.explode(keys).alias("key")).select("mark", "far", "key.choice", "key.bits")
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.mark").bitwiseXOR(F.col("b.mark"))
    near = F.lit(True)
    for i in range(PIVOTS):
        byte = [F.shiftright(F.col(f"{side}.far"), 8 * i).bitwiseAND(F.lit(255)) for side in "ab"]
        near = near & (F.abs(byte[0] - byte[1]) <= max_bits)
    first = F.coalesce(*[F.when(differing.bitwiseAND(_signed(sum(c))) == 0, F.lit(i)) for i, c in enumerate(chosen)])
    on = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.mark") < F.col("b.mark"))
    return a.join(b, on & near & (F.bit_count(differing) <= max_bits) & (first == F.col("a.choice"))).select(F.col("a.mark").alias("a"), F.col("b.mark").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``mark`` and ``component_id``, the smallest id of its group.

    Groups are the connected components of fingerprints at most ``max_bits`` apart. Texts without words share
    fingerprint 0 and are linked like any other. Repeated rows stay; null ids never become a group's id unless all are null.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle, id_column, text_column).write.parquet(f"{work}/marks")
    marked = spark.read.parquet(f"{work}/marks")
    marked.groupBy("mark").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    groups = connected_components(links(distinct, max_bits), f"{work}/components")
    member = distinct.join(groups, distinct["mark"] == groups["node"]).select("mark", "first_id", "component")
    smallest = member.groupBy("component").agg(F.min("first_id").alias("least_id"))
    linked = member.join(smallest, "component").select("mark", "least_id")
    named = distinct.join(linked, "mark", "left").select("mark", F.coalesce("least_id", "first_id").alias("component_id"))
    return marked.join(named, "mark", "left").select("doc_id", "mark", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")
