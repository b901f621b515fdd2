"""Removal of passages that occur more than once in the corpus.

A window is ``width`` consecutive words of one document. The first pass counts windows approximately: every window is
represented by its least hashed word 8-gram, so equal windows share a representative and only a few per cent of all
positions are counted. Each task's counts go into a count-min sketch; the merged sketch overestimates, so a window
estimated once occurs once. The second pass groups exactly the windows estimated to repeat, by a 96-bit hash, and no
repeated window is lost. A sketch larger than ``MAX_CELLS`` is never built; a fuller sketch only sends more windows to the
exact pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridstock.llm.words import groups_by_size, utf8, word_hashes
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 8
ROWS = 3
SEGMENT_BITS = 18
MAX_CELLS = 1 << 30
BYTES_PER_ANCHOR = 64
MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]


def _mix(a: np.ndarray, b: np.ndarray, lane: int) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    x = a * np.uint64(MULTIPLIERS[lane]) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(MULTIPLIERS[lane - 1])
    x ^= x >> np.uint64(29)
    return x


def window_hashes(words: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive words, joined from windows of half the width."""
    part, n = words, 1
    while 2 * n <= width:
        part, n = _mix(part[:-n], part[n:], lane), 2 * n
    return part if n == width else _mix(part[: len(part) - (width - n)], part[width - n :], lane)


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    part, n = values, 1
    while 2 * n <= width:
        part, n = choose(part[:-n], part[n:]), 2 * n
    return part if n == width else choose(part[: len(part) - (width - n)], part[width - n :])


class _Passages:
    """The windows of a few documents laid end to end."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        split = [t.as_py().split() for t in texts]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.ends = np.cumsum(self.sizes)
        self.words = word_hashes([w for words in split for w in words])
        count = max(len(self.words) - width + 1, 0)
        self.doc = np.repeat(np.arange(len(split)), self.sizes)[:count]
        self.whole = np.arange(count) + width <= self.ends[self.doc]
        self.grams = window_hashes(self.words, min(GRAM, width)) if count else self.words[:0]
        self.reach = width - min(GRAM, width) + 1
        self.least = _sliding(self.grams, self.reach, np.minimum) if count else self.grams

    def anchors(self) -> np.ndarray:
        """One hash for every position that represents a window of a single document."""
        if not len(self.least):
            return self.least
        edge = np.zeros(self.reach - 1, np.uint64)
        used = _sliding(np.concatenate([edge, np.where(self.whole, self.least, np.uint64(0)), edge]), self.reach, np.maximum)
        return self.grams[used == self.grams]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchors * np.uint64(MULTIPLIERS[row])) >> np.uint64(64 - bits)


def repeat_sketch(texts: DataFrame, width: int) -> tuple[int, dict[int, bytes]]:
    """Which cells of the merged count-min sketch have a count of two or more, as bitmaps by segment, and the row size in bits.

    The sketch has at least two cells for each counted position, up to ``MAX_CELLS``, so its size is bounded.
    """
    total = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(SEGMENT_BITS, int(2 * total / BYTES_PER_ANCHOR).bit_length()), MAX_CELLS.bit_length() - 1)
    in_segment = np.uint64((1 << SEGMENT_BITS) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Passages(group.column(0), width).anchors() for batch in batches for group in groups_by_size(iter([batch]), "text")]
        anchors, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        anchors = np.concatenate([anchors, anchors[times > 1]])  # counts above two tell nothing more
        for row in range(ROWS):
            cells = np.sort(_cells(anchors, row, bits))
            segments, starts = np.unique(cells >> np.uint64(SEGMENT_BITS), return_index=True)
            parts = np.split((cells & in_segment).astype(np.uint32), starts[1:]) if len(segments) else []
            ids = (segments.astype(np.int64) * ROWS + row).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["segment", "cells"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << SEGMENT_BITS, np.int64)
        for cells in parts["cells"]:
            counts += np.bincount(np.frombuffer(cells, np.uint32), minlength=1 << SEGMENT_BITS)
        return pd.DataFrame({"segment": [parts["segment"].iloc[0]], "repeated": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    sketches = texts.select("text").mapInArrow(count, "segment long, cells binary")
    merged = sketches.groupBy("segment").applyInPandas(merge, "segment long, repeated binary")
    return bits, {r.segment: bytes(r.repeated) for r in merged.toLocalIterator()}


def _text_marks(texts: pd.Series) -> pd.Series:
    return pd.Series(np.fromiter((xxh64_intdigest(t) for t in texts), np.uint64, len(texts)).view(np.int64))


def _estimated_repeated(least: np.ndarray, bits: int, rows: list[np.ndarray]) -> np.ndarray:
    hit = np.ones(len(least), bool)
    for row, bitmap in enumerate(rows):
        cell = _cells(least, row, bits)
        hit &= (bitmap[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return hit


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text) and ``starts`` of the windows whose words also start elsewhere."""
    bits, segments = repeat_sketch(texts, width)
    size = 1 << (SEGMENT_BITS - 3)
    rows = [b"".join(segments.get(s * ROWS + row, bytes(size)) for s in range(1 << (bits - SEGMENT_BITS))) for row in range(ROWS)]
    sketch = texts.sparkSession.sparkContext.broadcast(rows)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [np.frombuffer(r, np.uint8) for r in sketch.value]
        for group in groups_by_size(batches, "text"):
            passages = _Passages(group.column("text"), width)
            if not passages.whole.any():
                continue
            at = np.flatnonzero(passages.whole & _estimated_repeated(passages.least, bits, bitmaps))
            one = window_hashes(passages.words, width, 1)[at].view(np.int64)
            two = (window_hashes(passages.words, width, 2)[at] >> np.uint64(32)).astype(np.int64)
            # A window met twice here is settled. One copy still tells the other tasks; the rest get keys of their own,
            # so that a passage found in many documents isn't gathered in one place.
            order = np.lexsort((two, one))
            same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
            settled, extra = np.zeros(len(at), bool), np.zeros(len(at), bool)
            settled[order[1:][same]] = settled[order[:-1][same]] = extra[order[1:][same]] = True
            doc = passages.doc[at]
            starts = at - (passages.ends - passages.sizes)[doc]
            ids = group.column("doc_id").take(pa.array(doc))
            marks = np.array([xxh64_intdigest(t.as_py()) for t in group.column("text")], np.uint64).view(np.int64)[doc]
            one = np.where(extra, marks + starts, one)
            two = np.where(extra, ids.fill_null(0).to_numpy(zero_copy_only=False), two)
            columns = [ids, pa.array(marks), pa.array(starts.astype(np.int32)), pa.array(one), pa.array(two), pa.array(settled)]
            for i in range(0, len(at), 1 << 16):
                yield pa.RecordBatch.from_arrays([c[i : i + (1 << 16)] for c in columns], names=["doc_id", "mark", "start", "one", "two", "settled"])

    found = texts.mapInArrow(candidates, "doc_id long, mark long, start int, one long, two long, settled boolean")
    everywhere = Window.partitionBy("one", "two")
    repeated = found.withColumn("n", F.count("*").over(everywhere)).where("settled or n > 1")
    return repeated.groupBy("doc_id", "mark").agg(F.collect_list("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs(doc_id, text, ...)`` with struct ``passages``: ``n_words``, ``n_removed`` and ``kept``, the other words joined by spaces.

    Every word covered by a window of ``width`` words that also starts elsewhere, in any document, is removed; windows are
    judged on the texts as given. Null texts have no words, texts shorter than a window stay whole, and repeated rows
    lose all words that their windows cover.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    starts = repeated_windows(texts, width).select(F.col("doc_id").alias("starts_id"), F.col("mark").alias("starts_mark"), "starts")
    rest = docs.drop("passages")

    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, firsts in zip(texts, starts):
            words = bytes(text).split()
            gone = np.zeros(len(words) + 1, np.int64)
            if firsts is not None and len(firsts):
                np.add.at(gone, np.asarray(firsts), 1)
                np.add.at(gone, np.asarray(firsts) + width, -1)
            keep = np.cumsum(gone)[: len(words)] == 0
            kept = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    mark = F.pandas_udf(_text_marks, "long")
    cut_udf = F.pandas_udf(cut, "n_words long, n_removed long, kept binary")
    marked = rest.withColumn("text_mark", mark(utf8("text")))
    joined = marked.join(starts, marked["doc_id"].eqNullSafe(F.col("starts_id")) & (F.col("text_mark") == F.col("starts_mark")), "left")
    return joined.select(*[rest[c] for c in rest.columns], cut_udf(utf8("text"), F.col("starts")).alias("passages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document once passages of 35 words that occur elsewhere are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, width=35).select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
