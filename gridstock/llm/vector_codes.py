"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds of assigning parts to entries and moving entries to the mean of their parts. To assign
again after entries have moved, most distances needn't be computed: every part keeps its nearest entries with lower bounds
on their distances, in ascending order, and one outer bound for all other entries. Moves lower the bounds. A part whose
own entry is nearer than every bound stays; otherwise only entries within reach are measured, in whole numbers, and all
entries only if the outer bound fails. How many entries a part keeps shrinks to what was needed.

Components are whole numbers below 2^21, so all distances are exact. What is kept per vector lies in stored tables; only
codebooks, whose size depends on the parameters alone, pass through the driver.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.llm.vector_search import quantize
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT = 1 << 21
LARGEST_BOUND = (1 << 16) - 1
ROWS_AT_ONCE = 1024


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts[:, None, :] - entries) ** 2).sum(2)


def _below(values: np.ndarray) -> np.ndarray:
    """Distances rounded down to 16 bits; a bound may always be lower."""
    return np.clip(np.floor(values), 0, LARGEST_BOUND).astype(np.uint16)


def measure_all(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """``near``: each part's ``keep`` nearest entries, ties to the lower number. ``bounds``: lower bounds on the distances of
    the second to the last of these, then one for all other entries. ``entries`` holds a codebook for each part.
    """
    squared = _squared(parts, entries)
    order = np.argsort(squared, axis=1, kind="stable")
    bounds = np.full((len(parts), keep), LARGEST_BOUND, np.uint16)
    rest = order[:, 1 : keep + 1]
    bounds[:, : rest.shape[1]] = _below(np.sqrt(np.take_along_axis(squared, rest, 1)))
    return order[:, :keep].astype(np.uint8), bounds


def reassign(parts: np.ndarray, near: np.ndarray, bounds: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """New ``near`` and ``bounds`` after each part's ``entries`` have ``moved`` by the given distances, and how many kept entries were needed."""
    rows = np.arange(len(parts))[:, None]
    listed = bounds[:, :-1] - moved[rows, near[:, 1:]]
    outer = bounds[:, -1] - moved.max(1)
    own = np.sqrt(((parts - entries[rows[:, 0], near[:, 0]]) ** 2).sum(1)) * (1 + 1e-12)
    within, far = listed <= own[:, None], outer <= own
    near = near.copy()
    some = np.flatnonzero(within.any(1) & ~far)
    exact = _squared(parts[some], entries[some[:, None], near[some]])
    order = np.lexsort((near[some], exact), axis=1)
    near[some] = np.take_along_axis(near[some], order, 1)
    listed[some] = np.sqrt(np.take_along_axis(exact, order, 1))[:, 1:]
    order = np.argsort(listed, axis=1, kind="stable")
    near[:, 1:] = np.take_along_axis(near[:, 1:], order, 1)
    bounds = _below(np.concatenate([np.take_along_axis(listed, order, 1), outer[:, None]], 1))
    near[far], bounds[far] = measure_all(parts[far], entries[far], near.shape[1])
    return near, bounds, 1 + int(within[~far].sum(1).max(initial=0))


def _keep_fewer(near: np.ndarray, bounds: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave only the ``keep`` nearest entries; the outer bound then covers the others too."""
    return near[:, :keep], np.concatenate([bounds[:, : keep - 1], bounds[:, keep - 1 :].min(1)[:, None]], 1)


def _assigned(vectors: DataFrame, old: np.ndarray | None, new: np.ndarray, keep: int) -> DataFrame:
    """``vectors(id, row, cells, near, bounds)`` assigned to the ``new`` codebooks, with their ``error``; bounds made for the ``old`` ones are reused."""
    n_parts, size, width = new.shape
    keep, least = min(keep, size), max(1, min(size, keep // 2))
    moved = None if old is None else np.sqrt(((new - old) ** 2).sum(2)) * (1 + 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            kept = np.array([len(n or b"") for n in big.column("near").to_pylist()])
            for length in np.unique(kept):
                same = big.take(pa.array(np.flatnonzero(kept == length)))
                for at in range(0, len(same), ROWS_AT_ONCE):
                    batch = same.slice(at, ROWS_AT_ONCE)
                    n = len(batch)
                    parts = batch.column("cells").flatten().to_numpy().astype(np.int64).reshape(n * n_parts, width)
                    number = np.tile(np.arange(n_parts), n)
                    if old is None:
                        near, bounds = measure_all(parts, new[number], keep)
                    else:
                        near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(n * n_parts, -1)
                        bounds = np.frombuffer(b"".join(batch.column("bounds").to_pylist()), np.uint16).reshape(near.shape)
                        near, bounds, needed = reassign(parts, near, bounds.astype(np.float64), new[number], moved[number])
                        near, bounds = _keep_fewer(near, bounds, min(near.shape[1], max(least, needed)))
                    error = ((parts - new[number, near[:, 0]]) ** 2).sum(1).reshape(n, n_parts).sum(1)
                    state = [pa.array([x.tobytes() for x in np.ascontiguousarray(values).reshape(n, -1)], pa.binary()) for values in (near, bounds)]
                    code = pa.array([x.tobytes() for x in near[:, 0].reshape(n, n_parts)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*batch.select(["id", "row", "cells"]).columns, *state, code, pa.array(error, pa.int64())], names=["id", "row", "cells", "near", "bounds", "code", "error"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.select("id", "row", "cells", "near", "bounds").mapInArrow(run, f"id long, row {row}, cells array<int>, near binary, bounds binary, code binary, error long")


def _moved_entries(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay. Tasks send sums, not vectors."""
    n_parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * size, width + 1), np.int64)
        for batch in batches:
            parts = batch.column("cells").flatten().to_numpy().astype(np.int64).reshape(-1, width)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).astype(np.int64)
            np.add.at(sums, codes + np.tile(np.arange(n_parts), len(batch)) * size, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(pa.array(c, pa.int64()) for c in sums[used].T)], names=["entry", *names])

    names = [f"s{i}" for i in range(width + 1)]
    sums = assigned.select("cells", "code").mapInArrow(add, "entry long, " + ", ".join(f"{c} long" for c in names))
    moved = codebooks.reshape(-1, width).copy()
    for row in sums.groupBy("entry").agg(*[F.sum(c).alias(c) for c in names]).collect():
        moved[row.entry] = np.array(row[1:-1], np.int64) // row[-1]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, scale: int = 256, parts: int = 16, entries: int = 64, rounds: int = 2, keep: int = 8) -> tuple[DataFrame, np.ndarray]:
    """``row`` (the columns of ``vectors(vec_id, embedding, ...)`` but the vector), ``code`` (one byte per part) and ``error``; and the codebooks.

    Components become floor(scale * x). Codebooks (part, entry, component) start as the parts of the ``entries`` (at most 256)
    vectors of smallest vec_id, fewer if there are fewer, and are refined in ``rounds``. The error is the sum of squared
    distances. Left out are vectors that are null, hold a null or non-finite component or one that exceeds 2^21 when scaled,
    or differ in length from most. Lengths that ``parts`` doesn't divide are filled up with zeros. Of equal vec_ids the
    least vector comes first, and a null vec_id last.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    row = F.struct(*[c for c in vectors.columns if c != "embedding"])
    whole = quantize(vectors.select(F.struct(F.col("vec_id").cast("long").alias("id"), row.alias("row")).alias("vec_id"), "embedding"), scale)
    whole = whole.where(F.forall("v", lambda x: F.abs(x) < LIMIT) & (F.size("v") > 0))
    common = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    width = -(-common.n // parts) if common else 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), width * parts - (common.n if common else 0))).cast("array<int>")
    state = whole.where(F.size("v") == (common.n if common else 0)).select("vec_id.id", "vec_id.row", filled.alias("cells"))
    state.write.parquet(f"{work}/0")
    state = spark.read.parquet(f"{work}/0").withColumns({"near": F.lit(None).cast("binary"), "bounds": F.lit(None).cast("binary")})
    first = state.select("id", "cells").orderBy(F.asc_nulls_last("id"), "cells").limit(entries).collect()
    books = np.array([r.cells for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        return state.select("row", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), books
    old = None
    for number in range(1, rounds + 1):
        _assigned(state, old, books, keep).write.parquet(f"{work}/{number}")
        state = spark.read.parquet(f"{work}/{number}")
        old, books = books, _moved_entries(state, books)
    return _assigned(state, old, books, keep).select("row", "code", "error"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings, with the error of each vector and of all vectors that share its label."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    store = f"{new_work_dir(spark, 'vector-codes')}/codes"
    coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").write.parquet(store)
    codes = spark.read.parquet(store)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
