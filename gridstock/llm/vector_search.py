"""Exact top-k search by inner product, dimension block by dimension block.

Candidates are laid out by dimension. After each block of dimensions, what the rest can still add to a candidate's score is
bounded by the product of the remaining lengths (Cauchy-Schwarz). Candidates that cannot reach the k-th best score
found so far are dropped and the survivors compacted, so later dimensions touch ever fewer vectors.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERIES_PER_CELL = 1024
CANDIDATES_PER_CELL = 16384
DIMENSIONS_PER_BLOCK = 16
EXACT = 2.0**52


def quantize(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x); vectors that are null or hold null, NaN or infinity are left out."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(vector_column).isNotNull() & usable).select(F.col(id_column).alias("vec_id"), whole.alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((width, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def _best(query: np.ndarray, own: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and scores of the k best candidates for one query; ``rest`` holds their remaining lengths after each block."""
    alive, floor = np.flatnonzero(own), -np.inf
    score = np.zeros(len(alive), columns.dtype)
    mass = np.sqrt(np.append(np.cumsum((query.astype(float) ** 2)[::-1])[::-1], 0.0))
    for block, start in enumerate(range(0, len(query), DIMENSIONS_PER_BLOCK)):
        stop = min(start + DIMENSIONS_PER_BLOCK, len(query))
        part = columns[start:stop] if len(alive) == columns.shape[1] else columns[start:stop, alive]
        score = score + query[start:stop] @ part
        if stop < len(query) and len(alive) > k:
            slack = mass[stop] * rest[block, alive] * (1 + 1e-9) + 1
            floor = max(floor, np.partition(score - slack, -k)[-k])
            keep = score + slack >= floor
            alive, score = alive[keep], score[keep]
    if len(alive) > k:
        keep = score >= np.partition(score, -k)[-k]
        alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's k greatest inner products, ties to the smaller ``vec_id``.

    Both sides hold ``vec_id`` and ``v`` (array of long). A candidate with the query's own id is left out. Shorter vectors
    count as padded with zeros; scores must fit a signed 64-bit number. Queries and candidates meet in cells of bounded
    size, and each cell passes on at most k rows for a query.
    """
    sides = queries.select(F.lit("q").alias("side"), F.size("v").alias("w")).union(candidates.select(F.lit("c"), F.size("v")))
    sizes = {r.side: r for r in sides.groupBy("side").agg(F.count("*").alias("n"), F.max("w").alias("w")).collect()}
    q_cells = -(-(sizes["q"].n if "q" in sizes else 0) // QUERIES_PER_CELL) or 1
    c_cells = -(-(sizes["c"].n if "c" in sizes else 0) // CANDIDATES_PER_CELL) or 1
    width = max((r.w for r in sizes.values()), default=0)
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.select("vec_id", "v", spread(q_cells).alias("qc"), every(c_cells).alias("cc"))
    c = candidates.select("vec_id", "v", every(q_cells).alias("qc"), spread(c_cells).alias("cc"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            columns, wanted = _matrix(stored["v"], width), _matrix(asked["v"], width).T
            if width * float(np.abs(columns).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < EXACT:
                columns, wanted = columns.astype(float), wanted.astype(float)
            squares = np.cumsum(columns.astype(float)[::-1] ** 2, axis=0)[::-1]
            stops = range(DIMENSIONS_PER_BLOCK, width, DIMENSIONS_PER_BLOCK)
            rest = np.sqrt(squares[list(stops)]) if len(stops) else squares[:0]
            ids = stored["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], wanted):
                at, scores = _best(query, ids != query_id, columns, rest, ids, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    partial = q.groupBy("qc", "cc").cogroup(c.groupBy("qc", "cc")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    vectors = quantize(read_table(spark, tables_dir, "embeddings"), scale=64).where("vec_id is not null")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)
