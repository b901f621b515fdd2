"""Packing of tokenized documents into sequences of fixed capacity.

Documents become token pieces of at most ``capacity`` tokens. How pieces of the various lengths share a sequence is
planned on the length histogram alone, which never has more than ``capacity`` entries. Similar lengths form classes with
about the same number of tokens, and a linear program finds how often to use each configuration, a choice of classes that
fills one sequence: multiplicative weights price the classes, an unbounded knapsack finds the configuration worth most,
and classes covered more than others get cheaper, until all are covered about evenly. Rounding carries fractions over to the
next configuration, and puts lengths in place of classes, the last ones as they fit best. The few pieces left over are
filled in longest first. The plan maps the i-th piece of each length to a sequence and an offset, so the pieces themselves
are numbered and placed in parallel.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridstock.llm.words import default_tokenizer, utf8, worker_cache
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_ID = 1
CLASSES = 48
UNITS = 512
MOST_ROUNDS = 4000
EVENNESS = 0.95
LEARNING_RATE = 2.0
STEP = 0.2
CACHED_WORDS = 200_000
PLAIN_WORD = re.compile("([a-zà-öø-ÿ]+)([.,;:!?]?)")


class WordIds(dict):
    """Token ids, as little-endian bytes, of each word between white space; the tokenizer never joins across it.

    ``model_text`` is the tokenizer's definition. Plain words skip its normalizer, which would leave them as they are.
    """

    def __init__(self, model_text: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model_text)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def _model_ids(self, piece: str) -> list[int]:
        mapped = piece if piece.isascii() else self.as_bytes.pre_tokenize_str(piece)[0][0]
        return [t.id for t in self.model.tokenize(mapped)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text.lower())
        if plain:
            ids = self._model_ids(plain[1]) + (self._model_ids(plain[2]) if plain[2] else [])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian 32-bit) of every piece of ``docs(doc_id, text)``.

    A document is its lower-case word BPE ids and a closing id; only longer documents are cut. A null text is empty.
    ``tokenizer_file`` is read once, where the job is submitted.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model_text = f.read()
    definition = docs.sparkSession.sparkContext.broadcast(model_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = worker_cache("word ids")
        ids_of = kept.get(tokenizer_file) or kept.setdefault(tokenizer_file, WordIds(definition.value))
        find, end = ids_of.__getitem__, np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(find, text.as_py().lower().split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(run, "doc_id long, piece int, start long, length long, token_ids binary")


class Share(NamedTuple):
    """``count`` sequences from ``first_sequence`` on each take ``each`` pieces of ``length`` at ``offset``, starting with piece ``first``."""

    length: int
    first: int
    each: int
    first_sequence: int
    count: int
    offset: int


class Plan(NamedTuple):
    """Places for all pieces, the number of sequences, and how many of them the linear program laid out."""

    shares: list[Share]
    sequences: int
    from_program: int


def _knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """How often each of the ascending ``sizes`` is taken in the choice of greatest total price that fits ``room``."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        k = fitting[space]
        if k:
            values = best[space - sizes[:k]] + prices[:k]
            i = int(values.argmax())
            if values[i] > best[space]:
                best[space], taken[space] = values[i], i
    config = np.zeros(len(sizes), np.int64)
    while room > 0:
        i = int(taken[room])
        config[i] += i >= 0
        room -= int(sizes[i]) if i >= 0 else 1
    return config


def fractional_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations of ascending ``lengths`` and how many sequences of each to use; none is covered beyond its count.

    Prices start in proportion to length, so that all full sequences are worth the same. Rounds end when the least
    covered length reaches the share ``EVENNESS`` of the most covered one.
    """
    sizes = np.maximum(1, np.rint(lengths * UNITS / capacity)).astype(np.int64)
    covered, amounts = np.zeros(len(lengths)), {}
    for _ in range(MOST_ROUNDS):
        config = _knapsack(sizes, sizes * np.exp(-LEARNING_RATE * (covered - covered.min())), UNITS)
        used = config > 0
        amount = STEP * float((counts[used] / config[used]).min())
        covered += amount * config / counts
        amounts[tuple(config.tolist())] = amounts.get(tuple(config.tolist()), 0) + amount
        if covered.min() >= EVENNESS * covered.max():
            break
    return {config: amount / covered.max() for config, amount in amounts.items()}


class _Filler:
    """Lays out sequences from what is left of a length histogram."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> None:
        self.lengths, self.left, self.capacity = lengths, counts.copy(), capacity
        self.placed, self.shares, self.sequence = np.zeros(len(lengths), np.int64), [], 0

    def fill(self, wanted: list[range], most: int | None = None) -> int:
        """Lay out up to ``most`` equal sequences: a piece from each range of lengths but the last, then whatever fits best. Returns their number."""
        config, room, left = {}, self.capacity, self.left.copy()
        for some in wanted[:-1]:
            stop = min(some.stop, int(np.searchsorted(self.lengths, room, side="right")))
            if stop > some.start and left[some.start : stop].any():
                i = some.start + int(left[some.start : stop].argmax())
                config[i], room = config.get(i, 0) + 1, room - int(self.lengths[i])
                left[i] -= 1
        while True:
            fitting = np.flatnonzero(left[: np.searchsorted(self.lengths, room, side="right")])
            if not len(fitting):
                break
            i = int(fitting[-1])
            more = min(room // int(self.lengths[i]), int(left[i]))
            config[i], room = config.get(i, 0) + more, room - more * int(self.lengths[i])
            left[i] -= more
        times = min(int(self.left[i]) // n for i, n in config.items()) if config else 0
        times, offset = times if most is None else min(times, most), 0
        for i, each in config.items():
            self.shares.append(Share(int(self.lengths[i]), int(self.placed[i]), each, self.sequence, times, offset))
            self.placed[i] += each * times
            self.left[i] -= each * times
            offset += each * int(self.lengths[i])
        self.sequence += times
        return times


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Places for all pieces of a length histogram; every sequence is filled without gaps from offset 0.

    The work grows with the number of different lengths and configurations, not with the number of pieces.
    """
    if not histogram:
        return Plan([], 0, 0)
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths])
    tokens = np.cumsum(lengths * counts)
    of_class = np.unique((tokens - lengths * counts / 2) * CLASSES // tokens[-1], return_inverse=True)[1]
    pieces = np.bincount(of_class, counts)
    firsts = [*np.flatnonzero(np.diff(of_class, prepend=-1)).tolist(), len(lengths)]
    ranges = [range(*pair) for pair in zip(firsts, firsts[1:])]
    filler, carried = _Filler(lengths, counts, capacity), 0.0
    for config, amount in fractional_configurations(np.bincount(of_class, lengths * counts) / pieces, pieces, capacity).items():
        carried += amount
        wanted = [ranges[k] for k in reversed(range(len(config))) for _ in range(config[k])]
        while carried >= 1 and filler.left.any():
            carried -= filler.fill(wanted, int(carried))
    from_program = filler.sequence
    while filler.left.any():
        filler.fill([])
    return Plan(filler.shares, filler.sequence, from_program)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces(length, ...)`` with ``sequence_id`` and ``offset``, in about as few sequences as possible.

    Lengths lie between 1 and ``capacity``. Repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    store = f"{new_work_dir(spark, 'packing')}/pieces"
    pieces.select(F.struct("*").alias("piece"), "length", F.spark_partition_id().alias("pack_part"), F.monotonically_increasing_id().alias("pack_row")).write.parquet(store)
    stored = spark.read.parquet(store)
    per_part = stored.groupBy("length", "pack_part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shares = sorted(plan_sequences(histogram, capacity).shares)
    table = np.array(shares, np.int64).reshape(-1, len(Share._fields))
    key = (table[:, 0] << 48) + table[:, 1]

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        row = table[np.searchsorted(key, (length.to_numpy() << 48) + number, side="right") - 1]
        turn, within = np.divmod(number - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + turn, "offset": row[:, 5] + within * row[:, 0]})

    before = Window.partitionBy("length").orderBy("pack_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("length", "pack_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("length", "pack_part").orderBy("pack_row")
    numbered = stored.withColumn("rank", F.row_number().over(inside) - 1).join(offsets, ["length", "pack_part"])
    placed = numbered.withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("earlier") + F.col("rank")))
    return placed.select("piece.*", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every stored document tokenized and packed into sequences of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
