"""Removal of byte strings that occur more than once in the corpus, with sparse suffix arrays.

Whole documents are grouped into blocks of a few megabytes. Neighbouring windows of ``width`` bytes that share their least
hashed gram form a run; where runs begin depends on the text alone, so equal passages have equal runs. A block's suffix
array lists one suffix per run, as a digest of the bytes that the run's windows cover: only equality over that length
matters, so digest order takes the place of alphabetical order.

The arrays are cut by key range and sent to tasks that each keep an index family. Every arriving array is scanned against
the family's levels, both sides of a match are reported, what is new becomes a level of its own, and levels of similar
size merge. A long match settles a whole run at once. Where a run's gram is known elsewhere but its bytes as a whole
are not, as at the edges of matches, its single windows go through a second family, and so do those of the first copy of every
settled run, for the others to be found in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridstock.llm.words import groups_by_size, utf8
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
DIGESTS_AT_ONCE = 1 << 14
TEXT_BYTES_PER_TASK = 12 << 20
SHORTEST_GRAM = 8
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
DIGEST = np.dtype([("one", "<u8"), ("two", "<u4"), ("rest", "<u4")])


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * MULTIPLIERS[0] + b
    x ^= x >> np.uint64(32)
    x *= MULTIPLIERS[1]
    x ^= x >> np.uint64(29)
    return x


def _gram_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` (8 or more) consecutive bytes, joined from shorter ones."""
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).ravel()
    part, n = _mix(eight, eight), 8
    while 2 * n <= width:
        part, n = _mix(part[:-n], part[n:]), 2 * n
    return part if n == width else _mix(part[: len(part) - (width - n)], part[width - n :])


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    part, n = values, 1
    while 2 * n <= width:
        part, n = choose(part[:-n], part[n:]), 2 * n
    return part if n == width else choose(part[: len(part) - (width - n)], part[width - n :])


class Runs(NamedTuple):
    """Windows ``start`` to ``start + count - 1`` share their least gram; ``recurs`` tells that it may lie there twice."""

    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    recurs: np.ndarray


def window_runs(raw: bytes, sizes: np.ndarray, width: int) -> Runs:
    """Runs of the windows of texts laid end to end; no window crosses from one text to the next."""
    gram, data = max(SHORTEST_GRAM, width // 2 - 4), np.frombuffer(raw, np.uint8)
    reach = width - gram + 1
    edge = np.zeros(reach - 1, np.uint64)
    firsts, grams, places, values = ([np.zeros(0, t)] for t in (np.int64, np.uint64, np.int64, np.uint64))
    for at in range(0, len(raw) - width + 1, CHUNK_BYTES):
        hashes = _gram_hashes(data[at : at + CHUNK_BYTES + width - 1], gram)
        least = _sliding(hashes, reach, np.minimum)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        place = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == hashes)
        firsts.append(first + at)
        grams.append(least[first])
        places.append(place + at)
        values.append(hashes[place])
    start, least = np.concatenate(firsts), np.concatenate(grams)
    if not len(start):
        return Runs(start, start, least, start.astype(bool))
    fresh = np.concatenate([[True], least[1:] != least[:-1]])
    start, least = start[fresh], least[fresh]
    ends = np.cumsum(sizes)
    begins = (ends - sizes)[sizes >= width]
    least = np.concatenate([least[np.searchsorted(start, begins, side="right") - 1], least])
    start, kept = np.unique(np.concatenate([begins, start]), return_index=True)
    last = ends[np.minimum(np.searchsorted(ends, start, side="right"), len(ends) - 1)] - width
    count = np.minimum(np.append(start[1:], len(raw)) - 1, last) - start + 1
    some = count > 0
    place, order = np.unique(np.concatenate(places), return_index=True)
    value = np.concatenate(values)[order]
    twice = value[1:][(value[1:] == value[:-1]) & (np.diff(place) <= width)]
    least = least[kept][some]
    return Runs(start[some], count[some], least, np.isin(least, twice))


class Keys:
    """Distinct 96-bit keys of one block in ascending order, and where each of the given keys stands among them."""

    def __init__(self, one: np.ndarray, two: np.ndarray) -> None:
        order = np.lexsort((two, one))
        one, two = one[order], two[order]
        fresh = np.ones(len(one), bool)
        fresh[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        self.at = np.zeros(len(one), np.int64)
        self.at[order] = np.cumsum(fresh) - 1
        self.one, self.two = one[fresh], two[fresh]
        self.several = np.bincount(self.at, minlength=len(self.one)) > 1

    def repeated(self, answers: Iterable[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
        """For each given key, whether it occurs more than once, here or by the ``answers``, and whether another block had it first.

        Answers are places among the keys; those of keys that this block had first are complemented.
        """
        known, later = self.several.copy(), np.zeros(len(self.one), bool)
        for answer in answers or ():
            places = np.frombuffer(answer, np.int32)
            later[places[places >= 0]] = True
            known[~places[places < 0]] = True
        return (known | later)[self.at], later[self.at]

    def requests(self, block: int, buckets: int) -> Iterator[tuple]:
        bucket = ((self.one >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        ids, first = np.unique(bucket, return_index=True)
        for i, start, stop in zip(ids.tolist(), first.tolist(), [*first[1:].tolist(), len(bucket)]):
            yield i, block, start, self.one[start:stop].tobytes(), self.two[start:stop].tobytes()


def _digests(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    view, found = memoryview(raw), np.empty(len(starts), DIGEST)
    for at in range(0, len(starts), DIGESTS_AT_ONCE):
        some = slice(at, at + DIGESTS_AT_ONCE)
        found[some] = np.frombuffer(b"".join([xxh3_128_digest(view[s : s + n]) for s, n in zip(starts[some].tolist(), lengths[some].tolist())]), DIGEST)
    return found


class Block:
    """One block's texts with the keys of its runs, and of the single windows that runs leave undecided."""

    def __init__(self, packed: bytes, sizes: list[int], width: int) -> None:
        self.raw, self.sizes, self.width = zstandard.ZstdDecompressor().decompress(packed), np.array(sizes, np.int64), width
        self.runs = window_runs(self.raw, self.sizes, width)
        whole = _digests(self.raw, self.runs.start, self.runs.count + width - 1)
        self.keys = Keys(np.concatenate([self.runs.gram, whole["one"]]), np.concatenate([np.zeros(len(whole), np.uint32), whole["two"]]))

    def settle(self, answers: Iterable[bytes] | None) -> None:
        (known, later), n = self.keys.repeated(answers), len(self.runs.start)
        self.settled = known[n:]
        open_runs = np.flatnonzero(np.where(self.settled, ~later[n:], known[:n] | self.runs.recurs))
        count = self.runs.count[open_runs]
        self.windows = np.repeat(self.runs.start[open_runs] - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = _digests(self.raw, self.windows, np.full(len(self.windows), self.width))
        self.window_keys = Keys(found["one"], found["two"])

    def removed(self, answers: Iterable[bytes] | None) -> np.ndarray:
        """For each byte of the block, whether a repeated window covers it."""
        edges = np.zeros(len(self.raw) + 1, np.int32)
        single = self.windows[self.window_keys.repeated(answers)[0]]
        for starts, lengths in ((self.runs.start[self.settled], self.runs.count[self.settled] + self.width - 1), (single, self.width)):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + lengths, -1)
        return np.cumsum(edges)[:-1] > 0


class IndexFamily:
    """Sorted arrays of distinct keys in sizes that grow geometrically, each key with the first place that asked for it."""

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []

    def add(self, one: np.ndarray, two: np.ndarray, block: int, first: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which of a block's sorted keys are known already, and the blocks and places that learn only now that theirs is repeated."""
        found, late = np.zeros(len(one), bool), []
        for keys, checks, blocks, places, told in self.levels:
            left = np.flatnonzero(~found)
            at = np.searchsorted(keys, one[left])
            while len(left):
                near = at < len(keys)
                near[near] = keys[at[near]] == one[left[near]]
                left, at = left[near], at[near]
                same = checks[at] == two[left]
                found[left[same]] = True
                owner = at[same][~told[at[same]]]
                told[owner] = True
                late.append((blocks[owner], places[owner]))
                left, at = left[~same], at[~same] + 1
        new = np.flatnonzero(~found)
        self.levels.append([one[new], two[new], np.full(len(new), block), (first + new).astype(np.int32), np.zeros(len(new), bool)])
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            joined = [np.concatenate(pair) for pair in zip(self.levels.pop(-2), self.levels.pop())]
            order = np.argsort(joined[0], kind="stable")
            self.levels.append([column[order] for column in joined])
        return found, late


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each block's keys against the family of this task; yields the places of repeated keys by block."""
    family = IndexFamily()
    for batch in batches:
        blocks, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for block, first, one, two in zip(*(batch.column(c) for c in ("block", "first", "one", "two"))):
            block, first = block.as_py(), first.as_py()
            found, late = family.add(np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint32), block, first)
            here = (np.flatnonzero(found) + first).astype(np.int32)
            for owner, place in [(np.full(len(here), block), here), *((b, ~p) for b, p in late)]:
                blocks.append(owner)
                places.append(place)
        block = np.concatenate(blocks)
        order = np.argsort(block, kind="stable")
        ids, starts = np.unique(block[order], return_index=True)
        parts = np.split(np.concatenate(places)[order], starts[1:]) if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["block", "places"])


def repeated_keys(requests: DataFrame, buckets: int) -> DataFrame:
    """``block`` and ``places``: a list of arrays that name the block's keys found in more than one request."""
    found = requests.repartition(buckets, "bucket").mapInArrow(_answers, "block long, places binary")
    return found.groupBy("block").agg(F.collect_list("places").alias("places"))


def _request_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "block", "first", "one", "two"])


REQUEST = "bucket long, block long, first int, one binary, two binary"


def store_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Write the texts as compressed blocks of whole documents and return the stored table."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for group in groups_by_size(batches, "text", BLOCK_BYTES):
            texts = group.column("text").to_pylist()
            raw = b"".join(texts)
            columns = [pa.array([group.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(raw)], pa.int64()), pa.array([compressor.compress(raw)], pa.binary())], names=["doc_ids", "sizes", "n_bytes", "packed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    blocks = texts.mapInArrow(pack, "doc_ids array<long>, sizes array<long>, n_bytes long, packed binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def remove_repeated_bytes(docs: DataFrame, width: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes) for every row of ``docs(doc_id, text)``.

    Every byte covered by a string of ``width`` bytes (16 or more) that also starts anywhere else, in the same text or
    another, is removed; strings are judged on the texts as given. A span is a maximal removed stretch. Null texts are
    empty, shorter texts stay whole, and repeated rows remove each other's strings. Other columns of ``docs`` aren't read.
    """
    if width < 2 * SHORTEST_GRAM:
        raise ValueError(f"width must be at least {2 * SHORTEST_GRAM}")
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-bytes")
    blocks = store_blocks(docs, f"{work}/blocks")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = 1 + total // TEXT_BYTES_PER_TASK

    def ask_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                yield _request_batch(list(Block(packed, sizes, width).keys.requests(block, buckets)))

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row["packed"], row["sizes"], width)
                block.settle(row["run_places"])
                yield _request_batch(list(block.window_keys.requests(row["block"], buckets)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row["packed"], row["sizes"], width)
                block.settle(row["run_places"])
                gone, data, rows, at = block.removed(row["window_places"]), np.frombuffer(block.raw, np.uint8), [], 0
                for size in row["sizes"]:
                    part, text = gone[at : at + size], block.raw[at : at + size]
                    n = int(part.sum())
                    spans = int(part[0]) + int((part[1:] & ~part[:-1]).sum()) if n else 0
                    rows.append((size, n, spans, data[at : at + size][~part].tobytes() if n else text))
                    at += size
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(row["doc_ids"], pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeated_keys(blocks.select("block", "sizes", "packed").mapInArrow(ask_runs, REQUEST), buckets).write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs").withColumnRenamed("places", "run_places")
    settled = blocks.select("block", "doc_ids", "sizes", "packed").join(runs, "block", "left")
    windows = repeated_keys(settled.mapInArrow(ask_windows, REQUEST), buckets).withColumnRenamed("places", "window_places")
    return settled.join(windows, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document once strings of 200 bytes that occur elsewhere are removed."""
    cleaned = remove_repeated_bytes(read_table(spark, tables_dir, "documents"), width=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
