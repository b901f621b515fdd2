"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Every distinct text is tokenized and aligned once. Byte offsets at which tokens of both tokenizers end cut a text into
groups; all token pairs within a group are linked. How many documents link a pair is counted over the whole corpus, each
text weighing as many documents as hold it, and every text is then measured by the counts of its own pairs. Texts are handled in
blocks of a few megabytes, so that counts are asked for once per block and pair, not once per occurrence.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from gridstock.llm.byte_bpe import SPLIT, read_ranks
from gridstock.llm.words import default_tokenizer, groups_by_size, worker_cache
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
CACHED_WORDS = 250_000
WORDS_AT_ONCE = 10_000
LONGEST_KEPT = 40
MOST_EXPANDED = 4096
SPACE = "▁"
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
DOUBLE_SPACE = re.compile(r"\s ")
PAIR_BITS = 32
ONE = (1).to_bytes(8, "little")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligned(NamedTuple):
    """Token and group counts of a stretch of text, its groups written out, and its linked pairs with how often each is linked."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes
    links: bytes


def link(a: list[int], b: list[int], a_parts: list[bytes], b_parts: list[bytes]) -> Aligned:
    """Cut two token sequences for the same bytes where tokens of both end, and link all pairs within a group."""
    if len(a) == 1 or len(b) == 1:
        pairs = array("q", [(x << PAIR_BITS) + y for x in a for y in b])
        return Aligned(len(a), len(b), 1, f"{','.join(map(str, a))}|{','.join(map(str, b))}", pairs.tobytes(), ONE * len(pairs))
    a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
    written, pairs, links, i, j = [], array("q"), array("q"), 0, 0
    for end in sorted(set(a_ends).intersection(b_ends)):
        i_end, j_end = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        if i_end == i + 1 and j_end == j + 1:
            written.append(f"{a[i]}|{b[j]}")
            pairs.append((a[i] << PAIR_BITS) + b[j])
            links.append(1)
            i, j = i_end, j_end
            continue
        left, right = a[i:i_end], b[j:j_end]
        written.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
        i, j = i_end, j_end
        if len(left) * len(right) <= MOST_EXPANDED:
            pairs.extend([(x << PAIR_BITS) + y for x in left for y in right])
            links.extend([1] * (len(left) * len(right)))
        else:  # equal tokens are multiplied, not written out
            left, right = Counter(left), Counter(right)
            pairs.extend([(x << PAIR_BITS) + y for x in left for y in right])
            links.extend([m * n for m in left.values() for n in right.values()])
    return Aligned(len(a), len(b), len(written), ";".join(written), pairs.tobytes(), links.tobytes())


class Aligner:
    """Aligns texts word by word, each word with the space before it, and keeps the words for later texts.

    Neither tokenizer joins a letter with a following space, so this gives the tokens of the whole text. ``ranks`` define a
    byte-level tokenizer, ``piece_model`` a sentence-piece one; both see texts with a space put in front.
    """

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes) -> None:
        self.a = Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.space = self.b.piece_to_id(SPACE)
        self.known: dict[str, Aligned | None] = {}

    def _words(self, text: str) -> list[str]:
        if not self.by_word:
            return [text]
        if text[0] == " " or DOUBLE_SPACE.search(text):
            return [w[1:] for w in BEFORE_SPACE.split(f" {text}")]
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        for word, b in zip(words, self.b.encode(words, num_threads=1)):
            a, b = self.a.encode_ordinary(f" {word}"), b if word else [self.space]
            a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            same = b"".join(a_parts) == b"".join(b_parts) == f" {word}".encode()
            self.known[word] = link(a, b, a_parts, b_parts) if same else None

    def align(self, texts: list[str]) -> Iterator[Aligned | None]:
        """The alignment of each non-empty text; None if one of the tokenizers doesn't keep its bytes."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self._words(text) for text in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at : at + WORDS_AT_ONCE])
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if None in found:
                yield None
                continue
            n_a, n_b, n_groups, groups, pairs, links = zip(*found)
            yield Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(pairs), b"".join(links))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]


def _ranges(sizes: list[int]) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _distinct(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(pairs, return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, at, links)
    return found, sums


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(values.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


TEXTS = "array<struct<digest:string,copies:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,n_pairs:bigint>>"


def aligned_blocks(texts: DataFrame, a_file: str, b_file: str, path: str) -> DataFrame:
    """Align distinct ``texts(text, digest, copies)`` and store them in blocks: the ``texts``' figures, the block's distinct
    ``pairs``, and for each text in turn which of them it links (``places``) and how often (``links``).

    The tokenizer files are read once, where the job is submitted.
    """
    with open(b_file, "rb") as b:
        models = texts.sparkSession.sparkContext.broadcast((read_ranks(a_file), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = worker_cache("aligners")
        aligner = kept.get((a_file, b_file)) or kept.setdefault((a_file, b_file), Aligner(*models.value))
        for group in groups_by_size(batches, "text", BLOCK_BYTES):
            rows, pairs, links = [], [], []
            texts = [t.decode() for t in group.column("text").to_pylist()]
            for found, digest, copies in zip(aligner.align(texts), *(group.column(c).to_pylist() for c in ("digest", "copies"))):
                if found:
                    own, times = _distinct(np.frombuffer(found.pairs, np.int64), np.frombuffer(found.links, np.int64))
                    figures = (found.n_a, found.n_b, found.n_groups, int(times.sum()), hashlib.sha256(found.groups.encode()).hexdigest(), len(own))
                    rows.append((digest, copies, *figures))
                    pairs.append(own)
                    links.append(times)
            if rows:
                own, places = np.unique(np.concatenate(pairs), return_inverse=True)
                columns = [pa.array([[dict(zip(names, row)) for row in rows]], kind)]
                columns += [pa.array([_pack(v)], pa.binary()) for v in (own, places.astype(np.int32), np.concatenate(links))]
                yield pa.RecordBatch.from_arrays(columns, names=["texts", "pairs", "places", "links"])

    names = ["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs"]
    kind = pa.list_(pa.struct([(n, pa.string() if n in ("digest", "groups_sha256") else pa.int64()) for n in names]))
    blocks = texts.mapInArrow(run, f"texts {TEXTS}, pairs binary, places binary, links binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _documents_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct pair of a block, how many documents of the block link it."""
    for batch in batches:
        for block, copies, sizes, pairs, places in zip(*(c.to_pylist() for c in batch.columns)):
            own = _unpack(pairs, np.int64)
            counts = np.zeros(len(own), np.int64)
            np.add.at(counts, _unpack(places, np.int32), np.array(copies, np.int64)[_ranges(sizes)])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block)), pa.array(own), pa.array(counts)], names=["block", "pair", "n"])


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of a block: its figures, links that are the best of their first token, and the sum of counts over its links."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            texts, pairs, places, links = (row.column(c)[0] for c in ("texts", "pairs", "places", "links"))
            own, places, links = _unpack(pairs.as_py(), np.int64), _unpack(places.as_py(), np.int32), _unpack(links.as_py(), np.int64)
            counts = row.column("counts").flatten()
            pair, n, best = (counts.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            at = np.searchsorted(own, pair)
            by_place, is_best = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
            by_place[at], is_best[at] = n, best
            texts = texts.as_py()
            number = _ranges([t["n_pairs"] for t in texts])
            n_best, count_sum = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            np.add.at(n_best, number, links * is_best[places])
            np.add.at(count_sum, number, links * by_place[places])
            figures = [pa.array([t[c] for t in texts]) for c in ("digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*figures, pa.array(n_best), pa.array(count_sum)], names=["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])


def pair_counts(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``asked(block, pair, n)``, and ``counts(pair, n, best)`` over the corpus; ``best`` marks the highest counts of a first token."""
    sizes = blocks.select("block", "texts.copies", "texts.n_pairs", "pairs", "places")
    asked = sizes.mapInArrow(_documents_by_pair, "block long, pair long, n long")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n"))
    highest = counts.groupBy(F.shiftright("pair", PAIR_BITS).alias("token")).agg(F.max("n").alias("highest"))
    # One row per token of the first vocabulary, whatever the size of the corpus.
    counts = counts.join(F.broadcast(highest), F.shiftright("pair", PAIR_BITS) == F.col("token"))
    return asked, counts.select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id``, the token, group and link measures and ``groups_sha256`` for every row of ``docs(doc_id, text)``.

    ``n_best`` counts links whose pair is linked by more documents than any other pair of its first token (ties included);
    ``count_sum`` adds up the document counts of all links. A null or empty text, and one whose bytes a tokenizer
    doesn't keep, has zeros and ''. Repeated rows count as documents of their own. Other columns aren't read.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text")).where("length(text) > 0")
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    blocks = aligned_blocks(distinct, a_file, b_file, f"{work}/blocks")
    asked, counts = pair_counts(blocks)
    counts.write.parquet(f"{work}/counts")
    known = asked.select("block", "pair").join(spark.read.parquet(f"{work}/counts"), "pair")
    answers = known.groupBy("block").agg(F.collect_list(F.struct("pair", "n", "best")).alias("counts"))
    measured = blocks.join(answers, "block").drop("block").mapInArrow(
        _measures, "digest string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.col("text").cast("string").cast("binary"), 256).alias("of_text"))
    joined = rows.join(measured, F.col("of_text") == F.col("digest"), "left")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How a byte-level tokenizer (by its rank file) and a sentence-piece one align on every stored document."""
    docs = read_table(spark, tables_dir, "documents")
    return align_tokenizers(docs, a_file or default_tokenizer("byte_bpe_50k.tiktoken"), b_file or default_tokenizer("piece_bpe_32k.model"))
