"""Byte-level BPE encoding and decoding with recursive SQL inside each task.

A task cuts its texts into pieces by the split pattern and encodes every distinct piece once, in an embedded DuckDB: a
table of (piece, position, token) rows joins the merge table, each piece contracts its leftmost pair of least rank, and
this repeats until no pair is left. Decoding joins ids with the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import itertools
import re
import sys
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.llm.words import default_tokenizer, groups_by_size, utf8, worker_cache
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The vocabulary's split pattern, with white space spelt out as the Unicode property it stands for.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Cuts at ASCII white space where the split pattern always cuts too: the last white space before a word goes with it.
CHUNK = re.compile(rb"[\t-\r ]?[^\t-\r ]+|[\t-\r ]+(?=[\t-\r ][^\t-\r ])|[\t-\r ]+")
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
PIECES_AT_ONCE = 50_000
CACHED_CHUNKS = 600_000
POSITION_BITS = 32

ENCODE = f"""
WITH RECURSIVE step AS (
    SELECT 0 AS round, piece, pos, token, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS next_token FROM first_tokens
    UNION ALL
    SELECT round + 1, piece, pos, token, lead(token) OVER (PARTITION BY piece ORDER BY pos)
    FROM (
        SELECT s.round, s.piece, s.pos - (s.pos > m.spot)::INT AS pos, CASE WHEN s.pos = m.spot THEN m.merged ELSE s.token END AS token
        FROM step s
        JOIN (
            SELECT piece, min((rank << {POSITION_BITS}) | pos) & {(1 << POSITION_BITS) - 1} AS spot, min((rank << {POSITION_BITS}) | pos) >> {POSITION_BITS} AS merged
            FROM step JOIN merges ON pair = (token << 32) | next_token
            GROUP BY piece
        ) m USING (piece)
        WHERE s.pos <> m.spot + 1
    )
)
SELECT piece, token FROM step JOIN (SELECT piece, max(round) AS round FROM step GROUP BY piece) USING (piece, round) ORDER BY piece, pos
"""

DECODE = """
SELECT doc, string_agg(characters, '') AS decoded
FROM (SELECT doc, characters FROM ids JOIN vocabulary USING (token) ORDER BY doc, pos)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Codec:
    """Encoder and decoder for one vocabulary; remembers the ids of chunks it has seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.chunks: dict[bytes, bytes] = {}
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = [((ranks[t[:i]] << 32) | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        pairs, merged = (np.array(c, np.int64) for c in zip(*merges))
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.sql.register("merge_rows", pa.table({"pair": pairs, "rank": merged}))
        self.sql.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        # One character for each byte, so that tokens that end inside a UTF-8 character can be held as text.
        self.sql.register("token_rows", pa.table({"token": np.array(list(ranks.values()), np.int64), "characters": [t.decode("latin-1") for t in ranks]}))
        self.sql.execute("CREATE TABLE vocabulary AS SELECT * FROM token_rows")

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct pieces; a piece that is itself a token keeps its own rank."""
        out = {p: np.array([self.ranks[p]], "<u4").tobytes() for p in pieces if p in self.ranks}
        rest = [p for p in pieces if p not in out]
        for at in range(0, len(rest), PIECES_AT_ONCE):
            part = rest[at : at + PIECES_AT_ONCE]
            sizes = np.fromiter(map(len, part), np.int64, len(part))
            pos = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            tokens = self.byte_ranks[np.frombuffer(b"".join(part), np.uint8)]
            self.sql.register("first_tokens", pa.table({"piece": np.repeat(np.arange(len(part)), sizes), "pos": pos, "token": tokens}))
            found = self.sql.sql(ENCODE).to_arrow_table()
            ids = found["token"].to_numpy().astype("<u4")
            ends = np.cumsum(np.bincount(found["piece"].to_numpy(), minlength=len(part)))
            out |= {p: ids[a:b].tobytes() for p, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist())}
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [self._split(t) if not t.isascii() and WIDE_SPACE.search(t) else CHUNK.findall(t) for t in texts]
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        new = {c: self._split(c) for c in set(itertools.chain.from_iterable(cut)).difference(self.chunks)}
        pieces = self._encode_pieces(sorted(set(itertools.chain.from_iterable(new.values()))))
        self.chunks.update((c, b"".join(map(pieces.__getitem__, parts))) for c, parts in new.items())
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    @staticmethod
    def _split(text: bytes) -> list[bytes]:
        return [p.encode() for p in SPLIT.findall(text.decode("utf-8", "replace"))]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes that each id sequence stands for."""
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        self.sql.register("ids", pa.table({"doc": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(len(tokens)), "token": tokens}))
        found = self.sql.sql(DECODE).to_arrow_table()
        out = [b""] * len(ids)
        for doc, text in zip(found["doc"].to_pylist(), found["decoded"]):
            out[doc] = text.as_py().encode("latin-1")
        return out


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian 32-bit) and ``decoded`` (the bytes the ids stand for) of ``docs(doc_id, text)``.

    A null or empty text has no ids. ``rank_file`` is read once, where the job is submitted.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = worker_cache("byte bpe")
        codec = kept.get(rank_file) or kept.setdefault(rank_file, Codec(ranks.value))
        for group in groups_by_size(batches, "text"):
            ids = codec.encode([t.as_py() for t in group.column("text")])
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())], names=["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every stored document."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), rank_file or default_tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
