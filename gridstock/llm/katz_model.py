"""A Katz back-off bigram model, trained and evaluated on the whole corpus.

Seen word pairs keep their count with a Good-Turing discount; the mass this frees, and one extra count per history, goes
to the words not seen after that history in proportion to their unigram probability. The back-off weights make every
history's probabilities, the unknown word's included, sum to exactly one.

Every word is a history of its own, and so is the start of a text. The ``HISTORIES`` most frequent ones have short numbers
and their weights form a small table; all others, the rare ones, go by their hashes, and their weights are worked out in
partitions of those hashes, where the tokens that need them are sent. Where the line lies changes no score.

Word and pair counts stay in tables partitioned by a hash of the word. Pairs of the most frequent words are counted in a
table of fixed size and looked up where they occur; every other pair is sent to its word's partition, together with the
documents that hold it, and counted and scored there. No single key can therefore gather a large share of the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.llm.words import groups_by_size, utf8, word_hashes
from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HISTORIES = 60_000
FREQUENT = 1024
OTHER, START = 0, 1  # history numbers: any rare word, the start of a text; frequent words follow
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text among the word hashes
ADDED = 0.1
DISCOUNTED = 5
TEXT_AT_ONCE = 1 << 20
TOKENS_AT_ONCE = 300_000
TOKENS_PER_PART = 750_000
SUMS = ["base", "pairs", "known", "unseen", *[f"once{r}" for r in range(1, DISCOUNTED + 1)]]
PACKED = ["words", "repeats", "histories", "docs", "sums", "rare", "rare_words"]
PART_SCHEMA = ", ".join(["part long", "chunk long", *[f"{c} binary" for c in PACKED]])
SCORED, HISTORY_SUMS, RARE_PAIRS, RARE_MISSES = range(4)  # kinds of counted rows, in column ``part``


class Vocabulary(NamedTuple):
    """The most frequent words: hashes in ascending order, their history numbers, and counts by history number (0 for ``OTHER``)."""

    words: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def number(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], OTHER)


class _Tokens(NamedTuple):
    """Words and ends of several texts in a row, each with its document's position and whether it belongs to training."""

    words: np.ndarray
    docs: np.ndarray
    trained: np.ndarray


def _tokens(group: pa.RecordBatch) -> _Tokens:
    split = [t.as_py().lower().split() for t in group.column("text")]
    sizes = np.fromiter(map(len, split), np.int64, len(split)) + 1
    words = np.insert(word_hashes([w for words in split for w in words]), np.cumsum(sizes - 1), END)
    docs = np.repeat(np.arange(len(split)), sizes)
    return _Tokens(words, docs, ~group.column("held_out").to_numpy(zero_copy_only=False)[docs])


def _histories(tokens: _Tokens, numbers: np.ndarray) -> np.ndarray:
    before = np.concatenate([[START], numbers[:-1]])
    return np.where(np.diff(tokens.docs, prepend=-1) > 0, START, before)


def _part_of(keys: np.ndarray, part_bits: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - part_bits)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``, its number of occurrences in the training texts; counted per batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_by_size(batches, "text", TEXT_AT_ONCE):
            tokens = _tokens(group)
            words, n = np.unique(tokens.words[tokens.trained], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_frequent_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Counts of all pairs of the ``FREQUENT`` first histories and words, as one square table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENT**2, np.int64)
        for group in groups_by_size(batches, "text", TEXT_AT_ONCE):
            tokens = _tokens(group)
            numbers = vocabulary.number(tokens.words)
            cells = _histories(tokens, numbers) * FREQUENT + numbers
            total += np.bincount(cells[tokens.trained & _is_frequent(cells, numbers)], minlength=FREQUENT**2)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    table = np.zeros(FREQUENT**2, np.int64)
    found = docs.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return table


def _is_frequent(cells: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (numbers != OTHER) & (numbers < FREQUENT) & (cells >= FREQUENT) & (cells < FREQUENT**2)


def _tally(docs: np.ndarray, size: int, pair_count: np.ndarray, word_count: np.ndarray) -> np.ndarray:
    """Sums for each document, in the order of ``SUMS``, over tokens with these pair and word counts."""
    plain = np.log10(word_count + ADDED)
    columns = [plain, np.where(pair_count > 0, np.log10(np.maximum(pair_count, 1)), plain), word_count > 0, pair_count == 0]
    columns += [pair_count == r for r in range(1, DISCOUNTED + 1)]
    return np.stack([np.bincount(docs, weights=c, minlength=size) for c in columns], axis=1)


def _send_tokens(vocabulary: Vocabulary, frequent_pairs: np.ndarray, part_bits: int):
    """Task that scores frequent pairs on the spot and sends every other token to the partition of its word."""

    def flush(chunk: int, ids: list, held_out: list, tokens: _Tokens) -> Iterator[dict]:
        numbers = vocabulary.number(tokens.words)
        histories = _histories(tokens, numbers)
        cells = histories * FREQUENT + numbers
        here = _is_frequent(cells, numbers)
        n = frequent_pairs[cells[here]]
        sums = _tally(tokens.docs[here], len(ids), n, vocabulary.counts[numbers[here]])
        size = np.bincount(tokens.docs, minlength=len(ids))
        context = np.bincount(tokens.docs, weights=np.log10(vocabulary.counts[histories] + 1), minlength=len(ids))
        missed = np.flatnonzero(here)[n == 0]
        about = pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "held_out": held_out, "n_tokens": size, "context": context})
        yield {"part": -1 - chunk, "chunk": chunk, "words": b"", "repeats": _packed(about),
               "histories": histories[missed].astype(np.uint16).tobytes(), "docs": tokens.docs[missed].astype(np.uint32).tobytes(), "sums": sums.tobytes("F"), "rare": b"", "rare_words": b""}
        before = np.roll(tokens.words, 1)
        spread = np.where(histories == OTHER, before, histories.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
        parts = _part_of(tokens.words + np.where(numbers == OTHER, np.uint64(0), spread), part_bits)
        rest = np.flatnonzero(~here)
        rest = rest[np.lexsort((tokens.docs[rest], tokens.words[rest], parts[rest]))]
        for at in np.split(rest, np.flatnonzero(np.diff(parts[rest])) + 1):
            if len(at):
                starts, repeats = _runs(tokens.words[at])
                words = at[starts]
                docs = tokens.docs[at] * 2 + tokens.trained[at]
                yield {"part": int(parts[at[0]]), "chunk": chunk, "words": numbers[words].astype(np.uint16).tobytes(), "repeats": repeats.astype(np.uint32).tobytes(),
                       "histories": histories[at].astype(np.uint16).tobytes(), "docs": docs.astype(np.uint32).tobytes(), "sums": b"",
                       "rare": before[at][histories[at] == OTHER].tobytes(), "rare_words": tokens.words[words][numbers[words] == OTHER].tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, held_out, held = TaskContext.get().partitionId() << 32, [], [], []
        schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in PACKED]])

        def send() -> Iterator[pa.RecordBatch]:
            for row in flush(chunk, ids, held_out, _Tokens(*map(np.concatenate, zip(*held)))):
                yield pa.RecordBatch.from_pylist([row], schema)

        for group in groups_by_size(batches, "text", TEXT_AT_ONCE):
            tokens = _tokens(group)
            held.append(tokens._replace(docs=tokens.docs + len(ids)))
            ids += group.column("doc_id").to_pylist()
            held_out += group.column("held_out").to_pylist()
            if sum(len(t.words) for t in held) > TOKENS_AT_ONCE:
                yield from send()
                chunk, ids, held_out, held = chunk + 1, [], [], []
        if held:
            yield from send()

    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.diff(np.append(starts, len(values)))


def _keys(numbers: list[np.ndarray], rare: list[np.ndarray]) -> np.ndarray:
    """The numbers of frequent words, with the hashes of rare ones in their places."""
    keys = np.concatenate(numbers).astype(np.uint64)
    keys[keys == OTHER] = np.concatenate(rare)
    return keys


def _packed(table: pd.DataFrame) -> bytes:
    out = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pandas(table, preserve_index=False)
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _count_part(counts: np.ndarray, part_bits: int):
    """Task that counts the pairs of one partition and sums up, for each document, what its tokens contribute.

    Pairs with a rare history, and tokens that need such a history's weight, leave in rows for the history's partition.
    """

    def by_history(kind: int, rare: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
        parts = _part_of(rare, part_bits)
        order = np.argsort(parts, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
            if len(at):
                yield {"part": kind, "chunk": int(parts[at[0]]), "rare": rare[at].tobytes(), **{c: v[at].tobytes() for c, v in columns.items()}}

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iloc[0] < 0:
            return rows
        read = lambda column, kind: [np.frombuffer(b, kind) for b in rows[column]]
        words = np.repeat(_keys(read("words", np.uint16), read("rare_words", np.uint64)), np.concatenate(read("repeats", np.uint32)))
        histories, docs = np.concatenate(read("histories", np.uint16)), np.concatenate(read("docs", np.uint32))
        keys = _keys(read("histories", np.uint16), read("rare", np.uint64))
        trained, ends = docs & 1, np.cumsum([len(h) // 2 for h in rows["histories"]])
        order = np.lexsort((keys, words)).astype(np.int32)
        w, h = words[order], keys[order]
        del words
        new_word = np.concatenate([[True], w[1:] != w[:-1]])
        new_pair = new_word | np.concatenate([[True], h[1:] != h[:-1]])
        pair, word = np.empty(len(w), np.int32), np.empty(len(w), np.int32)
        pair[order], word[order] = np.cumsum(new_pair) - 1, np.cumsum(new_word) - 1
        in_pair, in_word = np.bincount(pair, weights=trained).astype(np.int64), np.bincount(word, weights=trained).astype(np.int64)
        frequent = w[new_word] < len(counts)
        in_word[frequent] = counts[w[new_word][frequent]]
        # A rare word is the next token's history, so its count as a history is taken into account here; an end is none.
        context = np.where(~frequent & (w[new_word] != END), np.log10(in_word + 1), 0)
        out, misses = [], []
        for chunk, start, stop in zip(rows["chunk"], [0, *ends[:-1]], ends):
            ids, at = np.unique(docs[start:stop] >> 1, return_inverse=True)
            n, of_word = in_pair[pair[start:stop]], word[start:stop]
            sums = _tally(at, len(ids), n, in_word[of_word])
            sums[:, SUMS.index("pairs")] -= np.bincount(at, weights=context[of_word], minlength=len(ids))
            rare = histories[start:stop] == OTHER
            missed, missed_rare = np.flatnonzero((n == 0) & ~rare), np.flatnonzero((n == 0) & rare)
            misses.append((keys[start:stop][missed_rare], np.full(len(missed_rare), chunk, np.int64), ids[at[missed_rare]].astype(np.uint32)))
            out.append({"part": SCORED, "chunk": chunk, "words": ids.astype(np.uint32).tobytes(), "histories": histories[start:stop][missed].tobytes(),
                        "docs": ids[at[missed]].astype(np.uint32).tobytes(), "sums": sums.tobytes("F")})
        rare, chunks, ids = map(np.concatenate, zip(*misses))
        out += by_history(RARE_MISSES, rare, repeats=chunks, docs=ids)
        seen = in_pair > 0
        n, follows, before = in_pair[seen], in_word[(np.cumsum(new_word) - 1)[new_pair]][seen], histories[order][new_pair][seen]
        rare = before == OTHER
        out += by_history(RARE_PAIRS, h[new_pair][seen][rare], histories=np.minimum(n[rare], DISCOUNTED + 1).astype(np.uint8), sums=follows[rare])
        of_history = _history_sums(before.astype(np.int64), n, follows)
        used = np.flatnonzero(of_history.any(axis=1))
        out.append({"part": HISTORY_SUMS, "chunk": 0, "histories": used.astype(np.uint16).tobytes(), "sums": of_history[used].tobytes()})
        return pd.DataFrame([dict.fromkeys(PACKED, b"") | row for row in out], columns=list(rows.columns))

    return run


def _weigh_rare(d: np.ndarray, scale: float):
    """Task that works out the weights of one partition's rare histories and adds them up for the documents that need them."""
    freed_by = np.concatenate([[0], (1 - d) * np.arange(1, DISCOUNTED + 1), [0]])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, misses = rows[rows["part"] == RARE_PAIRS], rows[rows["part"] == RARE_MISSES]
        read = lambda table, column, kind: np.frombuffer(b"".join(table[column]), kind)
        needed, of_miss = np.unique(read(misses, "rare", np.uint64), return_inverse=True)
        if not len(needed):
            return rows[:0]
        before = read(pairs, "rare", np.uint64)
        at = np.minimum(np.searchsorted(needed, before), len(needed) - 1)
        use = needed[at] == before
        freed = np.bincount(at[use], weights=freed_by[read(pairs, "histories", np.uint8)[use]], minlength=len(needed))
        follow = np.bincount(at[use], weights=read(pairs, "sums", np.int64)[use] + ADDED, minlength=len(needed))
        weight = np.log10((freed + 1) / (1 - follow / scale))
        table = pd.DataFrame({"chunk": read(misses, "repeats", np.int64), "doc": read(misses, "docs", np.uint32), "weight": weight[of_miss]})
        out = []
        for chunk, of_docs in table.groupby(["chunk", "doc"])["weight"].sum().groupby(level="chunk"):
            sums = np.zeros((len(of_docs), len(SUMS)))
            sums[:, SUMS.index("pairs")] = of_docs
            ids = of_docs.index.get_level_values("doc").to_numpy(np.uint32)
            out.append(dict.fromkeys(PACKED, b"") | {"part": SCORED, "chunk": chunk, "words": ids.tobytes(), "sums": sums.tobytes("F")})
        return pd.DataFrame(out, columns=list(rows.columns))

    return run


def _history_sums(histories: np.ndarray, pair_count: np.ndarray, word_count: np.ndarray) -> np.ndarray:
    """For each history: how many words follow it once, twice, ... and the unigram mass of all words that follow it."""
    columns = [pair_count == r for r in range(1, DISCOUNTED + 2)] + [word_count + ADDED]
    return np.stack([np.bincount(histories, weights=c, minlength=HISTORIES + 2) for c in columns], axis=1)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Katz's Good-Turing discount for counts 1 to ``DISCOUNTED``; 1 (none) where the counts of counts allow no valid one."""
    n = np.asarray(counts_of_counts, float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - tail) / (1 - tail)
    return np.where((d > 0) & (d < 1), d, 1.0)


def score_texts(docs: DataFrame) -> DataFrame:
    """Base and model scores of ``docs(doc_id, text, held_out)``, learned from the rows that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10
    probabilities). Texts are lower-cased (A-Z) words and one end each; null texts are empty. Repeated rows are scored one by
    one. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "katz")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), "held_out")
    count_words(texts).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + ADDED * (types + 1)
    top = words.orderBy(F.desc("n"), "word").limit(HISTORIES).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    ends = docs.where("not held_out").count()
    counts = np.concatenate([[0, ends], top["n"].to_numpy(np.int64)]).astype(np.int64)
    vocabulary = Vocabulary(hashes[order], order + 2, counts)
    frequent_pairs = count_frequent_pairs(texts, vocabulary)

    part_bits = max(6, int(total / TOKENS_PER_PART).bit_length())
    sent = texts.mapInArrow(_send_tokens(vocabulary, frequent_pairs, part_bits), PART_SCHEMA)
    sent.groupBy("part").applyInPandas(_count_part(counts, part_bits), PART_SCHEMA).write.parquet(f"{work}/parts", compression="zstd")
    parts = spark.read.parquet(f"{work}/parts")

    cells = np.flatnonzero(frequent_pairs)
    per_history = _history_sums(cells // FREQUENT, frequent_pairs[cells], counts[cells % FREQUENT])
    for row in parts.where(F.col("part") == HISTORY_SUMS).select("histories", "sums").toLocalIterator():
        used = np.frombuffer(row.histories, np.uint16)
        per_history[used] += np.frombuffer(row.sums, float).reshape(len(used), -1)
    d = discounts(per_history[:, : DISCOUNTED + 1].sum(axis=0))
    per_history[OTHER] = 0  # rare histories count towards the discounts, but each has a weight of its own
    of_rare = parts.where(F.col("part").isin(RARE_PAIRS, RARE_MISSES)).groupBy("chunk").applyInPandas(_weigh_rare(d, scale), PART_SCHEMA)
    freed = per_history[:, :DISCOUNTED] @ ((1 - d) * np.arange(1, DISCOUNTED + 1))
    weight = np.log10((freed + 1) / (1 - per_history[:, -1] / scale))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[rows["part"] < 0].iloc[0]
        about = pa.ipc.open_stream(first["repeats"]).read_all().to_pandas()
        sums = np.zeros((len(about), len(SUMS)))
        backed_off = np.zeros(len(about))
        for part, ids, histories, missed, values in zip(*(rows[c] for c in ("part", "words", "histories", "docs", "sums"))):
            at = slice(None) if part < 0 else np.frombuffer(ids, np.uint32)
            sums[at] += np.frombuffer(values, float).reshape((-1, len(SUMS)), order="F")
            backed_off += np.bincount(np.frombuffer(missed, np.uint32), weights=weight[np.frombuffer(histories, np.uint16)], minlength=len(about))
        model = sums[:, 1] + sums[:, 4:] @ np.log10(d) + backed_off - sums[:, 3] * np.log10(scale) - about["context"]
        return pd.DataFrame({"doc_id": about["doc_id"], "held_out": about["held_out"], "n_tokens": about["n_tokens"], "n_known": sums[:, 2].round().astype(np.int64),
                             "train_tokens": total, "base_score": sums[:, 0] - about["n_tokens"] * np.log10(scale), "score": model})

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.where(F.col("part") <= SCORED).union(of_rare).groupBy("chunk").applyInPandas(finish, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document; a tenth of them, by the CRC-32 of the id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
