"""Operators on documents against plain Python versions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridstock.llm import byte_bpe, katz_model, language, packing, quality, simhash, substrings

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_near_duplicate_groups_match_brute_force(odd_docs):
    got = simhash.near_duplicate_groups(odd_docs).collect()
    marks = {r.mark for r in got}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    for row in got:
        reach = {row.mark}
        while more := {m for m in marks - reach if any(near(m, r) for r in reach)}:
            reach |= more
        assert row.component_id == min((r.doc_id for r in got if r.mark in reach and r.doc_id is not None), default=None)
    assert len(got) == odd_docs.count()


def test_chained_links_form_one_component(spark):
    chain = [0, 0b1111, 0b11111111, 0b111111111111]
    marks = spark.createDataFrame([(m,) for m in [*chain, -1]], "mark long")
    assert {tuple(r) for r in simhash.links(marks).collect()} == set(zip(chain, chain[1:]))


def test_repeated_passages_match_brute_force(odd_docs):
    width, texts = 35, [(i, t.split()) for i, t in _texts(odd_docs)]
    seen = Counter(tuple(w[i : i + width]) for _, w in texts for i in range(len(w) - width + 1))
    want = []
    for doc_id, words in texts:
        gone = {k for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for k in range(i, i + width)}
        want.append((doc_id or 0, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substrings.remove_repeated_passages(odd_docs, width).select("doc_id", "passages.*").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got) == sorted(want)


def test_quality_measures_match_brute_force(odd_docs):
    got = quality.judge_quality(odd_docs, keep=["doc_id", "text", "kept"]).collect()
    assert len(got) == odd_docs.count() and {r.kept for r in got} == {"mine"}
    for row in got:
        words = WORD.findall(row.text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        symbols = sum((row.text or "").count(c) for c in "#*$%&|<>")
        assert (q.n_symbols, q.n_dup_lines, q.n_distinct) == (symbols, len(lines) - len(set(lines)), len(set(words)))
        assert q.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_common_faults_do_not_raise_their_own_limit(spark):
    """A third of one source and all of another are texts full of symbols, made up for the test."""
    sizes = {("plain", False): 400, ("mixed", False): 200, ("mixed", True): 100, ("faulty", True): 220}
    rows = [(" ".join(f"w{chr(97 + i % 26)}{'#' if bad else 'x'}{i}" for i in range(k, k + 60)), "en", source, bad) for (source, bad), n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, bad boolean")
    judged = quality.judge_quality(docs, keep=["source", "bad"]).groupBy("source", "bad", "quality.kept").count().collect()
    assert {(r.source, r.bad, r.kept, r["count"]) for r in judged} == {(source, bad, not bad, n) for (source, bad), n in sizes.items()}


def test_one_text_is_usual_in_one_language_and_faulty_in_another(spark):
    """Made-up texts: one language marks nearly every word, the other one word in twelve; a new source has a single text."""
    def text(k, every, marks="."):
        return " ".join(f"w{'xyz'[i % 3] * (1 + (k + i) % 4)}{i}k{marks if i % every == 0 else ''}" for i in range(60 + k % 30))

    rows = [(text(k, 1, ".,"), "dense", "old", k) for k in range(150)] + [(text(k, 12 + k % 2), "sparse", "old", k) for k in range(150)]
    rows += [(text(7, 1, ".,"), lang, source, 1000) for lang in ("dense", "sparse") for source in ("old", "new")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "text string, lang string, source string, k int"), keep=["lang", "source", "k"], prior_rows=50)
    lost = {(r.lang, r.source, r.k) for r in judged.where("NOT quality.kept").collect()}
    assert lost == {("sparse", "old", 1000), ("sparse", "new", 1000)}


def test_byte_bpe_equals_the_reference_encoder_and_round_trips(spark, tokenizer_dir, odd_docs):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    odd = [(100 + i, t) for i, t in enumerate(["a   b", "  x\n\n y ", "　　 z  ", "it's  we'll\t\tgo", "\x1c a \x1f b", "12 345,, --é é", "\x85 \x85a", "<|endoftext|>", "\x00"])]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    texts = dict(_texts(docs))
    for row in byte_bpe.encode_and_decode(docs, path).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoder.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_pieces_hold_the_tokenizer_ids_and_sequences_have_no_gaps(spark, tokenizer_dir, odd_docs):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    odd = [(200 + i, t) for i, t in enumerate(["ÉCOLE, éa!", "don't <|endoftext|>", "a b ß İ", "x!! ... 12a"])]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct().union(spark.createDataFrame(odd, "doc_id long, text string"))
    texts, ids = dict(_texts(docs)), {}
    pieces = packing.token_pieces(docs, path, capacity=512)
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids.setdefault(row.doc_id, []))
        ids[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    clashing = pieces.drop("token_ids").withColumns({c: F.lit("mine") for c in ("rank", "earlier", "pack_part", "place")})
    packed = packing.pack_pieces(clashing, capacity=512).orderBy("sequence_id", "offset").collect()
    assert {(r.rank, r.earlier, r.pack_part, r.place) for r in packed} == {("mine",) * 4}
    filled = Counter()
    for row in packed:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 512 and len(filled) <= math.ceil(sum(filled.values()) / 512) + 1


@pytest.mark.parametrize("copies", [1, 1000])
def test_linear_program_lays_out_most_sequences(copies):
    draw = np.random.default_rng(4)
    lengths = np.minimum(draw.lognormal(6, 1, 5000).astype(int) + 1, 4096)
    histogram = {n: copies * times for n, times in Counter(lengths.tolist()).items()}
    plan, least = packing.plan_sequences(histogram, 4096), copies * int(lengths.sum()) / 4096
    assert plan.from_program > 0.9 * plan.sequences and plan.sequences <= 1.01 * least + 1
    placed, filled = Counter(), Counter()
    for share in plan.shares:
        assert share.first == placed[share.length]
        placed[share.length] += share.each * share.count
        filled[share.first_sequence] += share.each * share.length
    assert placed == histogram and max(filled.values()) <= 4096 and len(plan.shares) < 20_000


@pytest.mark.parametrize("numbered", [katz_model.HISTORIES, 3])
def test_language_model_matches_brute_force_and_sums_to_one(odd_docs, monkeypatch, numbered):
    monkeypatch.setattr(katz_model, "HISTORIES", numbered)
    docs = odd_docs.select("doc_id", "text", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)).alias("held_out"))
    rows = [(r.doc_id, [*(r.text or "").lower().split(), None], r.held_out) for r in docs.collect()]
    count, pairs, after = Counter(), Counter(), Counter()
    for _, words, held_out in rows:
        if not held_out:
            count.update(words)
            pairs.update(zip(["<start>", *words], words))
            after.update(["<start>", *words[:-1]])
    scale, often = sum(count.values()) + 0.1 * (len(count) + 1), Counter(pairs.values())
    d = dict(enumerate(katz_model.discounts([often[r] for r in range(1, 7)]), 1))

    def probability(before, word):
        if n := pairs[before, word]:
            return n * d.get(n, 1) / (after[before] + 1)
        follow = [(w, n) for (h, w), n in pairs.items() if h == before]
        freed = sum(n * (1 - d.get(n, 1)) for _, n in follow) + 1
        return freed / (1 - sum(count[w] + 0.1 for w, _ in follow) / scale) * (count[word] + 0.1) / scale / (after[before] + 1)

    for before in ("<start>", "ha", "one"):
        assert math.isclose(sum(probability(before, w) for w in [*count, "<unknown>"]), 1)
    want = sorted((i or 0, round(sum(math.log10(probability(h, w)) for h, w in zip(["<start>", *words], words) ), 5)) for i, words, _ in rows if len(words) < 200)
    got = [r for r in katz_model.score_texts(docs).collect() if r.n_tokens < 200]
    assert sorted((r.doc_id or 0, round(r.score, 5)) for r in got) == want


def test_languages_are_told_apart_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    judged = language.document_languages(spark, sf01).join(docs.select("doc_id", "lang", "n_chars"), "doc_id")
    clear = judged.where("held_out and not rejected and n_chars > 200")
    assert clear.where("lang = lang_pred").count() >= 0.98 * clear.count()


def test_dictionaries_learn_more_than_shared_openings(spark):
    docs = spark.createDataFrame([(i, "menu " * 200 + "body " * 2000, "en") for i in range(20)], "doc_id long, text string, lang string")
    assert language.language_dictionaries(docs)["en"].count(b"body") > 2000


def test_texts_without_letters_and_missing_dictionaries_are_undetermined(odd_docs):
    for known in ({}, {"en": b"one two three"}):
        got = {r.text: r.language for r in language.identify_language(odd_docs, known).collect()}
        assert all(got[t].lang_pred == "und" and got[t].rejected for t in (None, "", " \n\t "))


def test_empty_tables_give_empty_results(odd_docs, tokenizer_dir):
    none = odd_docs.limit(0)
    pieces = packing.token_pieces(none, os.path.join(tokenizer_dir, "word_bpe_49k.json")).drop("token_ids")
    results = [
        simhash.near_duplicate_groups(none), substrings.remove_repeated_passages(none), quality.judge_quality(none, keep=["doc_id"]),
        packing.pack_pieces(pieces), language.identify_language(none, language.language_dictionaries(none)),
        katz_model.score_texts(none.withColumn("held_out", F.lit(False))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
