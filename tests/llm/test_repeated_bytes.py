"""Removal of repeated byte strings against a brute-force version."""

import hashlib
import random
from collections import Counter

import numpy as np

from gridstock.llm import repeated_bytes


def expected(texts, width):
    raws = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + width] for r in raws for i in range(len(r) - width + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - width + 1):
            if times[raw[i : i + width]] > 1:
                gone[i : i + width] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def passages(seed, width):
    """Made-up texts that share passages of lengths around the window, repeat themselves, or are copies with edits."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60)[: width + d] for d in (-1, 0, 1, 40, 150)]
    texts = [None, "", "short", "a" * (3 * width), "a" * (2 * width + 5), "xyz" * width, f"{text(9)} {'q7' * width} {text(9)}"]
    texts += [f"{text(draw.randint(0, 40))} {draw.choice(shared)} {text(draw.randint(0, 40))}" for _ in range(60)]
    base = text(200)
    for _ in range(20):
        at = draw.randrange(len(base) - 9)
        texts.append(base[:at] + text(1) + base[at + draw.randint(0, 9) :])
    return [*texts, base, base, text(3000)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 4096)
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 1024)
    monkeypatch.setattr(repeated_bytes, "TEXT_BYTES_PER_TASK", 20_000)
    for width in (16, 61, 200):
        texts = passages(width, width)
        docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs, width).collect()}
        assert [found[i] for i in range(len(texts))] == expected(texts, width)


def test_stored_documents_with_odd_rows(spark, odd_docs, workdir):
    odd_docs.write.parquet(f"{workdir}/documents.parquet")
    rows = odd_docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, n, gone, spans, hashlib.sha256(kept).hexdigest()) for r, (n, gone, spans, kept) in zip(rows, expected([r.text for r in rows], 200)))
    assert Counter(map(tuple, repeated_bytes.documents_without_repeated_bytes(spark, workdir).collect())) == want


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_levels_grow_geometrically_and_tell_first_owners_once():
    family, draw = repeated_bytes.IndexFamily(), np.random.default_rng(1)
    seen, told = {}, Counter()
    for block in range(200):
        one = np.unique(draw.integers(0, 5000, 50).astype(np.uint64))
        found, late = family.add(one, one.astype(np.uint32), block, 0)
        assert found.tolist() == [k in seen for k in one.tolist()]
        told.update((b, p) for blocks, places in late for b, p in zip(blocks.tolist(), places.tolist()))
        for place, key in enumerate(one.tolist()):
            seen.setdefault(key, (block, place))
    assert set(told.values()) == {1} and set(told) <= set(seen.values())
    sizes = [len(level[0]) for level in family.levels]
    assert sum(sizes) == len(seen) and all(2 * b <= a for a, b in zip(sizes, sizes[1:]))
