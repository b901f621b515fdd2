"""Vector codes against a plain version that measures every distance."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from gridstock.llm import vector_codes


def expected(rows, parts, entries, rounds):
    """Ids with codes and errors, and the codebooks, for (vec_id, vector) rows that are all usable."""
    cells = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).reshape(parts, -1) for i, v in rows}
    books = np.array([cells[i] for i in sorted(cells)[:entries]]).transpose(1, 0, 2)
    nearest = lambda: {i: [int(((books[p] - c[p]) ** 2).sum(1).argmin()) for p in range(parts)] for i, c in cells.items()}
    for _ in range(rounds):
        codes, new = nearest(), books.copy()
        for p in range(parts):
            members = defaultdict(list)
            for i, code in codes.items():
                members[code[p]].append(cells[i][p])
            for entry, own in members.items():
                new[p][entry] = sum(own) // len(own)
        books = new
    codes = nearest()
    return {i: (bytes(code), sum(int(((books[p][e] - cells[i][p]) ** 2).sum()) for p, e in enumerate(code))) for i, code in codes.items()}, books


@pytest.mark.parametrize("entries, rounds, keep", [(64, 2, 16), (40, 5, 3), (64, 4, 64)])
def test_matches_plain_version(spark, entries, rounds, keep):
    draw = np.random.default_rng(entries + keep)
    centres = draw.normal(size=(12, 32))
    rows = [(7 * i % 1009, (centres[i % 12] + draw.normal(scale=0.1, size=32)).round(1 + i % 3).tolist()) for i in range(700)]
    odd = [(2000, None), (2001, [None] * 32), (2002, [float("inf")] * 32), (2003, [1.0]), (2004, []), (2005, [1e30] * 32)]
    vectors = spark.createDataFrame([(*r, "mine") for r in rows + odd], "vec_id long, embedding array<float>, code string").repartition(3)
    coded, books = vector_codes.compress_vectors(vectors, parts=16, entries=entries, rounds=rounds, keep=keep)
    want, want_books = expected(rows, 16, entries, rounds)
    assert {r.row.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want and (books == want_books).all()


def test_stored_embeddings_with_few_rows_and_null_labels(spark, workdir):
    rows = [(i, [float(i * j % 7) / 4 for j in range(16)], None if i % 3 == 0 else i % 2) for i in range(20)]
    spark.createDataFrame([*rows, (99, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    want, books = expected([r[:2] for r in rows], 16, 64, 2)
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += want[i][1]
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = {tuple(r) for r in vector_codes.embedding_codes(spark, workdir).collect()}
    assert found == {(i, want[i][0].hex(), want[i][1], by_label[label], digest) for i, _, label in rows}


def test_empty_table_and_uneven_length(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].isEmpty()
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(i, [float(i)] * 5) for i in range(4)], schema), parts=2)
    assert books.shape == (2, 4, 3) and [r.error for r in coded.collect()] == [0] * 4
