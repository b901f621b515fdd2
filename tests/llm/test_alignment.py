"""Tokenizer alignment against a plain version that tokenizes whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridstock.llm import alignment

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "One two, three!", "One two, three!", "it's  12345 x\n\n y\tz \n end", "größer 漢字かな 🙂🙂 é", "<|endoftext|> <s> </s> <unk>",
    f"odd {alignment.SPACE} mark", "nul \x00 and \x1c sign", "no break 　 wide", "=" * 300 + " ----- " + "a" * 500, "antidisestablishmentarianism unbelievable tokenization",
    " ".join(f"word{i % 37} of {i % 11}th" for i in range(3000)),
]


# Code point to byte in byte-level vocabularies: visible Latin-1 characters stand for themselves, the rest follow from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
TO_BYTE = {b: b for b in VISIBLE} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def expected(texts, folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned = []
    for text in texts:
        groups = []
        if text:
            left = [(t, bytes(TO_BYTE[ord(c)] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace(alignment.SPACE, " ").encode()) for t in b.encode(text)]
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                i = j = i_end = j_end = 0
                while i < len(left):
                    group = ([], [])
                    while not group[0] or i_end != j_end:
                        if i_end <= j_end:
                            group[0].append(left[i][0])
                            i_end, i = i_end + len(left[i][1]), i + 1
                        else:
                            group[1].append(right[j][0])
                            j_end, j = j_end + len(right[j][1]), j + 1
                    groups.append(group)
        aligned.append(groups)
    held = Counter(pair for groups in aligned for pair in {(x, y) for left, right in groups for x in left for y in right})
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    out = []
    for groups in aligned:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        sums = (sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links))
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), *sums, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


def test_matches_plain_version(spark, tokenizer_dir, workdir, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 64)
    monkeypatch.setattr(alignment, "MOST_EXPANDED", 3)
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, digest string").write.parquet(f"{workdir}/documents.parquet")
    want = Counter((i, *w) for i, w in zip([*range(len(TEXTS)), 7], expected([*TEXTS, TEXTS[7]], tokenizer_dir)))
    found = Counter(map(tuple, alignment.document_alignments(spark, workdir).collect()))
    assert found == want and sum(w[3] > 0 for w in want) > 12


def test_empty_table(spark, tokenizer_dir):
    files = (os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).isEmpty()
