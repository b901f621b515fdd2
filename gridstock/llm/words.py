"""Word-level helpers shared by the text operators; they run inside Arrow-batched tasks.

Texts travel as UTF-8 bytes. ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII white space
(space, tab to carriage return) and the letters A-Z, which is the word and case rule of every operator here.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_BYTES = 4 << 20


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def groups_by_size(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``max_bytes`` of ``column`` each (or one longer row), so memory stays bounded."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32, len(batch) + 1, 4 * batch.column(column).offset))):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += int(n)
        if start < len(batch):
            yield batch.slice(start)


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """XXH64 of each word as an unsigned 64-bit array."""
    if seed:
        return np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process, for results worth keeping between tasks."""
    store = sys.modules.setdefault("gridstock_worker_cache", types.ModuleType("gridstock_worker_cache"))
    return store.__dict__.setdefault(name, {})


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
