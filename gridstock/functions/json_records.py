"""Splitting feed response bodies into records.

Executed inside a row-at-a-time UDF. Each record comes back as the twelve
declared fields as text (a string's content, or a number's literal exactly as
written in the body), matched by name regardless of case with an exact-case
key preferred, plus the record's own key list for drift checks. The module is
serialised by value together with the UDF, so executors need nothing but
PySpark and the standard library.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstock.schemas import FEED_FIELDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = T.StructType(
    [*[T.StructField(f, T.StringType()) for f in FEED_FIELDS], T.StructField("keys", T.ArrayType(T.StringType()))]
)
DECODED_BODY = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("total", T.StringType()),
        T.StructField("records", T.ArrayType(RECORD)),
    ]
)

_LOWER = [(f, f.lower()) for f in FEED_FIELDS]


def _storable(text):
    """Text as it is, but for half surrogate pairs (escaped in a body), which no column can hold: they become U+FFFD."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return _storable(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _record(obj) -> dict:
    """The declared fields of one record (exact-case key first, else the first case-insensitive match)."""
    if not isinstance(obj, dict):
        out = {f: None for f in FEED_FIELDS}
        out["keys"] = []
        return out
    loose = {}
    for k in obj:
        loose.setdefault(k.lower(), k)
    out = {}
    for name, lower in _LOWER:
        key = name if name in obj else loose.get(lower)
        out[name] = _as_text(obj[key]) if key is not None else None
    out["keys"] = [_storable(k) for k in obj]
    return out


def _reject(constant):
    raise ValueError(f"{constant} is not JSON")


def decode_body(body):
    """One body to (is_object, total text, records); records is None unless the body has a records list.

    A body that is no JSON, or nested deeper than can be read, is no object.
    """
    try:
        return _decode(body)
    except (ValueError, RecursionError):
        return (False, None, None)


def _decode(body):
    doc = None if body is None else json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject)
    if not isinstance(doc, dict):
        return (False, None, None)
    records = doc.get("records")
    total = _as_text(doc.get("total"))
    if not isinstance(records, list):
        return (True, total, None)
    return (True, total, [_record(r) for r in records])


# Rows go to Python and back a hundred at a time. An Arrow batch would hold thousands of
# whole pages, which take many times their size once they are decoded into records.
#
# Declared non-deterministic only so that the optimizer evaluates it once per row
# instead of copying the call into every filter and projection that uses its result.
decode_bodies = F.udf(decode_body, DECODED_BODY, useArrow=False).asNondeterministic()
