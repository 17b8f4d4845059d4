"""Validating embedded JSON texts with Python's own parser, batched through Arrow.

The feed's pages are produced for browsers and Python tools, so "valid JSON"
means what Python's `json` module accepts: NaN and Infinity are numbers and a
repeated key keeps its last value. Spark's parsers differ on both, so this one
step runs in Arrow UDFs. It only sees the script texts already
cut out of the page on the JVM, never the page itself. Texts are turned into
Python strings one page at a time, as a batch may hold thousands of them.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# The UDF below travels to the Python workers by value, with this module's
# helpers, so executors need only PySpark and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOBS_TYPE = T.StructType([
    T.StructField("payload_json", T.StringType()),
    T.StructField("next_data", T.StringType()),
    T.StructField("n_other_scripts", T.IntegerType()),
    T.StructField("extraction_method", T.StringType()),
])
PAGES_AT_ONCE = 16  # results passed on together


def _load(text) -> tuple[bool, object]:
    """(True, parsed value) for a non-empty valid JSON text, else (False, None)."""
    if text is None or not isinstance(text, str) or text == "":
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def _dump(value) -> str:
    """JSON text; escaped to ASCII where it holds half a surrogate pair, which no UTF-8 text can."""
    text = json.dumps(value, ensure_ascii=False)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return json.dumps(value)
    return text


def assemble(main_text, other_texts) -> tuple:
    """(payload_json, next_data, n_other_scripts, extraction_method) for one page."""
    blobs = {}
    main_ok, main = _load(main_text)
    if main_ok:
        blobs["next_data"] = main
    loaded = (_load(t) for t in (other_texts if other_texts is not None else ()))
    others = [value for ok, value in loaded if ok]
    if others:
        blobs["other_json_scripts"] = others
    method = "next_data" if main_ok else ("other_json_scripts" if others else None)
    return (
        _dump(blobs) if blobs else None,
        _dump(main) if main_ok else None,
        len(others),
        method,
    )


@F.arrow_udf(BLOBS_TYPE)
def _assemble_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    blobs_type = pa.struct([("payload_json", pa.string()), ("next_data", pa.string()), ("n_other_scripts", pa.int32()),
                            ("extraction_method", pa.string())])
    for main_texts, other_texts in batches:
        for pages in batched(zip(main_texts, other_texts), PAGES_AT_ONCE):
            rows = [assemble(main.as_py(), others.as_py()) for main, others in pages]
            yield pa.array([dict(zip(blobs_type.names, row)) for row in rows], blobs_type)


def embedded_blobs(main_text: Column, other_texts: Column) -> Column:
    """Struct of the page's payload JSON, main blob, count of other blobs and extraction method."""
    return _assemble_udf(main_text, other_texts)


def _equal(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_equal, a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    return a == b or (a != a and b != b)  # NaN equals NaN


def equal_texts(a: str | None, b: str | None) -> bool:
    """Whether two JSON texts hold the same value; a text that is no JSON equals none but itself."""
    (a_ok, a_value), (b_ok, b_value) = _load(a), _load(b)
    return a_ok and b_ok and _equal(a_value, b_value)


@F.arrow_udf(T.BooleanType())
def _equal_texts_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([equal_texts(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())


def same_json(a: Column, b: Column) -> Column:
    """Whether two JSON texts hold the same value, NULL equalling only NULL; equal texts are not parsed."""
    parse = a != b
    return a.eqNullSafe(b) | _equal_texts_udf(F.when(parse, a), F.when(parse, b))


def standard_json(text: Column) -> Column:
    """Payload JSON for Spark's parsers, which reject the numbers NaN and Infinity: they are read as 0."""
    return F.regexp_replace(text, r"(?<=[:\[,]\s?)(?:NaN|-?Infinity)(?=\s*[,}\]])", "0")
