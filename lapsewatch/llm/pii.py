"""Detect and redact PII by matching anchors and expanding them into spans.

A single Aho-Corasick automaton finds the anchors of every PII type (at-signs, digits, URL schemes
and keywords) in one pass over a text. The parsers in :mod:`pii_parsers` run only around those
matches. The table is scanned once, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import pii_parsers as parsers
from lapsewatch.llm.rows import sanitize_text
from lapsewatch.llm.shipping import ship_library


class PiiType(NamedTuple):
    name: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.ParseResult]


# These types are recognised by format alone.
BASE_PII_TYPES = (
    PiiType("email", ["@"], parsers.email),
    PiiType("ip", digits, parsers.ip),
    PiiType("card", digits, parsers.card),
    PiiType("phone", [f"+{digit}" for digit in digits], parsers.phone),
)
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType("masked_email", ["[at]", "(at)", " [at] ", " (at) ", "%40"], parsers.email),
    PiiType(
        "dial_link",
        [scheme + digit for scheme in ("tel:", "sms:") for digit in digits],
        parsers.phone,
    ),
    PiiType("login", ["://"], parsers.login),
    PiiType("ipv6", [":"], parsers.ipv6),
    PiiType(
        "street", [" street", " avenue", " road", " lane", " boulevard"], parsers.street
    ),
    PiiType("iban", ["iban"], parsers.iban),
    PiiType(
        "account",
        [
            "account no",
            "account number",
            "acct",
            "ssn",
            "passport no",
            "passport number",
        ],
        parsers.account,
    ),
    PiiType(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        parsers.secret,
    ),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and its indices in ``PII_TYPES``."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for pii_type in PII_TYPES for anchor in pii_type.anchors}:
        type_ids = [
            type_id
            for type_id, pii_type in enumerate(PII_TYPES)
            if anchor in pii_type.anchors
        ]
        automaton.add_word(anchor, (len(anchor), type_ids))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans in ``PII_TYPES`` order, then by start.

    Offsets are in code points, and ``end`` is exclusive.
    """
    lowered = text.encode().lower().decode()
    cursors, matches = [0] * len(PII_TYPES), []
    for last_index, (length, type_ids) in _build_anchor_automaton().iter(lowered):
        start = last_index + 1 - length
        for type_id in type_ids:
            if start >= cursors[type_id]:
                cursors[type_id], span = PII_TYPES[type_id].parse(
                    lowered, start, last_index + 1, cursors[type_id]
                )
                if span:
                    matches.append((type_id, *span))
    return [
        (PII_TYPES[type_id].name, start, end) for type_id, start, end in sorted(matches)
    ]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``, for every row.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty texts have no
    spans, and long texts are not truncated. Duplicate rows and rows with a null id each produce an
    output row. Empty input returns no rows.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py()) for text in texts], pa.list_(_SPAN_TYPE)
        )

    ship_library(docs.sparkSession)
    return docs.select("doc_id", find_spans_udf(sanitize_text()).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Null texts stay null.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array([_redact_text(text.as_py()) for text in texts], pa.string())

    ship_library(docs.sparkSession)
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), redact_udf(sanitize_text()))
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in _SPAN_TYPE.names))
    )
    return F.array_join(formatted, ",")


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(find_pii_spans(text), key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
