"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.pii import detect_pii, redact, find_pii_spans
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_folder


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..--++  ()aZİ📡٣07",
    "1.2",
    "255.",
    "256",
    "0001",
    "4111 1111",
    "11111111",
    "b.c",
]


def find_pii_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=50).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span for span in find_pii_spans(text) if span[0] in PATTERNS
    ] == find_pii_by_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e", {"email": "a@b.c"}),
        ("999.1.1.1.1 and 1.2.3.4.5", {"ip": "1.2.3.4"}),
        ("4111-1111-1111-1111, 4111 1111 1111 1111 1", {"card": "4111-1111-1111-1111"}),
        ("call +1 (555) 010-9999.", {"phone": "+1 (555) 010-9999"}),
        ("Jo [AT] example.org", {"masked_email": "Jo [AT] example.org"}),
        ("<a href=tel:555-010-9999>", {"dial_link": "tel:555-010-9999"}),
        ("ftp://jo:hunter2@host/ and https://example.org:80/", {"login": "jo:hunter2"}),
        ("from 2001:DB8::7 at 10:30:15, std::add", {"ipv6": "2001:DB8::7"}),
        ("at 12 Old Mill Road, not 3 in the streets", {"street": "12 Old Mill Road"}),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is due",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("IBAN GB83WEST12345698765432", {}),
        ("Account No. 0012-3456, account number unknown", {"account": "0012-3456"}),
        ('api_key = "0a1b2c3d4e", a secret: gardening', {"secret": "0a1b2c3d4e"}),
    ],
)
def test_parsers_find_span_boundaries(text, expected):
    assert [(kind, text[start:end]) for kind, start, end in find_pii_spans(text)] == [
        *expected.items()
    ]


@pytest.mark.parametrize(
    "piece", ["1", "1.", "+1", "a@", "a%40", ":", "://", "acct-", "token=", "iban "]
)
def test_adversarial_input_runs_in_linear_time(piece):
    start = time.process_time()
    find_pii_spans(piece * 30_000)
    assert time.process_time() - start < 3


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT + " 📡 jo@example.org")]
    )
    result_df = detect_pii(docs_df)
    start = len(LONG_TEXT) + 3
    assert result_df.count() == len(EDGE_CASE_ROWS) + 1
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(spans)"),
        [(1, "email", start, start + 14)],
    )
    assert detect_pii(make_documents_df(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, "é jo@10.0.0.1 or 10.0.0.2!"), (2, None), (3, "")]
    )
    expected = [(1, "é <EMAIL> or <IP>!"), (2, None), (3, "")]
    assert_same_rows(redact(docs_df).select("doc_id", "text"), expected)


def test_counts_and_digests_match_reference_on_sample_data(spark):
    expected = []
    for row in read_sample_rows("documents"):
        spans = find_pii_by_regex(row["text"])
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append((row["doc_id"], *counts, digest))
    assert_same_rows(
        queries.pii_spans(spark, sample_folder("sf0.01")).drop("spans"), expected
    )
