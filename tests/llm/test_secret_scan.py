"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import checksums, jobs
from tablewright.llm.secret_scan import BASE_DETECTORS, SecretScanner, find_secrets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_sample_rows,
    create_texts_table,
    with_colliding_columns,
)

NAME = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = [
    ("assign", rf"""(?i)({NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
PARTS = [
    *"=:\"' \né😀aA0",
    *"Token secret secretoken API_KEY apikey passwd to\N{KELVIN SIGN}en AKIA akia".split(),
    *"password= 0123456789abcdef ABCDEF123456".split(),
]


def reference_secret_scan(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def generate_fake_secrets() -> dict[str, str]:
    body = "MadeUp" * 5
    wallet = bytes.fromhex("0488ade4") + bytes(range(74))
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    der = base64.b64encode(b"\x30\x82\x01\x00" + bytes(256)).decode()
    return {
        "service_token": f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)}",
        "wallet_key": encode_base_n(int.from_bytes(wallet), checksums.BASE58, 111),
        "web_token": f"{header}.e30.{'s' * 43}",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{der}\n-----END RSA PRIVATE KEY-----",
        "card": "4111 1111 1111 1111",
    }


@settings(max_examples=3000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(PARTS), max_size=25))
def test_prefiltered_scan_matches_full_regex_scan(parts):
    text = "".join(parts)
    assert SecretScanner(BASE_DETECTORS).spans(text) == reference_secret_scan(text)


def test_match_below_min_length_still_suppresses_overlapping_matches():
    assert SecretScanner().spans("token=token: longenough") == []
    assert SecretScanner().spans("é😀 Token: 'longenough'") == [("assign", 3, 21)]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value():
    assert SecretScanner().spans("password = '1234567'") == []
    assert SecretScanner().spans("password = '12345678'") == [("assign", 0, 20)]
    assert SecretScanner().spans(f"api_key={'ab' * 16}") == [
        ("assign", 0, 40),
        ("hex", 8, 40),
    ]


@pytest.mark.parametrize(("kind", "secret"), generate_fake_secrets().items())
def test_secret_is_reported_only_if_validation_passes(kind, secret):
    assert SecretScanner().spans(f"😀 {secret}, ") == [(kind, 2, 2 + len(secret))]
    position = 35 if kind == "private_key" else 5
    assert (
        SecretScanner().spans(f"😀 {secret[:position]}7{secret[position + 1 :]}, ")
        == []
    )


def test_bech32_checksum_accepts_standard_test_vector():
    assert checksums.has_bech32_check("A12UEL5L")
    assert not checksums.has_bech32_check("A12UEL5M")


def test_secret_scan_job_counts_and_hashes_base_spans(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.secret_scan(spark, sample_dir).collect()
    }
    for row in read_sample_rows(sample_dir, "documents"):
        spans, result = reference_secret_scan(row["text"] or ""), results_by_id.pop(
            row["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert result[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
    assert not results_by_id


def test_detects_secret_at_end_of_very_long_text(spark):
    text = (
        generate_text(1, 200_000)
        + " eyJ" * 50_000
        + " "
        + "eyJ" * 50_000
        + " "
        + "f" * 100_000
    )
    (row,) = find_secrets(create_texts_table(spark, [text])).collect()
    assert [tuple(span) for span in row.secrets] == [
        ("hex", len(text) - 100_000, len(text))
    ]


def test_edge_case_documents_and_empty_tables_have_no_secrets(odd_docs, no_docs):
    rows = find_secrets(with_colliding_columns(odd_docs, "secrets")).collect()
    assert [row.secrets for row in rows] == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert_colliding_columns_preserved(rows)
    assert find_secrets(no_docs).collect() == []
