"""Tests for secret scanning against a regex reference implementation. All credentials here are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tokenwharf.llm import queries
from tokenwharf.llm.checksums import BASE58, BASE62, BECH32, is_bech32
from tokenwharf.llm.secret_scan import (
    GENERIC_RULES,
    Rule,
    Scanner,
    redact_secrets,
    scan_secrets,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = "token SECRET Api_Key apikey passwd toKen ſecret = : \" ' AKIA akia 0123456789 ABCDEF abcdef x é 🪙".split()


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc32_token(prefix):
    body = "MadeUp" * 5
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def make_age_key():
    """Build a fake age key. Bech32 is a linear code, so its six check digits are a polynomial remainder over GF(32)."""

    def gf32_multiply(a, b):
        product = 0
        for bit in reversed(range(5)):
            product = (
                product << 1 ^ (41 if product & 16 else 0) ^ (a if b >> bit & 1 else 0)
            )
        return product

    prefix = "age-secret-key-"
    terms = [
        1,
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
        *[0] * 57,
        1,
    ]
    for index in range(len(terms) - 6):
        for offset, coefficient in enumerate((29, 22, 20, 21, 29, 18), 1):
            terms[index + offset] ^= gf32_multiply(terms[index], coefficient)
    return (
        prefix + "1" + BECH32[0] * 52 + "".join(BECH32[term] for term in terms[-6:])
    ).upper()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " ", "\n", "token=", "0" * 23]), max_size=25
    ).map("".join)
)
def test_prefiltered_scan_matches_reference(text):
    assert [span[:3] for span in Scanner(GENERIC_RULES).scan(text)] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "secret", "other_end"),
    [
        ("github", make_crc32_token("ghp_"), "z"),
        ("npm", make_crc32_token("npm_"), "z"),
        ("wallet", make_wallet_key(), "z"),
        ("age", make_age_key(), "Z"),
        ("card", "card no. 4111 1111 1111 1111", "2"),
    ],
    ids=lambda value: value[:6],
)
def test_detects_credential_only_with_valid_checksum(kind, secret, other_end):
    assert [span[:3] for span in Scanner().scan(f"🪙 {secret}.")] == [
        (kind, 2, 2 + len(secret))
    ]
    assert Scanner().scan(f"🪙 {secret[:-1]}{other_end}.") == []


def test_bech32_accepts_published_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )


def test_custom_rules_can_share_a_keyword():
    rules = [
        Rule("short", ("pin",), r"pin \d{4}"),
        Rule("long", ("pin",), r"pin \d{6}"),
    ]
    assert [span.kind for span in Scanner(rules).scan("pin 1234, pin 123456")] == [
        "short",
        "short",
        "long",
    ]


def test_edge_case_rows_are_fully_scanned_without_a_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é " * 1_000_000 + "token: abcdef"),
        (2, "f" * 200_000),
        (3, "token=" * 50_000),
    ]
    scanned_df = scan_secrets(with_clashing_columns(make_documents_df(spark, rows)))
    spans = [
        (row.doc_id, *(span[:3] for span in row.spans)) for row in scanned_df.collect()
    ]
    assert_same_rows(spans, [(doc_id, *reference_spans(text)) for doc_id, text in rows])
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'a token = "{"ab" * 20}" b': 'a token = "[REDACTED]" b',
        f"é AKIA{'Z' * 16}{'1' * 24}ff, {'0' * 24}": "é [REDACTED], [REDACTED]",
        "password: short": "password: short",
    }
    input_df, expected_df = [
        make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
        for texts in (cases, cases.values())
    ]
    assert_same_rows(
        redact_secrets(with_clashing_columns(input_df)),
        with_clashing_columns(expected_df),
    )


def test_secret_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = reference_spans(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        kinds = [span[0] for span in spans]
        expected.append(
            (
                row.doc_id,
                *map(kinds.count, REFERENCE_PATTERNS),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_report(spark, sample_dir), expected)
