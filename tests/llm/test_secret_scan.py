"""All credentials in these tests are fake."""

import hashlib
import re
import zlib

import pytest

from marketmart.llm import queries
from marketmart.llm.secret_scan import (
    BASE58,
    BASE62,
    SecretScanner,
    bech32_holds,
    find_secrets,
    mask_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_strings,
    read_stored_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def by_full_scan(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_in_base(number, alphabet, digits):
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(digits))
    )


def make_token_with_crc(prefix):
    body = "MadeUp" * 5
    return prefix + body + encode_in_base(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_in_base(int.from_bytes(payload + checksum, "big"), BASE58, 111)


def make_pem_block(label, body="MadeUp+/" * 10):
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


def test_anchored_scan_matches_full_scan():
    keywords = [
        "password",
        "PassWd",
        "secret",
        "token",
        "secretoken",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
        "ſecret",
    ]
    values = ["0123456789abcdef", "ABCDEFGH1234", "x", "deadbeef"]
    texts = random_strings(
        [*keywords, *values * 3, *"==:: \"'é📦\nİ"], 20_000, longest=14
    )
    scanner = SecretScanner()
    assert [[finding[:3] for finding in scanner.scan(text)] for text in texts] == list(
        map(by_full_scan, texts)
    )
    assert {kind for text in texts for kind, _, _ in by_full_scan(text)} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", make_token_with_crc("ghp_")),
        ("npm", make_token_with_crc("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_reports_only_tokens_with_valid_checksum(kind, token):
    mistyped = token[:20] + "7" + token[21:]
    assert SecretScanner().scan(f"é {token} {mistyped}") == [
        (kind, 2, 2 + len(token), True)
    ]


def test_bech32_matches_published_test_vectors():
    assert bech32_holds("A12UEL5L") and bech32_holds(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not bech32_holds("A12UEL5M")


@pytest.mark.parametrize(
    "label",
    ["PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY", "PGP PRIVATE KEY BLOCK"],
)
def test_private_key_finding_spans_entire_pem_block(label):
    key = make_pem_block(label, "Proc-Type: 4,ENCRYPTED\n\n" + "MadeUp+/" * 10)
    non_secrets = [
        make_pem_block("PUBLIC KEY"),
        make_pem_block(label, "<your key>"),
        f"-----BEGIN {label}-----",
    ]
    prefix = "\n".join([*non_secrets, ""])
    assert SecretScanner().scan(prefix + key) == [
        ("private_key", len(prefix), len(prefix + key), False)
    ]


def test_distinguishes_url_password_from_port():
    scanner = SecretScanner()
    assert scanner.scan("db://ada:madeup123@example.org/") == [
        ("url_password", 2, 19, False)
    ]
    assert (
        scanner.scan(
            "https://example.org:8080/people/ada@example.org ftp://ada@example.org"
        )
        == []
    )


def test_finds_secret_after_many_unterminated_matches():
    prefix = "-----BEGIN PRIVATE KEY----- a-b ://a:madeup123 " * 100_000
    key = make_pem_block("PRIVATE KEY")
    assert SecretScanner().scan(prefix + key) == [
        ("private_key", len(prefix), len(prefix + key), False)
    ]


def test_masking_replaces_only_secrets(spark):
    row_with_secrets = (
        2**41,
        f"é token={'ab12' * 8} and\n{make_pem_block('EC PRIVATE KEY')}\nend",
    )
    result = mask_secrets(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, row_with_secrets]))
    )
    assert_conflicting_columns_preserved(result)
    expected = documents(
        spark, [*EDGE_CASE_ROWS, (2**41, "é [ASSIGN] and\n[PRIVATE_KEY]\nend")]
    )
    assert collect_sorted(result, "doc_id", "text") == collect_sorted(
        expected, "doc_id", "text"
    )
    assert mask_secrets(documents(spark, [])).collect() == []


def test_edge_case_rows_are_fully_scanned(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "é" * 2_000_000 + "token=madeup123"),
        (10, "a" * 300_000),
    ]
    result = find_secrets(with_conflicting_columns(documents(spark, rows), "secrets"))
    assert_conflicting_columns_preserved(result)
    assert collect_sorted(result, "secrets") == [([],)] * len(EDGE_CASE_ROWS) + [
        ([("assign", 2_000_000, 2_000_015, False)],),
        ([("hex", 0, 300_000, False)],),
    ]
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_matches_full_scan(spark, corpus_dir):
    def summarize_findings(text):
        findings = by_full_scan(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (
            sum(span[0] == kind for span in findings) for kind, *_ in REFERENCE_RULES
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (doc_id, *summarize_findings(text))
        for doc_id, text in read_stored_texts(corpus_dir).items()
    ]
    assert collect_sorted(queries.secret_findings(spark, corpus_dir)) == expected
