"""Scan text for credentials.

An Aho-Corasick automaton finds the keywords of all rules in a single pass, so the cost barely grows with the number of
rules. A rule's regex runs only where one of its keywords occurs, anchored at that position. Tokens with an embedded
checksum are reported only if it is valid, which distinguishes real tokens from placeholders.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from marketmart.llm.masking import mask_spans
from marketmart.llm.workers import map_texts

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "verified": pa.bool_(),
        }
    )
)

# Keywords are matched against a normalized view of the text: lowercased, or with all hex digits mapped to zero.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)

# Alphabets of the standard encodings, and the generator of the Bech32 checksum (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc32_holds(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the payload that follows the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def base58check_holds(token: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32_holds(token: str) -> bool:
    """Check that the Bech32 polymod of the human-readable prefix and the data equals 1."""
    prefix, _, data = token.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords`` after translation with ``view``, and no keyword
    may contain another. Non-ASCII characters are replaced with question marks before matching. A match is reported if
    its ``group`` has at least ``min_length`` characters and passes the ``checksum``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    group: int = 0
    checksum: Callable[[str], bool] | None = None
    view: bytes = LOWERCASE_TABLE


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", min_length=32, view=HEX_TO_ZERO_TABLE),
)
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=crc32_holds,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=crc32_holds),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        checksum=base58check_holds,
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=bech32_holds,
    ),
)
# Secrets identified by their delimiters. A body ends before the next keyword, so failed matches take linear time overall.
KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?"
DELIMITED_RULES = (
    SecretRule(
        "private_key",
        ("-----begin ",),
        rf"-----BEGIN {KEY_LABEL}-----([^-]*(?:-(?!----)[^-]*)*)-----END {KEY_LABEL}-----",
        min_length=64,
        group=1,
    ),
    SecretRule(
        "url_password",
        ("://",),
        r"://[\w.%+-]*:([\w.%+~!$&*=-]+)@",
        min_length=8,
        group=1,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES + DELIMITED_RULES


class SecretScanner:
    """A scanner that compiles its rules into one Aho-Corasick automaton per normalized view of the text."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return each finding's kind, start, end and whether it is checksum-verified, sorted by start, then rule."""
        ascii_bytes = text.encode(
            "ascii", "replace"
        )  # One byte per code point, so offsets match the original text.
        findings = []
        resume_offsets = [0] * len(self._rules)
        for view, automaton in self._automata.items():
            for last_idx, keyword_rules in automaton.iter(
                ascii_bytes.translate(view).decode("latin-1")
            ):
                for rule_idx, keyword_length in keyword_rules:
                    start = last_idx + 1 - keyword_length
                    if start >= resume_offsets[rule_idx] and (
                        match := self._patterns[rule_idx].match(ascii_bytes, start)
                    ):
                        resume_offsets[rule_idx] = match.end()
                        if _is_valid_match(self._rules[rule_idx], match):
                            findings.append((start, rule_idx, match.end()))
        sorted_findings = (
            (self._rules[rule_idx], start, end)
            for start, rule_idx, end in sorted(findings)
        )
        return [
            (rule.kind, start, end, rule.checksum is not None)
            for rule, start, end in sorted_findings
        ]


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``verified`` of each finding in the full ``text``.

    Offsets are in code points with an exclusive end. Each rule's matches are leftmost and non-overlapping; a match that
    fails validation is dropped and its text is not rescanned. Findings from different rules may overlap. A null or
    empty text has no findings. There is no shuffle, so duplicate rows and other columns are preserved.
    """
    rules = tuple(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_cached_scanner(rules).scan, texts.to_pylist()), FINDINGS_TYPE
        )

    findings = map_texts(
        documents.sparkSession,
        scan_batch,
        from_arrow_type(FINDINGS_TYPE).simpleString(),
    )
    return documents.withColumn("secrets", findings)


def mask_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each ``find_secrets`` finding in ``text`` with a placeholder for its kind, e.g. ``[PRIVATE_KEY]``.

    Overlapping findings are merged and use the first finding's placeholder. Null texts and texts without findings are
    unchanged. Duplicate rows and other columns are preserved.
    """
    rules = tuple(rules)

    def find_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [
            [finding[:3] for finding in _get_cached_scanner(rules).scan(text)]
            for text in texts.to_pylist()
        ]

    return mask_spans(documents, find_spans)


@lru_cache(maxsize=1)
def _get_cached_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _is_valid_match(rule: SecretRule, match: re.Match) -> bool:
    secret = match[rule.group]
    return len(secret) >= rule.min_length and (
        rule.checksum is None or rule.checksum(secret.decode())
    )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
