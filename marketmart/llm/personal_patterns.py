"""Regex-based detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex

PII_TYPES = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and the end is exclusive."""

    kind: str
    start: int
    end: int


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# (*SKIP) resumes after a run that failed to match. Retrying from later in the run would also fail, in quadratic time.
PATTERNS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind, then start.

    IP addresses need octets of at most 255, card numbers 13 to 19 digits that pass the Luhn check, and phone numbers a
    plus sign and 9 to 15 digits. A match that fails validation is dropped and its text is not rescanned.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
