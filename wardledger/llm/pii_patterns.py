"""Regex patterns for standard PII formats, and validators for each PII kind."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")

# These match the same text as the naive regexes, but limit backtracking to run in linear time on any input.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span over the code points [`start`, `end`). `by_pattern` is false if only the model detected it."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped without rescanning."""
    spans_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match.span() for match in _IP.finditer(text) if _has_valid_octets(match[0])
        ),
        "card": (match.span() for match in _CARD.finditer(text) if _is_card(match[0])),
        "phone": (
            match.span()
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, start, end, True)
        for kind, spans in spans_by_kind.items()
        for start, end in spans
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and extending left, since trying every start position is quadratic."""
    last_email_end = last_domain_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_email_end, last_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            last_email_end = domain.end()
            yield start, last_email_end
        last_domain_start = domain.start()


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _has_valid_octets(value: str) -> bool:
    return all(
        re.fullmatch(r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})", octet)
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Return whether `value` has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    )


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 4


def _is_email(value: str) -> bool:
    """Validate a possibly obfuscated email. A bare "at" is a common word, so it only counts with a spelt-out "dot"."""
    normalized = re.sub(r" ?[\[(]dot[])] ?| dot ", ".", value.lower())
    normalized = re.sub(
        r" ?[\[(]at[])] ?| @ ",
        "@",
        normalized.replace(" at ", "@") if normalized != value.lower() else normalized,
    )
    return bool(re.fullmatch(r"[^\s@]++@[^\s@.]++(?:\.[^\s@.]++)++", normalized))


# A span predicted by the model must pass the validator for its kind.
PII_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": _is_email,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 15
    and not re.search(r"[^ ()+./0-9-]", value),
    "ssn": lambda value: bool(
        re.fullmatch(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", value)
    ),
    "secret": lambda value: len(value) >= 16 and value.isascii() and " " not in value,
}
