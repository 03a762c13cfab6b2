"""Rule-based PII detection using regular expressions and validators."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# The lookbehinds do not affect what matches. They stop the search from restarting at every character of a long word.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in the text as integers."""
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text) if len(text) >= 12 else []
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def has_valid_octets(text: str) -> bool:
    """Return whether every octet is at most 255. Octets are compared as strings as they may be too long for ``int``."""
    return all(
        (len(octet.lstrip("0")), octet.lstrip("0")) <= (3, "255")
        for octet in text.split(".")
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": bool,
    "ip": has_valid_octets,
    "card": is_card_number,
    "phone": lambda text: 9 <= len(extract_digits(text)) <= 15,
}


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, ordered by start and then kind. Different kinds may overlap."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in regex.finditer(pattern, text)
    )
    spans = [
        Span(kind, *match.span())
        for kind, match in matches
        if _VALIDATORS[kind](match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
