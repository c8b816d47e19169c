"""Rule-based detection of PII that is identifiable by its format alone."""

import re
from collections.abc import Iterable

# (PII type, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

RULE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*RULE_PII_TYPES, "name", "secret")

# Group 1 captures the match. The second alternative consumes runs where no match starts, keeping the search linear.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


def rule_spans(text: str, pii_types: Iterable[str] = RULE_PII_TYPES) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII type, dropping those that fail validation."""
    matches = (
        (pii_type, match)
        for pii_type in pii_types
        for match in PATTERNS[pii_type].finditer(text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if match[1] and is_valid_match(pii_type, match[1])
    ]


def is_valid_match(pii_type: str, match: str) -> bool:
    """Return whether the matched text passes validation for its PII type."""
    if pii_type == "ip":
        return all(map(OCTET.fullmatch, match.split(".")))
    digits = re.sub("[^0-9]+", "", match)
    if pii_type == "card":
        return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum: double every second digit from the right, then add up all the resulting digits."""
    return sum(
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
