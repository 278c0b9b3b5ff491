"""Detect direct identifiers (PII) in text: email addresses, IP addresses, payment card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[@0-9]"

# EMAIL and IP consume the leading run even if the rest does not match. Retrying from each of its characters cannot
# succeed and would take quadratic time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(kind, start, end, value)`` for the leftmost matches of each kind that pass validation.

    ``value`` is the normalized form of the identifier. Matches of different kinds may overlap.
    """
    for match in EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", *match.span(), match[0].lower()
    for match in IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if match[1] and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in CARD.finditer(text):
        if 14 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield "card", *match.span(), digits
    for match in PHONE.finditer(text):
        if 10 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span(), digits
