"""Detect unambiguous PII formats using regexes and validators."""

from __future__ import annotations

import re

from climbout.llm.skip_chain import Span

PII_KINDS = ("other", "email", "ip", "card", "phone", "name")
OTHER, EMAIL, IP, CARD, PHONE, NAME = range(len(PII_KINDS))

# A match that fails at the start of a character run also fails at every later position in it. The second
# alternative in the email and IP patterns consumes the run, keeping the search linear-time.
EMAIL_PATTERN = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
IP_PATTERN = re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+")
CARD_PATTERN = re.compile(r"([0-9](?:[ -]?[0-9])+)")
PHONE_PATTERN = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")

DIGITS = "0123456789"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches of each PII kind that pass validation. Different kinds may overlap."""
    rules = [(EMAIL, EMAIL_PATTERN, bool)] if "@" in text else []
    if any(digit in text for digit in DIGITS):
        rules += [
            (IP, IP_PATTERN, _is_ip),
            (CARD, CARD_PATTERN, is_card),
            (PHONE, PHONE_PATTERN, _is_phone),
        ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]


def is_card(match: str) -> bool:
    """Return whether ``match`` has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(match) if digit in DIGITS]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_phone(match: str) -> bool:
    return 9 <= sum(character in DIGITS for character in match) <= 15
