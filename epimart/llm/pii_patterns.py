"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers.

Each kind uses leftmost, non-overlapping matches. A match that fails validation is dropped without
retrying a shorter one. Runtime is linear in the text length for any input.
"""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match begins at the start of a run of local-part characters. The lookbehind avoids
# retrying the match at every position of a long run.
_EMAIL_FROM_RUN_START = re.compile(rf"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return `(kind, start, end)` for every match that passes validation, grouped by kind."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    # A match can only start in the middle of a run if the previous match ended there.
    while match := _EMAIL.match(text, end) or _EMAIL_FROM_RUN_START.search(text, end):
        yield match
        end = match.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
