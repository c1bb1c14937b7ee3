"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex


class EntityKind(NamedTuple):
    """A type of sensitive entity and the rules for detecting it.

    ``pattern`` uses the syntax of the regex library. ``hint`` is a cheap Java regex pre-filter that matches wherever
    ``pattern`` does. ``identify`` returns the canonical value used to compare mentions, or ``None`` to reject a match.
    """

    name: str
    pattern: str
    hint: str
    identify: Callable[[str], str | None] = str.lower


class Mention(NamedTuple):
    """An occurrence of an entity in a text, spanning code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    entity: str


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _parse_ip_address(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _parse_phone_number(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 9 <= len(digits) <= 15 else None


# The lookbehinds do not affect the matches. They only stop a failed search from restarting inside the same run of
# characters, which would take quadratic time on long runs.
PII_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]++\.[0-9]++\.[0-9]",
        _parse_ip_address,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9](?:[\x20-]?[0-9]){12}",
        _parse_card_number,
    ),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _parse_phone_number),
)


def find_mentions(
    text: str, kinds: Sequence[EntityKind] = PII_ENTITY_KINDS
) -> list[Mention]:
    """Return each kind's leftmost non-overlapping matches, ordered by kind and start. Rejected spans are not rescanned."""
    return [
        Mention(kind.name, *match.span(), f"{kind.name}:{value}")
        for kind in kinds
        for match in regex.finditer(kind.pattern, text)
        if (value := kind.identify(match[0])) is not None
    ]
