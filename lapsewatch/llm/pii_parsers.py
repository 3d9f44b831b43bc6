"""Parsers that expand an anchor match into a PII span.

Each parser takes an ASCII-lowercased text, the anchor's ``start`` and ``end``, and ``floor``, the
offset before which the text is already consumed. It returns the offset it has consumed up to and,
if the match is valid, the span. Anchors of the same type within consumed text are skipped, so
matches are leftmost, non-overlapping and never retried, and run time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
from string import ascii_lowercase, digits, hexdigits
from typing import NamedTuple

_ALPHANUMERIC = ascii_lowercase + digits
_LOCAL_PART_CHARS = _ALPHANUMERIC + "._%+-"
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC + "-"
_PHONE_CHARS = digits + " ().-"
_URL_USERINFO_CHARS = _ALPHANUMERIC + "-._~%!$&'()*+,;=:"
_SECRET_CHARS = _ALPHANUMERIC + "_-+/="
_KEYWORD_SEPARATORS = " :=#.\"'"


class ParseResult(NamedTuple):
    upto: int
    span: tuple[int, int] | None = None


def _make_result(start: int, end: int, is_valid: bool) -> ParseResult:
    return ParseResult(end, (start, end) if is_valid else None)


def _scan_forward(text: str, pos: int, allowed_chars: str) -> int:
    while pos < len(text) and text[pos] in allowed_chars:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed_chars: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed_chars: str, separators: str, most: float = float("inf")
) -> tuple[list[str], int]:
    """Return up to ``most`` groups delimited by single separators, and their end offset."""
    groups, end = [], pos
    while (
        len(groups) < most
        and (group_end := _scan_forward(text, pos, allowed_chars)) > pos
    ):
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value after a keyword, or None if it is part of another word."""
    value_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    return value_start if _is_word_start(text, start) and value_start > end else None


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(number: str) -> bool:
    return int("".join(str(int(character, 36)) for character in number)) % 97 == 1


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a local part before the anchor and a domain of at least two labels after it."""
    labels, right = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    if (
        len(labels) > 1
        and (left := _scan_backward(text, start, _LOCAL_PART_CHARS, floor)) < start
    ):
        return _make_result(left, right, True)
    return ParseResult(floor)


def ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    octets, right = _scan_groups(text, start, digits, ".", most=4)
    if len(octets) < 4:
        return ParseResult(right)
    return _make_result(
        start, right, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid number of 13 to 19 digits, optionally grouped by single spaces or hyphens."""
    groups, right = _scan_groups(text, start, digits, " -")
    number = "".join(groups)
    return _make_result(start, right, 13 <= len(number) <= 19 and _passes_luhn(number))


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse 9 to 15 digits with common separators. The anchor ends with the first digit."""
    number = text[end - 1 : _scan_forward(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return _make_result(
        start, end - 1 + len(number), 9 <= sum(map(str.isdigit, number)) <= 15
    )


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the ``user:password`` credentials between a URL's scheme and its host."""
    right = _scan_forward(text, end, _URL_USERINFO_CHARS)
    user, _, password = text[end:right].partition(":")
    is_login = user and password and text.startswith("@", right)
    return _make_result(end, right, True) if is_login else ParseResult(end)


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address of at least three groups, anchored on one of its colons."""
    left = _scan_backward(text, start, hexdigits, floor)
    right = _scan_forward(text, end, hexdigits + ":")
    address = text[left:right]
    has_word_boundaries = (
        _is_word_start(text, left) and not text[right : right + 1].isalnum()
    )
    if not has_word_boundaries or sum(map(bool, address.split(":"))) < 3:
        return ParseResult(right)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(right)
    return _make_result(left, right, True)


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and a one- or two-word name before a suffix such as "street"."""
    if text[end : end + 1].isalnum():
        return ParseResult(end)
    left = start + 1
    for _ in range(2):
        name_end = left - 1
        left = _scan_backward(text, left - 1, ascii_lowercase, floor)
        if name_end - left < 3 or left == floor or text[left - 1] != " ":
            break
        number_start = _scan_backward(text, left - 1, digits, floor)
        if 1 <= left - 1 - number_start <= 5 and (
            number_start == 0 or text[number_start - 1].isspace()
        ):
            return _make_result(number_start, end, True)
    return ParseResult(end)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN with valid check digits, optionally in space-separated groups."""
    if (value_start := _find_value_after_keyword(text, start, end)) is not None:
        groups, _ = _scan_groups(text, value_start, _ALPHANUMERIC, " ", most=9)
        for num_groups in range(len(groups), 0, -1):
            number = "".join(groups[:num_groups])
            has_valid_format = (
                15 <= len(number) <= 34
                and number[:2].isalpha()
                and number[2:4].isdigit()
            )
            if has_valid_format and _passes_mod_97(number[4:] + number[:4]):
                return _make_result(
                    value_start, value_start + len(number) + num_groups - 1, True
                )
    return ParseResult(end)


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account or ID number of 6 to 20 characters, more than half of them digits."""
    if (value_start := _find_value_after_keyword(text, start, end)) is None:
        return ParseResult(end)
    groups, right = _scan_groups(text, value_start, _ALPHANUMERIC, "-")
    number = "".join(groups)
    return _make_result(
        value_start,
        right,
        6 <= len(number) <= min(20, 2 * sum(map(str.isdigit, number)) - 1),
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a value assigned to the keyword: at least eight characters, not all letters."""
    value_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    if set(":=").isdisjoint(text[end:value_start]):
        return ParseResult(end)
    right = _scan_forward(text, value_start, _SECRET_CHARS)
    return _make_result(
        value_start,
        right,
        right - value_start >= 8 and not text[value_start:right].isalpha(),
    )
