"""Detect PII in known formats, other candidate identifiers, and their context patterns."""

import re
import string
from collections.abc import Iterator

import xxhash

IDENTIFIER_KINDS = ["email", "ip", "card", "phone"]

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Use possessive quantifiers: backtracking state would cost 100 bytes per character.
_CANDIDATE = re.compile(
    r"""(?<![\w\u0300-\u036f.@/-])[./-]*+
    (?=[^\W\d_]*+(?:[\u0300-\u036f][^\W\d_]*+)*+(?:[\d_]|[.@/-]++\w|\+[\w.-]*+@))
    (?P<token>@?\w(?:[\w\u0300-\u036f.@/-]|\+(?=[\w.-]*+@)|(?<=\d)\ (?=\d))*+)""",
    re.VERBOSE,
)
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\w+")
_CONTEXT_CHARS = 64


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(text)]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain, as a forward search is quadratic."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid leftmost match, ordered by kind, then start."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of tokens, of any length, that contain a digit, an @ or inner punctuation.

    Digit groups may be separated by single spaces. Plain words are excluded, because a context such
    as ``write to *`` does not imply that ``them`` is an address.
    """
    for match in _CANDIDATE.finditer(text):
        start = match.start("token")
        yield start, start + len(match["token"].rstrip(".@/-"))


def _hash_identifier(identifier: str) -> bytes:
    """Hash the lowercased identifier to a fixed-size key."""
    return xxhash.xxh3_128_digest(identifier.lower().encode())


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return up to three context patterns, such as ``me at *``, ``at * today`` and ``at *``."""
    before = _WORD.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower())[-2:]
    after = _WORD.findall(text[end : end + _CONTEXT_CHARS].lower())[:1]
    if not before:
        return []
    patterns = [*before, "*"], [before[-1], "*", *after], [before[-1], "*"]
    return list(dict.fromkeys(" ".join(tokens) for tokens in patterns))


def find_mentions(text: str) -> list[tuple]:
    """Return ``(kind, start, end, key, patterns)`` for each identifier mention.

    Seed matches come first, followed by the candidates that overlap no seed, whose kind is ``None``.
    """
    spans, seed_mask = find_seed_spans(text), bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (None, *span)
        for span in find_candidate_spans(text)
        if seed_mask.find(1, *span) < 0
    ]
    return [
        (
            kind,
            start,
            end,
            _hash_identifier(text[start:end]),
            extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]
