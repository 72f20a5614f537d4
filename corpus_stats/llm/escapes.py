"""Decode URL, backslash, HTML and Unicode escapes in the spans of a text that contain them.

A span extends from its escapes to the nearest boundaries, which no secret, encoded run or other
escape can cross. The rest of the text is never copied, and unrelated escapes never interact. Nested
escapes like ``%252525...`` are followed within one pass, so n characters need at most about log n
passes.
"""

import html
import re
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import regex

Span = tuple[int, int]

_PERCENT_ESCAPE = re.compile(r"%(?:[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})")
# Backslash escapes, HTML entities, invisible characters and full-width ASCII.
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|x[0-9A-Fa-f]{2}|[\\/\"'nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    r"|[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# The same invisible and full-width characters as UTF-8 bytes.
_UTF8_OBFUSCATION = re.compile(
    r"\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
    r"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
)

ESCAPE_PATTERNS = {
    "url": _PERCENT_ESCAPE,
    "unicode": _UNICODE_ESCAPE,
    "utf8": _UTF8_OBFUSCATION,
}
ALL_KINDS = "all"

_NAMED_GROUPS = {
    kind: f"(?P<{kind}>{pattern.pattern})" for kind, pattern in ESCAPE_PATTERNS.items()
}
_NAMED_GROUPS[ALL_KINDS] = "|".join(_NAMED_GROUPS.values())
_PATTERNS = {kind: re.compile(pattern) for kind, pattern in _NAMED_GROUPS.items()}
_ESCAPE_START_CHARACTERS = r"%&\\\xad\xc2\xe2\xef\u200b-\u200d\u2060\ufeff\uff01-\uff5e"
_ESCAPE_START_PATTERN = re.compile(f"[{_ESCAPE_START_CHARACTERS}]")
_MAX_ESCAPE_LENGTH = 10

# A span boundary is a character that cannot occur in a secret, line-wrapped run or escape, or the
# space after a short word.
_CONTINUATION_CHARACTERS = (
    rf"""A-Za-z0-9_+/=.:"'`,;>#*|{{}} \t\r\n\x00\x80-\xbf{_ESCAPE_START_CHARACTERS}-"""
)
_SPAN_BOUNDARY = rf"[^{_CONTINUATION_CHARACTERS}]| (?=[A-Za-z])(?<= [A-Za-z]{{1,19}} )"
_NEXT_BARRIER = regex.compile(_SPAN_BOUNDARY)
_LAST_BARRIER = regex.compile(_SPAN_BOUNDARY, regex.REVERSE)
# Escaped compressed data can contain any literal character, but never this many in a row.
_STREAM_GAP = 48


def _decode_percent_escape(escape: str) -> str:
    return chr(int(escape.lstrip("%u"), 16))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _decode_utf8_character(encoded: str) -> str:
    return _decode_unicode_escape(encoded.encode("latin-1").decode())


_DECODERS = {
    "url": _decode_percent_escape,
    "unicode": _decode_unicode_escape,
    "utf8": _decode_utf8_character,
}


class OffsetMap:
    """Maps decoded offsets back to a source span at ``source_start`` by recording edits in order."""

    def __init__(self, source_start: int) -> None:
        self._starts, self._ends, self._shifts = (
            array("q", [initial]) for initial in (-1, 0, source_start)
        )
        self._kinds: list[tuple[str, ...]] = []

    def add(
        self, start: int, end: int, source_end: int, kinds: tuple[str, ...] = ()
    ) -> None:
        """Record an edit: its output span, its end offset in the source and its escape kinds."""
        self._starts.append(start)
        self._ends.append(end)
        self._shifts.append(self._shifts[0] + source_end - end)
        self._kinds.append(kinds)

    def locate(self, start: int, end: int) -> Span:
        """Map an output span to its source span."""
        start_idx = bisect_right(self._ends, start)
        end_idx = bisect_left(self._starts, end)
        return start + self._shifts[start_idx - 1], end + self._shifts[end_idx - 1]

    def kinds(self, start: int, end: int) -> list[str]:
        """Return the longest escape chain in or next to a span, then any other kinds in the span."""
        first_idx = min(bisect_right(self._ends, start), len(self._kinds)) - 1
        chains = self._kinds[
            first_idx : max(bisect_left(self._starts, end) - 1, first_idx + 1)
        ]
        longest_chain = max(chains, key=len)
        return [*longest_chain, *sorted(set().union(*chains).difference(longest_chain))]


class _DecodedEscape(NamedTuple):
    """An escape and its decoded text. ``start`` is an output offset and ``end`` a source offset."""

    start: int
    end: int
    plain: str
    kind: str


def _find_nested_escape(
    pattern: re.Pattern, escape: _DecodedEscape, prefix: str, suffix: str
) -> _DecodedEscape | None:
    """Return the escape formed by the decoded ``escape`` and its surrounding characters, if any."""
    plain_start = len(prefix)
    plain_end = len(prefix) + len(escape.plain)
    for match in pattern.finditer(prefix + escape.plain + suffix):
        if match.start() < plain_end and match.end() > plain_start:
            decoded = _DECODERS[match.lastgroup](match[0])
            if decoded != match[0]:
                decoded = (
                    match.string[plain_start : match.start()]
                    + decoded
                    + match.string[match.end() : plain_end]
                )
                start_delta = min(match.start() - plain_start, 0)
                end_delta = max(match.end() - plain_end, 0)
                return _DecodedEscape(
                    escape.start + start_delta,
                    escape.end + end_delta,
                    decoded,
                    match.lastgroup,
                )
    return None


def unescape(
    text: str, source_start: int, kind: str = ALL_KINDS
) -> tuple[str, OffsetMap]:
    """Decode escapes of one kind, or all kinds, in a span that begins at ``source_start``.

    Decoded text may form a new escape with adjacent literal characters, and so on. The last escape
    of such a chain is left for the next pass, because it may be intended literally.
    """
    pattern, output, edits, source_pos = _PATTERNS[kind], [], OffsetMap(source_start), 0

    def find_next_escape(
        escape: _DecodedEscape, min_start: int, max_end: int
    ) -> _DecodedEscape | None:
        prefix = "".join(
            output[max(min_start, escape.start - _MAX_ESCAPE_LENGTH) : escape.start]
        )
        suffix = text[escape.end : min(max_end, escape.end + _MAX_ESCAPE_LENGTH)]
        return (
            _find_nested_escape(pattern, escape, prefix, suffix)
            if prefix or suffix
            else None
        )

    for match, next_match in pairwise(chain(pattern.finditer(text), [None])):
        bounds = len(output), next_match.start() if next_match else len(text)
        kinds = [match.lastgroup]
        output += text[source_pos : match.start()]
        escape = _DecodedEscape(
            len(output), match.end(), _DECODERS[kinds[0]](match[0]), kinds[0]
        )
        next_escape = find_next_escape(escape, *bounds)
        while next_escape and (lookahead := find_next_escape(next_escape, *bounds)):
            escape, next_escape = next_escape, lookahead
            kinds.append(escape.kind)
        output[escape.start :], source_pos = escape.plain, escape.end
        edits.add(escape.start, len(output), source_pos, tuple(kinds))
    return "".join(output) + text[source_pos:], edits


def find_escape_spans(
    text: str, kind: str = ALL_KINDS
) -> Iterator[tuple[Span, set[str]]]:
    """Yield disjoint spans around escapes of one kind, or all kinds, with the kinds found in each."""
    start, end, kinds = 0, 0, set()
    first_candidate = _ESCAPE_START_PATTERN.search(text)
    for escape in _PATTERNS[kind].finditer(
        text, first_candidate.start() if first_candidate else len(text)
    ):
        margin = _STREAM_GAP if escape[0].isascii() else 0
        if escape.start() - margin > end:
            if kinds:
                yield (start, end), kinds
            boundary = _LAST_BARRIER.search(text, end, escape.start() - margin)
            start = boundary.end() if boundary else end
            kinds = set()
        if escape.end() + margin > end:
            boundary = _NEXT_BARRIER.search(text, escape.end() + margin)
            end = boundary.start() if boundary else len(text)
        kinds.add(escape.lastgroup)
    if kinds:
        yield (start, end), kinds
