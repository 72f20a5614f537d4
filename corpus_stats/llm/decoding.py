"""Find encoded spans in a text and decode one layer of encoding.

Decoded bytes are stored as Latin-1 strings, one character per byte, so the same patterns and
offsets work for both text and binary layers.
"""

import binascii
import bz2
import lzma
import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

from corpus_stats.llm.escapes import (
    ALL_KINDS,
    OffsetMap,
    Span,
    find_escape_spans,
    unescape,
)

# Minimum length of a secret, and of a base64 run that could contain one.
_MIN_SECRET_LENGTH = 16
_MIN_BASE64_CHARS = 20

# 16 or more ASCII characters in UTF-16 of either byte order.
_UTF16_RUN = re.compile(r"[\t-~](?:\x00[\t-~]){15,}+")

# Covers both the standard and the URL-safe base64 alphabet.
_BASE64_CHAR = r"[A-Za-z0-9_+/-]"
_URL_SAFE_TRANSLATION = str.maketrans("-_", "+/")
# A line break at any width, plus the surrounding syntax from email, YAML, comments and string
# literals. Spaces alone also count as wrapping, unless they follow a token short enough to be a word.
_LINE_END = r"""[ \t"'`,;\\=]*+(?:(?<=[ "'`])\+ *+)?+"""
_LINE_START = r"""[ \t>#*|]*+(?:(?://|--|\+|-) ++(?![\r\n]))?+(?:b?["'`])?+"""
_LINE_WRAP_PATTERN = re.compile(
    rf"{_LINE_END}[\r\n]++{_LINE_START}|[ \t](?<={_BASE64_CHAR}{{20}}.)[ \t]*+"
)
_BASE64_RUN = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}++(?:(?<={_BASE64_CHAR}{{20}})|(?! {_BASE64_CHAR}{{2}})(?={_LINE_WRAP_PATTERN.pattern}))"
    rf"(?:(?:{_LINE_WRAP_PATTERN.pattern}){_BASE64_CHAR}++)*+"
)

# Magic bytes of each compression format.
_COMPRESSED_HEADER = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
    r"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Feed input in small chunks because decompressors copy any data after the end of the stream.
_STEP_BYTES = 256


class DecodedLayer(NamedTuple):
    """The result of decoding one layer.

    Given a span of ``text``, ``locate`` returns its source span and ``encodings`` returns the names
    of its encodings. ``escapes`` is the escape kind still to be decoded. ``bytes_read`` is set only
    for decompressed content, the only kind that can expand; a corrupt stream may consume more bytes
    than it produces.
    """

    text: str
    locate: Callable[[int, int], Span]
    encodings: Callable[[int, int], list[str]]
    escapes: str = ALL_KINDS
    bytes_read: int | None = None


def _named(encoding: str) -> Callable[[int, int], list[str]]:
    return lambda *_: [encoding]


def _decode_escapes(text: str, kind: str) -> Iterator[DecodedLayer]:
    """Decode mixed escape kinds both together and separately, as one may be a false positive."""
    for (start, end), found_kinds in find_escape_spans(text, kind):
        if end - start >= _MIN_SECRET_LENGTH:
            for escape_kind in [
                kind,
                *(sorted(found_kinds) if len(found_kinds) > 1 else []),
            ]:
                decoded, edits = unescape(text[start:end], start, escape_kind)
                if decoded != text[start:end]:
                    yield DecodedLayer(decoded, edits.locate, edits.kinds, escape_kind)


def _strip_line_wrapping(run: re.Match) -> tuple[str, OffsetMap]:
    edits, num_removed = OffsetMap(run.start()), 0
    for line_wrap in _LINE_WRAP_PATTERN.finditer(run[0]):
        edits.add(
            line_wrap.start() - num_removed,
            line_wrap.start() - num_removed,
            line_wrap.end(),
        )
        num_removed += len(line_wrap[0])
    return _LINE_WRAP_PATTERN.sub("", run[0]) if num_removed else run[0], edits


def _base64_span(edits: OffsetMap, skipped: int, start: int, end: int) -> Span:
    return edits.locate(skipped + 4 * start // 3, skipped + (4 * end + 2) // 3)


def _decode_base64(text: str) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, as it may have a prefix such as a path."""
    for run in _BASE64_RUN.finditer(text):
        if run.end() - run.start() < _MIN_BASE64_CHARS:
            continue
        encoded, edits = _strip_line_wrapping(run)
        for skipped in range(4 if len(encoded) >= _MIN_BASE64_CHARS else 0):
            aligned = encoded[skipped:].translate(_URL_SAFE_TRANSLATION)
            trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            content = binascii.a2b_base64(trimmed + "==").decode("latin-1")
            yield DecodedLayer(
                content, partial(_base64_span, edits, skipped), _named("base64")
            )


def _utf16_span(run_start: int, start: int, end: int) -> Span:
    return run_start + 2 * start, run_start + 2 * end - 1


def _decode_utf16(data: str) -> Iterator[DecodedLayer]:
    if "\0" in data:
        for run in _UTF16_RUN.finditer(data):
            yield DecodedLayer(
                run[0][::2], partial(_utf16_span, run.start()), _named("utf16")
            )


def _decompress_stream(
    encoding: str,
    data: memoryview,
    max_bytes: int,
    failed_chunk_offset: float = math.inf,
) -> tuple[str, int]:
    """Decompress up to the end of the stream or the first error; return content and bytes read."""
    decompressor = _DECOMPRESSORS[encoding]()
    content = bytearray()
    bytes_read = 0
    while bytes_read < len(data) and len(content) < max_bytes and not decompressor.eof:
        chunk = data[
            bytes_read : bytes_read
            + (_STEP_BYTES if bytes_read < failed_chunk_offset else 1)
        ]
        # Zstandard accepts no output limit, but one chunk cannot expand to more than 8 MiB.
        limit_args = () if encoding == "zstd" else (max_bytes - len(content),)
        try:
            content += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            if bytes_read < failed_chunk_offset:
                # A failed chunk's output is lost, so retry and feed that chunk byte by byte.
                return _decompress_stream(encoding, data, max_bytes, bytes_read)
            return content.decode("latin-1"), bytes_read
        bytes_read += len(chunk)
    return content.decode("latin-1"), bytes_read - len(decompressor.unused_data)


def _decompress(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    data = memoryview(text.encode("latin-1", "replace"))
    for header in _COMPRESSED_HEADER.finditer(text):
        encoding, start = header.lastgroup, header.start()
        content, bytes_read = _decompress_stream(encoding, data[start:], max_bytes)
        span = start, start + bytes_read
        yield DecodedLayer(
            content, lambda *_, span=span: span, _named(encoding), bytes_read=bytes_read
        )


def decode_one_layer(
    text: str, parent_layer: DecodedLayer | None, max_bytes: int
) -> Iterator[DecodedLayer]:
    """Yield every single-layer decoding of a span of ``text``. Decompression stops at ``max_bytes``."""
    yield from _decode_base64(text)
    yield from _decode_escapes(
        text, parent_layer.escapes if parent_layer else ALL_KINDS
    )
    if parent_layer:
        yield from _decode_utf16(text)
        yield from _decompress(text, max_bytes)
