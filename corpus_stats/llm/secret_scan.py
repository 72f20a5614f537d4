"""Detect credentials in documents, including those under nested layers of encoding.

Each text seeds a worklist. Every layer is scanned and its decodable spans are added to the worklist
until no new content appears. Findings are mapped back through their layers to offsets in the
original text. The job runs in a single pass with no shuffle.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from corpus_stats.llm.batches import apply_arrow_udf
from corpus_stats.llm.corpus import sanitized_text
from corpus_stats.llm.decoding import DecodedLayer, decode_one_layer
from corpus_stats.llm.escapes import Span

# Maps each kind of secret to its regex and the minimum length of the ``value`` group.
SECRET_RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{16,})"), 16),
}
SECRET_KINDS = list(SECRET_RULES)

# Output limit per compressed stream, including nested streams. Guards against decompression bombs.
MAX_DECODED_CHARS = 32 << 20
MAX_EXPANSION_RATIO = 64

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "complete": pa.bool_()}
)

Layers = tuple[DecodedLayer, ...]


def _matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, min_length) in SECRET_RULES.items():
        for match in pattern.finditer(text):
            if len(match["value"]) >= min_length:
                yield kind, match.span()


def _original_span(layers: Layers, span: Span) -> Span:
    for layer in reversed(layers):
        span = layer.locate(*span)
    return span


def _encoding_names(layers: Layers, span: Span) -> list[str]:
    names = []
    for layer in reversed(layers):
        names = layer.encodings(*span) + names
        span = layer.locate(*span)
    return names


def _drop_nested_findings(
    findings: dict[tuple[str, int, int], tuple[Layers, Span]],
) -> Iterator[tuple]:
    """Yield findings by start and kind, skipping decoded ones inside another of the same kind."""
    max_end = dict.fromkeys(SECRET_KINDS, 0)
    for kind, start, end in sorted(
        findings, key=lambda k: (k[1], SECRET_KINDS.index(k[0]), -k[2])
    ):
        layers, span = findings[kind, start, end]
        if end > max_end[kind] or not layers:
            yield kind, start, end, _encoding_names(layers, span)
        max_end[kind] = max(max_end[kind], end)


@dataclass
class _DecodeBudget:
    """The remaining read budget for a layer's streams, or output budget within a single stream."""

    left: int
    of_stream: bool = False


class _SecretScanner:
    """Scans one text, with separate budgets so that no encoded run or stream can starve another."""

    def __init__(self, limit: int) -> None:
        self.found: dict[tuple[str, int, int], tuple[Layers, Span]] = {}
        self.complete = True
        self._limit = limit
        self._seen: set[tuple[bytes, str, Span]] = set()

    def _record(self, content: str, layers: Layers) -> None:
        for kind, span in _matches(content):
            key = kind, *_original_span(layers, span)
            if key not in self.found or len(layers) < len(self.found[key][0]):
                self.found[key] = layers, span

    def _is_new(self, content: str, layers: Layers) -> bool:
        """Mark the content as seen at its source span and return whether it is new.

        A duplicate comes from a cycle, or from applying the same two decodings in either order.
        """
        digest = xxhash.xxh3_128_digest(content.encode("utf-8", "surrogatepass"))
        n_seen = len(self._seen)
        self._seen.add(
            (digest, layers[-1].escapes, _original_span(layers, (0, len(content))))
        )
        return len(self._seen) > n_seen

    def explore(self, text: str, outer_layers: Layers, budget: _DecodeBudget) -> None:
        """Scan a text decoded through ``outer_layers``, and everything decodable within it."""
        worklist = deque([(text, outer_layers, budget)])
        while worklist:
            content, layers, budget = worklist.popleft()
            self._record(content, layers)
            if budget.left < 0:
                self.complete = False
                continue
            for layer in decode_one_layer(
                content, layers[-1] if layers else None, self._limit + 1
            ):
                child_layers = (*layers, layer._replace(text=""))
                if layer.text == content or not self._is_new(layer.text, child_layers):
                    continue
                if layer.bytes_read is None:
                    child_budget = (
                        budget if budget.of_stream else _DecodeBudget(self._limit)
                    )
                    worklist.append((layer.text, child_layers, child_budget))
                elif budget.of_stream:
                    budget.left -= max(layer.bytes_read, len(layer.text))
                    worklist.append((layer.text, child_layers, budget))
                else:
                    budget.left -= layer.bytes_read
                    # Recurse immediately so that only one stream's content is in memory at a time.
                    child_budget = _DecodeBudget(
                        self._limit - len(layer.text), of_stream=True
                    )
                    self.explore(layer.text, child_layers, child_budget)
                if budget.left < 0:
                    self.complete = False
                    break


def scan_text(text: str, max_decoded_chars: int = MAX_DECODED_CHARS) -> dict:
    """Return the ``findings`` for one text and whether its decoding was ``complete``."""
    limit = max_decoded_chars + MAX_EXPANSION_RATIO * len(text)
    scanner = _SecretScanner(limit)
    scanner.explore(text, (), _DecodeBudget(limit))
    return {
        "findings": list(_drop_nested_findings(scanner.found)),
        "complete": scanner.complete,
    }


def find_secrets(
    docs: DataFrame, max_decoded_chars: int = MAX_DECODED_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``findings`` (sorted by start and kind) and ``complete`` for each row.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points of the original
    text, and its encoding ``layers``, outermost first: ``url``, ``unicode``, ``utf8``, ``utf16``,
    ``base64``, ``gzip``, ``zlib``, ``bzip2``, ``xz`` or ``zstd``. A span found through several
    decoding paths is reported once, with the fewest layers. For compressed data the span covers
    the whole stream. Corrupt or truncated streams are decoded as far as possible.

    Escapes and base64 are decoded to any depth, and base64 may be line-wrapped at any width. Only
    decompression is limited: ``complete`` is false if one stream, including its nested streams,
    expands beyond 64 times the text length plus ``max_decoded_chars``, or if overlapping streams
    read that much. Only that part is skipped, but such a document should be treated as malicious.
    Rows are scanned independently, so null and duplicate ids pass through. Null or empty texts have
    no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, max_decoded_chars) for text in texts.to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    scanned = docs.select(
        "doc_id",
        apply_arrow_udf(sanitized_text(), scan_batch, _SCAN_RESULT_TYPE).alias("scan"),
    )
    return scanned.select("doc_id", "scan.*")
