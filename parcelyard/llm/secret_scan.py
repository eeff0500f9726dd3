"""Credential detection in text, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelyard.llm.batches import with_rowwise_columns, sanitize_text
from parcelyard.llm.secret_layers import Decoded, Span, decode_once

# Maps each secret kind to its regex and minimum capture group length. The rules match a value assigned to a name like
# "password", a cloud access key id, and a hexadecimal token.
SECRET_RULES = {
    "assign": (
        re.compile(
            rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}


class Secret(NamedTuple):
    """A detected secret: its kind, its span in the original text, and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


def scan_secrets(
    docs: DataFrame, text_col: str = "text", max_decoded_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Add or replace the columns `secrets` (an array of `Secret`, sorted by start and kind) and `fully_decoded`.

    Spans are end-exclusive code point offsets. A plaintext secret has no layers, and one inside a compressed stream
    spans the whole stream. The original text is always scanned in full. Decoding repeats until it yields nothing new,
    or until the decoded bytes exceed 16 times the text size plus `max_decoded_bytes`, as with a decompression bomb. In
    that case `fully_decoded` is false, and the text should be treated as unsafe.

    Null and empty texts have no secrets. Rows are scanned independently, so duplicate rows and null keys are
    preserved, and empty input produces empty output.
    """
    return with_rowwise_columns(
        docs,
        sanitize_text(text_col).cast("binary"),
        partial(find_secrets, max_decoded_bytes=max_decoded_bytes),
        "secrets array<struct<kind: string, start: int, end: int, layers: array<string>>>, fully_decoded boolean",
    )


def find_secrets(data: bytes, max_decoded_bytes: int) -> tuple[list[Secret], bool]:
    """Return the secrets in a UTF-8 text, each with its shortest decoding path, and whether decoding completed."""
    worklist = deque([_Layer(Decoded("", data, lambda start, end: (start, end)), None)])
    hits: dict[tuple[str, Span], _Layer] = {}
    seen: set[tuple[bytes, Span]] = set()
    budget = 16 * len(data) + max_decoded_bytes
    while worklist:
        layer = worklist.popleft()
        for kind, span in _matches(layer.content.data):
            hits.setdefault((kind, layer.in_original(span)), layer)
        for content in (
            decode_once(layer.content.data, budget + 1) if budget >= 0 else ()
        ):
            # Skip bytes already decoded from the same source span: they indicate a cycle or two decoders that commute.
            if (
                content.data
                and (identity := (inner := _Layer(content, layer)).identity())
                not in seen
            ):
                seen.add(identity)
                worklist.append(inner)
            budget -= len(content.data)
            if budget < 0:
                break

    to_char = _byte_to_char_offsets(
        data, (offset for _, span in hits for offset in span)
    )
    secrets = [
        Secret(kind, to_char[span[0]], to_char[span[1]], layer.encodings())
        for (kind, span), layer in hits.items()
    ]
    kinds = list(SECRET_RULES)
    return (
        sorted(
            secrets,
            key=lambda secret: (secret.start, kinds.index(secret.kind), secret.end),
        ),
        budget >= 0,
    )


class _Layer(NamedTuple):
    content: Decoded
    outer: _Layer | None

    def in_original(self, span: Span) -> Span:
        for content in self._outwards():
            span = content.locate(*span)
        return span

    def identity(self) -> tuple[bytes, Span]:
        return blake2b(self.content.data, digest_size=16).digest(), self.in_original(
            (0, len(self.content.data))
        )

    def encodings(self) -> list[str]:
        return [content.encoding for content in self._outwards()][::-1]

    def _outwards(self) -> Iterator[Decoded]:
        layer = self
        while layer.outer:
            yield layer.content
            layer = layer.outer


def _matches(data: bytes) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, min_length) in SECRET_RULES.items():
        yield from (
            (kind, match.span())
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _byte_to_char_offsets(data: bytes, offsets: Iterable[int]) -> dict[int, int]:
    """Map each byte offset to the number of characters that start before it."""
    to_char = {0: 0}
    prev = 0
    continuation_bytes = bytes(range(0x80, 0xC0))
    for offset in sorted(set(offsets)):
        to_char[offset], prev = (
            to_char[prev] + len(data[prev:offset].translate(None, continuation_bytes)),
            offset,
        )
    return to_char
