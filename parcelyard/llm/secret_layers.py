"""Decoders for encodings that can obfuscate secrets. Each decoded layer maps its offsets back to the source bytes."""

from __future__ import annotations

import bz2
import html
import lzma
import re
import unicodedata
import zlib
from base64 import urlsafe_b64decode
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

_BASE64 = rb"[A-Za-z0-9+/_-]"
# UTF-8 sequences for full-width forms, mathematical letters, zero-width spaces and joiners, and the soft hyphen.
_OBFUSCATED_UNICODE = rb"\xef[\xbc\xbd][\x80-\xbf]|\xf0\x9d[\x90-\x9f][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xc2\xad"
_UTF16 = rb"\x00(?<=[ -~]\x00)(?:[\t-~]\x00){11,}"
# Magic bytes for each compression format.
_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "zlib": rb"\x78[\x01\x5e\x9c\xda]",
    "bzip2": rb"BZh[1-9]1AY",
    "xz": rb"\xfd7zXZ\x00",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}

# The shortest secret is 12 characters, or 16 when base64-encoded.
_BASE64_RUN = re.compile(_BASE64 + rb"{16,}")
_UTF16_RUN = re.compile(_UTF16)
_COMPRESSED = re.compile(b"|".join(_SIGNATURES.values()))
_SCANNABLE_CONTENT = re.compile(
    b"|".join([rb"[ -~]{12}", _OBFUSCATED_UNICODE, _UTF16, *_SIGNATURES.values()])
)


class Decoded(NamedTuple):
    """Bytes decoded from one encoding layer. `locate` maps a decoded span back to its source span."""

    encoding: str
    data: bytes
    locate: Callable[[int, int], Span]


def decode_once(data: bytes, max_bytes: int) -> Iterator[Decoded]:
    """Yield every layer found in one decoding pass. Each compressed stream is decompressed to at most `max_bytes`."""
    for encoding, pattern, decoder in _ESCAPE_DECODERS:
        for start, end, escape_spans in _find_matching_lines(pattern, data):
            yield _unescape(encoding, data, start, end, escape_spans, decoder)
    yield from _decode_base64(data)
    for match in _UTF16_RUN.finditer(data):
        yield Decoded(
            "utf16",
            data[match.start() - 1 : match.end() : 2],
            partial(_scale_span, match.start() - 1, 2, 1),
        )
    for signature in _COMPRESSED.finditer(data):
        yield from _decompress(data, signature, max_bytes)


def _decode_backslash_escape(escape: bytes) -> bytes:
    if len(escape) == 2:
        return {b"n": b"\n", b"r": b"\r", b"t": b"\t"}.get(escape[1:], escape[1:])
    code_point = int(escape[2:].strip(b"{}"), 16)
    return (
        bytes([code_point])
        if escape[1:2] == b"x"
        else chr(code_point).encode(errors="surrogatepass")
    )


def _normalize_to_ascii(character: bytes) -> bytes:
    return unicodedata.normalize("NFKC", character.decode()).encode("ascii", "ignore")


_ESCAPE_DECODERS = (
    (
        "url",
        re.compile(rb"%[0-9A-Fa-f]{2}"),
        lambda escape: bytes.fromhex(escape[1:].decode()),
    ),
    (
        "escape",
        re.compile(
            rb"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|["'/\\nrt])"""
        ),
        _decode_backslash_escape,
    ),
    (
        "entity",
        re.compile(
            rb"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|colon|equals);"
        ),
        lambda escape: html.unescape(escape.decode()).encode(),
    ),
    ("unicode", re.compile(_OBFUSCATED_UNICODE), _normalize_to_ascii),
    (
        "wrapped",
        re.compile(rb"\n(?<=%s{60}\n)|\r\n(?<=%s{60}\r\n)" % (_BASE64, _BASE64)),
        lambda line_break: b"",
    ),
)


def _find_matching_lines(
    pattern: re.Pattern, data: bytes
) -> Iterator[tuple[int, int, list[Span]]]:
    """Yield (start, end, match spans) for each range of complete lines that contains matches."""
    start, end, spans = 0, -1, []
    for match in pattern.finditer(data):
        if match.start() > end:
            if spans:
                yield start, end, spans
            start = data.rfind(b"\n", 0, match.start()) + 1
            spans = []
        if match.end() > end:
            end = (
                line_break
                if (line_break := data.find(b"\n", match.end())) >= 0
                else len(data)
            )
        spans.append(match.span())
    if spans:
        yield start, end, spans


def _unescape(
    encoding: str,
    data: bytes,
    start: int,
    end: int,
    escape_spans: list[Span],
    decoder: Callable[[bytes], bytes],
) -> Decoded:
    """Decode escapes, tracking source and decoded start offsets of literal (even index) and escape (odd) segments."""
    decoded, source_offsets, decoded_offsets = bytearray(), [start], [0]
    for escape_start, escape_end in escape_spans:
        decoded += data[source_offsets[-1] : escape_start]
        decoded_offsets.append(len(decoded))
        decoded += decoder(data[escape_start:escape_end])
        decoded_offsets.append(len(decoded))
        source_offsets += [escape_start, escape_end]
    decoded += data[source_offsets[-1] : end]

    def to_source_span(span_start: int, span_end: int) -> Span:
        first = bisect_right(decoded_offsets, span_start) - 1
        last = bisect_left(decoded_offsets, span_end) - 1
        return (
            (
                source_offsets[first]
                if first % 2
                else source_offsets[first] + span_start - decoded_offsets[first]
            ),
            (
                source_offsets[last + 1]
                if last % 2
                else source_offsets[last] + span_end - decoded_offsets[last]
            ),
        )

    return Decoded(encoding, bytes(decoded), to_source_span)


def _decode_base64(data: bytes) -> Iterator[Decoded]:
    """Decode at all four alignments, as a match may start with a path or name. Discard noise from long plain words."""
    for match in _BASE64_RUN.finditer(data):
        for start in range(match.start(), min(match.start() + 4, match.end() - 15)):
            end = match.end() - ((match.end() - start) % 4 == 1)
            decoded = urlsafe_b64decode(data[start:end] + b"==")
            if _SCANNABLE_CONTENT.search(decoded):
                yield Decoded("base64", decoded, partial(_scale_span, start, 4, 3))


def _scale_span(
    origin: int, outer_bytes: int, inner_bytes: int, start: int, end: int
) -> Span:
    return (
        origin + start * outer_bytes // inner_bytes,
        origin + (end * outer_bytes + inner_bytes - 1) // inner_bytes,
    )


def _decompress(data: bytes, signature: re.Match, max_bytes: int) -> Iterator[Decoded]:
    """Decompress the stream at `signature`, skipping it if corrupt. Every decoded span maps to the entire stream."""
    encoding = next(
        name
        for name, pattern in _SIGNATURES.items()
        if re.match(pattern, signature.group())
    )
    stream, end = memoryview(data)[signature.start() :], len(data)
    try:
        if encoding == "zstd":
            decompressed = (
                zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes)
            )
        else:
            decompressor = _DECOMPRESSORS[encoding]()
            decompressed = decompressor.decompress(stream, max_bytes)
            end -= len(decompressor.unused_data)
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        return
    yield Decoded(encoding, decompressed, lambda *_: (signature.start(), end))
