"""Tests for secret scanning. All credentials and corrupt streams are synthetic."""

import bz2
import gzip
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from random import Random
from urllib.parse import quote

import pytest
import zstandard

from parcelyard.llm import secret_scan
from parcelyard.llm.secret_layers import Decoded
from parcelyard.llm.secret_scan import find_secrets, scan_secrets
from tests.helpers import rows_of
from tests.llm.corpora import documents, generate_text

SECRET = b"password=not-a-real-one1"
PADDED_SECRET = (
    f"{generate_text(1, 300)} {SECRET.decode()} {generate_text(2, 300)}".encode()
)
COMPRESSORS = {"gzip": gzip, "zlib": zlib, "bzip2": bz2, "xz": lzma, "zstd": zstandard}
ENCODED_SECRETS = {
    "url": quote(SECRET),
    "url url url": quote(quote(quote(SECRET))),
    "escape": r"pass\x77ord\": \"not-a-real-one\u{31}",
    "entity": "&#112;assword&#x3d;&quot;not-a-real-one1",
    "unicode": "ｐａｓｓ\u200bword＝not-a-real-one𝟏",
    "base64": b64encode(SECRET).decode(),
    "base64 utf16": b64encode(SECRET.decode().encode("utf-16-le")).decode(),
    "url base64 gzip base64": quote(
        b64encode(gzip.compress(urlsafe_b64encode(b"???" * 9 + SECRET), mtime=0)),
        safe="",
    ),
    **{
        f"base64 {name}": b64encode(module.compress(PADDED_SECRET)).decode()
        for name, module in COMPRESSORS.items()
    },
}


def scan_for_secrets(text, max_decoded_bytes=1 << 20):
    secrets, fully_decoded = find_secrets(text.encode(), max_decoded_bytes)
    assert fully_decoded
    return secrets


def test_plaintext_secrets_are_regex_matches_meeting_min_length():
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    fragments = [
        *"=:\"' \né😀",
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "AKIA",
        "0123456789",
        "ABCDEFGH",
        "abcdef",
        "%41",
    ]
    rng = Random(1)
    for text in ("".join(rng.choices(fragments, k=40)) for _ in range(2_000)):
        matches = [
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        plaintext_spans = [
            secret[:3] for secret in scan_for_secrets(text) if not secret.layers
        ]
        assert plaintext_spans == [
            (kind, start, end) for start, _, kind, end in sorted(matches)
        ]


@pytest.mark.parametrize("layers", ENCODED_SECRETS)
def test_encoded_secret_maps_to_its_source_span(layers):
    text = f"añá 😀\nsee {ENCODED_SECRETS[layers]} there"
    (secret,) = scan_for_secrets(text)
    assert secret.kind == "assign" and secret.layers == layers.split()
    assert (
        len(text[secret.start : secret.end]) >= len(SECRET)
        and text[secret.start : secret.end] in ENCODED_SECRETS[layers]
    )
    assert scan_for_secrets(text[: secret.start] + text[secret.end :]) == []


def test_decodes_line_wrapped_path_prefixed_and_repeated_base64():
    wrapped = encodebytes(b"x" * 50 + b" " + SECRET + b" " + b"y" * 80).decode()
    assert [secret[1:] for secret in scan_for_secrets(wrapped)] == [
        (68, 101, ["wrapped", "base64"])
    ]
    blob = ENCODED_SECRETS["base64"]
    assert [secret[1:3] for secret in scan_for_secrets(f"files/{blob} {blob}")] == [
        (6, 38),
        (39, 71),
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "decode_once",
        lambda data, _: [Decoded("loop", data[::-1], lambda *span: span)],
    )
    assert [secret.layers for secret in scan_for_secrets(SECRET.decode()[::-1])] == [
        ["loop"]
    ]


def test_skips_corrupt_streams():
    for module in COMPRESSORS.values():
        assert (
            scan_for_secrets(
                b64encode(module.compress(b"x" * 999)[:12] + b"\xff" * 40).decode()
            )
            == []
        )


def test_flags_decompression_bomb_and_still_finds_plaintext_secret():
    secrets, fully_decoded = find_secrets(
        b64encode(bz2.compress(bytes(5_000_000))) + b" " + SECRET, 100_000
    )
    assert [secret.layers for secret in secrets] == [[]] and not fully_decoded


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 200_000)} {ENCODED_SECRETS['url']}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, "100% \\u12 &#; %zz"),
    ]
    scanned_df = scan_secrets(documents(spark, rows, "secrets")).selectExpr(
        "doc_id", "secrets.end", "fully_decoded"
    )
    assert rows_of(scanned_df) == [
        (doc_id, [len(long_text)] * (text == long_text), True) for doc_id, text in rows
    ]
    assert rows_of(scan_secrets(documents(spark, []))) == []
