"""Credentials in texts: pattern matches, and encodings confirmed by their structure.

Three patterns find likely credentials as they stand: values assigned to
telling names, cloud access keys and long hexadecimal strings. Beyond these,
long base64 or hexadecimal strings are decoded and reported only where the
bytes parse: a private key whose nested lengths add up to the whole, or a signed token
whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermograph.llm.shared import release_memory

SPANS = "array<struct<kind: string, start: int, end: int>>"
PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s]*)-----END \1-----")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_LONG_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
# Starts only where a run of its characters starts, so long runs are read once.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]++))")


def _classes(characters: str) -> bytes:
    """Maps the given characters to ``x`` and all others to a space."""
    return bytes(120 if chr(b) in characters and b < 128 else 32 for b in range(256))


_HEX_CLASS = _classes("0123456789abcdef")
_BASE64_CLASS = _classes("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def _decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet, with or without padding; none if it isn't valid."""
    plain = re.sub(r"[\s=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and end of the DER element at ``at``, if it fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return (tag, start, start + size) if start + size <= len(data) else None


def is_key(data: bytes) -> bool:
    """Whether ``data`` is one whole private key, by its nested lengths and the order of its fields.

    Public keys, certificates and signatures have the same encoding but none of
    these orders: a version and the key's octets, with or without the name of
    its algorithm before them; a version and two or more numbers; or an
    algorithm and encrypted octets.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return len(data) > 15 + 4 and int.from_bytes(data[15:19], "big") <= len(data) - 19
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data) or len(data) < 32:
        return False
    at, tags, version = outer[1], [], b""
    while at < len(data):
        inner = _element(data, at)
        if not inner:
            return False
        version = version if tags else data[inner[1] : inner[2]]
        at = inner[2]
        tags.append(inner[0])
    if tags == [0x30, 0x04]:
        return True
    if tags[0] != 0x02 or version not in (b"\0", b"\1"):
        return False
    return tags[1:2] == [0x04] or tags[1:3] == [0x30, 0x04] or (len(tags) >= 3 and set(tags[:3]) == {0x02})


def is_token_header(text: str) -> bool:
    """Whether base64 ``text`` is the JSON header of a signed token."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Three dotted parts of which the first is a header, perhaps behind other characters."""
    done = 0
    for m in _SIGNED.finditer(text):
        skipped = m[1].find("eyJ")
        if skipped >= 0 and m.start() >= done and is_token_header(m[1][skipped:]):
            done = m.end(2)
            yield m.start() + skipped, done


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind."""
    if not text:
        return []
    found: list[tuple[int, int, str, int]] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in _ACCESS.finditer(text)]
    data = text.encode("utf-8", "replace")
    if b"x" * 24 in data.translate(_HEX_CLASS):
        found += [(m.start(), 2, "hex", m.end()) for m in _HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, "private_key", m.end()) for m in _PEM.finditer(text) if is_key(_decoded(m[2]))]
    if b"x" * 40 in data.translate(_BASE64_CLASS):
        found += [(m.start(), 4, "key", m.end()) for m in _BASE64.finditer(text) if is_key(_decoded(m[0]))]
        found += [
            (m.start(), 4, "key", m.end())
            for m in _LONG_HEX.finditer(text)
            if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))
        ]
    if "eyJ" in text:
        found += [(start, 5, "signed_token", end) for start, end in _signed_tokens(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """All credential spans of a text column; null and empty texts have none, repeated texts the same."""

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch], dtype=object
            )

    return spans(text.cast("string"))


def redacted(text: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every credential span replaced by ``mark``; overlapping spans give one mark."""

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end in find_secrets(text):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        for batch in texts:
            yield batch.map(clean, na_action="ignore")

    return cleaned(text.cast("string"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
