"""Finding credentials in text, by pattern and by decoding what looks encoded.

Three patterns report at once: values assigned to a password-like name
(`assign`), cloud access ids (`access`) and long hex strings (`hex`).  Text that
only might be a secret is reported when its structure confirms it:

* `signed_token`: three dot-separated base64url parts whose first part decodes
  to a JSON header naming its algorithm;
* `private_key`: a PEM block whose body decodes to a well-formed key, or to whole
  blocks of the cipher that its header names;
* `encoded_key`: bare base64 or hex that decodes to one.

A key is well formed when the nested lengths of its DER structure, or the
length-prefixed fields of the OpenSSH format, fill the decoded bytes exactly.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column

from tillpoint.llm.columns import batch_column
from tillpoint.session import ship_by_value

ship_by_value(__name__)

BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("signed_token", "private_key", "encoded_key")
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNED_HINTS = ("passw", "secret", "token", "api")
MIN_ASSIGNED = 6
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The shortest run without white space that any pattern below ASSIGNED can match.
MIN_RUN = 20
SIGNED_TOKEN = re.compile(r"ey[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
PEM = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----([^-]+(?:-(?!----)[^-]*)*)-----END (?:[A-Z]+ )*PRIVATE KEY-----")
#: A line break as JSON and source code write it, up to the next line's text if each line is a string of its own.
WRITTEN_BREAK = re.compile(r"""(?:\\+r)?\\+n(?:["'][\s+.,\\]*["'])?""")
ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
OPENSSH_MAGIC = b"openssh-key-v1\0"


def secret_spans(text: Column | str) -> Column:
    """Spans of all secrets in a text: `array<struct<kind, start, end>>`.

    Offsets count code points, `end` is exclusive, and spans are sorted by start
    and then by kind in the order of BASE_KINDS and CONFIRMED_KINDS.  Spans of
    different kinds may overlap.  Null and empty texts give an empty array.
    """
    return batch_column(_scanner, SPANS_TYPE, text)


def _scanner() -> Callable[[pa.Array], pa.Array]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts.to_pylist()]
        return pa.array(found, type=kind)

    return scan


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in one text, in the order that secret_spans gives."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(hint in low for hint in ASSIGNED_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if max(map(len, text.split()), default=0) >= MIN_RUN:
        spans += [("access", *m.span()) for m in ACCESS_ID.finditer(text)]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        spans += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
        blocks = [m.span() for m in PEM.finditer(text) if is_private_pem(m[1])]
        spans += [("private_key", *s) for s in blocks]
        for m in ENCODED.finditer(text):
            inside = any(a <= m.start() < b for a, b in blocks)
            if not inside and (is_private_key(_base64(m[0])) or is_private_key(_hex(m[0]))):
                spans.append(("encoded_key", *m.span()))
    rank = {k: i for i, k in enumerate(BASE_KINDS + CONFIRMED_KINDS)}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]]))


def is_signed_token(candidate: str) -> bool:
    """Whether the first dot-separated part decodes to a JSON object with an `alg` text."""
    header = candidate.split(".", 1)[0]
    try:
        decoded = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(decoded, dict) and isinstance(decoded.get("alg"), str)


def is_private_pem(body: str) -> bool:
    """Whether the text between the marks of a PEM block holds a private key, with line breaks real or written out."""
    lines = [line.strip() for line in WRITTEN_BREAK.sub("\n", body).replace("\\/", "/").splitlines()]
    headers = {name: value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    data = _base64("".join(line for line in lines if ":" not in line))
    if "ENCRYPTED" not in headers.get("Proc-Type", ""):
        return is_private_key(data)
    # All of the key is cipher text here, in blocks as long as the initial vector.
    vector = _hex(headers.get("DEK-Info", "").partition(",")[2])
    return len(vector) >= 8 and len(data) > 0 and len(data) % len(vector) == 0


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are one whole DER or OpenSSH private key."""
    if data.startswith(OPENSSH_MAGIC):
        return _fields_fit(data, len(OPENSSH_MAGIC))
    top = _der_parts(data)
    if len(top) != 1 or top[0][0] != 0x30:
        return False
    parts = _der_parts(top[0][1])
    if [tag for tag, _ in parts] == [0x30, 0x04]:
        # An encrypted key: the cipher with its parameters, which a digest of the same form lacks, and the cipher text.
        return [tag for tag, _ in _der_parts(parts[0][1])] == [0x06, 0x30]
    # A version number comes first; then the key, as numbers, bytes or a further sequence.
    return len(parts) >= 3 and parts[0][0] == 0x02 and len(parts[0][1]) == 1 and parts[0][1][0] <= 3


def _der_parts(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of each element, or nothing unless the elements fill the data exactly."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return []
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4:
                return []
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return []
        parts.append((tag, data[at : at + length]))
        at += length
    return parts


def _fields_fit(data: bytes, at: int) -> bool:
    """OpenSSH: cipher, key derivation, its options, a key count, then public and private parts."""
    for field in range(5):
        if field == 3:
            at += 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at > len(data):
            return False
    return at == len(data)


def _base64(text: str) -> bytes:
    try:
        return base64.b64decode(text, validate=True)
    except binascii.Error:
        return b""


def _hex(text: str) -> bytes:
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""
