"""Secrets in whole texts: simple patterns, and encoded keys and tokens confirmed by decoding.

Random-looking text is common, so an encoded candidate is reported only if what it decodes to has the
structure of a secret: a private key whose nested lengths add up exactly, or a signed token whose
header names an algorithm that its signature fits.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.sources.tables import read_table

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
MAX_KEY_BYTES = 1 << 16  # far above the largest keys that cryptographic libraries accept

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Lines of base64 or hex, also with escaped or indented line breaks; the first is long.
_START = r"(?:(?<=\\[rn])|(?<![A-Za-z0-9+/])(?!(?<=\\)[rn]))"
_LINE = re.compile(_START + r"[A-Za-z0-9+/]+={0,2}")
_BLOCK = re.compile(_START + r"[A-Za-z0-9+/]{32,}={0,2}(?:(?:\\[rn]|[\r\n])+[\t ]*[A-Za-z0-9+/]+={0,2})*")
_HEX_DIGITS = re.compile(r"(?:[0-9A-Fa-f]{2})*")
# Three dotted parts, the first of them an encoded JSON object.
_TOKEN = re.compile(r"e(?<![\w-]e)[wy][A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
_PEM_END = re.compile(rb"-----END [A-Z0-9 ]+-----\s*")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Object ids of password-based encryption: PKCS #5 and PKCS #12.
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_OPENSSH = b"openssh-key-v1\0"


def _values(data: bytes, at: int, end: int, most: int | None = None) -> list[tuple[int, int, int]]:
    """Tag, start and end of the DER values that fill ``data[at:end]`` exactly, else nothing.

    With ``most``, only so many values are read, and what follows them doesn't matter.
    """
    found = []
    while at < end and len(found) != most:
        size, start = data[at + 1] if at + 1 < end else end, at + 2
        if size >= 0x80:  # the length has a length
            start += size & 0x7F
            size = int.from_bytes(data[at + 2:start], "big")
            if size < 0x80:  # belongs in the short form
                return []
        if start + size > end:
            return []
        found.append((data[at], start, start + size))
        at = start + size
    return found


def _der_key_size(data: bytes) -> int:
    """Bytes of the DER private key that ``data`` starts with, or 0."""
    outer = _values(data, 0, min(len(data), MAX_KEY_BYTES), most=1)
    parts = _values(data, *outer[0][1:]) if outer else []
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]
    content = [data[a:b] for _, a, b in parts]
    inner = [_values(c, 0, len(c)) for c in content[:3]]
    if tags[0] == _INTEGER:
        version = int.from_bytes(content[0], "big")
        plain = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6  # RSA, DSA
        curve = tags[:2] == [_INTEGER, _OCTETS] and version == 1
        wrapped = tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and inner[1] and inner[1][0][0] == _OBJECT_ID \
            and inner[2]  # PKCS #8: an algorithm and a key of any kind
        key = version <= 1 and (plain or curve or wrapped)
    else:
        key = tags == [_SEQUENCE, _OCTETS] and inner[0] and inner[0][0][0] == _OBJECT_ID \
            and content[0][inner[0][0][1]:].startswith(_ENCRYPTIONS)
    return outer[0][2] if key else 0


def _openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` starts with, or 0."""
    def number(at: int) -> int:
        return int.from_bytes(data[at:at + 4], "big")

    at = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + number(at)
    keys = number(at)
    if not 0 < keys < 16:
        return 0
    at += 4
    for _ in range(keys + 1):  # public keys, then one value with all private ones
        at += 4 + number(at)
    return at if at <= len(data) else 0


def _key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with, or 0."""
    if data[:1] == b"\x30" and len(data) > 2:
        return _der_key_size(data)
    if data.startswith(_OPENSSH):
        return _openssh_key_size(data)
    if data.startswith(b"-----BEGIN ") and (end := _PEM_END.search(data)):  # encoded once more
        return end.end() if _keys(data[:end.end()].decode("latin-1")) else 0
    return 0


def _keys(text: str) -> list[tuple[int, int]]:
    """Start and end of every private key in base64 or hex."""
    found = []
    for block in _BLOCK.finditer(text):
        lines = [m.span() for m in _LINE.finditer(text, *block.span())]
        chars = "".join(text[a:b] for a, b in lines)
        ends, at, done = {}, 0, 0
        for a, b in lines:
            at += b - a
            ends[at] = b
            ends.setdefault(at - text.count("=", a, b), b)
        at = 0
        for a, b in lines:
            if at >= done:
                if chars.startswith(("M", "b3Bl", "LS0t"), at):
                    piece = chars[at:at + 2 * MAX_KEY_BYTES].partition("=")[0]
                    piece = piece[:len(piece) - (len(piece) % 4 == 1)]
                    size = _key_size(binascii.a2b_base64(piece + "=" * (-len(piece) % 4)))
                    used = -(-size * 4 // 3)
                elif chars.startswith(("30", "6f70", "6F70"), at):
                    size = _key_size(bytes.fromhex(_HEX_DIGITS.match(chars, at, at + 2 * MAX_KEY_BYTES)[0]))
                    used = 2 * size
                else:
                    size = 0
                if size and at + used in ends:
                    done = at + used
                    found.append((a, ends[done]))
            at += b - a
    return found


def _unpadded(part: str) -> bytes:
    return binascii.a2b_base64(part.replace("-", "+").replace("_", "/") + "=" * (-len(part) % 4))


def _is_signed(token: re.Match) -> bool:
    """True if the header is a JSON object that names an algorithm, and the signature has its size."""
    try:
        header = json.loads(_unpadded(token[0].partition(".")[0]))
        _unpadded(token[1])
        size = len(_unpadded(token[2]))
    except (ValueError, RecursionError):  # binascii's errors are ValueErrors
        return False
    name = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(name, str) or name.lower() == "none" or "enc" in header:
        return False
    return size == _SIGNATURE_BYTES.get(name, size) and (size >= 128 or name[:2] not in ("RS", "PS"))


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every secret, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(a, 3, b) for a, b in _keys(text)]
    found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if _is_signed(m)]
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; each span has its ``kind``, ``start`` and ``end`` in code points.

    ``assign`` is a value given to a password or the like, ``access`` an access key id, ``hex`` a long
    hexadecimal number; ``key`` and ``token`` are private keys and signed tokens confirmed by decoding
    them, and may overlap the others. A null or empty text has no spans; repeated rows stay, and other
    columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rows = [0], []
            for text in batch.column(1):
                rows += secret_spans(text.as_py() or "")
                sizes.append(len(rows))
            start, kind, end = zip(*rows) if rows else ((), (), ())
            spans = pa.StructArray.from_arrays(
                [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64())], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), spans)],
                ["doc_id", "spans"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the patterns, a digest of their spans, and all spans."""
    spans = F.col("spans")

    def only(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *counts[:3], F.sha2(_listed(only(*KINDS[:3])), 256).alias("base_sha256"),
        _listed(spans).alias("spans"), *counts[3:])
