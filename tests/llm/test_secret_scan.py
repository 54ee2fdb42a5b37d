"""Secrets in made-up texts. All keys, tokens and passwords are random bytes invented for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import pytest

from moderato.llm.secret_scan import document_secrets, find_secrets, secret_spans

RANDOM = random.Random(11)


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    if size < 128:
        return bytes([tag, size]) + content
    digits = size.to_bytes((size.bit_length() + 7) // 8, "big")
    return bytes([tag, 0x80 + len(digits)]) + digits + content


def sized(content: bytes) -> bytes:
    return len(content).to_bytes(4, "big") + content


def rsa_shaped() -> bytes:
    parts = [b"\x11" + RANDOM.randbytes(n) for n in (256, 2, 256, 128, 128, 128, 128, 128)]
    return der(0x30, der(2, b"\0") + b"".join(der(2, p) for p in parts))


KEYS = {
    "rsa": rsa_shaped(),
    "wrapped": der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, der(4, RANDOM.randbytes(32)))),
    "curve": der(0x30, der(2, b"\x01") + der(4, RANDOM.randbytes(32)) + der(0xA0, der(6, b"\x2a\x86\x48"))),
    "openssh": b"openssh-key-v1\0" + sized(b"none") * 2 + sized(b"") + (1).to_bytes(4, "big")
               + sized(RANDOM.randbytes(51)) + sized(RANDOM.randbytes(136)),
}


def pem(key: bytes, line_break: str = "\n") -> str:
    text = base64.b64encode(key).decode()
    lines = [text[i:i + 64] for i in range(0, len(text), 64)]
    return line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])


def token(header: dict, signature: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub": "x"}', RANDOM.randbytes(signature)
    return ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)


def kinds(text: str) -> list[int]:
    return [kind for _, kind, _ in secret_spans(text)]


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_keys_are_confirmed_by_their_lengths(key):
    text = "Été\n" + pem(key) + "word"
    (start, kind, end), = secret_spans(text)
    assert kind == 3
    assert base64.b64decode(text[start:end]) == key
    assert kinds(pem(key, "\\n")) == [3]  # as in a JSON string
    assert kinds(f"x {base64.b64encode(pem(key).encode()).decode()}\nnext") == [3]  # encoded twice
    assert kinds(f"x {key.hex()}.") == [2, 3]
    assert kinds(f"x {key.hex().upper()}.")[0] == 3
    assert kinds(pem(key[:-1])) == []
    assert kinds(base64.b64encode(key + b"1234567").decode()) == []


def test_tokens_are_confirmed_by_header_and_signature():
    assert kinds("Bearer " + token({"alg": "HS256"}, 32) + ".") == [4]
    assert kinds(token({"alg": "RS256", "typ": "JWT"}, 256)) == [4]
    for header, signature in (({"alg": "HS256"}, 31), ({"alg": "none"}, 32), ({"typ": "JWT"}, 32), ({"alg": 5}, 32)):
        assert kinds(token(header, signature)) == []
    assert kinds("eyes.open.wide ey.ey.ey") == []


PATTERNS = [("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                                  re.I | re.A), 2, 12),
            ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    order = {name: i for i, (name, *_) in enumerate(PATTERNS)}
    return sorted(((name, m.start(), m.end()) for name, pattern, group, least in PATTERNS
                   for m in pattern.finditer(text or "") if len(m[group]) >= least), key=lambda s: (s[1], order[s[0]]))


def test_patterns_equal_their_plain_definition(spark):
    words = ["password", "API_KEY", "apikey", "Token", "secret", "passwd", "AKIA", "AKIA" + "Z9" * 7, '"', "'", " ", ":",
             "=", "\n", "deadbeef", "0123456789abcdef", "é", "ſecret=longenoughvalue", "a.b-c_d/e+f=", "x" * 12, "K"]
    texts = ["".join(RANDOM.choice(words) for _ in range(RANDOM.randrange(60))) for _ in range(400)] + [None, ""]
    rows = spark.createDataFrame([(i // 2, t, "other") for i, t in enumerate(texts)], "id long, body string, spans string")
    found = sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(rows, "id", "body").collect())
    assert found == sorted((i // 2, plain_spans(t)) for i, t in enumerate(texts))
    assert find_secrets(rows.limit(0), "id", "body").count() == 0


def test_digest_of_stored_documents(spark, sf01):
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    rows = document_secrets(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == name for s in spans) for name, *_ in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.spans == listed  # the stored documents hold no keys or tokens


@pytest.mark.parametrize("text", ["ey" * 300_000, "eyA." * 200_000, "MI" * 300_000, "token " * 100_000,
                                  "token" + " " * 600_000, "AKIA" * 200_000, "3082" * 200_000])
def test_long_texts_take_linear_time(text):
    secret_spans(text)
