"""Secret spans against a plain reading of the patterns; all secrets are made up here."""

import base64
import random
import re

from tagtally.llm.secrets import KINDS, document_secrets, find_secrets, secrets_in
from tests.llm.rows import ODD, documents, prose


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


KEY = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, random.Random(1).randbytes(200)))  # a made-up key
HEADER = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=")


def kinds(text):
    return [(KINDS[k], text[s:e]) for s, k, e in secrets_in(text)]


def test_plain_patterns():
    assert kinds('x Token = "abcdefghijkl" y') == [("assign", 'Token = "abcdefghijkl')]
    assert kinds("token=secret:abcdefghijklmn") == []  # the failed match has used up "secret"
    assert kinds("paſsword=abcdefghijklmn") == []
    assert kinds("AKIA" + "Q7" * 7) == [("access", "AKIA" + "Q7" * 7)] and kinds("AKIA" + "Q7" * 6) == []
    assert kinds("é zz0123456789abcdef0G") == [("hex", "0123456789abcdef0")]


def test_structure_confirms_encoded_candidates():
    b64 = base64.b64encode(KEY).decode()
    assert ("key", b64) in kinds(f"see {b64} there")
    assert "key" in dict(kinds(KEY.hex().upper()))
    assert "key" not in dict(kinds(base64.b64encode(KEY[:-1] + b"ab").decode()))
    lines = "\n".join(re.findall(".{1,64}", b64))
    assert [k for k, _ in kinds(f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----") if k != "key"] == ["key_block"]
    for end in ("\\n", "\\r\\n", "\\\\n"):  # written out, as in JSON
        block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n".replace("\n", end)
        assert ("key_block", block.removesuffix(end)) in kinds(f'{{"private_key": "{block}"}}')
    assert kinds(f"a {HEADER}.e30.c2ln b") == [("signed_token", f"{HEADER}.e30.c2ln")]
    assert kinds("a eyJub3RoaW5n.e30.c2ln b") == []


def test_only_private_keys():
    """Keys made up for the test, in the layouts of the usual files."""
    number = lambda n: der(2, b"\x5a" + random.Random(n).randbytes(n))
    cipher = der(0x30, der(6, b"\x2a\x86\x48"), der(5))
    private = [KEY, der(0x30, der(2, b"\0"), *[number(n) for n in (128, 3, 127, 64, 63, 62, 61, 60)]), der(0x30, der(2, b"\1"), der(4, bytes(32)), der(0xA0, der(6, b"\x2a\x86"))), der(0x30, cipher, der(4, bytes(200)))]
    bits = der(3, b"\0" + bytes(200))
    public = [der(0x30, cipher, bits), der(0x30, number(128), der(2, b"\1\0\1")), der(0x30, der(0x30, number(8), cipher, cipher), cipher, bits), b"\0\0\0\x07ssh-rsa\0\0\0\x03\1\0\1" + bytes(130)]
    found = lambda data: "key" in dict(kinds(f"see {base64.b64encode(data).decode()} there"))
    assert [found(k) for k in private] == [True] * 4 and [found(k) for k in public] == [False] * 4


def plain_spans(text):
    """The three plain patterns, each tried at every place from left to right."""
    out = []
    for kind, pattern, group, least in (("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)):
        at = 0
        while at < len(text):
            m = re.compile(pattern).match(text, at)
            if m and len(m[group]) >= least:
                out.append((m.start(), kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def test_plain_patterns_on_random_texts():
    rng = random.Random(8)
    parts = ["password", "PassWd", "secret", "tokEn", "api_key", "APIKEY", "api", "AKIA", "Q7Z", "0a", "f19", "=", ":", " ", "'", '"', "é", "\n", ".", "abcdef", "x" * 12, "9" * 16]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert [(s, KINDS[k], e) for s, k, e in secrets_in(text) if k < 3] == plain_spans(text), text


def test_table(spark, tmp_path):
    rng = random.Random(3)
    texts = [*ODD, "\U0001f600 api_key: " + "Zz9" * 5, "f" * 100_000, "-" * 50_000, "eyJ" * 30_000, prose(rng, 50)]
    got = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts, ["spans"])).collect()}
    assert [(s.kind, s.start, s.end) for s in got[len(ODD)]] == [("assign", 2, 26)]
    assert [len(got[i]) for i in range(len(ODD))] == [0] * len(ODD) and len(got) == len(texts)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    row = document_secrets(spark, str(tmp_path)).where(f"doc_id = {len(ODD)}").first()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (1, 0, 0, "assign:2:26")
    assert find_secrets(documents(spark, [])).count() == 0
