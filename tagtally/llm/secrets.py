"""Finds secrets in texts, and confirms encoded ones by their structure.

Three plain patterns report assigned passwords and tokens, access key ids and
long hexadecimal strings.  Beyond these, runs of base64 or hexadecimal digits
are decoded and only reported if what comes out is built like a key or a signed
token: a private key's fields with lengths that fill the data exactly, a key file's header, or a
token header that names its signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")  # lower-case text without any of these has no assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}")
# In JSON and source strings, line ends are written as a backslash, or several, and a letter.
LINE_END = re.compile(r"\\+[nr]|\s+")
BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\++[nr])++)-----END \1-----")
HEX_ONLY = re.compile(r"(?:[0-9A-Fa-f]{2})+")
KINDS = ("assign", "access", "hex", "signed_token", "key", "key_block")

FOUND = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def fills_exactly(data: bytes, depth: int = 0) -> bool:
    """Whether data is a run of tagged values (DER) whose lengths fill it to the last byte."""
    at = 0
    while at < len(data):
        if at + 2 > len(data):
            return False
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 127:
            more = size - 128
            if not 1 <= more <= 4 or at + more > len(data):
                return False
            size = int.from_bytes(data[at:at + more], "big")
            at += more
        if at + size > len(data) or tag & 0x20 and (depth > 15 or not fills_exactly(data[at:at + size], depth + 1)):
            return False
        at += size
    return True


def fields(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of each value in data for which ``fills_exactly`` holds."""
    out, at = [], 0
    while at < len(data):
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 127:
            more = size - 128
            size = int.from_bytes(data[at:at + more], "big")
            at += more
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_key(data: bytes) -> bool:
    """Whether decoded data is built like a private key; public keys and certificates aren't secret.

    A private key begins with its version, a small number, and then has either the
    key's own numbers or a byte string.  An encrypted one is the cipher and a byte string.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if len(data) < 24 or data[0] != 0x30 or not fills_exactly(data):
        return False
    parts = fields(fields(data)[0][1])
    tags = [tag for tag, _ in parts]
    if tags == [0x30, 0x04]:
        return True
    versioned = tags[:1] == [0x02] and parts[0][1] in (b"\0", b"\1")
    return versioned and (0x04 in tags[1:3] or len(tags) >= 6 and set(tags[:6]) == {0x02})


def decoded(text: str) -> Iterator[bytes]:
    """What a run of digits may stand for: as hexadecimal, and as either kind of base64."""
    if HEX_ONLY.fullmatch(text):
        yield bytes.fromhex(text)
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        yield base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return


def is_signed_token(text: str) -> bool:
    """Whether a token's first part decodes to a header that names an algorithm."""
    try:
        header = json.loads(next(iter(decoded(text.split(".")[0])), b""))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind's place in KINDS, end) in code points, in order."""
    found = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    found += [(m.start(), 4, m.end()) for m in ENCODED.finditer(text) if any(map(is_key, decoded(m[0])))]
    if "-----BEGIN" in text:
        found += [(m.start(), 5, m.end()) for m in BLOCK.finditer(text) if any(map(is_key, decoded(LINE_END.sub("", m[2]))))]
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, spans), one for each document; spans are ordered by start, then kind.

    ``docs`` has doc_id and text; other columns are ignored.  Positions count
    code points, end exclusive.  Within a kind spans don't overlap; different
    kinds may.  A null text has none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secrets_in(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))})

    return docs.select("doc_id", "text").mapInArrow(find, FOUND)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the folder's documents: counts by plain pattern, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
