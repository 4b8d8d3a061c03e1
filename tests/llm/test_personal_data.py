"""Strict spans against Python's own regular expressions; all personal data is made up here."""

import random
import re

import pytest

from tagtally.llm.personal_data import document_personal_data, find_personal_data
from tests.llm.rows import ODD, documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def strict(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(s, k, e) for s, _, k, e in sorted(found)]


def test_strict_spans(spark):
    rng = random.Random(6)
    bits = ["a.b@c.de", "x@y", "a@b.c%d@e.f", "1.2.3.4", "256.1.1.1", "0255.1.2.3.4.5.6.7", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "+1 2", "é\U0001f600", "0-0-0-0-0-0-0-0-0-0-0-0", "79927398713", "@.@", "+1.2.3.4.5.6.7.8.9", "..", "-"]
    texts = [*ODD] + [rng.choice(["", " ", "x"]).join(rng.choices(bits, k=rng.randrange(1, 9))) for _ in range(300)]
    texts += ["1" * 60_000, "1 " * 30_000, "a" * 60_000, "1.1.1.1 " * 5000, "+" * 30_000, "a." * 30_000]
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind in PLAIN] for r in find_personal_data(documents(spark, texts, ["kind", "start"])).collect()}
    assert got == {i: strict(t) for i, t in enumerate(texts)}


def test_trees_add_look_alikes(spark, tmp_path):
    rng = random.Random(7)
    known = [f"{prose(rng, 9)} phone +4{rng.randrange(10**10, 10**11)}" for _ in range(60)]
    noise = [f"{prose(rng, 9)} number {rng.randrange(10**7, 10**8)}" for _ in range(60)]
    texts = [*known, *noise, "phone (+4 555 0100 2000", "write to ann (at) example (dot) org now", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert sum(rows[i].n_phone for i in range(60)) == 60
    assert not any(rows[i].spans for i in range(60, 120))
    assert rows[121].spans == "spelt_email:9:35" and rows[122].spans == "" and len(rows) == len(texts)


@pytest.mark.parametrize("valid", [0, 300])
def test_national_numbers(spark, valid):
    """They are found after a telling word, whatever else the corpus has."""
    rng = random.Random(8)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"{prose(rng, 5)} call {phone()} now" for _ in range(5)] + [f"{prose(rng, 5)} order {rng.randrange(10**7, 10**8)}" for _ in range(50)]
    texts += [f"{prose(rng, 5)} {phone()} now" for _ in range(40)] + ["card 4111111111111111"] * valid
    rows = find_personal_data(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows if any(s.kind == "number" for s in r.spans)} == set(range(5))


def test_prose_is_no_spelt_address(spark):
    prose_texts = ["I looked at him. She left", "we met at noon. Then it rained", "stay at home. It rains", "look at polka dot dresses"] * 10
    spelt = ["ask ann (at) example (dot) org", "bob [at] example.xyz", "email eve at example dot com", "mail joe at example.com"]
    rows = find_personal_data(documents(spark, prose_texts + spelt)).collect()
    assert {r.doc_id for r in rows if r.spans} == set(range(40, 44))


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
