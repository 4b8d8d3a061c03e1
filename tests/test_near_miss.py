"""near_miss_criteria against a brute-force pass over the model's results."""

import unicodedata

import pytest

from tagtally.plans import queries as q
from tests import model
from tests.test_against_model import load_inputs


def _loose(text):
    return unicodedata.normalize("NFC", text.strip()).casefold()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_miss_matches_brute_force(spark, data_root, name):
    folder = f"{data_root}/{name}"
    posts, cmds = load_inputs(folder)
    m = model.run(posts, cmds)
    counted = {c: n for c, n in m.counts.items() if n > 0}
    named = {p[2] for p in (model.parse_command(v) for _, _, v in cmds) if p is not None}
    want = set()
    for crit in named:
        if crit in counted:
            continue
        base = _loose(crit)
        forms = {base} if base[:1] in ("#", "@") else {"#" + base, "@" + base}
        holders = sum(1 for s in m.subs.get(crit, ()))
        for key, n in counted.items():
            if _loose(key) in forms:
                want.add((crit, holders, key, n))
    got = {tuple(r) for r in q.near_miss_criteria(spark, folder).collect()}
    assert got == want
    if name == "sf0.01":
        assert want


def test_loose_key_forms(spark):
    from pyspark.sql import functions as F

    from tagtally.functions.keys import loose_candidates, loose_key

    # Made-up keys: decomposed accent, stray CR, upper case, missing prefix, null.
    rows = [("#Cafe\u0301\r",), (" LumaFest",), ("@Zed",), (None,)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(loose_candidates(loose_key(F.col("k")))).collect()]
    assert got[0] == ["#café"]
    assert got[1] == ["#lumafest", "@lumafest"]
    assert got[2] == ["@zed"]
    assert got[3] is None
