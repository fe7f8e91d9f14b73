"""Fill-in-the-middle texts against a plain version, and back to the original."""

import re
from hashlib import sha256

import pytest

from packline.llm import infilling

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def plain_version(doc_id, text):
    text, digits = text or "", sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_documents_are_cut_as_stated_and_rebuilt(spark, documents):
    # Made-up texts with letters of several scripts, half marks and whole marks.
    odd = ["Éa\U0001f600b c\u0000d", "<P", "a<S>b", "<S<P<M", "é" * 9000 + "x", "ab1" * 5000]
    more = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(odd * 5)], "doc_id long, text string")
    rows = documents.select("doc_id", "text").unionByName(more)
    got = infilling.restored(infilling.infilled(rows)).collect()
    want = [plain_version(r.doc_id, r.text) for r in rows.collect()]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[1:6]) for r in got)
    assert sorted(r.restored for r in got) == sorted(r.text or "" for r in rows.collect())
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("block", [1, 3, 64])
def test_every_unit_is_found(block):
    text = "one, two! é3  fourfive\n" * 7
    places, at = infilling.Places(text, block), 0
    for k, unit in enumerate(UNIT.findall(text)):
        assert places.of_unit(k) == at
        at += len(unit)
    assert places.of_unit(places.units) == at == len(text)


def test_no_rows_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, form string, restored string")
    assert infilling.restored(infilling.infilled(empty)).count() == 0
    one = spark.createDataFrame([(1, "ab cd", "kept elsewhere", 3)], "doc_id long, text string, form string, n int")
    assert infilling.restored(infilling.infilled(one)).first().restored == "ab cd"
