"""Personal data: patterns against plain expressions, message passing against enumeration, and recall of repeated data."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np

from packline.llm import personal_data as pii

PLAIN = (
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for label, pattern in enumerate(PLAIN, 1):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if label == 1 or (
                all(int(p) <= 255 for p in m[0].split(".")) if label == 2 else 13 <= len(digits) <= 19 and luhn(digits) if label == 3 else 9 <= len(digits) <= 15
            ):
                found.append((label, m.start(), m.end()))
    return found


def test_patterns_equal_plain_expressions():
    # Made-up texts of the characters that matter, and of made-up personal data in pieces.
    rng = random.Random(5)
    pieces = ["a.b", "@", "@", "x-y", ".", "..", " ", "-", "+1", "(20)", "555", "1.2.3.4", "999", "0001", "4111111111111111", "é", "٣", "\n", "4111-1111 1111 1111", "m@h.org", "+49 30 1234567", "%"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert sorted(pii.patterned(text)) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 1000


def test_long_runs_take_linear_time():
    n = 300_000
    for text in ("a" * n, "1" * n, "1." * n, "+1" + " " * n, "a@" * n, "1 " * n, "(" * n, "1@" * n):
        assert isinstance(pii.labelled([text], pii.Field(np.zeros((pii._FORM_BITS + 1, 5)), np.zeros((5, 5)), np.zeros((5, 5)))), list)


def test_messages_are_exact_without_circles():
    rng = np.random.default_rng(2)
    own, near, alike = rng.normal(size=(5, 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5))
    near, alike = near + near.T, alike + alike.T
    chain, skip = np.array([[0, 1], [1, 2]]), np.array([[0, 3], [3, 4]])
    chances = np.zeros((5, 5))
    for labels in itertools.product(range(5), repeat=5):
        weight = sum(own[i, k] for i, k in enumerate(labels)) + sum(near[labels[a], labels[b]] for a, b in chain) + sum(alike[labels[a], labels[b]] for a, b in skip)
        for i, k in enumerate(labels):
            chances[i, k] += np.exp(weight)
    assert np.allclose(pii.marginals(own, [(chain, near), (skip, alike)]), chances / chances.sum(1, keepdims=True), atol=1e-6)


def test_repeated_data_is_found_in_other_forms(spark):
    # Made-up texts with made-up numbers: full phone and card numbers, and years, amounts and codes that are neither.
    rng = random.Random(9)

    def phone():
        return f"{rng.randrange(200, 999)}", f"555-{rng.randrange(1000, 9999)}"

    def card():
        digits = "".join(str(rng.randrange(10)) for _ in range(15))
        return next(digits + str(d) for d in range(10) if luhn(digits + str(d)))

    rows = []
    for i in range(600):
        area, local = phone()
        number = card()
        rows.append((i, f"In {rng.randrange(1900, 2030)} call +1 ({area}) {local} or pay {number} for order {rng.randrange(10**9)} of {rng.randrange(90)} units, code 9{number[1:]}."))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    field = pii.fit(table)
    number, (area, local) = card(), phone()
    dotted = f"{number[:4]}.{number[4:8]}.{number[8:12]}.{number[12:]}"
    text = f"Call +1 ({area}) {local} in 2021. Pay {number}. Some words later, {area}.{local} was said again, and {dotted} too, but not 1234567."
    got = {text[a:b]: pii.KINDS[label - 1] for label, a, b, patterned in pii.labelled([text], field)[0] if not patterned}
    assert got == {f"{area}.{local}": "phone", dotted: "card"}
    # Texts without such repeats gain nothing, whatever numbers they hold.
    assert all(patterned for spans in pii.labelled([t for _, t in rows], field) for *_, patterned in spans)


def test_odd_rows(spark, documents):
    field = pii.fit(documents)
    got = pii.personal_data(documents, field)
    assert got.count() == documents.count() and got.filter("size(spans) > 0").isEmpty()
    clash = spark.createDataFrame([(1, "m@h.org and m@h", "x", 2)], "doc_id long, text string, spans string, base int")
    assert pii.personal_data(clash, field).first().spans[0][:3] == ("email", 0, 7)
    assert pii.personal_data(clash.limit(0), pii.fit(clash.limit(0))).count() == 0


def test_counts_and_places_of_a_whole_table(spark, documents, tmp_path):
    # Made-up personal data in a table with nulls, empty texts and repeated rows.
    more = spark.createDataFrame([(500, "é m@h.org 1.2.3.4, 4111 1111 1111 1111, +49 30 1234567, n@h.org")], "doc_id long, text string")
    documents.select("doc_id", "text").unionByName(more).write.parquet(f"{tmp_path}/documents.parquet")
    got = pii.document_personal_data(spark, str(tmp_path)).collect()
    assert len(got) == documents.count() + 1
    row = next(r for r in got if r.doc_id == 500)
    listed = "email:2:9,email:56:63,ip:10:17,card:19:38,phone:40:54"
    assert tuple(row)[1:] == (2, 1, 1, 1, sha256(listed.encode()).hexdigest(), listed)
    assert {tuple(r)[1:] for r in got if r.doc_id != 500} == {(0, 0, 0, 0, sha256(b"").hexdigest(), "")}
