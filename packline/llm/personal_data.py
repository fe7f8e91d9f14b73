"""Personal data in texts: plain patterns, and a skip-chain conditional random field that carries them further.

Patterns find e-mail and network addresses, card and phone numbers as they are
usually written. The same data often comes back in a form that no pattern
knows: a phone number without its country code, a card number with dots. The
random field labels every number and every word with an at sign. Neighbouring
ones share a potential, and so do distant ones that are alike, by their last
digits or the name before the at sign; what the patterns found is fixed. Loopy
message passing then brings the labels of a document into line.

The field is learnt from what the patterns find in the whole corpus: weights of
a mention's form by logistic regression, and pair potentials from how often two
labels meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, read

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is none of them

# Mentions at most this many characters apart are neighbours.
NEAR = 30
# Mentions are alike if they end in the same digits.
LAST_DIGITS = 7
# Rounds of message passing, at most, and the change that ends it.
ROUNDS, SETTLED = 30, 1e-4
# Pairs of labels are counted as if each had been seen this often besides.
SMOOTHING = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_PART = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9]++(?:\)?[ .-]?\(?[0-9]++)*+")
_NO_DIGITS = {i: None for i in range(128) if not chr(i).isdigit()}
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]  # label, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the card check digit of the others."""
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _at_words(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Start, at sign, end of each word with an at sign, and whether it is an e-mail address."""
    start, at = 0, text.find("@")
    while at >= 0:
        before = text[start:at]
        local = len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        end = domain.end() if domain else at + 1
        address = domain is not None and local < len(before) and "." in domain[0]
        yield start + local, at, end, address
        start = end if address else at + 1
        at = text.find("@", at + 1)


def patterned(text: str) -> list[Span]:
    """What the plain patterns find: for each kind from left to right, without overlaps."""
    found = [(1, start, end) for start, _, end, address in _at_words(text) if address]
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = list(_PART.finditer(text, *run.span()))
            for four in (parts[i : i + 4] for i in range(0, len(parts) - 3, 4)):
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                    found.append((2, four[0].start(), four[3].end()))
    for kind, pattern, least, most in ((3, _CARD, 13, 19), (4, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() >= least:
                digits = match[0].translate(_NO_DIGITS)
                if least <= len(digits) <= most and (kind != 3 or passes_luhn(digits)):
                    found.append((kind, match.start(), match.end()))
    return found


class Mentions(NamedTuple):
    """Numbers and words with an at sign in some texts, with their links."""

    text: list[int]  # which text
    spans: list[Span]  # label 0 where no pattern matched
    forms: list[int]  # what the mention looks like, as bits
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


# Bits of a form: first one of the numbers of digits, then the signs in and around it.
_SIZES = (0, 1, 2, 3, 4, 6, 8, 12, 19)
_SIGNS = "@.-+( "
_FORM_BITS = len(_SIZES) + 2 + len(_SIGNS) + 3


def _form(text: str, start: int, end: int, digits: str) -> int:
    said = text[start:end]
    form = 1 << next((i for i, size in enumerate(_SIZES) if len(digits) <= size), len(_SIZES))
    bits = [13 <= len(digits) <= 19 and passes_luhn(digits), *(sign in said for sign in _SIGNS)]
    bits += [said.count(".") == 3, text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()]
    for i, bit in enumerate(bits, len(_SIZES) + 1):
        form |= bit << i
    return form


def mentions(texts: list[str | None]) -> Mentions:
    """All mentions of ``texts``; each is linked to the one before it if near, and to the last one alike."""
    found = Mentions([], [], [], [], [])
    for number, text in enumerate(texts):
        if not text or not ("@" in text or _PART.search(text)):
            continue
        taken = sorted({(start, end): label for label, start, end in reversed(patterned(text))}.items())
        rest = [(start, end) for start, _, end, address in _at_words(text) if not address] + [m.span() for m in _NUMBER.finditer(text)]
        spans, last = [], 0
        marks = iter([*taken, ((len(text), len(text)), 0)])
        (start, stop), label = next(marks)
        for a, b in sorted(rest):
            while stop <= a and label:
                spans.append((label, start, stop))
                last = max(last, stop)
                (start, stop), label = next(marks)
            a, b = max(a, last), min(b, start)
            b = a + len(text[a:b].rstrip(" .-("))
            if a < b:
                spans.append((0, a, b))
                last = b
        if label:
            spans += [(label, start, stop), *((label, *span) for span, label in marks if label)]
        seen: dict[str, int] = {}
        for label, a, b in spans:
            node, said = len(found.spans), text[a:b]
            digits = said.translate(_NO_DIGITS) if said.isascii() else "".join(_PART.findall(said))
            if found.text and found.text[-1] == number and a - found.spans[-1][2] <= NEAR:
                found.near.append((node - 1, node))
            key = said.split("@")[0].lower() + "@" if "@" in said else digits[-LAST_DIGITS:]
            if len(key) >= (LAST_DIGITS if "@" not in said else 3):
                if key in seen:
                    found.alike.append((seen[key], node))
                seen[key] = node
            found.text.append(number)
            found.spans.append((label, a, b))
            found.forms.append(_form(text, a, b, digits))
    return found


class Field(NamedTuple):
    """Log potentials of the random field."""

    form: np.ndarray  # for each bit of a form and each label
    near: np.ndarray  # for two labels
    alike: np.ndarray


def _bits(forms: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(forms)), (forms[:, None] >> np.arange(_FORM_BITS)) & 1])


def _regression(forms: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression of labels on bits, one row of data for each form and label."""
    x, share = _bits(forms), counts / max(counts.sum(), 1)
    # Frequent forms would drown rare ones, which are what the weights are for.
    share = np.sqrt(share) / max(np.sqrt(share).sum(), 1e-9)
    weights, speed = np.zeros((x.shape[1], LABELS)), np.zeros((x.shape[1], LABELS))
    target = np.eye(LABELS)[labels]
    for _ in range(steps):
        scores = x @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed + x.T @ (share[:, None] * (target - chance)) - 1e-4 * weights
        weights = weights + speed
    return weights


def fit(documents: DataFrame) -> Field:
    """Learns the field from what the patterns find in all ``documents``.

    Tasks count forms by label and pairs of labels, whose numbers don't depend
    on the size of the corpus. Without any mention all potentials are 0.
    """

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = mentions(batch.column("text").to_pylist())
        labels = [span[0] for span in found.spans]
        counts = Counter(("form", form, label) for form, label in zip(found.forms, labels, strict=True))
        for name in ("near", "alike"):
            counts.update((name, labels[a], labels[b]) for a, b in getattr(found, name))
        if counts:
            what, a, b = zip(*counts, strict=True)
            yield pa.record_batch([pa.array(what), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(counts.values(), pa.int64())], ["what", "a", "b", "n"])

    rows = map_batches(documents.select("text"), count, "what string, a long, b long, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).orderBy("what", "a", "b").collect()
    forms = np.array([(row["a"], row["b"], row["n"]) for row in rows if row["what"] == "form"], np.int64).reshape(-1, 3)

    def pairs(what: str) -> np.ndarray:
        seen = np.full((LABELS, LABELS), SMOOTHING)
        for row in rows:
            if row["what"] == what:
                seen[row["a"], row["b"]] += row["n"] / 2
                seen[row["b"], row["a"]] += row["n"] / 2
        alone = seen.sum(1)
        return np.log(seen * seen.sum() / np.outer(alone, alone))

    return Field(_regression(*forms.T), pairs("near"), pairs("alike"))


def _log_sum(values: np.ndarray) -> np.ndarray:
    top = values.max(1, keepdims=True)
    return top + np.log(np.exp(values - top).sum(1, keepdims=True))


def marginals(own: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The chance of each label at each node, by loopy message passing.

    ``own`` holds log potentials of nodes, ``links`` pairs of nodes with their
    common, symmetric log potential. Exact where links form no circle.
    """
    ends = np.concatenate([np.zeros((0, 2), np.int64), *(pairs.reshape(-1, 2) for pairs, _ in links)])
    potential = np.concatenate([np.zeros((0, LABELS, LABELS)), *(np.broadcast_to(p, (len(pairs), LABELS, LABELS)) for pairs, p in links)])
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    potential = np.concatenate([potential, potential])
    back = np.concatenate([np.arange(len(ends)) + len(ends), np.arange(len(ends))])
    messages = np.zeros((len(source), LABELS))

    def beliefs() -> np.ndarray:
        return own + np.column_stack([np.bincount(target, messages[:, k], len(own)) for k in range(LABELS)])

    for _ in range(ROUNDS if len(source) else 0):
        outgoing = beliefs()[source] - messages[back]
        new = np.column_stack([_log_sum(outgoing + potential[:, :, k])[:, 0] for k in range(LABELS)])
        new -= _log_sum(new)
        change, messages = np.abs(np.exp(new) - np.exp(messages)).max(), new
        if change < SETTLED:
            break
    final = beliefs()
    return np.exp(final - _log_sum(final))


def labelled(texts: list[str | None], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """The spans of each text as label, start, end and whether a pattern found it; by label, then start."""
    spans = [[(*span, True) for span in patterned(text or "")] for text in texts]
    found = mentions(texts)
    if found.spans:
        labels = np.array([span[0] for span in found.spans])
        own = _bits(np.array(found.forms, np.int64)) @ field.form
        fixed = labels > 0
        own[fixed] = np.where(np.eye(LABELS, dtype=bool)[labels[fixed]], 0.0, -50.0)
        links = [(np.array(pairs, np.int64), potential) for pairs, potential in ((found.near, field.near), (found.alike, field.alike))]
        chance = marginals(own, links)
        for node in np.flatnonzero(~fixed & (chance[:, 1:].max(1) > 0.5)).tolist():
            _, start, end = found.spans[node]
            spans[found.text[node]].append((int(chance[node, 1:].argmax()) + 1, start, end, False))
    return [sorted(of_text) for of_text in spans]


def personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """The personal data in each row of ``documents``: ``doc_id`` and ``spans``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``patterned``, false for those that only the random field gives. Null and
    empty texts have none. Repeated rows are each searched; other columns are
    not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("patterned", pa.bool_())])

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [[{"kind": KINDS[label - 1], "start": a, "end": b, "patterned": p} for label, a, b, p in spans] for spans in labelled(batch.column("text").to_pylist(), field)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind string, start long, end long, patterned boolean>>"
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), task, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data(documents, fit(documents)).withColumn("base", F.filter("spans", lambda s: s["patterned"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
