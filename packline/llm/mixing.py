"""Document rates that bring a corpus to target shares of its domains.

A classifier learnt from labelled texts says how much of each document belongs
to each domain, so a document of two languages counts for both. Each document
then gets a rate, the number of times it is expected to be used. The rates are
the least-squares fit of the expected tokens of all domains to their targets,
with a weak pull towards 1, found by projected gradient steps. The gradient at
a document depends on its memberships alone, so each step needs only one small
sum over the corpus, grouped by membership.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, map_column, materialize, read
from packline.llm.quality import BUCKETS, ngram_buckets
from packline.llm.toxicity import labelled_sample
from packline.llm.wordhash import SPACED, words_of

# Shares of the corpus's tokens that the domains (languages) should have.
TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
# Labelled texts of each domain that the classifier learns from, about.
SAMPLE = 2000
# N-grams that are classified together; a document's membership is their mean.
STRETCH = 64
# Memberships are rounded to this part.
PART = 32
PULL = 0.0001
STEPS = 200
CLOSE = 1e-5


class Classifier(NamedTuple):
    domains: list[str]
    weights: np.ndarray  # log share of each n-gram bucket in each domain


def fit_classifier(labelled: DataFrame, domain: str) -> Classifier:
    """Learns n-gram shares of each value of ``domain`` from ``text``; the caller bounds the rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(batch.column("text").to_pylist(), batch.column(domain).to_pylist(), strict=True):
                counts = total.setdefault(name, np.zeros(BUCKETS, np.int64))
                counts += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        for name, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(some), pa.string()), some, counts[some]], ["domain", "bucket", "n"])

    counted = labelled.select("text", F.col(domain).cast("string")).mapInArrow(task, "domain string, bucket long, n long")
    rows = counted.groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = rows.column("domain").to_pylist()
    domains = sorted(set(names))
    counts = np.full((BUCKETS, len(domains)), 0.5)
    counts[rows.column("bucket").to_numpy(), [domains.index(name) for name in names]] += rows.column("n").to_numpy()
    return Classifier(domains, np.log(counts / counts.sum(axis=0)))


def memberships(text: str | None, classifier: Classifier) -> list[int]:
    """How much of the text belongs to each domain, in parts of ``PART``; an empty one belongs to all alike."""
    found = ngram_buckets(text)
    n = len(classifier.domains)
    if len(found):
        sums = np.add.reduceat(classifier.weights[found], np.arange(0, len(found), STRETCH), axis=0)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        shares = (odds / odds.sum(axis=1, keepdims=True)).mean(axis=0)
    else:
        shares = np.full(n, 1 / n)
    parts = np.floor(shares * PART).astype(int)
    parts[np.argsort(parts - shares * PART, kind="stable")[: PART - parts.sum()]] += 1
    return parts.tolist()


def with_memberships(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Adds ``n_tokens`` (words) and ``memberships``; columns of these names are replaced."""

    def task(texts: pa.Array) -> pa.Array:
        tokens = np.concatenate([np.zeros(0, np.int64), *(np.diff(words.bounds) for words in words_of(texts, SPACED))])
        parts = [memberships(text.as_py(), classifier) for text in texts]
        return pa.StructArray.from_arrays([pa.array(tokens), pa.array(parts, pa.list_(pa.int64()))], ["n_tokens", "memberships"])

    found = documents.drop("n_tokens", "memberships").withColumn("found", map_column("text", task, "struct<n_tokens: bigint, memberships: array<bigint>>"))
    return found.select(*(c for c in found.columns if c != "found"), "found.*")


class Steps(NamedTuple):
    """The steps taken so far; a document's rate follows from them and its memberships."""

    misses: list[np.ndarray]  # by how much each domain was off
    least: float

    def rates(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rates after the last step, and the point at which the next one measures the misses."""
        rate = ahead = np.ones(len(parts))
        for k, miss in enumerate(self.misses):
            moved = np.maximum(self.least, ahead - (parts @ miss / PART + PULL * (ahead - 1)) / (1 + PULL))
            ahead = moved + k / (k + 3) * (moved - rate)
            rate = moved
        return rate, ahead


def fit_rates(member: DataFrame, domains: list[str], targets: dict[str, float], least: float = 0.0) -> Steps:
    """Fits rates of at least ``least`` to ``targets``, from ``n_tokens`` and ``memberships``.

    The targets' sum is the corpus's own number of tokens, or as many more as
    it takes to reach all shares with rates of at least ``least``. Domains
    without a target share what the others leave; domains without documents
    are left out.
    """
    groups = materialize(member.groupBy("memberships").agg(F.sum("n_tokens").cast("double").alias("tokens")).filter("tokens > 0").coalesce(4))

    def expected(steps: Steps) -> np.ndarray:
        def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            parts = np.array(batch.column("memberships").to_pylist())
            sums = (batch.column("tokens").to_numpy() * steps.rates(parts)[1]) @ parts / PART
            yield pa.record_batch([np.arange(len(sums)), sums], ["domain", "tokens"])

        total = np.zeros(len(domains))
        for row in map_batches(groups, task, "domain long, tokens double").collect():
            total[row["domain"]] += row["tokens"]
        return total

    steps = Steps([], least)
    held = expected(steps)
    if not held.sum():
        return steps
    shares = np.array([targets.get(name, np.nan) for name in domains])
    rest = np.isnan(shares)
    shares[rest] = max(0.0, 1 - np.nansum(shares)) * (held[rest] / max(held[rest].sum(), 1))
    shares = np.where(held > 0, shares, 0)
    wanted = shares / shares.sum() if shares.sum() else held / held.sum()
    here = held / held.sum()
    wanted = wanted * max(1.0, least * (here[wanted > 0] / wanted[wanted > 0]).max())
    for _ in range(STEPS):
        miss = expected(steps) / held.sum() - wanted
        steps.misses.append(miss)
        if len(steps.misses) > 1 and np.abs(miss - steps.misses[-2]).max() < CLOSE:
            break
    return steps


def classifier_of(labelled: DataFrame, domain: str) -> Classifier:
    """Like ``fit_classifier``; without labelled texts there is one domain for all."""
    classifier = fit_classifier(labelled, domain)
    return classifier if classifier.domains else Classifier(["all"], np.zeros((BUCKETS, 1)))


def with_rates(member: DataFrame, domains: list[str], targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Adds ``rate`` and ``copies`` to what ``with_memberships`` returned; columns of these names are replaced.

    ``copies`` is the rate rounded up or down by a hash of the document's id
    and size, so that its mean is the rate. An empty table stays empty. Null
    and empty texts have no tokens and belong to all domains alike.
    """
    steps = fit_rates(member.select("n_tokens", "memberships"), domains, targets, least)

    def task(parts: pa.Array) -> pa.Array:
        return pa.array(steps.rates(np.array(parts.to_pylist()).reshape(-1, len(domains)))[0])

    rated = member.drop("copies").withColumn("rate", map_column("memberships", task, "double"))
    draw = F.xxhash64(F.lit("copies"), "doc_id", "n_tokens", "memberships") / 2.0**64 + 0.5
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("int"))


def mixed_documents(documents: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents repeated so that their languages come to ``targets``, each at least once; same columns."""
    classifier = classifier_of(labelled_sample(documents, documents, "lang", SAMPLE), "lang")
    # The input's own columns travel in one, so that none is replaced.
    whole = documents.select("doc_id", F.col("text"), F.struct(*(c for c in documents.columns if c != "text")).alias("document"))
    rated = with_rates(with_memberships(whole, classifier), classifier.domains, targets, least=1.0)
    again = rated.withColumn("again", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return again.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships and rates of the whole ``documents`` table for ``TARGETS``."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    classifier = classifier_of(labelled_sample(documents, documents, "lang", SAMPLE), "lang")
    member = materialize(with_memberships(documents.select("doc_id", "text"), classifier).drop("text"))
    shares = [(F.col("memberships")[i] / PART).alias(f"share_{name}") for i, name in enumerate(classifier.domains)]
    return with_rates(member, classifier.domains, TARGETS).select("doc_id", "n_tokens", *shares, "rate", "copies")
