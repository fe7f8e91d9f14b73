"""A hierarchical Pitman-Yor language model of words, and its text scores.

Every word of the training texts has a restaurant for the words that follow it,
and all of these share a parent, whose own parent takes all words as equally
likely. A text begins after an end. A word that training never saw is one more
word of the parent's.

Spark counts all pairs of neighbouring words. Frequent words, whose number is
bounded by their share of the corpus, are known to every task; other words meet
their pairs in one part of the pair table:

- pairs of two frequent words are dealt by the pair,
- pairs after a rare word by that word, which has its whole restaurant there,
- pairs that end with a rare word by that word, whose place in the parent is there.

A pair of two rare words is in both of the last. Its probability is a factor
from each; where training saw the pair, the parent's share of it, less than a
millionth, is left out.

Each Gibbs sweep seats the customers of all parts at once by the
Chinese-restaurant rule, given the tables of the sweep before; the sums of
tables by word and by context then seat the parent. Predictive probabilities are
averaged over the last sweeps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import Shared, map_batches, materialize, read
from packline.llm.storage import new_folder
from packline.llm.wordhash import CHUNK_BYTES, SPACED, Words, mix, words_of

# Words, and pairs, with at least this share of all tokens are known to every task; there are at most 1,000,000.
KNOWN_SHARE = 1e-6
# Training tokens for each part of the pair table, about.
PART_TOKENS = 1 << 21
# The pairs of so many pieces of text are found one after the other, which takes less memory, and sent together, which takes less room.
PIECES = 8
# Pairs whose probabilities a task works out at a time.
SLICE = 1 << 17
BURN_IN, SWEEPS = 3, 3
SEED = 11
TOP_DISCOUNT = 0.5
END = np.uint64(0)

# A pair's code has the word that it is dealt by in the upper bits and the other one in the lower.
LOW = np.uint64(21)
# In the lower bits, marks a piece of a rare word's hash; without it they are a frequent word's place.
RARE = np.uint64(1 << 20)
OTHER = np.uint64((1 << 21) - 1)
FREQUENT, AFTER_RARE, RARE_WORD = range(3)


class Vocabulary(NamedTuple):
    known: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    tokens: int  # in training
    types: int
    parts: int  # of each kind of pairs


class State(NamedTuple):
    """What one sweep leaves for the next one and for predictions."""

    strength: float
    top_strength: float
    word: np.ndarray  # the parent's probability of each frequent word
    tables: np.ndarray  # in the restaurant of each frequent word
    new: float  # the parent's customers that a word has without any, so to say
    total: float  # the parent's customers and strength


class Sweep(NamedTuple):
    """What it takes to seat the customers of a sweep again, which is cheaper than to store their tables."""

    before: State
    seed: int
    after: State


class Model(NamedTuple):
    vocabulary: Vocabulary
    pairs: DataFrame  # ``part``, packed ``codes`` and counts ``n`` of all pairs
    discount: float
    sweeps: list[Sweep]
    frequent: np.ndarray  # sorted codes of the pairs that every task knows
    frequent_scores: np.ndarray


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with an end after each text, and each text's bounds."""
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def pack(values: np.ndarray) -> bytes:
    """The values' lowest bytes together, then their second ones and so on, as many as the largest value takes; that number stands first.

    Sorted values compress well so, and small ones take little memory before they are compressed.
    """
    values = values.astype(np.uint64)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The values of all rows of packed ones."""
    packed = [np.frombuffer(x.as_buffer(), np.uint8) for x in data if len(x.as_buffer())]
    rows = [x[1:].reshape(int(x[0]), -1).T for x in packed]
    values, at = np.zeros((sum(map(len, rows)), 8), np.uint8), 0
    for row in rows:
        values[at : at + len(row), : row.shape[1]] = row
        at += len(row)
    return values.view(np.uint64).ravel()


def stretches(parts: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the runs of equal values."""
    edges = (np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist()
    return list(zip([0, *edges], [*edges, len(parts)], strict=True)) if len(parts) else []


def coded(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it: part, code and the token's index, ordered by part and code; and the tokens' places."""
    place = np.minimum(np.searchsorted(vocabulary.known, tokens), len(vocabulary.known) - 1)
    frequent = vocabulary.known[place] == tokens
    own = np.where(frequent, place.astype(np.uint64), RARE | (tokens & (RARE - np.uint64(1))))
    # What stands before a text's first token is the end of another text.
    before, after_frequent, previous = np.roll(tokens, 1), np.roll(frequent, 1), np.roll(own, 1)
    kinds = [np.flatnonzero(frequent & after_frequent), np.flatnonzero(~after_frequent), np.flatnonzero(~frequent)]
    codes = [
        (previous[kinds[0]] << LOW) | own[kinds[0]],
        (before[kinds[1]] >> LOW << LOW) | own[kinds[1]],
        (tokens[kinds[2]] >> LOW << LOW) | previous[kinds[2]],
    ]
    parts = np.uint64(vocabulary.parts)
    dealt = [mix(codes[0]) % parts, (codes[1] >> LOW) % parts + parts, (codes[2] >> LOW) % parts + parts + parts]
    part, code, index = np.concatenate(dealt).astype(np.int32), np.concatenate(codes), np.concatenate(kinds)
    order = np.lexsort((code, part))
    return part[order], code[order], index[order], own


def pieces_of(texts: pa.Array) -> Iterator[tuple[Words, ...]]:
    """The words of ``texts`` in ``PIECES`` pieces at a time."""
    words = words_of(texts, SPACED, CHUNK_BYTES // PIECES)
    while pieces := tuple(islice(words, PIECES)):
        yield pieces


def joined(pieces: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The pieces' columns, of which the first two are part and code, ordered by these."""
    columns = [np.concatenate(x) for x in zip(*pieces, strict=True)]
    pieces.clear()
    order = np.lexsort((columns[1], columns[0]))
    return [x[order] for x in columns]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all of ``text``, ends included."""

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = [np.unique(tokens_of(words)[0], return_counts=True) for words in words_of(batch.column("text"), SPACED)]
        found, n = summed(*(np.concatenate(x) for x in zip(*counts, strict=True)))
        yield pa.record_batch([found.view(np.int64), n], ["word", "n"])

    return map_batches(texts.select("text"), task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(texts: DataFrame, known_share: float) -> Vocabulary:
    """The frequent words of the texts."""
    counts = materialize(word_counts(texts))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.filter(F.col("n") >= max(1, tokens * known_share)).toArrow()
    known, n = rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    if not len(known):  # a word that no text holds keeps look-ups simple
        known, n = np.array([~END]), np.zeros(1, np.int64)
    order = np.argsort(known)
    return Vocabulary(known[order], n[order], tokens, types, max(1, tokens // PART_TOKENS))


def summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal codes once, in order, with their summed numbers."""
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], n[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(n, first) if len(first) else n


def pair_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All pairs of neighbouring tokens: a row for each part, with its sorted codes and their counts."""
    shared = Shared(texts.sparkSession, vocabulary)

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for pieces in pieces_of(batch.column("text")):
            part, code = joined([coded(tokens_of(words)[0], shared.value)[:2] for words in pieces])
            first = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (part[1:] != part[:-1])))
            part, code, n = part[first], code[first], np.diff(np.append(first, len(part)))
            cuts = stretches(part)
            yield pa.record_batch([part[[a for a, _ in cuts]], [pack(code[a:b]) for a, b in cuts], [pack(n[a:b]) for a, b in cuts]], ["part", "codes", "n"])

    def merge(table: pa.Table) -> pa.Table:
        codes, n = summed(unpack(table.column("codes")), unpack(table.column("n")))
        return pa.table({"part": table.column("part")[:1], "codes": [pack(codes)], "n": [pack(n)], "once": [int((n == 1).sum())], "twice": [int((n == 2).sum())]})

    blocks = map_batches(texts.select("text"), task, "part int, codes binary, n binary")
    return blocks.groupBy("part").applyInArrow(merge, "part int, codes binary, n binary, once long, twice long")


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seats ``counts`` customers of each dish and gives the number of tables.

    ``pull`` is the weight of a new table against the customers seated so far.
    The first customer opens a table; from the sixteenth on, an eighth more
    arrive at a time.
    """
    all_tables = (counts > 0).astype(np.int64)
    order = np.flatnonzero((counts > 1) & (pull > 0))
    order = order[np.argsort(-counts[order], kind="stable")]
    counts, pull, tables, seated = counts[order], pull[order], np.ones(len(order), np.int64), 1
    while len(counts) and seated < counts[0]:
        active = np.searchsorted(-counts, -seated)
        come = np.minimum(max(1, seated // 8), counts[:active] - seated)
        chance = pull[:active] / (seated - discount * tables[:active] + pull[:active])
        tables[:active] += rng.binomial(come, chance) if seated >= 16 else rng.random(active) < chance
        seated += max(1, seated // 8)
    all_tables[order] = tables
    return all_tables


def concentration(old: float, discount: float, customers: np.ndarray, tables: np.ndarray, rng: np.random.Generator) -> float:
    """Samples the concentration that some restaurants share, under a Gamma(1, 1/1000) prior."""
    used = customers > 1
    opened = old / discount * np.log((old + discount * tables[used]) / (old + discount))
    return float(rng.gamma(1 + opened.sum(), 1 / (0.001 - np.log(rng.beta(old + 1, customers[used] - 1)).sum())))


class Seated(NamedTuple):
    """The customers of one part at their tables."""

    tables: np.ndarray  # of each pair
    owners: np.ndarray  # sorted upper bits of the codes: rare words
    customers: np.ndarray  # of each owner
    owned: np.ndarray  # tables of each owner
    top_tables: np.ndarray  # of each owner in the parent


def seat_part(kind: int, codes: np.ndarray, n: np.ndarray, discount: float, state: State, rng: np.random.Generator) -> Seated:
    """Seats the customers of a part's pairs, given the sweep before."""
    other, none = codes & OTHER, np.zeros(0)
    if kind == FREQUENT:
        pull = (state.strength + discount * state.tables[codes >> LOW]) * state.word[other]
        return Seated(seat(n, pull, discount, rng), none, none, none, none)
    owners, first, which = np.unique(codes >> LOW, return_index=True, return_inverse=True)
    if not len(owners):
        return Seated(np.zeros(0, np.int64), owners, none, none, none)
    owned, frequent = np.diff(np.append(first, len(codes))), other < RARE
    place = np.where(frequent, other, 0).astype(np.int64)
    if kind == AFTER_RARE:
        pull = (state.strength + discount * owned[which]) * state.word[place]
    else:
        top = seat(owned, np.full(len(owned), state.new), TOP_DISCOUNT, rng)
        word = (owned - TOP_DISCOUNT * top + state.new) / state.total
        pull = (state.strength + discount * state.tables[place]) * word[which]
    tables = seat(n, np.where(frequent, pull, 0), discount, rng)
    owned = np.add.reduceat(tables, first)
    return Seated(tables, owners, np.add.reduceat(n, first), owned, seat(owned, np.full(len(owned), state.new), TOP_DISCOUNT, rng))


def sweep(pairs: DataFrame, vocabulary: Vocabulary, discount: float, state: State, seed: int) -> State:
    """Seats all customers anew, then those of the parent."""
    size = len(vocabulary.known)
    shared = Shared(pairs.sparkSession, state)
    parts = vocabulary.parts

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # Tables by word, tables by context, and those of all rare words, here and in the parent.
        total = np.zeros(2 * size + 2, np.int64)
        for i, part in enumerate(batch.column("part").to_pylist()):
            codes, n = unpack(batch.column("codes")[i : i + 1]), unpack(batch.column("n")[i : i + 1]).astype(np.int64)
            found = seat_part(part // parts, codes, n, discount, shared.value, np.random.default_rng((seed, part)))
            other = (codes & OTHER).astype(np.int64)
            frequent = other < int(RARE)
            sums = np.bincount(other[frequent], found.tables[frequent], size).astype(np.int64)
            if part // parts == RARE_WORD:
                total[size:-2] += sums
                total[-2:] += np.array([found.owned.sum(), found.top_tables.sum()], np.int64)
            else:
                total[:size] += sums
            if part // parts == FREQUENT:
                total[size:-2] += np.bincount((codes >> LOW).astype(np.int64), found.tables, size).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some]], ["at", "n"])

    rows = map_batches(pairs.select("part", "codes", "n"), task, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * size + 2, np.int64)
    total[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    sent, tables, (rare, rare_top) = total[:size], total[size:-2], total[-2:]
    rng = np.random.default_rng(seed)
    top = seat(sent, np.full(size, state.new), TOP_DISCOUNT, rng)
    customers, top_tables = sent.sum() + rare, top.sum() + rare_top
    strength = concentration(state.strength, discount, vocabulary.counts, tables, rng)
    top_strength = concentration(state.top_strength, TOP_DISCOUNT, np.array([customers]), np.array([top_tables]), rng)
    new = (top_strength + TOP_DISCOUNT * top_tables) / (vocabulary.types + 1)
    return State(strength, top_strength, (sent - TOP_DISCOUNT * top + new) / (top_strength + customers), tables, new, top_strength + customers)


def look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, 0 for unknown ones; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)


def chances(kind: int, asked: np.ndarray, codes: np.ndarray, left: np.ndarray, found: Seated, state: State, model: Model) -> np.ndarray:
    """The probability of each asked pair after one sweep, which has ``left`` customers of each pair beyond the discounts."""
    counts, discount, other = model.vocabulary.counts, model.discount, asked & OTHER
    frequent, own = other < RARE, look_up(codes, left, asked)
    place = np.where(frequent, other, 0).astype(np.int64)
    if kind == FREQUENT:
        context = (asked >> LOW).astype(np.int64)
        return (own + (state.strength + discount * state.tables[context]) * state.word[place]) / (state.strength + counts[context])
    owned = look_up(found.owners, found.owned, asked >> LOW)
    if kind == AFTER_RARE:
        back = state.strength + discount * owned
        customers = look_up(found.owners, found.customers, asked >> LOW)
        return np.where(frequent, own + back * state.word[place], np.where(own > 0, own, back)) / (state.strength + customers)
    word = (owned - TOP_DISCOUNT * look_up(found.owners, found.top_tables, asked >> LOW) + state.new) / state.total
    whole = (own + (state.strength + discount * state.tables[place]) * word) / (state.strength + counts[place])
    return np.where(frequent, whole, np.where(own > 0, 1.0, word))


def predict(kind: int, asked: np.ndarray, codes: np.ndarray, n: np.ndarray, model: Model, part: int) -> np.ndarray:
    """For each asked pair, log10 of its probability.

    ``codes`` and ``n`` are all pairs of the ``part``. Of a pair of rare words,
    each of its two parts gives one factor.
    """
    total = np.zeros(len(asked))
    for before, seed, state in model.sweeps:
        found = seat_part(kind, codes, n, model.discount, before, np.random.default_rng((seed, part)))
        left = n - model.discount * found.tables
        for a in range(0, len(asked), SLICE):
            total[a : a + SLICE] += chances(kind, asked[a : a + SLICE], codes, left, found, state, model)
    return np.log10(total / len(model.sweeps))


def fit(texts: DataFrame, known_share: float = KNOWN_SHARE) -> Model:
    """Learns a model from all of ``text``; null and empty texts are an end each."""
    spark = texts.sparkSession
    vocabulary = vocabulary_of(texts, known_share)
    folder = f"{new_folder(spark, 'pairs')}/counts"
    pair_counts(texts, vocabulary).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    once, twice = pairs.filter(F.col("part") < 2 * vocabulary.parts).agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    discount = min(max(once / (once + 2 * twice + 1), 0.05), 0.95)
    size = vocabulary.tokens + vocabulary.types + 1
    state, sweeps = State(100.0, 100.0, (vocabulary.counts + 1) / size, vocabulary.counts / 2, 1.0, size), []
    for seed in range(SEED, SEED + BURN_IN + SWEEPS):
        sweeps.append(Sweep(state, seed, sweep(pairs, vocabulary, discount, state, seed)))
        state = sweeps[-1].after
    model = Model(vocabulary, pairs, discount, sweeps[BURN_IN:], np.zeros(0, np.uint64), np.zeros(0))
    shared = Shared(spark, model._replace(pairs=None))
    least = max(2, vocabulary.tokens * known_share)

    def often(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(batch.column("part").to_pylist()):
            codes, n = unpack(batch.column("codes")[i : i + 1]), unpack(batch.column("n")[i : i + 1]).astype(np.int64)
            found = codes[n >= least]
            yield pa.record_batch([found.view(np.int64), predict(FREQUENT, found, codes, n, shared.value, part)], ["code", "score"])

    rows = map_batches(pairs.filter(F.col("part") < vocabulary.parts).select("part", "codes", "n"), often, "code long, score double").toArrow()
    codes = rows.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return model._replace(frequent=codes[order], frequent_scores=rows.column("score").to_numpy()[order])


def by_row(rows: np.ndarray, sums: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's key once, with its summed columns."""
    found, which = np.unique(rows, return_inverse=True)
    return found, np.array([np.bincount(which, x, len(found)) for x in sums])


SUMS = ["n_tokens", "n_known", "base_score", "score"]


def text_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Scores each row of ``documents``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability under add-one smoothed
    word frequencies) and ``score`` (the same under the model). Null and empty
    texts are an end alone. Perplexity is ``10 ** (-score / n_tokens)``. Other
    columns are not read.

    Pairs that every task knows are scored where the text is; the others go to
    their part of the pair table, and each text's sums come back.
    """
    shared = Shared(documents.sparkSession, model._replace(pairs=None))
    parts, buckets, norm = model.vocabulary.parts, model.vocabulary.parts, float(np.log10(model.vocabulary.tokens + model.vocabulary.types + 1))

    def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        held = shared.value
        rows = batch.column("row").to_numpy()
        for pieces in pieces_of(batch.column("text")):
            some, left, first = [], [], pieces[0].first
            for words in pieces:
                tokens, bounds = tokens_of(words)
                part, code, index, place = coded(tokens, held.vocabulary)
                text = np.searchsorted(bounds, index, "right") - 1
                done = np.zeros(len(code), bool)
                if len(held.frequent):
                    at = np.minimum(np.searchsorted(held.frequent, code), len(held.frequent) - 1)
                    done = (part < parts) & (held.frequent[at] == code)
                score = np.bincount(text[done], held.frequent_scores[at[done]], len(bounds) - 1) if done.any() else np.zeros(len(bounds) - 1)
                known = place < RARE
                base = np.where(known, np.log10(held.vocabulary.counts[np.where(known, place, 0).astype(np.int64)] + 1) - norm, 0)
                sums = np.array([np.diff(bounds), np.add.reduceat(known.astype(float), bounds[:-1]), np.add.reduceat(base, bounds[:-1]), score], float)
                own = rows[words.first : words.first + len(score)]
                some.append((int(own[0] % (3 * parts)), b"", b"", own.tobytes(), sums.tobytes()))
                left.append((part[~done], code[~done], (text[~done] + words.first - first).astype(np.int32)))
            part, code, text = joined(left)
            for a, b in stretches(part):
                present, at = np.unique(text[a:b], return_inverse=True)
                some.append((int(part[a]), pack(code[a:b]), pack(at), rows[first + present].tobytes(), b""))
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*some, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)], ["part", "codes", "at", "rows", "sums"])

    def answer(pairs: pa.Table, asked: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            rows, sums, texts, codes = [np.zeros(0, np.int64)], [np.zeros((4, 0))], [np.zeros(0, np.int64)], unpack(asked.column("codes"))
            for own, done, at in zip(asked.column("rows"), asked.column("sums"), asked.column("at"), strict=True):
                own = np.frombuffer(own.as_buffer(), np.int64)
                if len(done.as_buffer()):
                    rows.append(own)
                    sums.append(np.frombuffer(done.as_buffer()).reshape(4, -1))
                else:
                    texts.append(own[unpack([at]).astype(np.int64)])
            more = [np.zeros(len(codes))] * 4
            if len(codes):
                part = asked.column("part")[0].as_py()
                known, n = unpack(pairs.column("codes")), unpack(pairs.column("n")).astype(np.int64)
                more[3] = predict(part // parts, codes, known, n, shared.value, part)
                if part // parts == RARE_WORD:
                    held = look_up(*summed(known >> LOW, n), codes >> LOW)
                    more[1], more[2] = held > 0, np.log10(held + 1) - norm
            # One column at a time, as these are long.
            found, whole = by_row(np.concatenate([*rows, *texts]), map(np.append, np.concatenate(sums, axis=1), more))
            order = np.argsort(found % buckets, kind="stable")
            found, whole = found[order], whole[:, order]
            cuts = stretches(found % buckets)
            columns = [found, *whole[:2].astype(np.uint64), *whole[2:].view(np.uint64)]
            return pa.table([pa.array([int(found[a] % buckets) for a, _ in cuts], pa.int32()), *(pa.array([pack(x[a:b]) for a, b in cuts], pa.binary()) for x in columns)], ["bucket", "rows", *SUMS])

    def total(answers: pa.Table) -> pa.Table:
        sums = [unpack(answers.column(x)) for x in SUMS]
        found, whole = by_row(unpack(answers.column("rows")).view(np.int64), [*sums[:2], *(x.view(np.float64) for x in sums[2:])])
        return pa.table([found, *(x.astype(np.int64) for x in whole[:2]), *whole[2:]], ["row", *SUMS])

    row = F.xxhash64("doc_id", "text").alias("row")
    asked = map_batches(documents.select(row, "text"), ask, "part int, codes binary, at binary, rows binary, sums binary")
    answers = model.pairs.select("part", "codes", "n").groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, f"bucket int, rows binary, {' binary, '.join(SUMS)} binary")
    sums = answers.groupBy("bucket").applyInArrow(total, "row long, n_tokens long, n_known long, base_score double, score double")
    # Repeated rows have added up and are parted again.
    ids = documents.select(row, F.col("doc_id").cast("long"), F.lit(1).alias("copies"))
    whole = ids.unionByName(sums, allowMissingColumns=True).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("copies").cast("int").alias("copies"), *(F.sum(x).alias(x) for x in SUMS))
    each = [(F.col(x) / F.col("copies")).cast("long" if x.startswith("n_") else "double").alias(x) for x in SUMS]
    return whole.select("doc_id", *each, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole ``documents`` table with a model of six sevenths of it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = fit(documents.filter(~held_out))
    return text_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
