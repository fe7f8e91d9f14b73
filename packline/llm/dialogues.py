"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Rows may be kept, given another role, deleted, or
joined by empty turns; blank rows and repeats must go, and a kept row that
breaks off costs extra. The cheapest edits of a conversation follow from a
Viterbi search over four states, run from its end to its beginning.

Conversations are cut into chunks, the partitions of the table sorted by
conversation and turn, so that a long one is worked on by many tasks. A chunk
whose last conversation goes on in the next one starts from a guessed vector of
costs. Fix-up passes then start from what the next chunk found, and stop as soon
as the vectors differ from the earlier ones by a constant only: all rows before
get the same edits. Vectors are kept with their least entry at 0 for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.llm.frames import materialize

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3  # what a row that breaks off costs unless it is deleted
BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"  # of system, user and assistant

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)  # the state after the one user or assistant turn that may follow
_ROLES = (None, "system", "user", "assistant")  # of the turn that leads to a state
_END = ("", "II", "I", "")  # insertions that complete a conversation
_CLOSED = tuple(COSTS["I"] * len(edits) for edits in _END)

# Rows that a task hands on at a time.
BATCH = 10_000
_STEPS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))

Costs = tuple[int, int, int, int]


@cache
def _choices(code: int, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """What may happen to a row in ``state``, without insertions: cost to the end, and the next state, by edit."""
    initial, fault = divmod(code, len(FAULTS))
    found = {"D": (COSTS["D"] + after[state], state)}
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        if (initial == 0 and state == 0) or initial + 1 == _NEXT[state]:
            found["K"] = extra + after[initial + 1], initial + 1
        found["R"] = COSTS["R"] + extra + after[_NEXT[state]], _NEXT[state]
    return found


@cache
def _cost(code: int, after: Costs, state: int, insertions: int = 2) -> int:
    """The least cost from before a row to the end; more than two insertions in a row lead nowhere new."""
    least = min(cost for cost, _ in _choices(code, after, state).values())
    return min(least, COSTS["I"] + _cost(code, after, _NEXT[state], insertions - 1)) if insertions else least


@cache
def _before(code: int, after: Costs) -> Costs:
    """The vector before a row from the one after it."""
    costs = [_cost(code, after, state) for state in range(4)]
    return tuple(cost - min(costs) for cost in costs)


@cache
def _edits(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits up to and including a row, and the state after it."""
    least = _cost(code, after, state)
    found = {edit: to for edit, (cost, to) in _choices(code, after, state).items() if cost == least}
    if "D" not in found and COSTS["I"] + _cost(code, after, _NEXT[state]) == least:
        edits, to = _edits(code, after, _NEXT[state])
        return "I" + edits, to
    edit = min(found)
    return edit, found[edit]


@cache
def _steps(code: int, after: Costs, state: int) -> tuple[list[dict[str, str | None]], int]:
    """The edits of a row with the roles they lead to (none for a deleted row), and the state after it."""
    edits, to = _edits(code, after, state)
    steps = _inserted(edits[:-1], state)
    return [*steps, {"edit": edits[-1], "role": None if edits[-1] == "D" else _ROLES[to]}], to


def _inserted(edits: str, state: int) -> list[dict[str, str | None]]:
    steps = []
    for _ in edits:
        state = _NEXT[state]
        steps.append({"edit": "I", "role": _ROLES[state]})
    return steps


def _head(codes: np.ndarray, end: Costs, guess: Costs | None = None, guessed: Costs | None = None) -> Costs:
    """The vector before the first row.

    ``guessed`` is the result from an earlier ``guess`` of ``end``; it holds
    again once both lead to the same vector.
    """
    for code in codes[::-1].tolist():
        if end == guess:
            return guessed
        end = _before(code, end)
        guess = guess and _before(code, guess)
    return end


def _trace(codes: np.ndarray, end: Costs, state: int) -> tuple[list[list[dict[str, str | None]]], int]:
    """The steps of each row, and the state after the last one."""
    after = [end]
    for code in codes[:0:-1].tolist():
        after.append(_before(code, after[-1]))
    found = []
    for code in codes.tolist():
        steps, state = _steps(code, after.pop(), state)
        found.append(steps)
    return found, state


def _changed(values: pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before; the first one does."""
    codes = values.combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return np.concatenate(([True], codes[1:] != codes[:-1]))


class _Chunk:
    """The rows of one partition, without their texts."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        new = _changed(rows["conv_id"])
        # Equal rows of one turn stand side by side; all but the first are repeats.
        again = ~(new | _changed(rows["turn"]) | _changed(rows["content"]))
        fault = rows["fault"].to_numpy()
        self.codes = (rows["initial"].to_numpy() * len(FAULTS) + np.where(again & (fault != FAULTS.index("blank")), FAULTS.index("duplicate"), fault)).astype(np.uint8)
        self.bounds = np.append(np.flatnonzero(new), len(new))
        self.number = rows["chunk"][0].as_py()

    def piece(self, i: int) -> np.ndarray:
        """The rows of the chunk's i-th conversation."""
        return self.codes[self.bounds[i] : self.bounds[i + 1]]


def _each_chunk(ordered: DataFrame, work: Callable[[_Chunk], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from work(_Chunk(pa.Table.from_batches(held)))

    return ordered.mapInArrow(run, schema)


def _ends(ordered: DataFrame, chunks: list[dict]) -> dict[int, Costs]:
    """For each chunk whose last conversation goes on, the vector at its end."""
    following = {a["chunk"]: b["chunk"] for a, b in pairwise(chunks) if a["last"] == b["first"]}
    single = {row["chunk"] for row in chunks if row["pieces"] == 1}
    ends, heads = dict.fromkeys(following, _CLOSED), {}
    used: dict[int, Costs] = {}
    stale = set(following.values())
    while stale:
        before = dict(heads)

        def work(chunk: _Chunk, ends=dict(ends), used=dict(used), before=before, stale=frozenset(stale)) -> Iterator[pa.RecordBatch]:
            if chunk.number in stale:
                n = chunk.number
                end = ends.get(n, _CLOSED) if len(chunk.bounds) == 2 else _CLOSED
                yield pa.record_batch([[n], pa.array([list(_head(chunk.piece(0), end, used.get(n), before.get(n)))])], ["chunk", "head"])

        used |= {n: ends.get(n, _CLOSED) for n in stale}
        heads |= {row["chunk"]: tuple(row["head"]) for row in _each_chunk(ordered, work, "chunk long, head array<long>").collect()}
        ends = {n: heads[to] for n, to in following.items()}
        stale = {n for n in used if n in single and ends.get(n, _CLOSED) != used[n]}
    return ends


def _entries(ordered: DataFrame, chunks: list[dict], ends: dict[int, Costs]) -> dict[int, int]:
    """For each chunk that begins within a conversation, the state it begins in."""

    def work(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
        if chunk.number in ends:
            exits = [_trace(chunk.piece(len(chunk.bounds) - 2), ends[chunk.number], state)[1] for state in (range(4) if len(chunk.bounds) == 2 else (0,))]
            yield pa.record_batch([[chunk.number], pa.array([exits])], ["chunk", "exits"])

    exits = {row["chunk"]: row["exits"] for row in _each_chunk(ordered, work, "chunk long, exits array<long>").collect()} if ends else {}
    entries: dict[int, int] = {}
    for a, b in pairwise(chunks):
        if a["chunk"] in ends:
            found = exits[a["chunk"]]
            entries[b["chunk"]] = found[entries.get(a["chunk"], 0)] if len(found) > 1 else found[0]
    return entries


def _fault(text: Column, repeated: Column) -> Column:
    ending = F.rtrim(text, F.lit(BLANKS))
    return F.when(ending == "", 1).when(repeated, 2).when(~F.substring(ending, -1, 1).isin(".", "!", "?"), 3).otherwise(0)


def repaired(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations`` and every inserted turn, with what became of it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as one space, and a null turn comes first. Rows of one turn are
    ordered by role and text. Returns ``conv_id``, ``place`` (ascending within a
    conversation), ``turn``, ``given_role``, ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or empty), ``edit`` (``K`` kept, ``R`` given another role, ``D``
    deleted, ``I`` inserted), and the resulting ``role`` and ``text``, which are
    null for deleted rows.
    """
    space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    content = F.unhex(F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), space), "role", "text")))
    rows = rows.withColumn("content", content)
    first = rows.groupBy("content").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    initial = F.coalesce(*(F.when(F.col("role").startswith(letter), i) for i, letter in enumerate(INITIALS)), F.lit(len(INITIALS)))
    narrow = rows.select(
        "conv_id", "turn", "role", F.substring("text", 1, 64).alias("opening"), "content", initial.alias("initial"), _fault(F.col("text"), F.lit(False)).alias("own")
    )
    repeat = F.struct(F.col("turn").isNotNull(), "turn") > F.col("first")
    narrow = narrow.join(first, "content").withColumn("fault", F.when((F.col("own") != 1) & repeat, 2).otherwise(F.col("own"))).drop("own", "first")
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "opening", "content"]
    ordered = materialize(narrow.repartitionByRange(*order).sortWithinPartitions(*order).drop("opening").withColumn("chunk", F.spark_partition_id()))

    def bounds(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
        ids = chunk.rows["conv_id"]
        yield pa.record_batch([[chunk.number], pa.array([str(ids[0])]), pa.array([str(ids[-1])]), [len(chunk.bounds) - 1]], ["chunk", "first", "last", "pieces"])

    # One row, one vector and one state per chunk is all that meets in one place.
    chunks = sorted((row.asDict() for row in _each_chunk(ordered, bounds, "chunk long, first string, last string, pieces long").collect()), key=lambda row: row["chunk"])
    ends = _ends(ordered, chunks)
    entries = _entries(ordered, chunks, ends)

    def edit(chunk: _Chunk) -> Iterator[pa.RecordBatch]:
        last, steps = len(chunk.bounds) - 2, []
        for i in range(last + 1):
            goes_on = i == last and chunk.number in ends
            found, state = _trace(chunk.piece(i), ends[chunk.number] if goes_on else _CLOSED, 0 if i else entries.get(chunk.number, 0))
            if not goes_on and _END[state]:
                found[-1] = [*found[-1], *_inserted(_END[state], state)]
            steps += found
        kept = chunk.rows.select(["conv_id", "turn", "role", "content"])
        faults = pa.array(chunk.codes % len(FAULTS), pa.int32())
        for start in range(0, len(steps), BATCH):
            part = kept.slice(start, BATCH).combine_chunks().to_batches()[0]
            numbers = pa.array(np.arange(start, start + part.num_rows) + (chunk.number << 40))
            yield pa.record_batch([*part.columns, numbers, faults.slice(start, BATCH), pa.array(steps[start : start + BATCH], _STEPS)], [*kept.column_names, "row", "fault", "steps"])

    kinds = ordered.schema
    schema = f"conv_id {kinds['conv_id'].dataType.simpleString()}, turn {kinds['turn'].dataType.simpleString()}, role string, content binary, row long, fault int, steps array<struct<edit string, role string>>"
    edited = _each_chunk(ordered, edit, schema).select("*", F.posexplode("steps").alias("k", "step"))
    changed, own = F.col("step.edit"), F.col("step.edit") != "I"
    # Only rows that stay need their text; the others get keys of their own, which match nothing.
    key = F.when(changed.isin("K", "R"), F.col("content")).otherwise(F.encode(F.concat_ws(".", "row", "k"), "utf-8"))
    texts = rows.select(F.col("content").alias("key"), "text").dropDuplicates(["key"])
    return (
        edited.withColumn("key", key)
        .join(texts, "key", "left")
        .select(
            "conv_id",
            F.struct("row", "k").alias("place"),
            F.when(own, F.col("turn")).alias("turn"),
            F.when(own, F.col("role")).alias("given_role"),
            F.when(own, F.element_at(F.array(*map(F.lit, FAULTS)), F.col("fault") + 1)).alias("fault"),
            changed.alias("edit"),
            F.when(changed == "K", F.col("role")).otherwise(F.col("step.role")).alias("role"),
            F.when(changed == "I", "").otherwise(F.col("text")).alias("text"),
        )
    )


class _Report:
    """What one conversation's rows add up to, taken in one at a time."""

    def __init__(self) -> None:
        self.turns = self.illegal = self.cost = 0
        self.first = self.last = self.role = None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.edits: list[str] = []
        self.digest, self.between = sha256(), b""

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.role is not None and (self.role + given[:1]) not in ("su", "ua", "au")
            self.role = given[:1]
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.last
                self.last = turn
        if edit != "D":
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def reports(edited: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``.

    ``gaps`` (turn numbers missing between the first and the last), the numbers
    of ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` (neighbouring
    roles that may not follow each other), the edits' ``cost``, ``audit`` (all
    edits in order) and ``repaired_sha256`` of the repaired turns. The hash needs
    a conversation's texts one after the other, so they stream through one task;
    it holds one batch of them at a time.
    """
    columns = ["turn", "given_role", "fault", "edit", "role", "text"]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, report = None, None
        for batch in batches:
            done = []
            for of, *row in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns]), strict=True):
                if report is None or of != conv:
                    if report is not None:
                        done.append((conv, *report.row()))
                    conv, report = of, _Report()
                report.add(*row)
            if done:
                yield pa.record_batch([pa.array(values) for values in zip(*done, strict=True)], names)
        if report is not None:
            yield pa.record_batch([pa.array([value]) for value in (conv, *report.row())], names)

    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", *columns)
    return ordered.mapInArrow(run, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
