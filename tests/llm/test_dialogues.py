"""Conversation repair against a plain search over all edits."""

import heapq
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from packline.llm import dialogues

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(dialogues.BLANKS)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The least cost and, of the cheapest edits, the first in ASCII order, by trying them in that order."""
    faults = faults_of(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, turns = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, turns
        if (i, last) in done:
            continue
        done.add((i, last))
        for new in FOLLOW[last]:
            if new != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", i, new, (*turns, f"{NAMES[new]}:")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, turns))
            if faults[i] in ("", "truncated"):
                more = 3 if faults[i] else 0
                for new in FOLLOW[last]:
                    if role[:1] == new:
                        heapq.heappush(heap, (cost + more, edits + "K", i + 1, new, (*turns, f"{role}:{text}")))
                    if new != "s":
                        heapq.heappush(heap, (cost + more + 3, edits + "R", i + 1, new, (*turns, f"{NAMES[new]}:{text}")))


@pytest.mark.parametrize("partitions", [2, 40])
def test_repairs_equal_a_search_over_all_edits(spark, partitions):
    # Made-up conversations with every kind of fault; one is long enough to span many partitions.
    rng = random.Random(7)
    talks = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), rng.choice(["Hi.", "Hm", " \n", f"Why {j}? ", f"So {j}"])) for j in range(n)] for i, n in enumerate([0, 1, 1, 2, 2, 3, 3, *range(4, 30), 400])}
    rows = [(i, j if j else None, role, text) for i, talk in talks.items() for j, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 2)
    try:
        edited = dialogues.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
        got = {r.conv_id: r for r in dialogues.reports(edited).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert set(got) == set(talks) - {0}
    for i, r in got.items():
        cost, edits, turns = cheapest(talks[i])
        assert (r.cost, r.audit) == (cost, edits), talks[i]
        assert r.repaired_sha256 == sha256("\n".join(turns).encode()).hexdigest()
        faults = faults_of(talks[i])
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        letters = [role[:1] for role, _ in talks[i]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    kept = edited.filter("conv_id = 33 and edit != 'D'").orderBy("place").collect()
    assert [r.role for r in kept if r.role != "system"] == ["user", "assistant"] * (len([r for r in kept if r.role != "system"]) // 2)


def test_repeats_gaps_and_nulls(spark):
    # Made-up rows: a repeated row, a missing turn, nulls, and columns with clashing names.
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (2, None, None, None), (3, 2, "user", "Eh."), (3, None, "assistant", "Oh.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("edit", F.lit("x")).withColumn("content", F.lit(1)).withColumn("place", F.lit(1))
    got = {r.conv_id: tuple(r)[1:8] for r in dialogues.reports(dialogues.repaired(table)).collect()}
    assert got == {1: (2, 0, 1, 0, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 6, "IKKI")}
    assert dialogues.reports(dialogues.repaired(table.limit(0))).count() == 0


def test_guessed_vectors_hold_once_they_meet():
    rng = random.Random(1)
    for _ in range(50):
        codes = dialogues.np.array([rng.randrange(16) for _ in range(30)], dtype="uint8")
        guessed = dialogues._head(codes, dialogues._CLOSED)
        for end in ((0, 3, 1, 2), (5, 0, 0, 1)):
            assert dialogues._head(codes, end, dialogues._CLOSED, guessed) == dialogues._head(codes, end)
