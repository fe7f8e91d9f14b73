import random

import pytest

# Made-up texts for the corpus operators: random words, and rows that often go wrong.
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("lan", "mek", "so") for c in ("", "ti", "wor")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with near copies, repeated rows, nulls, empty and long texts, and columns that operators add themselves."""
    base = prose(1, 120)
    texts = [base, base, base + " end", "start " + base, prose(2, 90), prose(3, 40), "", None, "  \n\t ", "one two", "One TWO", prose(4, 60_000)]
    rows = [(i, text, "en", "a" if i % 3 else None, i) for i, text in enumerate(texts)]
    rows += [rows[0], rows[4], (None, prose(2, 90), None, "b", None), (None, None, None, None, None)]
    rows += [(100 + i, prose(100 + i, 30 + i), "en" if i % 2 else "de", "c", None) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard long").repartition(3).cache()
