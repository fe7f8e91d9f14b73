"""Row selection and list aggregation per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    agg = F.max_by if largest else F.min_by
    picked = agg(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for each key.

    Written as an aggregation (``max_by``) rather than a ranked window, so the
    choice is made partially on each map task before the shuffle, and only one
    row per key and partition crosses the network. Include a unique column in
    ``order`` when ties must be broken deterministically.
    """
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key."""
    return _pick(df, keys, order, largest=False)


def sorted_distinct_list(col: Column | str, sep: str) -> Column:
    """Aggregate: distinct non-NULL values, sorted in binary order and joined; NULL when none."""
    values = F.array_sort(F.collect_set(F.col(col) if isinstance(col, str) else col))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL plant is a group of its own).

    The key columns appear once, taken from whichever side has them.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        test = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = test if cond is None else cond & test
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], *others)
