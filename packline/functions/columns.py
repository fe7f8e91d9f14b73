"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from packline.config import DAY_CUTOFF


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_ci(col: Column | str, word: str) -> Column:
    """Case-insensitive "contains"; NULL text gives NULL."""
    return F.lower(_c(col)).contains(word.lower())


def contains_any(col: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains any of the words, case-insensitively."""
    cond = None
    for word in words:
        test = contains_ci(col, word)
        cond = test if cond is None else (cond | test)
    return cond


def plant_of(col: Column | str, order: Iterable[str]) -> Column:
    """The first plant code of ``order`` found in the text, else NULL."""
    expr = None
    for code in reversed(tuple(order)):
        expr = F.when(contains_ci(col, code), F.lit(code)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def round_to(col: Column | str, scale: int, precision: int = 38) -> Column:
    """Rounds half away from zero and casts to decimal(precision, scale)."""
    return F.round(_c(col), scale).cast(f"decimal({precision},{scale})")


def whole(col: Column | str) -> Column:
    """A report measure: rounded half away from zero to decimal(18,0)."""
    return round_to(col, 0, 18)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the divisor is zero or NULL."""
    return F.try_divide(_c(num), F.when(_c(den) != 0, _c(den)))


def seconds_of_day(ts: Column | str) -> Column:
    ts = _c(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def process_day(ts: Column | str, cutoff: dt.time = DAY_CUTOFF) -> Column:
    """Date of the timestamp, or the previous date when its time is before the cutoff."""
    if cutoff is None:
        raise ValueError("a day cutoff time is required")
    limit = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second
    day = F.to_date(_c(ts))
    return F.when(seconds_of_day(ts) < limit, F.date_sub(day, 1)).otherwise(day)


def floor_hour(ts: Column | str) -> Column:
    """Start of the clock hour, kept as a timestamp without zone."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def _micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def minute_part(start: Column | str, end: Column | str) -> Column:
    """Minute part (0-59) of end - start, so 75 minutes gives 15."""
    return F.pmod(F.floor(_micros(start, end) / F.lit(60_000_000)), F.lit(60)).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """end - start in minutes, as a fraction."""
    return (_micros(start, end) / F.lit(60_000_000.0)).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours, as a fraction."""
    return (_micros(start, end) / F.lit(3_600_000_000.0)).cast("double")


def parse_harvest_date(text: Column | str) -> Column:
    """A harvest date written M/d/yyyy, else yyyy-MM-dd, else NULL."""
    text = _c(text)
    return F.coalesce(F.try_to_date(text, "M/d/yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_form_date(text: Column | str) -> Column:
    """A form date written M/d/yyyy, else NULL."""
    return F.try_to_date(_c(text), "M/d/yyyy")


def text_after(col: Column | str, delim: str = "-") -> Column:
    """Text after the first delimiter, NULL when there is none."""
    col = _c(col)
    pos = F.instr(col, delim)
    return F.when(pos > 0, col.substr(pos + F.lit(len(delim)), F.length(col)))


def text_in_parens(col: Column | str) -> Column:
    """Text strictly between the first '(' and the first ')', NULL if out of order or missing."""
    col = _c(col)
    open_at = F.instr(col, "(")
    close_at = F.instr(col, ")")
    return F.when((open_at > 0) & (close_at > open_at), col.substr(open_at + 1, close_at - open_at - 1))


def doc_label(series: Column | str, number: Column | str) -> Column:
    """``series/number`` with a NULL part treated as empty text."""
    return F.concat(
        F.coalesce(_c(series), F.lit("")), F.lit("/"), F.coalesce(_c(number).cast("string"), F.lit(""))
    )
