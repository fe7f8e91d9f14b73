"""Runs one job by name: ``python -m packline JOB TABLES_DIR [OUT_DIR] [name=value ...]``.

Without OUT_DIR the first rows are printed; with it the result is written
there as Parquet. Parameters are passed as text and converted to the type
of the job's default (dates as yyyy-mm-dd).
"""

from __future__ import annotations

import datetime as dt
import inspect
import sys

from packline.catalog import JOBS
from packline.session import build_session


def _convert(text: str, parameter: inspect.Parameter | None):
    """``text`` as the type of the parameter's default, or as its annotation says where that is None."""
    if parameter is None or (parameter.default is None and text.lower() == "none"):
        return None if text.lower() == "none" else text
    default, kind = parameter.default, str(parameter.annotation)
    if isinstance(default, dt.datetime) or (default is None and "datetime" in kind):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date) or (default is None and "dt.date" in kind):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int) or (default is None and "int" in kind):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    job, root, rest = JOBS[argv[0]], argv[1], argv[2:]
    out = rest.pop(0) if rest and "=" not in rest[0] else None
    known = inspect.signature(job).parameters
    params = {}
    for item in rest:
        name, _, value = item.partition("=")
        params[name] = _convert(value, known.get(name))
    spark = build_session()
    df = job(spark, root, **params)
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(50, truncate=False)
    spark.stop()
    return 0


def cli() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    cli()
