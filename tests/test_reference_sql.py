"""Every job that has a plain-SQL statement of its result matches it on sf0.01."""

import pytest

from packline.catalog import JOBS
from packline.plans import reference_sql, reference_sql_names

from compare import assert_same_rows


# Jobs whose default period holds no rows in the sample tables; each has a
# wider-period test of its own.
MAY_BE_EMPTY = {"confirmed_forecast"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001, min_rows=0 if name in MAY_BE_EMPTY else 1)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on the small tables with nulls, repeated rows and repeated keys."""
    df = JOBS[name](spark, odd)
    assert_same_rows(df, reference_sql(name), odd, min_rows=0)
