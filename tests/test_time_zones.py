"""Zone-less times give the same results whatever the session time zone."""

import pytest

from packline.catalog import JOBS
from packline.plans import reference_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", ["reception_detail", "hourly_reception_throughput", "hourly_dump_throughput"])
def test_jobs_under_another_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        assert_same_rows(JOBS[name](spark, sf001), reference_sql(name), sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
