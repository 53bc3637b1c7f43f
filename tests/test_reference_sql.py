"""Every report with reference SQL returns exactly what the SQL returns."""

import pytest

from clickweave import jobs
from clickweave.reference_sql import reference_queries
from tests.compare import duck, rows_equal

CASES = sorted(reference_queries().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    want = duck(sf001, sql, df.columns)
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"
