"""Every job with reference SQL returns the same multiset of rows as DuckDB does.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ridgeline.plans import course, property, weblogs
from tests.conftest import data_root
from tests.oracle import SQL_DIR, assert_same

MODULES = (course, property, weblogs)
JOBS = {}
for sql in sorted(SQL_DIR.glob("*.sql")):
    for module in MODULES:
        if hasattr(module, sql.stem):
            JOBS[sql.stem] = getattr(module, sql.stem)


def _call(job, spark, data):
    try:
        return job(spark, data, export=False)
    except TypeError:
        return job(spark, data)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    data = os.path.join(data_root(), folder)
    assert_same(_call(JOBS[name], spark, data), data, name)
