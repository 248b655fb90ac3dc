"""Visits against a plain Python version, and recorder keys."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ridgeline.operators import weblogs
from ridgeline.plans import property
from ridgeline.plans import weblogs as log_jobs
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def test_visits_are_cut_at_long_pauses(spark, data):
    logs = log_jobs.parse_access_logs(spark, data).where("host <> '' and event_time is not null")
    hits, want = defaultdict(list), Counter()
    for r in logs.select("host", "event_time", "endpoint").collect():
        hits[r.host].append((r.event_time, r.endpoint))
    for host, rows in hits.items():
        visits = []
        for row in sorted(rows):
            if not visits or row[0] - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
        for v in visits:
            want[host, v[0][0], v[-1][0], len(v), len({e for _, e in v} - {""})] += 1
    assert Counter(map(tuple, log_jobs.visitor_sessions(spark, data).collect())) == want


def test_a_pause_of_exactly_half_an_hour_continues_a_visit(spark):
    times = [dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 3, 4, 10, 30), dt.datetime(2024, 3, 4, 11, 0, 1)]
    logs = spark.createDataFrame([("a.bc", t, "/") for t in times], "host string, event_time timestamp, endpoint string")
    assert sorted(r.n for r in weblogs.visitor_sessions(logs).collect()) == [1, 2]


def test_recorder_addresses_are_standardized(spark, small_data):
    rows = property.standardize_recorder_addresses(spark, small_data)
    assert rows.where("not (street_name_std rlike '^([A-Z0-9]+( [A-Z0-9]+)*)?$' and address_std rlike '^([A-Z0-9]+( [A-Z0-9]+)*)?$')").isEmpty()
