"""Sessions kept current over a stream equal those of all lines at once."""

from __future__ import annotations

import os
from collections import Counter

from ridgeline.operators.weblogs import visitor_sessions
from ridgeline.session import read_table
from ridgeline.streaming import logs


def _line(host: str, day: int, time: str, page: str = "/a") -> str:
    return f'{host}.example.org - - [{day:02}/Mar/2024:{time}:00 +0000] "GET {page} HTTP/1.1" 200 5'


def _feed(spark, folder: str, lines: list[str]) -> None:
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


def test_late_lines_join_sessions_until_these_are_final(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    batches = [
        [_line("a", 4, "10:00"), _line("a", 4, "10:50"), _line("b", 4, "10:00"), "no log line"],
        [_line("a", 4, "10:25", "/b"), _line("a", 6, "09:00")],  # joins two sessions
        [_line("c", 9, "12:00")],  # makes those of the 4th and 6th final
        [_line("c", 9, "12:10"), _line("a", 4, "10:55"), _line("b", 6, "12:00")],  # the second line is too late
    ]
    for lines in batches:  # each call stops and starts the job
        _feed(spark, folder, lines)
        found = logs.live_visitor_sessions(spark, folder, out, checkpoint)
    rows = {(r.host[0], r.session_start.day, r.n, r.endpoints, (r.session_end - r.session_start).seconds // 60) for r in found.collect()}
    assert rows == {("a", 4, 3, 2, 50), ("b", 4, 1, 1, 0), ("a", 6, 1, 1, 0), ("b", 6, 1, 1, 0), ("c", 9, 2, 1, 10)}
    working = spark.read.parquet(f"{out}/visits/batch=3")
    assert {r.host[0] for r in working.where("day(first) = 4").collect()} == set()


def test_live_sessions_equal_those_of_the_whole_log(spark, small_data, scratch):
    lines = read_table(spark, small_data, "access_log").select("value")
    folder, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    day = "try_cast(regexp_extract(value, '.([0-9]{2})/Mar/', 1) as int)"
    for part in (f"coalesce({day}, 0) < 7", f"{day} >= 7"):
        lines.where(part).write.mode("append").text(folder)
        found = logs.live_visitor_sessions(spark, folder, out, checkpoint)
    columns = ["host", "session_start", "session_end", "n", "endpoints"]
    want = visitor_sessions(logs.parse_access_logs(lines)).select(*columns).collect()
    assert want and Counter(map(tuple, found.select(*columns).collect())) == Counter(map(tuple, want))


def test_each_line_is_read_once(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    _feed(spark, folder, [_line("a", 4, "10:00"), _line("b", 4, "10:10")])
    read = []

    def until(query) -> None:
        query.processAllAvailable()
        _feed(spark, folder, [_line("a", 4, "10:20"), _line("b", 9, "10:10"), _line("c", 9, "10:10")])
        query.processAllAvailable()
        read.extend(progress.numInputRows for progress in query.recentProgress if progress.numInputRows)

    assert logs.live_visitor_sessions(spark, folder, out, checkpoint, until).count() == 4
    assert read == [2, 3]


def test_batches_without_a_visit_change_nothing(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    found = []

    def until(query) -> None:
        for lines in (["no log line", ""], [_line("a", 4, "10:00")], ["no log line"], [_line("a", 4, "10:05", "/b"), _line("", 4, "10:05")]):
            _feed(spark, folder, lines)
            query.processAllAvailable()
            found.append([(r.host[0], r.n, r.endpoints) for r in logs.read_sessions(spark, out).collect() if r.host.startswith("a")])

    os.makedirs(folder)
    logs.live_visitor_sessions(spark, folder, out, checkpoint, until)
    assert found == [[], [("a", 1, 1)], [("a", 1, 1)], [("a", 2, 2)]]
