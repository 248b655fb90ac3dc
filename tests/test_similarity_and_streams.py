"""Scores without a denominator, very active users, splits, shared folders and running streams."""

from __future__ import annotations

import os
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ridgeline.operators.ml import train_test_split
from ridgeline.session import checkpoint_root
from ridgeline.streaming import logs


def test_halves_split_by_key_are_disjoint_and_complete(spark):
    first, second = train_test_split(spark.range(1000), key="id")
    a, b = {r.id for r in first.collect()}, {r.id for r in second.repartition(3).collect()}
    assert not a & b and len(a | b) == 1000 and min(len(a), len(b)) > 400


def test_a_cluster_without_shared_folder_is_refused():
    conf = SimpleNamespace(get=lambda key: None)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))


def test_a_running_stream_takes_in_new_files(spark, scratch):
    line = '1.2.3.4 - - [04/Mar/2024:00:00:00 -0000] "GET / HTTP/1.1" 200 5\n'  # made up for the test
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    os.makedirs(folder)

    def add(name: str, n: int) -> None:
        with open(os.path.join(folder, name), "w") as f:
            f.write(line * n)

    def total() -> int:
        try:
            return logs.read_newest(spark, out).agg(F.sum("n")).first()[0]
        except Exception:  # nothing is written yet
            return 0

    def until(query) -> None:
        for wanted, name, n in ((2, "b.txt", 3), (5, None, 0)):
            end = time.time() + 60
            while total() != wanted:
                assert time.time() < end
                time.sleep(0.3)
            if name:
                add(name, n)

    add("a.txt", 2)
    counts = logs.stream_status_counts(spark, folder, out, os.path.join(scratch, "state"), until=until)
    assert [(r.status, r.n) for r in counts.collect()] == [(200, 5)]


def test_windows_of_equal_counts_are_sorted_by_many_tasks(spark, scratch):
    os.makedirs(folder := os.path.join(scratch, "logs"))
    with open(os.path.join(folder, "a.txt"), "w") as f:  # made up for the test
        f.writelines(f'1.2.3.4 - - [04/Mar/2024:00:00:00 -0000] "GET /{i} HTTP/1.1" 200 5\n' for i in range(2000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = logs.stream_top_endpoints(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "state"))
        sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 6000 and max(sizes) < 2000
