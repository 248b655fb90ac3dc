"""Batch reports over parsed access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.rows import number_small

# Datasketches HLL precision: 2^12 buckets, about 1.6% relative standard error,
# and exact below a few hundred distinct values (coupon mode).
HLL_LG_K = 12


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Per endpoint: lines, 5xx lines and their share."""
    rows = logs.where(F.col("endpoint") != "")
    is_error = F.when(F.col("status").between(500, 599), 1).otherwise(0)
    agg = rows.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"), F.sum(is_error).cast("long").alias("errors"))
    return agg.withColumn("error_rate", (F.col("errors") / F.col("n")).cast("double"))


def hourly_hits(logs: DataFrame) -> DataFrame:
    """Lines and distinct non-empty hosts per UTC hour of log time.

    Distinct hosts are counted exactly with a two-level aggregation
    (hour, host) then hour, both combined map-side.
    """
    timed = logs.where(F.col("event_time").isNotNull()).select(
        F.date_trunc("hour", "event_time").alias("hour"), "host")
    per_host = timed.groupBy("hour", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_host.groupBy("hour").agg(
        F.sum("_n").cast("long").alias("n"),
        F.count(F.when(F.col("host") != "", F.lit(1))).alias("hosts"),
    )


def top_hosts(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with most lines, ties by host, numbered from 1."""
    counts = logs.where(F.col("host") != "").groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("host").asc()]
    return number_small(counts.orderBy(*order).limit(k), order).select("position", "host", "n")


def approx_distinct_hosts_per_day(logs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hosts per UTC day from mergeable HLL sketches."""
    rows = logs.where(F.col("event_time").isNotNull() & (F.col("host") != ""))
    sketches = rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("host", lg_k).alias("_sketch"))
    return sketches.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_hosts"))


def approx_response_size_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of response size per endpoint."""
    rows = logs.where((F.col("endpoint") != "") & F.col("content_size").isNotNull())
    agg = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("content_size", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("endpoint", "n", F.get("_q", 0).cast("int").alias("p50"),
                      F.get("_q", 1).cast("int").alias("p95"))


def endpoint_visits(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(host, slot, endpoint, n, first, last): requests with a host and a time, folded into slots of ``gap_seconds``.

    Requests in the same slot always belong to one session. A host with a large part of all
    lines is so no larger than one that calls once per slot.
    """
    seen = logs.where((F.col("host") != "") & F.col("event_time").isNotNull())
    slot = F.floor(F.unix_timestamp("event_time") / gap_seconds).alias("slot")
    return seen.groupBy("host", slot, "endpoint").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))


def with_sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Add session_start and session_end to ``visits``; more than ``gap_seconds`` without a request end a session."""
    in_time = Window.partitionBy("host").orderBy("slot")
    slots = (visits.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("slot_end"))
             .withColumn("before", F.lag("slot_end").over(in_time)))
    pause = F.unix_timestamp("first") - F.unix_timestamp("before")
    starts = slots.withColumn("start", F.when(F.col("before").isNull() | (pause > gap_seconds), F.col("first")))
    started = starts.select("host", "slot", "slot_end", F.last("start", ignorenulls=True).over(in_time).alias("session_start"))
    ended = started.withColumn("session_end", F.max("slot_end").over(Window.partitionBy("host", "session_start"))).drop("slot_end")
    return visits.join(ended, ["host", "slot"])


def session_totals(visits: DataFrame) -> DataFrame:
    """One row per session of :func:`with_sessions`: its requests and distinct endpoints."""
    per_endpoint = visits.groupBy("host", "session_start", "session_end", "endpoint").agg(F.sum("n").alias("n"))
    return per_endpoint.groupBy("host", "session_start", "session_end").agg(
        F.sum("n").alias("n"), F.count(F.when(F.col("endpoint") != "", F.lit(1))).alias("endpoints"))


def visitor_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each host's requests grouped into visits, cut where more than ``gap_seconds`` pass without one."""
    return session_totals(with_sessions(endpoint_visits(logs, gap_seconds), gap_seconds))
