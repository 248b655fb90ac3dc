"""Batch reports over the raw access-log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.functions.logs import parse_access_logs as parse_lines
from ridgeline.operators import weblogs
from ridgeline.session import read_table


def parse_access_logs(spark: SparkSession, data: str) -> DataFrame:
    """Every raw log line parsed into host, time, request, status and size."""
    return parse_lines(read_table(spark, data, "access_log"))


def endpoint_error_rates(spark: SparkSession, data: str) -> DataFrame:
    """Requests and server-error share per endpoint."""
    return weblogs.endpoint_error_rates(parse_access_logs(spark, data))


def hourly_hits(spark: SparkSession, data: str) -> DataFrame:
    """Requests and distinct hosts per hour of log time."""
    return weblogs.hourly_hits(parse_access_logs(spark, data))


def top_hosts(spark: SparkSession, data: str) -> DataFrame:
    """The ten busiest client hosts."""
    return weblogs.top_hosts(parse_access_logs(spark, data), 10)


def approx_distinct_hosts_per_day(spark: SparkSession, data: str) -> DataFrame:
    """Estimated distinct hosts per day."""
    return weblogs.approx_distinct_hosts_per_day(parse_access_logs(spark, data))


def approx_response_size_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Approximate median and 95th percentile response size per endpoint."""
    return weblogs.approx_response_size_quantiles(parse_access_logs(spark, data))


def visitor_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Each host's requests as visits separated by more than 30 minutes of silence."""
    return weblogs.visitor_sessions(parse_access_logs(spark, data))
