"""Common-log-format parsing as native regex expressions.

Each field is extracted on its own, so a line that misses one pattern still
yields the others; no line is ever dropped. Strings that do not match are '',
the two integers are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The leading run of non-space characters, when it holds a dot with at least one
# character before it and two after, and whitespace follows.
HOST_PATTERN = r"^(\S+\.\S{2,})\s"
# [dd/Mon/yyyy:HH:MM:SS +zzzz], either sign of zone offset.
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
# "METHOD ENDPOINT PROTOCOL" with the protocol optional.
REQUEST_PATTERN = r"\"(\S+)\s(\S+)\s*(\S*)\""
# First three-digit token with whitespace on both sides.
STATUS_PATTERN = r"\s(\d{3})\s"
# Digits ending the line after whitespace.
SIZE_PATTERN = r"\s(\d+)$"
# Java time pattern of the bracketed log time.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

LOG_COLUMNS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size", "event_time")


def log_fields(line: Column) -> list[Column]:
    """The parsed fields of one log line, in ``LOG_COLUMNS`` order."""
    ts = F.regexp_extract(line, TIME_PATTERN, 1)
    return [
        F.regexp_extract(line, HOST_PATTERN, 1).alias("host"),
        ts.alias("timestamp"),
        F.regexp_extract(line, REQUEST_PATTERN, 1).alias("method"),
        F.regexp_extract(line, REQUEST_PATTERN, 2).alias("endpoint"),
        F.regexp_extract(line, REQUEST_PATTERN, 3).alias("protocol"),
        F.regexp_extract(line, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.regexp_extract(line, SIZE_PATTERN, 1).try_cast("int").alias("content_size"),
        F.when(ts != "", F.try_to_timestamp(ts, F.lit(TIME_FORMAT))).alias("event_time"),
    ]


def parse_access_logs(lines: DataFrame, column: str = "value") -> DataFrame:
    """One parsed row per input line (batch or streaming DataFrame)."""
    return lines.select(*log_fields(F.col(column)))
