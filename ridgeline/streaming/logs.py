"""Structured Streaming jobs over a folder of access-log text files.

Every job watches a folder for new files, parses lines with the batch parser,
and keeps its progress (and aggregation state) in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating lines.
Aggregates are written as a whole table after each micro-batch to a Parquet
folder (through ``foreachBatch``), which is what downstream readers query.

A job processes everything currently in the folder and stops, unless it is given
``until``: then it keeps running while new files arrive. ``until`` gets the running query
and decides when to return, upon which the job stops. ``lambda query:
query.awaitTermination()`` runs until the query is stopped from elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.logs import parse_access_logs
from ridgeline.operators.weblogs import endpoint_visits, session_totals, with_sessions
from ridgeline.session import remove_folder

WINDOW = "30 seconds"
SLIDE = "10 seconds"
BATCH = "batch"
SESSION_GAP = 1800
LATEST_SECONDS = 3 * 24 * 3600  # lines that come later than this may be left out of live sessions
Until = Callable[[StreamingQuery], None]


def stream_access_logs(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of parsed log lines from the text files of ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_access_logs(reader.load(folder))


def status_counts(logs: DataFrame) -> DataFrame:
    """Running count per status; lines without a status form a null group."""
    return logs.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def endpoint_windows(logs: DataFrame, size: str = WINDOW, slide: str = SLIDE, time_col: str | None = "event_time",
                     watermark: str | None = None) -> DataFrame:
    """Hits per endpoint in sliding windows of log time (``time_col``) or, when
    ``time_col`` is None, of the processing time of each micro-batch."""
    if time_col is None:
        stamped = logs.withColumn("_t", F.current_timestamp())
    else:
        stamped = logs.where(F.col(time_col).isNotNull()).withColumn("_t", F.col(time_col))
    if watermark:
        stamped = stamped.withWatermark("_t", watermark)
    counts = stamped.groupBy(F.window("_t", size, slide).alias("w"), "endpoint").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "endpoint", "n")


def _by_count(table: DataFrame) -> DataFrame:
    """Window counts in descending order. Most windows have equal counts, so window and endpoint spread these over all sorting tasks."""
    return table.orderBy(F.desc("n"), "window_start", "endpoint")


def _newest_sink(path: str, in_order: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """Each batch goes to a folder of its own, so readers never meet a half-written table.

    Of the folders written in this run, the last two stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = in_order(batch) if in_order else batch
        folder = f"{path}/{BATCH}={epoch_id}"
        out.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > 2:
            jvm = batch.sparkSession._jvm
            old = jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration()).delete(old, True)
    return write


def newest_batch(spark: SparkSession, path: str) -> str:
    """The folder of the last finished micro-batch; one still being written is passed over."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}=*/_SUCCESS")
    marks = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    newest = max(marks, key=lambda mark: (mark.getModificationTime(), int(mark.getPath().getParent().getName().split("=")[1])))
    return newest.getPath().getParent().toString()


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The aggregate table as of the last finished micro-batch."""
    return spark.read.parquet(newest_batch(spark, path))


def start_complete_table(table: DataFrame, out_dir: str, checkpoint: str, name: str,
                         in_order: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit the whole aggregate table after each micro-batch into ``out_dir``, sorted by ``in_order``."""
    writer = (table.writeStream.outputMode("complete").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(_newest_sink(out_dir, in_order)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append_table(rows: DataFrame, out_dir: str, checkpoint: str, name: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet table folder, exactly once (file sink with its commit log)."""
    writer = (rows.writeStream.outputMode("append").queryName(name).format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery, until: Until | None = None) -> None:
    """Let ``until`` decide how long the query runs; without it, wait until it ends by itself."""
    if until:
        try:
            until(query)
        finally:
            query.stop()
    else:
        query.awaitTermination()
    if query.exception():
        raise query.exception()


def stop_on_request(spark: SparkSession, marker: str, seconds: float = 1.0) -> Until:
    """Let a job run until someone creates the file ``marker``; it then takes in the files that are there, and stops."""
    def until(query: StreamingQuery) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(marker)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        while not query.awaitTermination(seconds):
            if files.exists(path):
                return query.processAllAvailable()
    return until


def endpoint_totals(logs: DataFrame) -> DataFrame:
    """Requests, server errors and latest time per endpoint; lines without an endpoint don't count."""
    return logs.where(F.col("endpoint") != "").groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").between(500, 599)).alias("errors"), F.max("event_time").alias("last_seen"))


def live_endpoint_totals(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, until: Until,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the totals of all endpoints current while files arrive in ``folder``, until told to stop.

    After each micro-batch the whole table stands in ``out_dir``, for ``read_newest``. Every line counts once,
    however late; a job started again with the same ``checkpoint`` goes on where the last one stopped.
    """
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    run(start_complete_table(endpoint_totals(logs), out_dir, checkpoint, "endpoint_totals", available_now=False), until)
    return read_newest(spark, out_dir)


def _latest(visits: DataFrame) -> int | None:
    return visits.agg(F.max(F.unix_timestamp("last"))).first()[0]


def _finished(latest: int | None) -> Column:
    """Whether a session can't change any more, once a line of the time ``latest`` was there."""
    return F.unix_timestamp("session_end") + SESSION_GAP + 1 < F.lit(latest).cast("long") - LATEST_SECONDS


def _open_visits(spark: SparkSession, path: str, number: int, latest: int | None = None) -> tuple[DataFrame, int | None]:
    """What batch ``number`` left: visits whose session can still change, and the latest time if it isn't given."""
    visits = spark.read.parquet(f"{path}/visits/{BATCH}={number}")
    latest = _latest(visits) if latest is None else latest
    return visits.where(~_finished(latest)), latest


def _session_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Each batch joins its lines to the visits that can still change, and sets aside the sessions that no line can change.

    Batch n reads only what batch n - 1 left, so a batch that is repeated after a failure gives the same again.
    Visits and sessions are each used more than once; they wait on the executors' disks, so that lines are parsed once.
    """
    written: list[str] = []
    latest: dict[int, int | None] = {}  # of the last batch, if it was in this run

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        visits, folder = endpoint_visits(batch, SESSION_GAP), f"{path}/visits/{BATCH}={epoch_id}"
        if epoch_id:
            before, time = _open_visits(spark, path, epoch_id - 1, latest.pop(epoch_id - 1, None))
            if time is not None:
                visits = endpoint_visits(batch.where(F.unix_timestamp("event_time") >= time - LATEST_SECONDS), SESSION_GAP)
            visits = visits.unionByName(before.select(*visits.columns)).groupBy("host", "slot", "endpoint").agg(
                F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        visits = visits.persist(StorageLevel.DISK_ONLY)
        sessions = with_sessions(visits, SESSION_GAP).persist(StorageLevel.DISK_ONLY)
        try:
            latest[epoch_id] = _latest(visits)
            finished = _finished(latest[epoch_id])
            sessions.where(~finished).write.mode("overwrite").parquet(folder)
            session_totals(sessions.where(finished)).write.mode("overwrite").parquet(f"{path}/finished/{BATCH}={epoch_id}")
        finally:
            sessions.unpersist()
            visits.unpersist()
        written.append(folder)
        if len(written) > 2:
            remove_folder(spark, written.pop(0))
    return write


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions as of the last finished micro-batch, open ones included."""
    number = int(newest_batch(spark, f"{path}/finished").rpartition("=")[2])
    finished = spark.read.parquet(f"{path}/finished").where(F.col(BATCH) <= number).drop(BATCH)
    return finished.unionByName(session_totals(_open_visits(spark, path, number)[0]))


def live_visitor_sessions(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, until: Until | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each host's visits current while files arrive in ``folder``, for ``read_sessions``.

    A late line can lengthen a visit or join two. Lines more than three days older than the latest one of an
    earlier micro-batch are left out, so visits before that are final and no longer kept in the working table.
    """
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    writer = logs.writeStream.queryName("visitor_sessions").option("checkpointLocation", checkpoint).foreachBatch(_session_sink(out_dir))
    run((writer if until else writer.trigger(availableNow=True)).start(), until)
    return read_sessions(spark, out_dir)


def stream_status_counts(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, until: Until | None = None) -> DataFrame:
    """Status counts over all files now in ``folder``; resumable from ``checkpoint``."""
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    run(start_complete_table(status_counts(logs), out_dir, checkpoint, "status_counts", available_now=until is None), until)
    return read_newest(spark, out_dir)


def stream_endpoint_windows(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                            time_col: str | None = "event_time",
                            max_files_per_trigger: int | None = None, until: Until | None = None) -> DataFrame:
    """Sliding 30-second endpoint windows (complete mode: no line dropped as late)."""
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    run(start_complete_table(endpoint_windows(logs, time_col=time_col), out_dir, checkpoint,
                                  "endpoint_windows", available_now=until is None), until)
    return read_newest(spark, out_dir)


def stream_top_endpoints(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, until: Until | None = None) -> DataFrame:
    """The window counts after each micro-batch, sorted by count across all windows."""
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    run(start_complete_table(endpoint_windows(logs), out_dir, checkpoint, "top_endpoints", _by_count, available_now=until is None), until)
    return _by_count(read_newest(spark, out_dir))


def stream_windows_with_watermark(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                                  delay: str = "10 minutes",
                                  max_files_per_trigger: int | None = None, until: Until | None = None) -> DataFrame:
    """Endpoint windows by log time with bounded state: a window is emitted once
    the watermark (latest event time minus ``delay``) passes its end, and lines
    older than the watermark are dropped."""
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    table = endpoint_windows(logs, watermark=delay)
    run(start_append_table(table, out_dir, checkpoint, "windows_with_watermark", available_now=until is None), until)
    return spark.read.parquet(out_dir)


def ingest_access_logs(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, until: Until | None = None) -> DataFrame:
    """Parse new log files and append them to a Parquet table folder, exactly once across restarts."""
    logs = stream_access_logs(spark, folder, max_files_per_trigger)
    run(start_append_table(logs, out_dir, checkpoint, "ingest_access_logs", available_now=until is None), until)
    return spark.read.parquet(out_dir)
