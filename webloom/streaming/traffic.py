"""Structured Streaming traffic reports over a folder of access-log files.

Source: every new file under the watched folder is a delivery; its lines arrive at the file's
modification time.  A file name that was already read (a re-sent copy, possibly in another
sub-folder) is skipped: each micro-batch keeps only first deliveries of names not yet in the job's
file ledger.

Sinks are written inside ``foreachBatch`` and keyed by the micro-batch id, so a retried batch
replaces its own output instead of adding to it; together with the query checkpoint this gives
exactly-once results across restarts.  Readers sum the per-batch partial counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webloom.operators import traffic as T
from webloom.sources.weblog import first_delivery

TEN_SECONDS = "10 seconds"
HOUR = "1 hour"
REPORT_SCHEMA = "batch_start timestamp, report string, key string, pv bigint, batch_id bigint"
HOURS_SCHEMA = "hour_start timestamp, pv bigint, batch_id bigint"
LATE_SCHEMA = "file_name string, arrived_at timestamp, line string, hour_start timestamp, batch_id bigint"
STATE_SCHEMA = "hour_start timestamp, pv bigint"
CLOCK_SCHEMA = "newest timestamp"


def log_file_stream(spark: SparkSession, watch_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file_name, arrived_at, line`` from text files landing under ``watch_path`` (a glob is allowed)."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(watch_path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


class BatchFolders:
    """Tables that batches of a stream write under ``path``, one folder ``<key>=<number>`` each.

    Only folders that were written to the end are seen, so a batch that broke off leaves no trace for its retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._made = spark, path, set()
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def numbers(self, key: str = "batch_id") -> list[int]:
        names = [s.getPath().getName() for s in self._fs.listStatus(self._folder)] if self._fs.exists(self._folder) else []
        found = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{key}="))
        return [n for n in found if self._fs.exists(self._at(f"{key}={n}/_SUCCESS"))]

    def write(self, df: DataFrame, number: int, key: str = "batch_id") -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{key}={number}")
        self._made.add((key, number))

    def drop_before(self, number: int, key: str = "batch_id") -> None:
        """Delete what this object wrote for smaller numbers; folders of earlier runs stay."""
        for made in sorted(m for m in self._made if m[0] == key and m[1] < number):
            self._fs.delete(self._at(f"{key}={made[1]}"), True)
            self._made.discard(made)


class FileLedger:
    """Names of the log files that a stream has read, by batch.

    Every ``merge_every`` batches the names so far are merged into one table, so a batch reads that table and a bounded
    number of small ones, however long the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 32):
        self.spark, self.merge_every, self.folders = spark, merge_every, BatchFolders(spark, path)

    def before(self, batch_id: int) -> DataFrame:
        """``file_name`` of all files that batches before this one have read."""
        merged = max((n for n in self.folders.numbers("merged") if n <= batch_id), default=0)  # holds the batches below n
        recent = [n for n in self.folders.numbers() if merged <= n < batch_id]
        paths = [f"{self.folders.path}/merged={merged}"] * (merged > 0) + [f"{self.folders.path}/batch_id={n}" for n in recent]
        names = self.spark.read.schema("file_name string").parquet(*paths) if paths else self.spark.createDataFrame([], "file_name string")
        if len(recent) < self.merge_every:
            return names
        self.folders.write(names, batch_id, "merged")
        self.folders.drop_before(batch_id)
        self.folders.drop_before(batch_id, "merged")
        return self.spark.read.schema("file_name string").parquet(f"{self.folders.path}/merged={batch_id}")

    def new_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines of the batch's first deliveries whose file name no earlier batch has read; notes their names."""
        firsts = first_delivery(batch).join(self.before(batch_id), "file_name", "left_anti")
        self.folders.write(firsts.select("file_name").distinct(), batch_id)
        return firsts


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
         trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"processingTime": TEN_SECONDS}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def traffic_stream_reports(spark: SparkSession, watch_path: str, out_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None, interval: str = TEN_SECONDS,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the six page-view reports per ``interval`` batch of file arrival time.

    Each micro-batch is aggregated on its own (nothing carries over) and written to
    ``<out_dir>/reports/batch_id=<n>``; read the result with :func:`read_stream_reports`.
    """
    ledger = FileLedger(spark, f"{out_dir}/files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = ledger.new_deliveries(batch, batch_id)
        parsed = T.parsed_lines(lines).withColumn("batch_start", T.floor_to(F.col("arrived_at"), interval))
        T.six_reports(parsed, by=["batch_start"]).write.mode("overwrite").parquet(f"{out_dir}/reports/batch_id={batch_id}")
        batch.unpersist()

    stream = log_file_stream(spark, watch_path, max_files_per_trigger)
    return _run(stream, handle, checkpoint_dir, trigger, None)


def read_stream_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_start, report, key, pv`` summed over micro-batches (a 10-second batch may span two)."""
    parts = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/reports")
    return parts.groupBy("batch_start", "report", "key").agg(F.sum("pv").alias("pv"))


def hourly_pv_stream(spark: SparkSession, watch_path: str, out_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None, allowed_lateness_hours: int = 2,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start page views per hour of logged time, setting aside lines that arrive too late.

    A line is on time when it arrives at most ``allowed_lateness_hours`` after its hour ends, and
    late otherwise (late lines go to the side output ``<out_dir>/late``).  Per-hour state -- the
    on-time count of every hour still open -- lives in ``<out_dir>/state/batch_id=<n>``: each
    micro-batch adds its counts to the previous state, moves the hours whose deadline has passed
    (by the newest arrival seen so far) to the final output ``<out_dir>/hours`` and keeps the rest.
    Everything a batch writes is keyed by its id, so a retried batch replaces its own output and a
    restart from the checkpoint continues from the last committed state.  Older states are deleted.
    """
    ledger, states, clocks = FileLedger(spark, f"{out_dir}/files"), BatchFolders(spark, f"{out_dir}/state"), BatchFolders(spark, f"{out_dir}/clock")
    deadline = F.expr(f"INTERVAL {int(allowed_lateness_hours) + 1} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = T.log_fields(ledger.new_deliveries(batch, batch_id)).where(F.col("logged_at").isNotNull())
        timed = lines.withColumn("hour_start", T.floor_to(F.col("logged_at"), HOUR)).withColumn(
            "late", F.col("arrived_at") > F.col("hour_start") + deadline).persist()
        timed.where(F.col("late")).select("file_name", "arrived_at", "line", "hour_start").write.mode(
            "overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        counts = timed.where(~F.col("late")).groupBy("hour_start").agg(F.count(F.lit(1)).alias("pv"))

        prev = max((n for n in states.numbers() if n < batch_id), default=None)
        newest = batch.agg(F.max("arrived_at").alias("t")).first()["t"]
        if prev is not None:
            state = spark.read.schema(STATE_SCHEMA).parquet(f"{out_dir}/state/batch_id={prev}")
            seen = spark.read.schema(CLOCK_SCHEMA).parquet(f"{out_dir}/clock/batch_id={prev}").first()
            if seen is not None and seen["newest"] is not None and (newest is None or seen["newest"] > newest):
                newest = seen["newest"]
            merged = state.select("hour_start", "pv").unionByName(counts).groupBy("hour_start").agg(
                F.sum("pv").alias("pv"))
        else:
            merged = counts
        clocks.write(spark.createDataFrame([(newest,)], CLOCK_SCHEMA), batch_id)
        closed = (F.col("hour_start") + deadline < F.lit(newest)) if newest is not None else F.lit(False)
        merged = merged.withColumn("_closed", closed).persist()
        merged.where("_closed").select("hour_start", "pv").write.mode("overwrite").parquet(
            f"{out_dir}/hours/batch_id={batch_id}")
        states.write(merged.where(~F.col("_closed")).select("hour_start", "pv"), batch_id)
        if prev is not None:  # its batch is over, so nothing will start from an older one
            states.drop_before(prev)
            clocks.drop_before(prev)
        merged.unpersist()
        timed.unpersist()
        batch.unpersist()

    stream = log_file_stream(spark, watch_path, max_files_per_trigger)
    return _run(stream, handle, checkpoint_dir, trigger, None)


def read_hourly_pv(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour_start, pv, late`` per hour that has any line so far (closed hours plus open state)."""
    closed = spark.read.schema(HOURS_SCHEMA).parquet(f"{out_dir}/hours").select("hour_start", "pv")
    last = max(BatchFolders(spark, f"{out_dir}/state").numbers(), default=None)
    if last is not None:
        open_hours = spark.read.schema(STATE_SCHEMA).parquet(f"{out_dir}/state/batch_id={last}")
        closed = closed.unionByName(open_hours.select("hour_start", "pv"))
    on_time = closed.groupBy("hour_start").agg(F.sum("pv").alias("pv"))
    late = spark.read.schema(LATE_SCHEMA).parquet(f"{out_dir}/late").groupBy("hour_start").agg(F.count(F.lit(1)).alias("late"))
    j = on_time.join(late, "hour_start", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select("hour_start", F.coalesce("pv", zero).cast("bigint").alias("pv"),
                    F.coalesce("late", zero).cast("bigint").alias("late"))
