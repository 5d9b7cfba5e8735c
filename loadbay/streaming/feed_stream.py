"""The feed as a stream of delivered files.

* ``drop_repeated_lines``: Spark's stateful de-duplication on the file line
  key; the state store remembers passed lines across batches and restarts.
* ``HourlyChangeCounts``: hourly change counts with late rows dropped by a
  48-hour watermark over earlier runs, kept exactly: a row is late if its
  time is before (largest time of earlier runs) - 48 h. Open windows are
  kept as state and emitted once the watermark passes their end.
* ``ArrivingRuns``: the daily load driven by the stream; a run's rows may
  arrive in any number of batches.

The stateful sinks use ``foreachBatch`` and commit per batch to a run store
keyed by the batch id, so a batch replayed after a restart is skipped
instead of being applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from loadbay.accounts.schema import FEED_SCHEMA
from loadbay.functions.text import norm_upper
from loadbay.plans.job_load import JobLoad
from loadbay.plans.store import RunStore

LINE_KEY = ["file_name", "line_no"]
COUNTS_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()), StructField("action", StringType()),
    StructField("changes", LongType()),
])
CLOCK_SCHEMA = StructType([StructField("max_seen", TimestampNTZType())])


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read delivered feed files (Parquet, a folder or a glob of folders)
    as a stream with the feed's explicit schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def drop_repeated_lines(stream: DataFrame) -> DataFrame:
    """Pass each (file_name, line_no) once, across all batches."""
    return stream.dropDuplicates(LINE_KEY)


def write_parquet_stream(stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet with a checkpoint; with ``available_now``
    it processes what has arrived and stops, and resumes there next time."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _runs_in(batch: DataFrame) -> list[int]:
    """The run numbers in a micro-batch, ascending (a handful of values)."""
    return [int(r["run_no"]) for r in batch.select("run_no").distinct().orderBy("run_no").collect()]


def _ts(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


# The full hour of ``changed_at``, which has no time zone: truncating functions
# would go through the session's zone and shift hours at a change to summer time.
FULL_HOUR = "changed_at - make_dt_interval(0, 0, minute(changed_at), extract(SECOND FROM changed_at))"


class HourlyChangeCounts:
    """Counts of changes per hour of ``changed_at`` and normalised action.

    State per committed batch: ``open`` windows (not yet passed by the
    watermark), ``emitted`` windows (final, written once) and the clock
    (largest ``changed_at`` seen so far).
    """

    def __init__(self, spark: SparkSession, state_dir: str, lateness_hours: int = 48):
        self.spark = spark
        self.store = RunStore(spark, state_dir)
        self.lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def _state(self, done: dict[int, str]) -> tuple[DataFrame, str | None, int | None]:
        if not done:
            empty = self.spark.createDataFrame([], COUNTS_SCHEMA)
            return empty, None, None
        last = max(done)
        open_ = self.store.read(last, "open", COUNTS_SCHEMA, done)
        clock = self.store.read(last, "clock", CLOCK_SCHEMA, done).select(
            F.col("max_seen").cast("string").alias("m")).collect()
        return open_, (clock[0]["m"] if clock else None), last

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.finished()
        if batch_id in done:
            return
        open_, max_seen, _ = self._state(done)
        emitted = []
        for run in _runs_in(batch):
            rows = batch.where(F.col("run_no") == F.lit(run))
            counted = rows.where(F.col("changed_at").isNotNull())
            if max_seen is not None:
                counted = counted.where(F.col("changed_at") >= _ts(max_seen) - self.lateness)
            agg = (counted.groupBy(F.expr(FULL_HOUR).alias("window_start"), norm_upper("action").alias("action"))
                   .agg(F.count(F.lit(1)).alias("changes")))
            open_ = (open_.unionByName(agg).groupBy("window_start", "action")
                     .agg(F.sum("changes").cast("bigint").alias("changes")))
            run_max = rows.agg(F.max("changed_at").cast("string").alias("m")).collect()[0]["m"]
            if run_max is not None and (max_seen is None or run_max > max_seen):
                max_seen = run_max
        if max_seen is not None:
            # windows that end at or before the watermark can receive no more rows
            passed = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= (_ts(max_seen) - self.lateness)
            emitted.append(open_.where(passed))
            open_ = open_.where(~passed)
        attempt = self.store.begin(batch_id)
        self.store.write(open_, batch_id, attempt, "open")
        final = emitted[0] if emitted else self.spark.createDataFrame([], COUNTS_SCHEMA)
        self.store.write(final, batch_id, attempt, "emitted")
        clock = self.spark.createDataFrame([(max_seen,)], "m STRING").select(
            F.col("m").cast("timestamp_ntz").alias("max_seen"))
        self.store.write(clock, batch_id, attempt, "clock")
        self.store.commit(batch_id, attempt)

    def result(self) -> DataFrame:
        """All windows: those emitted by every batch plus the open ones."""
        done = self.store.finished()
        out, _, last = self._state(done)
        for b in sorted(done):
            out = out.unionByName(self.store.read(b, "emitted", COUNTS_SCHEMA, done))
        return out


def start_hourly_counts(stream: DataFrame, counter: HourlyChangeCounts, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(counter.process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class ArrivingRuns:
    """The daily load fed by a stream, whose micro-batches need not match runs.

    Every batch's rows are kept by batch and run. A run is loaded once its
    delivery is complete: when rows of a later run arrive, or when the caller
    says so with :meth:`load_through`. Runs without rows are loaded like any
    other. Rows that arrive after their run was loaded go into the next one.
    A repeated batch writes the same rows again, and finished runs are skipped.
    """

    def __init__(self, load: JobLoad):
        self.load = load
        self.root = f"{load.store.root}/arrivals"
        load.prepare_lookups()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*FEED_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("run_no")
         .parquet(f"{self.root}/rows/batch={batch_id}"))
        newest = batch.agg(F.max("run_no")).first()[0]
        if newest is not None:
            self.load_through(newest - 1)

    def load_through(self, last: int) -> None:
        """Load every run up to ``last`` that is not finished, in order."""
        spark, finished = self.load.spark, self.load.finished()
        todo = [run for run in range(self.load.first_run, last + 1) if run not in finished]
        if not todo:
            return
        kinds = StructType([*FEED_SCHEMA.fields, StructField("batch", LongType())])
        spark.createDataFrame([], FEED_SCHEMA).write.mode("overwrite").partitionBy("run_no").parquet(
            f"{self.root}/rows/batch=-1")  # so that there is a folder before the first batch
        rows = spark.read.schema(kinds).option("basePath", f"{self.root}/rows").parquet(f"{self.root}/rows")
        newest = rows.agg(F.coalesce(F.max("batch"), F.lit(-1)).cast("long").alias("batch")).first()["batch"]
        for run in todo:
            taken = -1
            if run > self.load.first_run:
                taken = spark.read.schema("batch long").json(f"{self.root}/taken/run={run - 1}").first()["batch"]
            late = (F.col("run_no") < run) & (F.col("batch") > taken)
            delivered = (rows.where((F.col("run_no") == run) | late).withColumn("run_no", F.lit(run))
                         .select(*FEED_SCHEMA.fieldNames()))
            spark.range(1).select(F.lit(newest).alias("batch")).write.mode("overwrite").json(f"{self.root}/taken/run={run}")
            self.load.run(run, delivered=delivered)


def start_feed_load(stream: DataFrame, runs: ArrivingRuns, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(runs.process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
