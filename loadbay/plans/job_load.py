"""Running load jobs, run by run, over a run store.

Run r of a job takes the rows left waiting by run r - 1, adds 1 to their retry
counters, adds the rows delivered for r at 0, and maps and looks up all fields
from the raw text again. It writes, into its own attempt folder:

* ``resolved``    every row with its fields, by ``step``: ready, rejected (ready,
                  but with an unknown action), waiting, or overtaken (repaired too
                  late: a newer delivery was applied). Rows are stored without the
                  fields that mappers make (but settled ones with their key), which
                  are made again when read
* ``superseded``  the keys that waiting rows share with rows that are not waiting;
                  the other waiting rows are pending, and the next run takes them over
* ``target``      one of the parts of the target table that the run changes

and only then commits. A run therefore either finished completely or is
ignored; a restart after a stop re-runs from the last finished run's state.

Rows are stored once and whole rows are seldom moved. Lookups by time are
answered once for all runs that are prepared together: a row carries the record
it can resolve to and the time in which it does. Keys are compared on their own.

The target table is kept in parts by a hash of its key. The first run writes all
of them as given, without moving the records, and every later one rewrites one that
it changes. A reader puts the ready rows of the runs since then on top (the first
run's own, too), the last in delivery order per record and run.
A deleted record stays behind as an empty one: it remembers the latest delivery
applied, so that a repaired older row does not bring the record back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from loadbay.functions.actions import is_known_action, normalize_action
from loadbay.operators.lookups import lookup_join, resolved_as_of, unique_at, visibility_windows
from loadbay.operators.mapping import apply_converter, join_option_set, map_columns
from loadbay.operators.routing import (
    OVERTAKEN, PENDING, READY, REJECTED, SUPERSEDED, WAITING, all_present, distinct_keys,
)
from loadbay.plans.store import Commit, RunStore
from loadbay.spec import Job, Lookup

# Delivery order of feed rows: run, then file, then line.
DELIVERY_ORDER = ("run_no", "file_name", "line_no")
PARTS = 8
#: A lookup or option table, or a function that gives it as a run finds it.
Table = DataFrame | Callable[[int], DataFrame]


class RunStopped(RuntimeError):
    """Raised when an attempt is stopped part way (see ``JobLoad.run``)."""


def map_rows(rows: DataFrame, job: Job, option_labels: DataFrame | None = None) -> DataFrame:
    """Add all fields that the job maps; every input column is kept. Option sets
    come from the small label table, which Spark broadcasts by its size."""
    for target, (source, set_name) in job.option_sets.items():
        rows = join_option_set(rows, option_labels, source, target, set_name)
    rows = map_columns(rows, job.mappers)
    for target, converter in job.converters.items():
        rows = apply_converter(rows, target, converter)
    return rows


class JobLoad:
    def __init__(self, spark: SparkSession, job: Job, state_dir: str, feed: DataFrame, schedule: Mapping[int, str],
                 tables: Mapping[str, Table], staged: DataFrame | None = None, target: DataFrame | None = None,
                 first_run: int = 1, stage_feed: bool = True, apply: bool = True, parts: int = PARTS):
        """``feed`` holds the delivered rows of all runs, ``staged`` those waiting
        before the first run and ``target`` the target table before it.
        ``schedule`` gives each run's time as text. ``tables`` are the lookup
        tables and ``option_labels``, by name.

        ``stage_feed=False`` is for a feed already laid out by run (folders
        partitioned by ``run_no``, or files sorted by it so Parquet statistics
        skip other runs): runs then filter the feed directly instead of
        writing it once partitioned by run. With ``apply=False`` runs
        only route their rows and leave the target table alone. ``parts`` should
        make a part some hundred megabytes large."""
        self.spark = spark
        self.job = job
        self.feed = feed
        self.staged = staged
        self.initial = target
        self.schedule = dict(schedule)
        self.tables = tables
        self.first_run = first_run
        self.stage_feed = stage_feed
        self.apply = apply
        self.parts = parts
        self.store = RunStore(spark, state_dir)
        self._commits: dict[int, Commit] = self.store.commits()
        self._windows: dict[str, DataFrame] = {}
        self._deliveries: DataFrame | None = None
        self._resolved_schema: StructType | None = None
        self._candidates: dict[int, list[StructField]] = {}  # by run, those its waiting rows carry

    # -- inputs ---------------------------------------------------------
    def table(self, name: str | DataFrame, run: int) -> DataFrame:
        """A lookup table by name: one given to the load, else a catalog table."""
        if isinstance(name, DataFrame):
            return name
        found = self.tables.get(name)
        if found is None:
            return self.spark.table(name)
        return found if isinstance(found, DataFrame) else found(run)

    def scheduled_at(self, run: int) -> Column:
        """A run's schedule as a timestamp without time zone."""
        return F.lit(self.schedule[run]).cast("timestamp_ntz")

    def schedule_next(self, run: int) -> None:
        """Schedule ``run`` one day after the run before it."""
        self.schedule[run] = str(datetime.fromisoformat(self.schedule[run - 1]) + timedelta(days=1))

    def carried_rows(self, run: int) -> DataFrame:
        """The rows run ``run`` takes over, with their counters aged by one."""
        return self._carried(run, [])

    def _carried(self, run: int, candidates: list[StructField]) -> DataFrame:
        if run != self.first_run:
            carried = self._waiting({run - 1: self.finished()[run - 1]}, candidates).where(F.col("outcome") == PENDING)
        elif self.staged is not None:
            carried = self.staged
        else:
            carried = self.spark.createDataFrame([], StructType(
                self.feed.schema.fields + [StructField("retry_count", IntegerType())]))
        return carried.select(*self.feed.columns, *[c.name for c in candidates],
                              (F.coalesce(F.col("retry_count"), F.lit(0)) + 1).cast("int").alias("retry_count"))

    def prepare_for_runs(self, last: int) -> None:
        """Before several runs: stage the deliveries by run and prepare the lookups,
        so that no run scans the whole feed or aggregates the lookup tables again."""
        self.prepare_lookups()
        if self.stage_feed and self._deliveries is None:
            self.use_deliveries(self.stage_deliveries(last))

    def prepare_lookups(self) -> None:
        """Compute the visibility windows of lookup tables once for all runs."""
        for lookup in self.job.lookups:
            if lookup.created and lookup.target not in self._windows:
                path = f"{self.store.root}/windows/{lookup.target}"
                windows = self._visibility(lookup)
                windows.write.mode("overwrite").parquet(path)
                self._windows[lookup.target] = self.spark.read.schema(windows.schema).parquet(path)

    def stage_deliveries(self, last: int) -> DataFrame:
        """Write the feed once, partitioned by delivering run and with its candidates,
        so that each run reads only its own files instead of scanning the whole feed."""
        path = f"{self.store.root}/deliveries"
        rows = self._with_candidates(self.feed.where(F.col("run_no").between(self.first_run, last)))
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("run_no").parquet(path)
        return self.spark.read.schema(rows.schema).option("basePath", path).parquet(path).select(*rows.columns)

    def _with_candidates(self, rows: DataFrame) -> DataFrame:
        """Add, for each prepared lookup by a raw column, the record that a row's value
        can resolve to and the time in which it does."""
        for lookup in self.job.lookups:
            name, windows = f"candidate_{lookup.target}", self._windows.get(lookup.target)
            if windows is None or lookup.source not in self.feed.columns or name in rows.columns:
                continue
            known = windows.select(F.col(lookup.search).alias("_search"), F.struct(
                F.col(lookup.returned).alias("value"), "unique_from", "unique_until").alias(name))
            rows = rows.join(known, rows[lookup.source] == known["_search"], "left").drop("_search")
        return rows

    def use_deliveries(self, deliveries: DataFrame) -> None:
        self._deliveries = deliveries

    def new_rows(self, run: int, delivered: DataFrame | None = None) -> DataFrame:
        if delivered is None:
            delivered = self.feed if self._deliveries is None else self._deliveries
        rows = self.job.accepts(delivered.where(F.col("run_no") == F.lit(run)))
        return rows.select(*self.feed.columns, *self._candidates_in(rows), F.lit(0).cast("int").alias("retry_count"))

    def _candidates_in(self, rows: DataFrame) -> list[str]:
        own = {f"candidate_{lookup.target}" for lookup in self.job.lookups}
        return [c for c in rows.columns if c in own]

    def _visibility(self, lookup: Lookup) -> DataFrame:
        return visibility_windows(self.table(lookup.table, self.first_run), lookup.search, lookup.created,
                                  [lookup.returned], lookup.returned)

    def mapped(self, rows: DataFrame, run: int) -> DataFrame:
        return map_rows(rows, self.job, self.table("option_labels", run) if self.job.option_sets else None)

    @property
    def _remade(self) -> dict[str, Column]:
        """The mappers whose fields follow from a stored row's raw columns alone."""
        job, raw = self.job, set(self.feed.columns)
        if raw & {*job.mappers, *job.option_sets, *job.converters}:
            return {}
        changed = {*job.converters, *[lookup.target for lookup in job.lookups]}
        return {name: mapper for name, mapper in job.mappers.items() if name not in changed}

    def _refilled(self, stored: DataFrame) -> DataFrame:
        """Stored rows with their mapped fields; repaired values stay."""
        return stored.withColumns({name: F.coalesce(F.col(name), mapper) for name, mapper in self._remade.items()})

    def resolved(self, rows: DataFrame, run: int) -> DataFrame:
        """Map ``rows`` and fill their references as ``run`` finds them."""
        rows = self.mapped(rows, run)
        for lookup in self.job.lookups:
            candidate = f"candidate_{lookup.target}"
            if candidate in rows.columns:
                resolves = unique_at(rows, self.scheduled_at(run), f"{candidate}.")
                rows = rows.withColumn(lookup.target, F.when(resolves, F.col(f"{candidate}.value")))
                continue
            if lookup.created:
                windows = self._windows.get(lookup.target)
                known = resolved_as_of(self._visibility(lookup) if windows is None else windows, self.scheduled_at(run))
            else:
                known = self.table(lookup.table, run)
            rows = lookup_join(rows, known, lookup.source, lookup.search, lookup.returned, lookup.target)
        return rows

    # -- one run --------------------------------------------------------
    def run(self, run: int, delivered: DataFrame | None = None, stop_after: str | None = None) -> None:
        """Execute run ``run`` and commit it. ``delivered`` replaces the feed
        rows of the run (a streamed batch); ``stop_after`` names a dataset
        after whose write the attempt stops with ``RunStopped``, leaving the
        run unfinished, as when a job is killed part way."""
        if run != self.first_run and (run - 1) not in self._commits:
            raise RuntimeError(f"run {run - 1} must finish before run {run}")
        carried = self._with_candidates(self._carried(run, self._candidates.get(run - 1, [])))
        rows = carried.unionByName(self._with_candidates(self.new_rows(run, delivered)))
        self._execute(run, self.resolved(rows, run), stop_after=stop_after)

    def repair(self, run: int, rows: DataFrame) -> None:
        """Run ``run`` on waiting rows that were repaired instead of on new ones.

        ``rows`` are all rows of :meth:`carried_rows` with their fields and
        references, repaired where possible. A repaired row changes nothing if a
        later delivery for the same record was applied before; the rest stay
        staged."""
        self._execute(run, rows, repaired=True)

    def _execute(self, run: int, resolved: DataFrame, repaired: bool = False, stop_after: str | None = None) -> None:
        store, attempt, job = self.store, self.store.begin(run), self.job

        def keep(rows: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
            path = store.write(rows, run, attempt, name, partition_by)
            if stop_after == name:
                raise RunStopped(f"run {run} stopped after writing {name}")
            return self.spark.read.schema(rows.schema).option("basePath", path).parquet(path)

        accepted = F.lit(True) if job.action is None else is_known_action(job.action)
        step = F.when(~all_present(job.required), WAITING).when(accepted, READY).otherwise(REJECTED)
        candidates = self._candidates_in(resolved)
        rows = resolved.withColumn("step", step).withColumn("loaded_at", self.scheduled_at(run)).withColumns(
            {c: F.when(F.col("step") == WAITING, F.col(c)) for c in candidates})
        if repaired and self.apply:
            rows = self._overtaken(rows, run)
        if not repaired:
            # the key of settled rows stays, because every reader of changes compares it
            kept = F.when(F.col("step") != WAITING, F.col(job.entity.key))
            rows = rows.withColumns({name: kept if name == job.entity.key else F.lit(None).cast(resolved.schema[name].dataType)
                                     for name in self._remade})
        self._resolved_schema = resolved.drop(*candidates).schema
        rows = self._refilled(keep(rows, "resolved", ["step"]))
        waiting = distinct_keys(rows.where(F.col("step") == WAITING), job.key)
        shared = waiting.join(distinct_keys(rows.where(F.col("step") != WAITING), job.key), job.key, "left_semi")
        with ThreadPoolExecutor(1) as beside:  # waiting rows and the target table don't depend on each other
            settled = beside.submit(lambda: keep(shared.limit(0) if repaired else shared, "superseded"))
            parts = self._apply(run, attempt, keep) if self.apply else ()
            settled.result()
        store.commit(run, attempt, parts)
        self._commits[run] = Commit(attempt, tuple(parts))
        self._candidates[run] = [resolved.schema[c] for c in candidates]

    def _overtaken(self, rows: DataFrame, run: int) -> DataFrame:
        """Mark ready rows whose record has had a later delivery applied."""
        key, record = next(iter(self.job.record.items()))
        applied = self._records(run - 1, ["applied"]).where(F.col("applied").isNotNull()).select(
            F.col(key).alias("_key"), F.col("applied").alias("_applied")).dropDuplicates(["_key"])
        late = (F.col("step") == READY) & (F.struct(*DELIVERY_ORDER) <= F.col("_applied"))
        return rows.join(applied, record.cast(self.record_schema[key].dataType) == F.col("_key"), "left").withColumn(
            "step", F.when(late, OVERTAKEN).otherwise(F.col("step"))).drop("_key", "_applied")

    def run_through(self, last: int) -> None:
        """Run every unfinished run up to ``last`` in order, resuming after
        the last finished one."""
        run_jobs([self], last)

    def replay(self, load_runs: DataFrame, last: int | None = None) -> None:
        """Re-enact the run log: each attempt in order; an attempt logged as
        stopped is stopped after writing part of its outputs, and the next
        attempt resumes from the last finished run."""
        attempts = (load_runs.where(F.col("run_no") >= F.lit(self.first_run))
                    .select("run_no", "attempt", "outcome").orderBy("run_no", "attempt").collect())
        self.prepare_for_runs(last or max([int(a["run_no"]) for a in attempts], default=self.first_run))
        for a in attempts:
            run = int(a["run_no"])
            if last is not None and run > last:
                break
            self.run_through(run - 1)
            if a["outcome"] == "stopped":
                try:
                    self.run(run, stop_after="superseded")
                except RunStopped:
                    pass
            elif run not in self._commits:
                self.run(run)

    # -- the target table -----------------------------------------------
    @property
    def record_schema(self) -> StructType:
        """Columns of the target table, which ends with ``modified_at``."""
        return self.initial.schema

    @property
    def _values(self) -> list[str]:
        return list(self.job.record)[1:]

    @property
    def _stored_schema(self) -> StructType:
        """A part's records, the latest delivery applied to each, and whether it lives."""
        applied = StructType([self.feed.schema[c] for c in DELIVERY_ORDER])
        return StructType(self.record_schema.fields + [
            StructField("live", BooleanType()), StructField("applied", applied), StructField("part", IntegerType())])

    def _ready_changes(self, runs: dict[int, str]) -> DataFrame:
        """The ready rows of ``runs`` as changes of records, with ``load_run``."""
        types = self.record_schema
        schema = StructType(self._routed_schema.fields + [StructField("step", StringType()), StructField("loaded_at", TimestampNTZType())])
        action = F.lit("INSERT") if self.job.action is None else normalize_action(self.job.action)
        ready = self._refilled(self.store.read_runs("resolved", schema, runs).where(F.col("step") == READY))
        return ready.select(*[c.cast(types[name].dataType).alias(name) for name, c in self.job.record.items()],
                            action.alias("change_action"), F.struct(*DELIVERY_ORDER).alias("delivery"),
                            F.col("loaded_at").alias("modified_at"), "load_run").where(
            F.col(next(iter(self.job.record))).isNotNull())

    def _part(self) -> Column:
        return F.pmod(F.hash(next(iter(self.job.record))), F.lit(self.parts))

    def _apply(self, run: int, attempt: str, keep: Callable[..., DataFrame]) -> list[int]:
        """Write one of the target table's parts that the run changes (the first run:
        all); returns for each part the run that wrote it last."""
        current = self._commits[run - 1].parts if run - 1 in self._commits else ()
        rewritten: Sequence[int] = range(self.parts)
        if current:
            changed = sorted(row[0] for row in self._ready_changes({run: attempt}).select(self._part()).distinct().collect())
            # the one written longest ago; one part at least, so that the run's folder exists
            rewritten = [min(changed, key=lambda part: current[part], default=0)]
        runs = self._finished_through(run - 1) | {run: attempt}
        names = self._stored_schema.fieldNames()[1:-1]
        records = self._first_records() if len(runs) == 1 else self._merged(current, runs, rewritten, names)
        keep(records.withColumn("part", self._part()), "target", ["part"])
        return [run if part in rewritten else current[part] for part in range(self.parts)]

    def _merged(self, written: Sequence[int], runs: dict[int, str], parts: Sequence[int], columns: Sequence[str]) -> DataFrame:
        """The records in ``parts`` with ``columns``: as the run in ``written`` left
        each part, with the changes of later ``runs`` on top. Both are grouped by key
        in one go, so that a join on the key afterwards need not move them again."""
        key = next(iter(self.job.record))
        before = self._parts_as_written(written, parts) if written else self._first_records()
        first = min(runs)
        held = [first - 1 if run == first else run for run in written]  # the last run whose changes a part holds
        since = {run: attempt for run, attempt in runs.items() if not held or run > min(held[part] for part in parts)}
        if not since:
            return before.select(key, *columns)
        changes = self._ready_changes(since)
        if len(parts) < self.parts:
            changes = changes.where(self._part().isin(*parts))
        if held:
            changes = changes.where(F.col("load_run") > F.get(F.array(*map(F.lit, held)), self._part()))
        live, fields = F.col("change_action") != "DELETE", [c for c in columns if c not in ("live", "applied")]
        applied = F.col("applied") if "applied" in columns else F.lit(None).cast(self._stored_schema["applied"].dataType)
        states = before.select(
            key, F.lit(None).cast("int").alias("load_run"), applied.alias("delivery"), F.struct("live", *fields).alias("state"),
        ).unionByName(changes.select(
            key, "load_run", "delivery", F.struct(live.alias("live"), *[F.when(live, F.col(c)).alias(c) for c in fields]).alias("state")))
        last = [F.max_by("state", F.struct("load_run", "delivery")).alias("state")]
        if "applied" in columns:
            last.append(F.max("delivery").alias("applied"))
        return states.groupBy(key).agg(*last).select(key, *[c if c == "applied" else F.col(f"state.{c}").alias(c) for c in columns])

    def _parts_as_written(self, written: Sequence[int], parts: Iterable[int]) -> DataFrame:
        """The records in ``parts``, each part read from the run that wrote it last."""
        by_run: dict[int, list[int]] = {}
        for part in parts:
            by_run.setdefault(written[part], []).append(part)
        records = self.store.read_runs("target", self._stored_schema, {run: self._commits[run].attempt for run in by_run})
        return records.where(reduce(or_, [(F.col("load_run") == run) & F.col("part").isin(own) for run, own in by_run.items()]))

    def _first_records(self) -> DataFrame:
        return self.initial.withColumns({
            "live": F.lit(True), "applied": F.lit(None).cast(self._stored_schema["applied"].dataType)})

    def _records(self, run: int, columns: Sequence[str]) -> DataFrame:
        """All records after ``run``, deleted ones too, with their key and ``columns``."""
        if run < self.first_run:
            return self._first_records().select(next(iter(self.job.record)), *columns)
        if run not in self._commits:
            raise KeyError(f"run {run} has not finished")
        return self._merged(self._commits[run].parts, self._finished_through(run), range(self.parts), columns)

    # -- reading results ------------------------------------------------
    def finished(self) -> dict[int, str]:
        return {run: commit.attempt for run, commit in self._commits.items()}

    def _finished_through(self, last: int | None) -> dict[int, str]:
        return {run: attempt for run, attempt in self.finished().items() if last is None or run <= last}

    @property
    def _routed_schema(self) -> StructType:
        if self._resolved_schema is None:
            run = min(self.schedule)
            rows = self.resolved(self.new_rows(run), run)
            self._resolved_schema = rows.drop(*self._candidates_in(rows)).schema
        return self._resolved_schema

    def all_rows(self, last: int | None = None) -> DataFrame:
        """Every row of every finished run with its ``step`` and ``outcome`` in
        ``load_run``; rejected rows count as ready."""
        return self._rows(self._finished_through(last))

    def _rows(self, runs: dict[int, str]) -> DataFrame:
        columns = self._routed_schema.fieldNames()
        schema = StructType(self._routed_schema.fields + [StructField("step", StringType())])
        settled = self._refilled(self.store.read_runs("resolved", schema, runs).where(F.col("step") != WAITING))
        return settled.select(*columns, "load_run", "step", F.lit(READY).alias("outcome")).unionByName(
            self._waiting(runs).select(*columns, "load_run", F.lit(WAITING).alias("step"), "outcome"))

    def _waiting(self, runs: dict[int, str], candidates: Sequence[StructField] = ()) -> DataFrame:
        """The waiting rows of ``runs`` with their outcome. The superseded keys are few,
        so Spark usually broadcasts them and the rows stay where they are."""
        key, fields = self.job.key, [*self._routed_schema.fields, *candidates]
        rows = self.store.read_runs("resolved", StructType([*fields, StructField("step", StringType())]), runs)
        shared = self.store.read_runs("superseded", StructType([self._routed_schema[key]]), runs)
        return self._refilled(rows.where(F.col("step") == WAITING)).join(
            shared.withColumn("outcome", F.lit(SUPERSEDED)), [key, "load_run"], "left").select(
            *[f.name for f in fields], "load_run", F.coalesce("outcome", F.lit(PENDING)).alias("outcome"))

    def rows(self, run: int) -> DataFrame:
        """Every row of ``run`` with its outcome."""
        return self._rows({run: self._commits[run].attempt}).drop("load_run", "step")

    def pending(self, run: int) -> DataFrame:
        """The rows still waiting after ``run``: its staging snapshot."""
        if run not in self._commits:
            raise KeyError(f"run {run} has not finished")
        return self._waiting({run: self._commits[run].attempt}).where(F.col("outcome") == PENDING).drop("load_run")

    def ingest(self, run: int) -> DataFrame:
        """The ingest table of ``run``: ready rows cut to entity fields and action."""
        action = [] if self.job.action is None else [self.job.action]
        return self.rows(run).where(F.col("outcome") == READY).select(*action, *self.job.entity.fields)

    def rejected(self, run: int) -> DataFrame:
        """The ready rows of ``run`` whose action the target does not know."""
        return self._rows({run: self._commits[run].attempt}).where(F.col("step") == REJECTED).drop("load_run", "step", "outcome")

    def rejected_rows(self, last: int | None = None) -> DataFrame:
        """The rejected rows of all runs, with ``load_run``."""
        return self.all_rows(last).where(F.col("step") == REJECTED).drop("step", "outcome")

    def changes(self, last: int | None = None) -> DataFrame:
        """The winning change per record of all runs, with ``load_run``: the last ready
        row in delivery order (identical repeated rows tie harmlessly)."""
        in_order = Window.partitionBy(next(iter(self.job.record))).orderBy("load_run", "delivery")
        changes = self._ready_changes(self._finished_through(last)).drop("modified_at")
        return changes.withColumn("_next", F.lead("load_run").over(in_order)).where(
            F.col("_next").isNull() | (F.col("_next") != F.col("load_run"))).drop("_next")

    def target(self, run: int, columns: Sequence[str] | None = None) -> DataFrame:
        """The target table after ``run`` (before the first run: as given), with all
        its columns or the key and ``columns``."""
        key, *others = self.record_schema.fieldNames()
        others = others if columns is None else [c for c in columns if c != key]
        if run < self.first_run:
            return self.initial.select(key, *others)
        return self._records(run, [*others, "live"]).where("live").select(key, *others)

    def history(self, last: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """Every version of every record: ``valid_from_run`` .. ``valid_to_run``
        (NULL while current). Records given before the first run start at the
        run before it. A version lasts until a run changes one of its values, or of
        those in ``columns`` if given."""
        key, values = next(iter(self.job.record)), self._values if columns is None else columns

        def state(run: Column, live: Column) -> Column:
            return F.struct(run.cast("int").alias("run"), live.alias("live"), *[F.when(live, F.col(c)).alias(c) for c in values])

        given = self.initial.select(key, F.array(state(F.lit(self.first_run - 1), F.lit(True))).alias("given"))
        changed = self.changes(last).groupBy(key).agg(F.sort_array(F.collect_list(
            state(F.col("load_run"), F.col("change_action") != "DELETE"))).alias("changed"))
        same = " AND ".join(f"s.{c} <=> get(states, i - 1).{c}" for c in ["live", *values])
        version = ", ".join(["s.live AS live", "s.run AS valid_from_run", "get(starts, i + 1).run AS valid_to_run",
                             *[f"s.{c} AS {c}" for c in values]])
        none = F.array().cast(given.schema["given"].dataType)
        return (given.join(changed, key, "full")
                .select(key, F.concat(F.coalesce("given", none), F.coalesce("changed", none)).alias("states"))
                .select(key, F.expr(f"filter(states, (s, i) -> i = 0 OR NOT ({same}))").alias("starts"))
                .select(key, F.expr(f"inline(transform(starts, (s, i) -> struct({version})))"))
                .where("live").drop("live"))

    def publish(self, run: int) -> None:
        """Make the run's outputs readable by name: ``<job>_ingest`` for its ready
        rows and ``<job>_transformed`` for those that wait."""
        self.ingest(run).createOrReplaceTempView(f"{self.job.job_id}_ingest")
        self.pending(run).drop("outcome").createOrReplaceTempView(f"{self.job.job_id}_transformed")


def run_jobs(loads: Sequence[JobLoad], last: int) -> None:
    """Run several jobs over the same feed up to run ``last``. Within a run they
    go in the order given, so that a job can look up what one before it has just
    loaded. Finished runs are skipped; each job's latest outputs are published
    by name."""
    todo = [(run, load) for run in range(min(load.first_run for load in loads), last + 1)
            for load in loads if run >= load.first_run and run not in load.finished()]
    if len({run for run, _ in todo}) > 1:
        for load in loads:
            if loads[0]._deliveries is not None:
                load.use_deliveries(loads[0]._deliveries)
            load.prepare_for_runs(last)
    for run, load in todo:
        load.run(run)
    for load in {load.job.job_id: load for _, load in todo}.values():
        load.publish(last)
