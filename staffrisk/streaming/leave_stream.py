"""Leave entries as a stream: de-duplicated ingestion, running totals and alerts.

Entries may arrive in any order and batching, and exact copies may come in later
batches. The entries counted so far are a Parquet table, which each batch is compared
with, so an entry counts once however late it or its copies arrive, and memory doesn't
grow with their number. Progress lives in the checkpoint folder, so a stopped query
resumes where it stopped. Results are plain Parquet tables: each batch is appended with
its number, and the ``current_`` functions read the present result from them. A replayed
batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffrisk.functions.calendar import month_start
from staffrisk.operators.cleaning import LEAVE_COLUMNS, normalise_leave
from staffrisk.sources.schemas import LEAVE_ENTRIES
from staffrisk.sources.sinks import append_batch, read_batches
from staffrisk.streaming.starting import start


def leave_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw leave entries below ``source_dir``, read as a stream."""
    r = spark.readStream.schema(LEAVE_ENTRIES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def new_entries(batch: DataFrame, cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``cleaned``, made from those of ``batch``, that ``stored`` lacks, each entry_id once.

    Copies of an entry are equal, so of ``stored`` only what was recorded within the span
    of the batch is read: the row groups that reach into it.
    """
    first, last = batch.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    within = F.col("recorded_at").between(*[F.lit(t).cast("timestamp_ntz") for t in (first, last)])
    known = stored.where(within | F.col("recorded_at").isNull()).select(F.col("entry_id").alias("_known"))
    return cleaned.dropDuplicates(["entry_id"]).join(known, F.col("entry_id").eqNullSafe(F.col("_known")), "left_anti")


def _create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty table at ``path``, unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def _start_counting(stream: DataFrame, columns: list[str], use: Callable[[DataFrame, int], None], checkpoint: str,
                    trigger: dict | None) -> StreamingQuery:
    """Call ``use`` with the valid entries of each batch that no earlier batch had, and the batch's number.

    They are first stored, with that number, below the checkpoint folder. What an interrupted
    batch has stored already isn't new when it is replayed, and ``use`` gets all of it again.
    """
    path = f"{checkpoint}/entries"
    kept = normalise_leave(stream).select("entry_id", "recorded_at", *columns)
    schema = T.StructType([*kept.schema.fields, T.StructField("batch", T.LongType())])
    _create(stream.sparkSession, path, schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema(schema)
        valid = normalise_leave(batch).where("valid").select(*kept.columns)
        append_batch(new_entries(batch, valid, stored.parquet(path)), batch_id, path)
        use(stored.parquet(path).where(F.col("batch") == batch_id).drop("batch"), batch_id)

    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger)


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct entry once to a Parquet table, normalised and flagged as the clean leave table.

    What an interrupted batch has written already isn't new when the batch is replayed.
    """
    schema = normalise_leave(stream).select(*LEAVE_COLUMNS).schema
    _create(stream.sparkSession, table_path, schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema(schema).parquet(table_path)
        new_entries(batch, normalise_leave(batch).select(*LEAVE_COLUMNS), stored).write.mode("append").parquet(table_path)

    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger)


def start_monthly_totals(stream: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per (emp_id, month of leave_date): days and entries of valid entries.

    Every batch appends what it adds to each total, so an entry recorded months late
    updates its own month.
    """
    def add(entries: DataFrame, batch_id: int) -> None:
        append_batch(entries.groupBy("emp_id", month_start("leave_date").alias("month")).agg(
            F.sum("days").alias("days"), F.count(F.lit(1)).alias("entries")), batch_id, table_path)

    return _start_counting(stream, ["emp_id", "leave_date", "days"], add, checkpoint, trigger)


def current_monthly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals as of the last batch, one row per employee and month."""
    return _summed(spark.read.parquet(table_path), ["emp_id", "month"], ["days", "entries"])


def _summed(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums per key of what each batch added; a replayed batch has equal rows, which count once."""
    once = batches.repartition(*keys).groupBy(*keys, "batch").agg(*[F.max(v).alias(v) for v in values])
    return once.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def start_leave_alerts(stream: DataFrame, table_path: str, checkpoint: str, window_days: int = 30,
                       threshold: float = 10.0, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert when an employee's capped leave in the trailing window reaches the threshold.

    Each batch sums its new days per employee and date, so an account that books a
    large share of all leave is spread over tasks and has at most one row per date
    afterwards. It appends these sums to ``<table_path>/daily``, by month, and then
    reads only the months its windows reach. A late entry can raise alerts for past
    dates or change the total of an earlier alert.
    """
    daily_path = f"{table_path}/daily"

    def alert(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        daily = entries.groupBy("emp_id", "leave_date").agg(F.sum("days").alias("days"))
        changed = daily.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("month", _month_number("leave_date")).persist()
        first, last = changed.agg(F.min("leave_date"), F.max("leave_date")).first()
        if first is not None:
            changed.repartition("month").write.partitionBy("month").mode("append").parquet(daily_path)
            reach = timedelta(days=window_days - 1)
            months = [100 * d.year + d.month for d in (first - reach, last + reach)]
            near = spark.read.parquet(daily_path).where(F.col("month").between(*months)).join(
                changed.select("emp_id").distinct(), "emp_id", "left_semi")
            sums = trailing_leave(_summed(near, ["emp_id", "leave_date"], ["days"]), window_days)
            # Earlier dates lack part of their window here, and no entry of this batch reaches them.
            append_batch(sums.where((F.col("leave_date") >= F.lit(first)) & (F.col("days_30") >= threshold)), batch_id,
                         f"{table_path}/alerts")
        changed.unpersist()

    return _start_counting(stream, ["emp_id", "leave_date", "days"], alert, checkpoint, trigger)


def current_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Every alert once, with its latest total."""
    return read_batches(spark, f"{table_path}/alerts", ["emp_id", "leave_date"]).drop("batch")


def _month_number(ts: str) -> Column:
    return F.year(ts) * 100 + F.month(ts)


def trailing_leave(daily: DataFrame, window_days: int) -> DataFrame:
    """Leave of at most one day per date, summed over the trailing window of each date."""
    w = Window.partitionBy("emp_id").orderBy(F.unix_date(F.to_date("leave_date"))).rangeBetween(1 - window_days, 0)
    return daily.select("emp_id", "leave_date", F.sum(F.least("days", F.lit(1.0))).over(w).alias("days_30"))


def start_late_cutoff(stream: DataFrame, totals_path: str, late_path: str, checkpoint: str,
                      allowance_days: int = 45, trigger: dict | None = None) -> StreamingQuery:
    """Monthly on-time and late leave per type; entries recorded too late go to a side table.

    Lateness depends only on an entry's own timestamps (recorded more than the allowance
    after its leave date). Each batch appends its own sums, a few rows per month.
    """
    def add(entries: DataFrame, batch_id: int) -> None:
        b = entries.withColumn("late", F.col("recorded_at") > F.col("leave_date") + F.expr(f"INTERVAL {allowance_days} DAYS"))
        append_batch(b.where("late").select(*LEAVE_COLUMNS), batch_id, late_path)
        append_batch(b.groupBy(month_start("leave_date").alias("month"), "leave_type").agg(
            F.sum(F.when(~F.col("late"), F.col("days")).otherwise(0.0)).alias("on_time_days"),
            F.sum(F.when(F.col("late"), F.col("days")).otherwise(0.0)).alias("late_days"),
            F.count_if("late").alias("late_entries"), F.max("recorded_at").alias("arrived")), batch_id, totals_path)

    rest = [c for c in LEAVE_COLUMNS if c not in ("entry_id", "recorded_at")]
    return _start_counting(stream, rest, add, checkpoint, trigger)


def current_late_cutoff(spark: SparkSession, totals_path: str, allowance_days: int = 45) -> DataFrame:
    """The sums of all batches, one row per month and leave type.

    Entries arrive in order of recorded_at, so a month's on-time total is ``closed`` once
    arrivals pass its last day plus the allowance.
    """
    batches = read_batches(spark, totals_path, ["month", "leave_type", "batch"])
    arrived = batches.agg(F.max("arrived")).first()[0]
    closes = F.last_day("month").cast("timestamp_ntz") + F.expr(f"INTERVAL {allowance_days + 1} DAYS")
    return batches.groupBy("month", "leave_type").agg(
        *[F.sum(c).alias(c) for c in ("on_time_days", "late_days", "late_entries")]).withColumn(
        "closed", F.lit(arrived).cast("timestamp_ntz") >= closes)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish its backlog."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
