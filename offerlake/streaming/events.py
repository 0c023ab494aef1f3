"""Incremental loading of event landing files, with metrics kept current.

A Structured Streaming file source picks up event landing files (Parquet,
landing schema) in arrival order and hands each micro-batch to foreachBatch.
Each batch is cleaned as in the batch path and grouped by event key, nulls equal
to nulls, together with the silver events already written. A key that silver
lacks gets one row (earliest landed_at first, then the smallest amount and
reward, nulls last). There is no watermark: a row that lands days late is kept.

Silver stream events live at <silver>/ingest_batch=<id>/, ordered by day within
a file. Each batch lists the folders of all earlier ones, so there is one folder
a batch and no more. A batch writes only its own ingest_batch folder, in overwrite mode, and compares
itself only with earlier batches, so a batch that Spark runs again after a
failure writes the same rows again instead of adding them twice. Its rows
are compared only with the days it touches.

Metric updaters run after the append, in the same micro-batch, and receive
the rows the batch added:

- DailyMetricsUpdater adds the counts and spend of the new rows to their days,
  and keeps the customers seen on each day to count the new ones;
- ChannelEffectivenessUpdater writes per-offer receipt and completion counts
  of the new rows as the batch's increment, and rebuilds the small channel
  table from all increments and the catalog;
- TimeToCompleteUpdater keeps receipt and completion counts per (customer,
  offer, hour) in a state table, pairs the keys the batch
  touched before and after the batch, and writes the difference as the
  batch's increment; a completion that came before its receipt is paired
  once the receipt arrives.

Progress (the files already read) is kept in the stream checkpoint, so a
stopped job picks up where it left off and a replayed file is not read
again; a file delivered again under another name adds no row, because its
keys are already in silver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, RECEIVED, completion_rate, day_index
from offerlake.operators import cleaning
from offerlake.operators.dedup import asc_nulls_last, keep_first
from offerlake.operators.pairing import offer_steps
from offerlake.plans import daily
from offerlake.sources import exclusions, lake, landing, schemas

EVENT_KEY = list(cleaning.EVENT_KEY)
BATCH = "ingest_batch"

# The layer of the lake that holds what the metric updaters need to know of earlier batches.
STATE = "_state"

# Landing files read per micro-batch, at least. Every batch reads and writes state, so a long
# backlog is dealt over at most BACKLOG_BATCHES batches instead of ever more of them.
FILES_PER_BATCH = 16
BACKLOG_BATCHES = 4

# Spark lists the files of a batch again, with a task per file unless this setting bounds the tasks.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STREAM_EVENTS = schemas.with_fields(
    schemas.CLEAN_OFFER_EVENTS,
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField(BATCH, T.LongType()),
    T.StructField("day", T.LongType()),
)

MAX_FILE_AGE = "36500d"

CLEAN_COLUMNS = schemas.CLEAN_OFFER_EVENTS.fieldNames()


def backlog_batch_files(spark: SparkSession, landing_dir: str) -> int:
    """Files per micro-batch that read all files under landing_dir in at most BACKLOG_BATCHES batches."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir).select("path").count()
    return max(FILES_PER_BATCH, -(-files // BACKLOG_BATCHES))


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Event landing files under landing_dir as a stream, oldest file first.

    Without files_per_batch, the number of files there decides (see backlog_batch_files).

    Parquet landing files carry the landing schema, source_file and landed_at
    included. CSV landing files (a header, then customer_id, event, value and
    time) carry only the four event fields; source_file and landed_at then
    come from each file's path and modification time.
    """
    files_per_batch = files_per_batch or backlog_batch_files(spark, landing_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False)
    # By default Spark skips files more than a week older than the newest one it has read.
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if file_format == "parquet":
        return reader.schema(schemas.OFFER_EVENTS).parquet(landing_dir)
    if file_format != "csv":
        raise ValueError("file_format must be parquet or csv")
    fields = T.StructType([T.StructField(c, T.StringType()) for c in schemas.EVENT_RECORD_FIELDS])
    rows = reader.schema(fields).options(**landing.CSV_FORMAT).csv(landing_dir)
    return rows.select(
        *schemas.EVENT_RECORD_FIELDS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def over_all_cores(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch dealt over all cores, as one task may read a whole landing file."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this context, Spark lists many files with one task per core."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_stream_events(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver stream events table (empty before the first batch)."""
    return lake.read_table(spark, silver_path, STREAM_EVENTS)


def _read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote to a table with a folder per batch; lists only that folder."""
    stored = T.StructType([f for f in schema.fields if f.name != BATCH])
    rows = lake.read_table(spark, f"{path.rstrip('/')}/{BATCH}={batch_id}", stored)
    return rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).select(*schema.fieldNames())


def _day_filter(days: Sequence[int | None]) -> F.Column:
    known = [d for d in days if d is not None]
    cond = F.col("day").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("day").isNull()
    return cond


def first_batch(spark: SparkSession, checkpoint_path: str, silver_path: str) -> int:
    """The number in silver of a stream checkpoint's batch 0.

    A new checkpoint counts from 0 again. Over existing silver its batches continue after
    the last one there, so they are compared with its rows and never replace them. The
    number is kept in the checkpoint folder, so a restart numbers a repeated batch alike.
    """
    path = f"{checkpoint_path.rstrip('/')}/first_batch"
    schema = T.StructType([T.StructField("first", T.LongType())])
    known = lake.read_table(spark, path, schema).first()
    if known is None:
        last = read_stream_events(spark, silver_path).agg(F.max(BATCH)).first()[0]
        known = (0 if last is None else last + 1,)
        spark.createDataFrame([known], schema).write.mode("overwrite").parquet(path)
    return known[0]


def append_new_events(spark: SparkSession, batch: DataFrame, batch_id: int, silver_path: str) -> DataFrame:
    """Write one row for each of the batch's keys that silver lacks; return those rows (persisted).

    Only silver rows of earlier batches and of the days this batch touches
    are compared. The day list is one small value per calendar day. They are
    grouped with the batch's own rows, so every row is shuffled by its key once.
    """
    day = day_index(P.read_time("time")).alias("day")
    days = [r["day"] for r in batch.select("time").distinct().select(day).distinct().collect()]
    earlier = (
        read_stream_events(spark, silver_path)
        .where((F.col(BATCH) < F.lit(batch_id)) & _day_filter(days))
        .select(*EVENT_KEY, F.lit(False).alias("landed"))
    )
    parsed = cleaning.parse_events(batch, keep=["landed_at", "source_file"]).withColumn("landed", F.lit(True))
    order = [F.col("landed"), *asc_nulls_last("landed_at", "amount", "reward", "source_file")]
    # Rows are sorted by key; a number in front settles most comparisons without reading the texts.
    rows = parsed.unionByName(earlier, allowMissingColumns=True).withColumn("key_hash", F.xxhash64(*EVENT_KEY))
    first = keep_first(rows, ["key_hash", *EVENT_KEY], order)
    new = first.where("landed").select("*", day).select(*[c for c in STREAM_EVENTS.fieldNames() if c != BATCH])
    out = f"{silver_path.rstrip('/')}/{BATCH}={batch_id}"
    new.hint("rebalance", "day").sortWithinPartitions("day").write.mode("overwrite").parquet(out)
    return _read_batch(spark, silver_path, STREAM_EVENTS, batch_id).persist()


def silver_events(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver stream events with the cleaned-event columns only."""
    return read_stream_events(spark, silver_path).select(*CLEAN_COLUMNS)


# Metric updaters. Each has update(spark, added, batch_id) and result(spark).


DAY_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)

DAY_METRICS = T.StructType(
    [
        T.StructField("day", T.LongType()),
        T.StructField("receipts", T.LongType()),
        T.StructField("completions", T.LongType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("spend", T.DecimalType(18, 2)),
    ]
)


@dataclass
class DailyMetricsUpdater:
    """Per-day metrics as sums of what each batch adds, so a late row never has its whole day counted again.

    Distinct customers don't add up, so the customers seen on each day are kept. A batch compares
    its own with those of the days it touches and adds the ones that are new there.
    """

    customers_path: str
    increments_path: str
    table_path: str

    def update(self, spark: SparkSession, added: DataFrame, batch_id: int) -> None:
        seen = daily.timed_events(added).where(F.col("customer_id").isNotNull()).select("customer_id", "day").distinct()
        days = [r["day"] for r in seen.select("day").distinct().collect()]
        customers = lake.read_table(spark, self.customers_path, DAY_CUSTOMERS)
        known = customers.where((F.col(BATCH) < F.lit(batch_id)) & _day_filter(days)).select("customer_id", "day")
        newcomers = seen.join(known, ["customer_id", "day"], "left_anti")
        out = f"{self.customers_path}/{BATCH}={batch_id}"
        newcomers.hint("rebalance", "day").sortWithinPartitions("day").write.mode("overwrite").parquet(out)
        mine = _read_batch(spark, self.customers_path, DAY_CUSTOMERS, batch_id)
        change = (
            daily.daily_metrics(added.select(*CLEAN_COLUMNS))
            .drop("active_customers")
            .join(mine.groupBy("day").agg(F.count("*").alias("active_customers")), "day", "left")
            .fillna(0, ["active_customers"])
            .select(*DAY_METRICS.fieldNames())
        )
        change.coalesce(1).write.mode("overwrite").parquet(f"{self.increments_path}/{BATCH}={batch_id}")
        self._table(spark).coalesce(1).write.mode("overwrite").parquet(self.table_path)

    def _table(self, spark: SparkSession) -> DataFrame:
        changes = lake.read_table(spark, self.increments_path, DAY_METRICS)
        return changes.groupBy("day").agg(
            *[F.sum(name).alias(name) for name in ("receipts", "completions", "active_customers")],
            F.sum("spend").try_cast("decimal(18,2)").alias("spend"),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return lake.read_table(spark, self.table_path, DAY_METRICS)


OFFER_INCREMENTS = T.StructType(
    [
        T.StructField("offer_id", T.StringType()),
        T.StructField("received", T.LongType()),
        T.StructField("completed", T.LongType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


@dataclass
class ChannelEffectivenessUpdater:
    """Channel effectiveness from per-offer counts that each batch adds."""

    catalog: DataFrame
    increments_path: str
    table_path: str

    def update(self, spark: SparkSession, added: DataFrame, batch_id: int) -> None:
        counts = (
            added.where(F.col("offer_id").isNotNull())
            .groupBy("offer_id")
            .agg(
                F.count_if(F.col("event") == RECEIVED).alias("received"),
                F.count_if(F.col("event") == COMPLETED).alias("completed"),
            )
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.increments_path}/{BATCH}={batch_id}")
        self._table(spark).coalesce(1).write.mode("overwrite").parquet(self.table_path)

    def _table(self, spark: SparkSession) -> DataFrame:
        per_offer = (
            lake.read_table(spark, self.increments_path, OFFER_INCREMENTS)
            .groupBy("offer_id")
            .agg(F.sum("received").alias("received"), F.sum("completed").alias("completed"))
        )
        return (
            per_offer.join(self.catalog.select("offer_id", "channel"), "offer_id")
            .groupBy("channel")
            .agg(
                F.sum("received").cast("bigint").alias("offers_received"),
                F.sum("completed").cast("bigint").alias("offers_completed"),
            )
            .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
        )

    def result(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("channel", T.StringType()),
                T.StructField("offers_received", T.LongType()),
                T.StructField("offers_completed", T.LongType()),
                T.StructField("completion_rate", T.DecimalType(5, 2)),
            ]
        )
        return lake.read_table(spark, self.table_path, schema).orderBy(
            F.col("completion_rate").desc_nulls_last(), F.col("channel").asc_nulls_last()
        )


PAIR_INCREMENTS = T.StructType(
    [
        T.StructField("pairs", T.LongType()),
        T.StructField("gap_sum", T.DoubleType()),
        T.StructField(BATCH, T.LongType()),
    ]
)

PAIR_STEPS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("nr", T.LongType()),
        T.StructField("nc", T.LongType()),
        T.StructField(BATCH, T.LongType()),
    ]
)

PAIR_KEYS = ["customer_id", "offer_id"]


def _pair_change(history: DataFrame, mine: DataFrame) -> DataFrame:
    """Pairs and hours of gap that the steps `mine` add to those of `history`, in one pass over both.

    Steps of several batches are summed per (customer_id, offer_id, t). A step's pairs before the
    batch come from the earlier counts alone, its pairs after it from all counts.
    """
    no = F.lit(0).cast("bigint")
    earlier = history.select(*PAIR_KEYS, "t", "nr", "nc", F.col("nr").alias("nr_before"), F.col("nc").alias("nc_before"))
    added = mine.select(*PAIR_KEYS, "t", "nr", "nc", no.alias("nr_before"), no.alias("nc_before"))
    counts = ("nr", "nc", "nr_before", "nc_before")
    steps = earlier.unionByName(added).groupBy(*PAIR_KEYS, "t").agg(*[F.sum(c).alias(c) for c in counts])
    upto = Window.partitionBy(*PAIR_KEYS).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def pairs_and_gap(nr: str, nc: str) -> tuple[Column, Column]:
        receipts, times = F.sum(nr).over(upto), F.sum(F.col(nr) * F.col("t")).over(upto)
        return F.col(nc) * receipts, F.col(nc) * (receipts * F.col("t") - times)

    (pairs, gap), (pairs_before, gap_before) = pairs_and_gap("nr", "nc"), pairs_and_gap("nr_before", "nc_before")
    return steps.select((pairs - pairs_before).alias("pairs"), (gap - gap_before).alias("gap_sum"))


@dataclass
class TimeToCompleteUpdater:
    """Mean receipt-to-completion time over all pairs, updated by each batch's change.

    The state is a compact table of receipt and completion counts per
    (customer, offer, hour), with a folder per batch. A batch reads back the
    counts of its own keys, pairs these keys before and after adding its own
    steps, and records the difference.
    """

    steps_path: str
    increments_path: str
    table_path: str

    def update(self, spark: SparkSession, added: DataFrame, batch_id: int) -> None:
        fresh = offer_steps(added.select(*CLEAN_COLUMNS))
        fresh.hint("rebalance").write.mode("overwrite").parquet(f"{self.steps_path}/{BATCH}={batch_id}")
        mine = _read_batch(spark, self.steps_path, PAIR_STEPS, batch_id)
        history = (
            lake.read_table(spark, self.steps_path, PAIR_STEPS)
            .where(F.col(BATCH) < F.lit(batch_id))
            .join(mine.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
        )
        change = _pair_change(history, mine).agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
            F.coalesce(F.sum("gap_sum"), F.lit(0.0)).cast("double").alias("gap_sum"),
        )
        change.coalesce(1).write.mode("overwrite").parquet(f"{self.increments_path}/{BATCH}={batch_id}")
        self._table(spark).coalesce(1).write.mode("overwrite").parquet(self.table_path)

    def _table(self, spark: SparkSession) -> DataFrame:
        totals = lake.read_table(spark, self.increments_path, PAIR_INCREMENTS).agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"), F.sum("gap_sum").alias("gap_sum")
        )
        return totals.select(
            "pairs",
            F.when(F.col("pairs") > 0, F.col("gap_sum") / F.col("pairs").cast("double")).alias("avg_time_to_complete"),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("pairs", T.LongType()), T.StructField("avg_time_to_complete", T.DoubleType())]
        )
        table = lake.read_table(spark, self.table_path, schema)
        return table.unionByName(
            spark.createDataFrame([(0, None)], schema)
        ).agg(F.max("pairs").alias("pairs"), F.max("avg_time_to_complete").alias("avg_time_to_complete"))


@dataclass
class EventStream:
    """Paths of one incremental event load: landing files in, silver and metrics out."""

    landing_dir: str
    lake_root: str
    files_per_batch: int | None = None
    updaters: list = field(default_factory=list)
    file_format: str = "parquet"
    first_batch: int = 0

    @property
    def silver_path(self) -> str:
        return lake.layer_path(self.lake_root, lake.SILVER, "stream_events")

    @property
    def checkpoint_path(self) -> str:
        return f"{self.lake_root.rstrip('/')}/_checkpoints/stream_events"

    def state_path(self, name: str) -> str:
        return lake.layer_path(self.lake_root, STATE, name)

    def gold_path(self, name: str) -> str:
        return lake.layer_path(self.lake_root, lake.GOLD, name)

    def daily_metrics(self) -> DailyMetricsUpdater:
        """Per-day metrics; days are 24 hours."""
        updater = DailyMetricsUpdater(
            self.state_path("day_customers"), self.state_path("day_changes"), self.gold_path("stream_daily_metrics")
        )
        self.updaters.append(updater)
        return updater

    def channel_effectiveness(self, clean_catalog: DataFrame) -> ChannelEffectivenessUpdater:
        updater = ChannelEffectivenessUpdater(
            clean_catalog, self.state_path("offer_counts"), self.gold_path("stream_channel_effectiveness")
        )
        self.updaters.append(updater)
        return updater

    def time_to_complete(self) -> TimeToCompleteUpdater:
        updater = TimeToCompleteUpdater(
            self.state_path("pair_steps"), self.state_path("pair_changes"), self.gold_path("stream_time_to_complete")
        )
        self.updaters.append(updater)
        return updater

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_id += self.first_batch
        landed = exclusions.admitted(landing.spread(batch), self.lake_root)
        added = append_new_events(spark, landed, batch_id, self.silver_path)
        try:
            for updater in self.updaters:
                updater.update(spark, added, batch_id)
        finally:
            added.unpersist()

    def run(self, spark: SparkSession, max_batches: int | None = None) -> None:
        """Process every landing file not yet read, then stop.

        With max_batches, stop after that many micro-batches instead; a later
        run continues from the checkpoint.
        """
        self.first_batch = first_batch(spark, self.checkpoint_path, self.silver_path)
        stream = read_landing_stream(spark, self.landing_dir, self.files_per_batch, self.file_format)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_path)
        with listing_in_few_tasks(spark):
            run_stream(writer, max_batches)

    def silver(self, spark: SparkSession) -> DataFrame:
        return silver_events(spark, self.silver_path)


def run_stream(writer: DataStreamWriter, max_batches: int | None = None) -> None:
    """Start a stream and wait until it has read all there is, or max_batches micro-batches."""
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and _completed_batches(query) < max_batches:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _completed_batches(query) -> int:
    progress = query.recentProgress
    return len({p["batchId"] for p in progress if p.get("numInputRows", 0) > 0})


# Jobs: each processes every landing file not yet read and returns its table.


def incremental_event_ingest(
    spark: SparkSession, landing_dir: str, lake_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Silver events after loading every new event landing file."""
    stream = EventStream(landing_dir, lake_root, files_per_batch)
    stream.run(spark)
    return stream.silver(spark)


def streaming_channel_effectiveness(
    spark: SparkSession,
    landing_dir: str,
    clean_catalog: DataFrame,
    lake_root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Channel effectiveness kept current while event landing files stream in."""
    stream = EventStream(landing_dir, lake_root, files_per_batch)
    updater = stream.channel_effectiveness(clean_catalog)
    stream.run(spark)
    return updater.result(spark)


def streaming_daily_metrics(
    spark: SparkSession, landing_dir: str, lake_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per-day metrics kept current while event landing files stream in."""
    stream = EventStream(landing_dir, lake_root, files_per_batch)
    updater = stream.daily_metrics()
    stream.run(spark)
    return updater.result(spark)


def streaming_time_to_complete(
    spark: SparkSession, landing_dir: str, lake_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pairs and mean receipt-to-completion time kept current while events stream in."""
    stream = EventStream(landing_dir, lake_root, files_per_batch)
    updater = stream.time_to_complete()
    stream.run(spark)
    return updater.result(spark)
