"""Reminders of offers about to expire, sent while event landing files stream in.

A day before a rewarded offer expires, a customer who has not completed it is due a reminder.
What counts is what had landed by then: rows that land later neither add a reminder nor take
one back.

The stream's clock is the latest first arrival among the files read. Files come in the order of
their first arrivals, so every row that landed before the clock has been read, and a reminder due
before it is settled for good. Rows are kept, one per customer, offer and event time, only until
the reminder of a receipt at that time is settled. Later receipts of the offer are due later, so
an older completion can't matter to them. The state thus holds the open offers, however long the
stream has run.

A batch reads the state that the batch before it wrote and writes its own beside it, in the other
of two slots. A batch that Spark repeats after a failure therefore starts from the same state and
replaces its own reminders. Once all files are read, reminders due up to the latest arrival are
sent as well; the next batch takes note of them and doesn't send them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, HOURS_PER_DAY, RECEIVED, STUDY_START
from offerlake.operators import cleaning
from offerlake.sources import exclusions, lake
from offerlake.streaming import events

BATCH = events.BATCH
KEYS = ["customer_id", "offer_id", "t"]
MICROS_PER_HOUR = 3.6e9
#: The clock while only files without rows have come.
BEFORE_ALL = -(2**62)

#: Instants are microseconds since 1970. received_at and completed_at are first arrivals.
OPEN_OFFERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("due", T.LongType()),
        T.StructField("received_at", T.LongType()),
        T.StructField("completed_at", T.LongType()),
        T.StructField("sent", T.BooleanType()),
    ]
)

PROGRESS = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("clock", T.LongType()),
        T.StructField("latest", T.LongType()),
    ]
)

REMINDERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("received_time", T.DoubleType()),
        T.StructField("remind_at", T.TimestampType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField("after_last_file", T.BooleanType()),
    ]
)


def rewarded_offers(clean_catalog: DataFrame) -> DataFrame:
    """offer_id and duration of the offers with a reward above 0 and a duration, each the largest of its rows."""
    offers = clean_catalog.groupBy("offer_id").agg(F.max("duration").alias("duration"), F.max("reward").alias("reward"))
    return offers.where(F.col("duration").isNotNull() & (F.col("reward") > 0)).select("offer_id", "duration")


def reminder_due(received_time: Column, duration: Column) -> Column:
    """When a receipt's reminder is due, a day before the offer expires; far-off times are cut to +-30,000 years."""
    start = F.unix_micros(F.to_timestamp(F.lit(f"{STUDY_START}+00:00")))
    hours = received_time + F.lit(float(HOURS_PER_DAY)) * (duration - F.lit(1))
    offset = F.round(hours * F.lit(MICROS_PER_HOUR))
    return start + F.greatest(F.least(offset, F.lit(1e18)), F.lit(-1e18)).cast("bigint")


def offer_arrivals(landed: DataFrame, offers: DataFrame) -> DataFrame:
    """First arrivals of receipts and completions per customer, rewarded offer and event time."""
    rows = cleaning.parse_events(events.over_all_cores(landed), keep=["landed_at"]).where(
        F.col("customer_id").isNotNull() & F.col("event").isin(RECEIVED, COMPLETED)
    )
    at = F.unix_micros("landed_at")
    return (
        rows.withColumn("t", P.read_time("time"))
        .where(F.col("t").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.min(F.when(F.col("event") == RECEIVED, at)).alias("received_at"),
            F.min(F.when(F.col("event") == COMPLETED, at)).alias("completed_at"),
        )
        .join(offers, "offer_id")
        .withColumn("due", reminder_due(F.col("t"), F.col("duration")))
        .withColumn("sent", F.lit(False))
        .select(*OPEN_OFFERS.fieldNames())
    )


def merged(arrivals: DataFrame) -> DataFrame:
    """One row per customer, offer and event time from several sets of arrivals."""
    return arrivals.groupBy(*KEYS).agg(
        F.min("due").alias("due"),
        F.min("received_at").alias("received_at"),
        F.min("completed_at").alias("completed_at"),
        F.bool_or("sent").alias("sent"),
    )


def due_reminders(open_offers: DataFrame) -> DataFrame:
    """Receipts that had landed, without a completion at or after them, when their reminder was due."""
    onwards = Window.partitionBy("customer_id", "offer_id").orderBy(F.col("t").desc())
    completed_at = F.min("completed_at").over(onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        open_offers.withColumn("completed_at", completed_at)
        .where(~F.col("sent") & (F.col("received_at") <= F.col("due")))
        .where(F.col("completed_at").isNull() | (F.col("completed_at") > F.col("due")))
    )


@dataclass
class OfferReminders:
    """Reads event landing files and keeps the gold table offer_reminders, each reminder once.

    The state lives in the folder of the stream's checkpoint, as neither is of use alone.
    """

    landing_dir: str
    clean_catalog: DataFrame
    lake_root: str
    files_per_batch: int | None = None
    file_format: str = "parquet"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.lake_root.rstrip('/')}/_checkpoints/offer_reminders"

    @property
    def reminders_path(self) -> str:
        return lake.layer_path(self.lake_root, lake.GOLD, "offer_reminders")

    def _slot(self, table: str, batch_id: int) -> str:
        return f"{self.checkpoint_path}/{table}/slot={batch_id % 2}"

    def _progress(self, spark: SparkSession, batch_id: int):
        row = lake.read_table(spark, self._slot("progress", batch_id), PROGRESS).first()
        return row if row is not None and row["batch"] == batch_id else None

    def _open_offers(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return lake.read_table(spark, self._slot("open_offers", batch_id), OPEN_OFFERS)

    def _send(self, due: DataFrame, batch_id: int, after_last_file: bool) -> None:
        path = f"{self.reminders_path}/{BATCH}={batch_id}/after_last_file={str(after_last_file).lower()}"
        reminders = due.select(
            "customer_id", "offer_id", F.col("t").alias("received_time"), F.timestamp_micros("due").alias("remind_at")
        )
        reminders.write.mode("overwrite").parquet(path)

    def _sent_after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Reminders sent once all files up to a batch were read, as rows of the state."""
        sent = lake.read_table(spark, self.reminders_path, REMINDERS)
        nothing = F.lit(None).cast("bigint")
        return sent.where((F.col(BATCH) == batch_id) & F.col("after_last_file")).select(
            "customer_id",
            "offer_id",
            F.col("received_time").alias("t"),
            F.unix_micros("remind_at").alias("due"),
            nothing.alias("received_at"),
            nothing.alias("completed_at"),
            F.lit(True).alias("sent"),
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = exclusions.admitted(batch, self.lake_root)
        files = batch.groupBy("source_file").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        # File systems keep arrival times to the millisecond at best, and so does the order of the files.
        times = [F.date_trunc("millisecond", F.max("first")), F.max("last")]
        clock, latest = files.agg(*[F.coalesce(F.unix_micros(t), F.lit(BEFORE_ALL)) for t in times]).first()
        arrivals = offer_arrivals(landed, rewarded_offers(self.clean_catalog))
        before = self._progress(spark, batch_id - 1)
        if before is not None:
            clock, latest = max(clock, before["clock"]), max(latest, before["latest"])
            arrivals = (
                arrivals.where(F.col("due") >= before["clock"])  # what was due earlier is settled
                .unionByName(self._open_offers(spark, batch_id - 1))
                .unionByName(self._sent_after(spark, batch_id - 1))
            )
        # Customers erased since their rows came leave the state here.
        now_open = exclusions.admitted(merged(arrivals), self.lake_root).persist()
        try:
            self._send(due_reminders(now_open).where(F.col("due") < clock), batch_id, after_last_file=False)
            still_open = now_open.where(F.col("due") >= clock)
            still_open.write.mode("overwrite").parquet(self._slot("open_offers", batch_id))
        finally:
            now_open.unpersist()
        progress = spark.createDataFrame([(batch_id, clock, latest)], PROGRESS)
        progress.coalesce(1).write.mode("overwrite").parquet(self._slot("progress", batch_id))

    def run(self, spark: SparkSession, max_batches: int | None = None) -> None:
        """Process every landing file not yet read, then stop; with max_batches, stop after that many batches."""
        stream = events.read_landing_stream(spark, self.landing_dir, self.files_per_batch, self.file_format)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_path)
        events.run_stream(writer, max_batches)
        if max_batches is None:
            self._send_up_to_latest(spark)

    def _send_up_to_latest(self, spark: SparkSession) -> None:
        """Send what is due up to the latest arrival, now that no file is left that could change it."""
        slots = [lake.read_table(spark, self._slot("progress", slot), PROGRESS).first() for slot in (0, 1)]
        done = [row for row in slots if row is not None]
        if done:
            last = max(done, key=lambda row: row["batch"])
            due = due_reminders(self._open_offers(spark, last["batch"])).where(F.col("due") <= last["latest"])
            self._send(due, last["batch"], after_last_file=True)

    def result(self, spark: SparkSession) -> DataFrame:
        """Every reminder sent: customer_id, offer_id, received_time and remind_at."""
        return lake.read_table(spark, self.reminders_path, REMINDERS).drop(BATCH, "after_last_file")


def streaming_offer_reminders(
    spark: SparkSession,
    landing_dir: str,
    clean_catalog: DataFrame,
    lake_root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The reminders sent after reading every new event landing file."""
    stream = OfferReminders(landing_dir, clean_catalog, lake_root, files_per_batch)
    stream.run(spark)
    return stream.result(spark)
