"""Streaming cleaning, deduplication and running counts.

Row-producing streams append to a file sink, whose commit log makes each micro-batch visible
exactly once. Aggregating streams run in update mode and append the changed rows of each
micro-batch, tagged with its batch id, to a changelog folder; the current table is the newest
row per key (:func:`latest_per_key`). A micro-batch replayed after a failure appends the same
rows again, which the fold absorbs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.plans import staging
from footfall.sources import schemas

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_ID = "batch_id"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw rows of files arriving in ``source``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(spark: SparkSession, writer, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Start a streaming query whose state is split into ``state_partitions`` partitions.

    A stream fixes its state partitioning when it first starts (restarts reuse the count kept in
    its checkpoint) and adaptive execution does not resize it, so the count is chosen here:
    the cluster's default parallelism unless given. The session's own setting is restored once
    the query has taken its copy of the configuration.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def append_to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    fmt: str = "parquet", state_partitions: int | None = None) -> StreamingQuery:
    """Append a row stream to a file sink (exactly once per row across restarts)."""
    use_disk_state(df.sparkSession)
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(df.sparkSession, writer, available_now, state_partitions)


def append_changes(df: DataFrame, changes: str, checkpoint: str, available_now: bool = True,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode, appending each batch's changed rows to ``changes``."""
    use_disk_state(df.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(changes)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(df.sparkSession, writer, available_now, state_partitions)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: for each key, the row of its newest batch."""
    values = [c for c in changes.columns if c not in (*keys, BATCH_ID)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("_v"))
    return newest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


# ---------------------------------------------------------------- the streams

def unique_reviews(raw: DataFrame) -> DataFrame:
    """A review stream without repeats, however late they arrive.

    Rows with equal ``review_id`` are copies of one review, so the deduplication state holds
    only the IDs seen, not whole rows with their text.
    """
    return raw.dropDuplicates(["review_id"])


def clean_reviews_stream(raw: DataFrame) -> DataFrame:
    """Cleaned reviews from a raw review stream; exact repeats dropped however late."""
    return staging.review_rows(unique_reviews(raw))


def review_daily_counts_stream(raw: DataFrame) -> DataFrame:
    staged = staging.staged_review_rows(unique_reviews(raw)).where(F.col("date").isNotNull())
    return staged.groupBy("business_id", F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars_sum"), F.count("stars").alias("rated"))


def read_review_daily_counts(spark: SparkSession, changes: str) -> DataFrame:
    cur = latest_per_key(spark.read.parquet(changes), ["business_id", "day"])
    return cur.select("business_id", "day", "reviews", (F.col("stars_sum") / F.col("rated")).alias("avg_stars"))


def tip_dedup_stream(raw: DataFrame) -> DataFrame:
    """Staged tips from a raw tip stream, each distinct raw row emitted once."""
    return staging.stage_tip(raw)


def checkin_tip_counts_stream(raw_checkins: DataFrame, raw_tips: DataFrame) -> DataFrame:
    """Running check-in and tip counts per (business, day) from two streams, either side first."""
    visits = (staging.clean_checkin(raw_checkins).where(F.col("date").isNotNull())
              .select(F.lower("business_id").alias("business_id"), F.col("date").alias("day"),
                      F.lit(1).alias("c"), F.lit(0).alias("t")))
    tips = (staging.stage_tip(raw_tips).where(F.col("date").isNotNull() & F.col("business_id").isNotNull())
            .select("business_id", F.col("date").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("t")))
    return visits.unionByName(tips).groupBy("business_id", "day").agg(
        F.sum("c").cast("long").alias("checkins"), F.sum("t").cast("long").alias("tips"))


def read_checkin_tip_pairs(spark: SparkSession, changes: str) -> DataFrame:
    cur = latest_per_key(spark.read.parquet(changes), ["business_id", "day"])
    return (cur.where((F.col("checkins") > 0) & (F.col("tips") > 0))
            .select("business_id", "day", "checkins", "tips", (F.col("checkins") * F.col("tips")).alias("pairs")))


def business_ratings_stream(raw: DataFrame) -> DataFrame:
    staged = staging.staged_review_rows(unique_reviews(raw))
    return staged.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("stars_sum"),
        F.max("date").alias("last_day"))


def read_business_ratings(spark: SparkSession, changes: str) -> DataFrame:
    cur = latest_per_key(spark.read.parquet(changes), ["business_id"])
    return cur.select("business_id", "reviews", "rated", (F.col("stars_sum") / F.col("rated")).alias("avg_stars"),
                      "last_day")


def review_lateness_stream(raw: DataFrame) -> DataFrame:
    """Business and day of each dated review, repeats dropped."""
    return staging.staged_review_rows(unique_reviews(raw)).where(F.col("date").isNotNull()).select("business_id", F.col("date").alias("day"))


def append_lateness(df: DataFrame, changes: str, checkpoint: str, available_now: bool = True,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append to ``changes`` how many reviews of each business and day every micro-batch brought."""
    use_disk_state(df.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("rows"))
        counts.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(changes)

    writer = df.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(df.sparkSession, writer, available_now, state_partitions)


def read_lateness_audit(spark: SparkSession, changes: str) -> DataFrame:
    """Per business and overall (business_id NULL): rows, late rows, late share and worst lag.

    A review is late if earlier micro-batches brought a newer day of its business.
    """
    arrived = spark.read.parquet(changes).distinct()
    earlier = Window.partitionBy("business_id").orderBy(BATCH_ID).rangeBetween(Window.unboundedPreceding, -1)
    lag = F.greatest(F.datediff(F.max("day").over(earlier), "day"), F.lit(0))
    per_business = arrived.withColumn("lag", lag).groupBy("business_id").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("lag") > 0, F.col("rows")).otherwise(0)).alias("late_rows"),
        F.max("lag").alias("max_days_late"))
    overall = per_business.agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
                               F.max("max_days_late").alias("max_days_late")).select(
        F.lit(None).cast("string").alias("business_id"), "rows", "late_rows", "max_days_late")
    both = per_business.unionByName(overall)
    return both.withColumn("late_share", F.col("late_rows") / F.col("rows"))


STREAM_SCHEMAS = {"review": schemas.REVIEW, "tip": schemas.TIP, "checkin": schemas.CHECKIN}
