"""Incremental jobs on Structured Streaming.

The statistics jobs read a folder of parquet files as a file stream and keep per-key
state in Spark's state store. Each micro-batch appends the keys it changed
(update mode) with its batch number; :func:`current_result` reads the latest
row of every key. The checkpoint folder records which files each batch took,
so a stopped job restarts where it left off and no file is lost or counted
twice; a batch replayed after a failure appends rows identical to the ones it
wrote before, which the reader collapses. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators import text as T
from cairn.plans import sms
from cairn.sources import lines as L

WEATHER_SCHEMA = "line string, file_name string"
BOOK_SCHEMA = "name string, text string"
MESSAGE_SCHEMA = "msg_id bigint, label string, message string"


def _publish(output_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_batch", F.lit(epoch).cast("long")).write.mode("append").parquet(output_dir)

    return write


def current_result(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """The latest published row of every key."""
    df = spark.read.parquet(output_dir)
    cols = [c for c in df.columns if c not in (key, "_batch")]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def daily_weather_state(lines: DataFrame) -> DataFrame:
    """Per-day wind range, minimum humidity, dew-point mean and population variance.

    Each metric uses the lines usable for its own field; a day appears when any
    metric has a usable line, with null for metrics it lacks.
    """
    obs = L.parse_fields(lines, {"wind": L.WIND_SPEED, "humidity": L.HUMIDITY, "dew": L.DEW_POINT},
                         text={"day": L.DATE}, require_all=False)
    return obs.groupBy("day").agg(
        (F.max("wind") - F.min("wind")).alias("wind_range"),
        F.min("humidity").alias("min_humidity"),
        F.avg("dew").alias("dew_mean"),
        F.var_pop("dew").alias("dew_var"),
    )


def start_daily_weather(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the daily weather statistics stream over parquet files of raw lines."""
    lines = (spark.readStream.schema(WEATHER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))
    writer = (daily_weather_state(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_publish(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def word_count_state(books: DataFrame) -> DataFrame:
    return books.select(F.explode(T.word_tokens(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def capped(counts: DataFrame, min_count: int = 3, cap: int = 800) -> DataFrame:
    return counts.filter(F.col("count") > min_count).select(
        "word", F.least(F.col("count"), F.lit(cap)).cast("long").alias("count"))


def start_word_count(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the corpus word count over parquet files of ``(name, text)`` rows; read the
    capped result with ``capped(current_result(spark, output_dir, "word"))``."""
    books = spark.readStream.schema(BOOK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (word_count_state(books).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_publish(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_spam_scores(spark: SparkSession, source_dir: str, model_dir: str, checkpoint_dir: str, output_dir: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Score messages from parquet files as they arrive, with the model that ``sms.save_spam_model`` wrote.

    The output folder keeps a log of the files of every finished batch. A stream that stops, even in the middle of a batch, goes on
    there after its next start, and whoever reads the folder with Spark finds each message once.
    """
    messages = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (sms.score_messages(messages, model_dir).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to process every file present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
