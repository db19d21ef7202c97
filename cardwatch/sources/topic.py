"""The payment topic: publishing messages and reading them as a stream.

With a broker, the topic is Kafka (``fmt="kafka"`` and the usual
``kafka.*`` options, which need the Kafka connector on the classpath).
Offline, the topic is a folder of Parquet files with the same columns a
Kafka source yields (value, topic, partition, offset, timestamp) and a
file stream reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.json import encode_json
from cardwatch.schemas import LABELLED_PAYMENT_SCHEMA, MESSAGE_SCHEMA


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the path's own file system, which need not be the driver's disk."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of ``value, topic, partition, offset, timestamp``.

    ``path`` is a folder of message files, or a single ``.parquet`` file.
    Source options (``maxFilesPerTrigger``, or ``startingOffsets`` and
    rate limits for Kafka) pass through unchanged.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**options)
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        options.setdefault("pathGlobFilter", name)
        path = folder
    return reader.options(**options).load(path)


def message_rows(df: DataFrame, topic: str = "transactions", partitions: int = 6,
                 last_offsets: DataFrame | None = None) -> DataFrame:
    """Messages for payment rows: one unkeyed JSON value per row.

    Text fields travel as JSON strings and numbers as numbers; NULL fields
    are left out. Each message gets a partition and an offset that is
    unique and increasing within the partition, as a producer would see;
    ``last_offsets`` (``partition, last_offset``, one row per partition)
    makes the new offsets continue after messages already in the topic.
    """
    cols = [c for c in LABELLED_PAYMENT_SCHEMA.fieldNames() if c in df.columns]
    enc = encode_json(df, cols).select(
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("_seq"),
        F.current_timestamp().alias("timestamp"),
    )
    if last_offsets is None:
        return enc.select("value", "topic", "partition", F.col("_seq").alias("offset"), "timestamp")
    # One row per topic partition: a bounded table, safe to broadcast.
    enc = enc.join(F.broadcast(last_offsets), "partition", "left")
    offset = F.coalesce(F.col("last_offset"), F.lit(-1)) + 1 + F.col("_seq")
    return enc.select("value", "topic", "partition", offset.alias("offset"), "timestamp")


def last_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """The last offset of each partition of a topic folder, or None if it has no messages yet."""
    try:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None
    return messages.groupBy("partition").agg(F.max("offset").alias("last_offset"))


def publish(df: DataFrame, target: str, topic: str = "transactions", fmt: str = "parquet",
            options: dict | None = None, partitions: int = 6) -> None:
    """Publish every row as one message, in parallel and without pacing.

    ``fmt="kafka"`` writes to a broker (options such as
    ``kafka.bootstrap.servers``); otherwise the messages are appended to
    the topic folder ``target`` that :func:`read_topic_stream` reads.
    """
    if fmt == "kafka":
        (encode_json(df).withColumn("topic", F.lit(topic))
            .write.format("kafka").options(**(options or {})).save())
        return
    spark = df.sparkSession
    existing = last_offsets(spark, target) if fmt == "parquet" else None
    message_rows(df, topic, partitions, existing).write.mode("append").format(fmt).save(target)
