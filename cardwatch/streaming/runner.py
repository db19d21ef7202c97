"""Running stream queries to completion and keeping their ids."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_TIMEOUT_S = None


def run_available(query_writer, checkpoint: str, timeout_s: int | None = DEFAULT_TIMEOUT_S,
                  trigger: dict | None = None):
    """Start a stream writer on ``checkpoint`` and wait until it has read
    everything available (or forever, for ``trigger=None`` on a live topic).

    ``trigger`` defaults to ``availableNow``: process the backlog in
    micro-batches, then stop. A restart on the same checkpoint continues
    after the last committed micro-batch.
    """
    trigger = {"availableNow": True} if trigger is None else trigger
    query = query_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if not trigger.get("availableNow") and not trigger.get("once"):
        return query
    finished = query.awaitTermination(timeout_s) if timeout_s else (query.awaitTermination() or True)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream on {checkpoint} did not finish within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def to_parquet(stream: DataFrame, sink: str, checkpoint: str, **kw):
    """Append a stream to a Parquet folder, the file sink's exactly-once output."""
    return run_available(stream.writeStream.format("parquet").outputMode("append").option("path", sink),
                         checkpoint, **kw)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, **kw):
    return run_available(stream.writeStream.foreachBatch(fn).outputMode("append"), checkpoint, **kw)


_ID_SCHEMA = StructType([StructField("write_id", LongType())])


def checkpoint_write_id(spark: SparkSession, checkpoint: str) -> int:
    """The write id of a stream run, fixed for the life of its checkpoint.

    Micro-batch ids restart at 0 with a new checkpoint, so stored rows are
    tagged with this id as well. It is created at the first start (from
    the clock, so newer runs get higher ids) and read back on restarts.
    """
    path = f"{checkpoint.rstrip('/')}-write-id"
    try:
        return int(spark.read.schema(_ID_SCHEMA).json(path).first()["write_id"])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err) and "NoneType" not in str(err):
            raise
    write_id = int(time.time() * 1000)
    spark.createDataFrame([(write_id,)], _ID_SCHEMA).coalesce(1).write.mode("overwrite").json(path)
    return write_id


def topic_marks(spark: SparkSession, messages: DataFrame, checkpoint: str) -> DataFrame:
    """The last offset of each topic partition when the stream first started.

    Recorded once beside the checkpoint and read back on restarts; one row
    per topic partition, so it is small enough to broadcast.
    """
    path = f"{checkpoint.rstrip('/')}-start-offsets"
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    marks = messages.groupBy("partition").agg(F.max("offset").alias("_start_offset"))
    marks.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def skip_backlog(stream: DataFrame, marks: DataFrame) -> DataFrame:
    """Only messages published after the recorded start offsets."""
    joined = stream.join(F.broadcast(marks), "partition", "left")
    return joined.filter(F.col("_start_offset").isNull() | (F.col("offset") > F.col("_start_offset"))).drop(
        "_start_offset")
