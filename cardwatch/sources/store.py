"""Writers for the keyed stores.

Rows are appended under ``write_id=<w>/batch_id=<b>`` folders. A write
replaces exactly its own folder, so repeating a load or replaying a
micro-batch rewrites its rows instead of adding copies, and readers apply
latest-per-key on top.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.operators.keyed import last_in_file_order, latest_per_key
from cardwatch.schemas import CUSTOMER_SCHEMA, STORED_PAYMENT_SCHEMA
from cardwatch.sources.rewrites import Owners, current_owners, read_rewritten, release_batch

WRITTEN_SCHEMA = (StructType(list(STORED_PAYMENT_SCHEMA.fields)).add("partition", "integer").add("offset", "long")
                  .add("store", "string"))


def write_partition(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def replace_rows(df: DataFrame, path: str, ids: dict[str, int], by: tuple[str, ...] = ()) -> None:
    """Write the whole result of one load or micro-batch, in a folder of its own named by its ids.

    Everything an earlier attempt with the same ids wrote is replaced, also
    when the new result is empty or falls in other ``by`` partitions.
    """
    folder = "/".join([path.rstrip("/"), *(f"{name}={int(value)}" for name, value in ids.items())])
    (df.drop(*ids).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*by).parquet(folder))


def payments_root(root: str) -> str:
    return f"{root.rstrip('/')}/transactions"


def write_payments(df: DataFrame, root: str, write_id: int, batch_id: int = 0,
                   origin: str = "label", extra: list[str] | None = None) -> None:
    """Append processed payments to both store tables in one write.

    ``df`` carries a ``store`` column naming the table of each row. The
    rows land in ``write_id=<w>/batch_id=<b>/store=<s>`` folders, and a
    repeated write with the same ids replaces all rows of the first one in
    both tables. Rows must already be one per ``(cc_num, trans_time)`` and
    store within the write; across writes the key is applied on read.
    """
    cols = [c for c in STORED_PAYMENT_SCHEMA.fieldNames() if c not in ("origin", "write_id", "batch_id")]
    out = df.select("store", *cols, *(extra or []), F.lit(origin).alias("origin"))
    replace_rows(out, payments_root(root), {"write_id": write_id, "batch_id": batch_id}, by=("store",))
    release_batch(df.sparkSession, root, write_id, batch_id)


def read_written(spark: SparkSession, root: str, owners: Owners | None = None) -> DataFrame:
    """Every stored payment row under a warehouse root, with its ``store``.

    Rows written by the stream also carry the message's partition and
    offset; rows from loads have them NULL. Rows that a rewrite holds are
    read from there, and the folders they came from are skipped.
    """
    owners = owners or current_owners(spark, root)
    if not owners.runs:
        return spark.read.schema(WRITTEN_SCHEMA).parquet(payments_root(root))
    rewritten = read_rewritten(spark, root, owners, WRITTEN_SCHEMA)
    try:
        appended = spark.read.schema(WRITTEN_SCHEMA).parquet(payments_root(root))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return rewritten  # all rows were taken over from other tables
    return rewritten.unionByName(appended.filter(owners.appended()))


def read_store_table(spark: SparkSession, root: str, store: str) -> DataFrame:
    """One store table (``fraud`` or ``non_fraud``) under a warehouse root; empty when nothing was written to it."""
    try:
        written = read_written(spark, root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], STORED_PAYMENT_SCHEMA)
    return written.filter(F.col("store") == store).select(*STORED_PAYMENT_SCHEMA.fieldNames())


def write_customers(df: DataFrame, path: str, write_id: int) -> None:
    """Store customer rows (one per card) without any derived column."""
    out = df.select(*CUSTOMER_SCHEMA.fieldNames(), F.lit(int(write_id)).cast("long").alias("write_id"))
    write_partition(out, path, ["write_id"])


def read_customer_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored customers as a keyed table: the row of the newest write per card."""
    df = spark.read.parquet(path)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMER_SCHEMA.fields],
                   F.col("write_id").cast("long"))
    return latest_per_key(df, ["cc_num"], [F.col("write_id").desc()]).drop("write_id")


def dedupe_within_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key inside one write: the greatest ``trans_num``, then the later row."""
    return latest_per_key(df, keys, [F.col("trans_num").desc_nulls_last(),
                                     F.col("_file").desc(), F.col("_row").desc()], total=True)


__all__ = ["write_payments", "write_customers", "read_customer_store", "dedupe_within_write",
           "last_in_file_order"]
