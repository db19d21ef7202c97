"""Feature preparation: valid rows, the category vocabulary, and the
reusable preprocessor (indexing, one-hot encoding, assembly)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import is_nan_or_null
from cardwatch.operators.joins import join_dimension
from cardwatch.operators.ordering import ordered_index

CATEGORICAL = ["category", "merchant"]
NUMERIC = ["distance", "amt", "age"]


def is_valid_features() -> Column:
    """True when distance, amount and age are all present and not NaN."""
    return ~(is_nan_or_null("distance") | is_nan_or_null("amt") | F.col("age").isNull())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows the model can use; the others are set aside as rejects."""
    return df.filter(is_valid_features())


def feature_rejects(df: DataFrame) -> DataFrame:
    """Rows with a NULL or NaN distance, amount or age."""
    return df.filter(~is_valid_features())


def vocabulary(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """``column_name, value, n, idx`` per distinct value of each column.

    ``idx`` numbers values by descending count, ties by ascending text in
    binary order; 0 is the most frequent. The counts are a partial
    aggregate over one pass of ``df``, and the numbering is spread over range partitions, so a
    vocabulary of many merchants never sits in one task.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                        for c in columns])))
    counts = (long.filter(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    numbered = ordered_index(counts, "column_name", [F.col("n").desc(), F.col("value").asc()])
    return numbered.select("column_name", "value", F.col("n").cast("bigint"), "idx")


def vocabulary_labels(vocab: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """The vocabulary as ordered label lists, as the indexer model holds them."""
    rows = vocab.select("column_name", "value", "idx").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["idx"])):
        out[r["column_name"]].append(r["value"])
    return out


def fit_preprocessor(df: DataFrame, labels: dict[str, list[str]] | None = None,
                     columns: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC,
                     handle_invalid: str = "keep") -> PipelineModel:
    """Fits indexing, one-hot encoding and assembly as one reusable model.

    The vocabulary is counted on ``df`` (unless ``labels`` are given).
    With ``handle_invalid="keep"`` an unseen or NULL value gets the spare
    index k, which the encoder's dropped last slot turns into an all-zero
    block, so new merchants never fail a stream; each block has one slot
    per known value. ``"error"`` is the strict mode: k - 1 slots (the
    last value is all zeros) and an unseen value fails the job.
    """
    if labels is None:
        labels = vocabulary_labels(vocabulary(df, columns), columns)
    for c in columns:
        if not labels.get(c):
            raise ValueError(f"cannot encode column {c!r}: it has no values")
    indexers = [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}_idx",
                                               handleInvalid=handle_invalid) for c in columns]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns],
                            outputCols=[f"{c}_ohe" for c in columns], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_ohe" for c in columns] + numeric,
                                outputCol="features", handleInvalid="error")
    return Pipeline(stages=[*indexers, encoder, assembler]).fit(df.limit(0))


def vector_entries(df: DataFrame, vector_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """One row per non-zero entry of a vector column: ``position, value``."""
    keep = keep or []
    # A sparse vector stores its positions; in a dense one they are the places of the values.
    stored = F.unwrap_udt(F.col(vector_col))
    entries = F.transform(stored["values"], lambda value, place: F.struct(
        F.coalesce(F.get(stored["indices"], place), place).alias("position"), value.alias("value")))
    return df.select(*keep, F.inline(entries)).where("value <> 0")


def slots(df: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Adds ``<col>_slot``: the one-hot slot of each value, NULL when unseen.

    Values are looked up in the :func:`vocabulary` table by a join, so
    nothing is collected, however many merchants there are.
    """
    for c in columns:
        known = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("idx").alias(f"{c}_slot"))
        df = join_dimension(df, known, c, "left")
    return df
