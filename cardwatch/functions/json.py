"""JSON encoding and decoding of payment messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cardwatch.schemas import PAYMENT_FIELDS

# Decoding options: a bare NaN token is a number, and text needs double quotes.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _only_object(text: Column, names: list[str]) -> Column:
    """The fields, as text, of a value that is one JSON object and nothing else; NULL for any other value.

    The value is read as the only element of a list, so that text after the closing brace shows.
    """
    fields = StructType([StructField(n, StringType()) for n in names])
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(fields), DECODE_OPTIONS)
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(bare.startswith("{") & bare.endswith("}") & (F.size(found) == 1), F.get(found, F.lit(0)))


def _typed(value: Column, kind: DataType) -> Column:
    """A decoded text as the field's type; NULL where it does not fit."""
    if isinstance(kind, StringType):
        return value
    number = F.btrim(value, F.lit('"')).try_cast("double")
    return F.coalesce(value.try_cast(kind), number.try_cast(kind))


def decode_payments(messages: DataFrame, fields: StructType = PAYMENT_FIELDS,
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode the UTF-8 JSON ``value`` of each message into payment fields.

    Fields bind by name; unknown fields are ignored. A text field given as
    a JSON integer keeps its digits, and a number may be given as text. A
    field that does not fit its type is NULL and leaves the others alone.
    A value that is not a JSON object yields NULL in every field, and the
    row is kept. Adds ``valid_json``.
    """
    parsed = messages.select(*keep, _only_object(F.col("value").cast("string"), fields.fieldNames()).alias("_payload"))
    cols = [_typed(F.col("_payload")[f.name], f.dataType).alias(f.name) for f in fields.fields]
    return parsed.select(*keep, *cols, F.col("_payload").isNotNull().alias("valid_json"))


def encode_json(df: DataFrame, columns: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """One UTF-8 JSON object per row, as binary ``value``.

    Text stays text (so card numbers travel as strings), NULL fields are
    omitted, and NaN is written as the ``NaN`` token that the decoder reads
    back as NaN.
    """
    columns = columns or df.columns
    return df.select(*(keep or []), F.to_json(F.struct(*columns)).cast("binary").alias("value"))
