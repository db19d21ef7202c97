"""Fill-in-middle training texts: a document's middle is moved behind its suffix, so that a model learns to infill.

A text is cut into a prefix, a middle and a suffix of code points by a seeded digest of its key. The sections are
emitted as short pieces, keyed by document and by position in the output. One shuffle brings a document's pieces
together, sorted by that position, and from there on they only stream by: outputs are written or digested piece by
piece, and sorting the same partitions by position in the source restores the text without another shuffle. No step
after the cutting holds a whole document, except the one that is asked for whole texts.

Null and empty texts give an empty output in the form `plain`. Rows equal in key and text are cut once and returned
as often as they occur; rows that share only the key are documents of their own. A null key is seeded as empty text.
An empty table gives an empty result. Columns other than the key and the text are not carried along.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The marks that open a section of the output, in the order of the sections in the source.
MARKS = ("<P>", "<M>", "<S>")
#: Order of the sections in each form of the output.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Percent of texts that take part, and percent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Code points in a piece, and bytes of pieces handed to Spark at once.
PIECE, FLUSH = 4096, 1 << 22

_FACTS = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
          T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())]
_N_HEAD = 2 + len(_FACTS)


def _plan(key: object, text: str, seed: int) -> tuple[str, int | None, int | None]:
    """Form, length of the prefix and length of the middle."""
    n = len(text)
    one, two, share, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])
    if not n or share % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return "plain", None, None
    start, end = sorted((one % (n + 1), two % (n + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", start, end - start


def _pieces(text: str, form: str, prefix: int | None, middle: int | None) -> Iterator[str]:
    """The output in short pieces; a mark is always the start of a piece."""
    if form == "plain":
        sections = [("", 0, len(text))]
    else:
        cuts = (0, prefix, prefix + middle, len(text))
        sections = [(MARKS[s], cuts[s], cuts[s + 1]) for s in FORMS[form]]
    for mark, start, end in sections:
        yield mark + text[start : min(start + PIECE, end)]
        for at in range(start + PIECE, end, PIECE):
            yield text[at : min(at + PIECE, end)]


def _batches(rows: Iterator[tuple], schema: pa.Schema, payload: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; payload is the place of the column that may be long."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += 64 + (len(row[payload]) if payload is not None else 0)
        if size > FLUSH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), schema.types, strict=True)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), schema.types, strict=True)], schema=schema)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[int], Iterator[bytes]]]:
    """For each document its key and facts, the number of its copies (once its pieces are read), and its pieces."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

    def pieces(group: Iterator[tuple], copies: list[int]) -> Iterator[bytes]:
        for place, same in groupby(group, itemgetter(_N_HEAD)):
            yield next(same)[-1]
            copies[0] = 1 + sum(1 for _ in same)

    for _, group in groupby(rows, itemgetter(0, 1)):
        first = next(group)
        copies = [1]
        yield first[:_N_HEAD], copies, pieces(_chain(first, group), copies)


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def _run(pieces: DataFrame, fields: list[T.StructField], work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
         payload: int | None = None) -> DataFrame:
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)
    return pieces.mapInArrow(lambda batches: _batches(work(batches), arrow, payload), schema)


def output_pieces(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """The rearranged texts in pieces: a document's pieces lie in one partition, sorted by `place` in the output.

    Columns: id, version (a digest of the text, which tells documents with equal keys apart), n (code points of the
    text), form, prefix_chars, middle_chars, place and piece (UTF-8).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_key, value in zip(batch.column(0), batch.column(1)):
                row_key, value = row_key.as_py(), value.as_py() or ""
                plan = _plan(row_key, value, seed)
                version = hashlib.blake2b(value.encode(), digest_size=16).digest()
                for place, piece in enumerate(_pieces(value, *plan)):
                    yield row_key, version, len(value), *plan, place, piece.encode()

    fields = [T.StructField("id", documents.schema[key].dataType), T.StructField("version", T.BinaryType()), *_FACTS,
              T.StructField("place", T.LongType()), T.StructField("piece", T.BinaryType())]
    pieces = _run(documents.select(F.col(key), F.col(text).cast("string")), fields, cut, payload=-1)
    return pieces.repartition("id", "version").sortWithinPartitions("id", "version", "place")


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The source texts rebuilt from the outputs and their forms alone, sorted by place in the source.

    The last piece of each document, at place -1 from the end, is the SHA-256 digest of its output, which is worked
    out as the output streams by. The input must be partitioned and sorted as output_pieces leaves it.
    """
    opening = {mark.encode(): section for section, mark in enumerate(MARKS)}

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for head, copies, parts in _documents(batches):
            digest, section, place = hashlib.sha256(), 0, 0
            for part in parts:
                digest.update(part)
                if head[3] != "plain" and part[:3] in opening:
                    section, part = opening[part[:3]], part[3:]
                yield *head, (section << 48) + place, part
                place += 1
            for _ in range(copies[0]):
                yield *head, len(MARKS) << 48, digest.digest()

    return _run(pieces, pieces.schema.fields, restore, payload=-1).sortWithinPartitions("id", "version", "place")


def rearranged_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """One row per document with its key, n, form, prefix_chars, middle_chars and the rearranged text as `output`."""
    pieces = output_pieces(documents, key, text, seed)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (row_key, _, *facts), copies, parts in _documents(batches):
            whole = b"".join(parts).decode()
            for _ in range(copies[0]):
                yield row_key, *facts, whole

    return _run(pieces, [pieces.schema["id"], *_FACTS, T.StructField("output", T.StringType())], join, payload=-1).withColumnRenamed("id", key)


def text_digests(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """One row per document with the SHA-256 digests of its output and of the text restored from that output."""
    pieces = restored_pieces(output_pieces(documents, key, text, seed))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (row_key, _, *facts), copies, parts in _documents(batches):
            restored, last = hashlib.sha256(), None
            for part in parts:
                if last is not None:
                    restored.update(last)
                last = part
            for _ in range(copies[0]):
                yield row_key, *facts, last.hex(), restored.hexdigest()

    return _run(pieces, [pieces.schema["id"], *_FACTS, T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())],
                digests).withColumnRenamed("id", key)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged, with digests that prove its output and the way back."""
    return text_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
