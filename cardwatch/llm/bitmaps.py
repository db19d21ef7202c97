"""Bitmaps of fixed size over large sets of fingerprints, to leave out early what cannot be found later.

A bit may stand for several fingerprints, so a marked one still has to be looked up. A full bitmap costs
time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import mix

#: Bits of the bitmap as a power of two, and of one of its blocks.
MAP_BITS, BLOCK_BITS = 27, 16


def slots_of(ids: np.ndarray) -> np.ndarray:
    """The bit that stands for each 64-bit fingerprint."""
    return (mix(ids.view(np.uint64)) >> np.uint64(3)).astype(np.int64) & ((1 << MAP_BITS) - 1)


def marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def bitmap_of(slots: DataFrame) -> np.ndarray:
    """The bitmap of a table with distinct numbers in its column slot; executors put its blocks together."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[rows["slot"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
        return pd.DataFrame({"block": [int(rows["slot"].iloc[0]) >> BLOCK_BITS], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros(1 << MAP_BITS >> 3, np.uint8)
    for r in slots.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInPandas(lambda rows: block(rows), "block int, bits binary").toLocalIterator():
        out[r["block"] << BLOCK_BITS >> 3 :][: 1 << BLOCK_BITS >> 3] = np.frombuffer(r["bits"], np.uint8)
    return out


def bitmap_of_ids(ids: DataFrame) -> np.ndarray:
    """The bitmap of all fingerprints in a table's only column."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(slots_of(batch.column(0).to_numpy())).astype(np.int32))], names=["slot"])

    return bitmap_of(ids.mapInArrow(slots, "slot int").distinct())
