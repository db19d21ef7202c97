"""Words of whole texts as 64-bit fingerprints, computed on Arrow batches with numpy.

A text is cut into words at every separator byte; bytes from 0x80 up belong to words, so UTF-8
letters stay whole. Each word gets a polynomial fingerprint of its bytes, and a run of words gets
one of its words' fingerprints. Equal words have equal fingerprints; different ones differ but for a
chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes, which bounds the work arrays; a longer text is taken alone.
CHUNK_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes that end a word, given as inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words between white space.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Words of letters and digits; upper case is folded before.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a fingerprint's entropy over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up = self._series(_STEP, size)
            self.down = self._series(pow(_STEP, -1, 2**64), size)
        return self.up, self.down

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some texts in a row. Word i of text t is at bounds[t] + i."""

    first_text: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of `size` words, and which of them lie within one text."""
        hashes = run_hashes(self.hashes, size)
        whole = np.ones(len(hashes), bool)
        for b in range(1, size):
            cut = self.bounds[1:-1] - b
            whole[cut[(cut >= 0) & (cut < len(whole))]] = False
        return hashes, whole


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of `size` neighbours; n - size + 1 of them, or none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, width = None, 0, hashes, 1
    while True:  # doubling: a run is made of runs whose lengths are powers of two
        if size & width:
            piece = part[done : done + n]
            out = piece.copy() if out is None else mix(out * np.uint64(0xA24BAED4963EE407) + piece)
            done += width
        width *= 2
        if width > size:
            return out if size > 1 else mix(out)
        part = part[: len(part) - width // 2] * np.uint64(0x9FB21C651E98DF25) + np.roll(part, -(width // 2))[: len(part) - width // 2]
        part = mix(part)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of up to CHUNK_BYTES together, as ranges."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(texts: pa.Array | pa.ChunkedArray, separator: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[Words]:
    """The words of each text, for a few texts at a time and in order. lower folds A-Z alone."""
    data, bounds = text_bytes(texts)
    for first, last in chunks(bounds):
        part = data[bounds[first] : bounds[last]]
        part = _LOWER[part] if lower else part
        edges = bounds[first : last + 1] - bounds[first]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separator[part]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(part))]
        begins[cuts] |= inside[1:-1][cuts]
        stops[cuts - 1] |= inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = _POWERS.get(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first, hashes, np.searchsorted(starts, edges), starts, ends, part)
