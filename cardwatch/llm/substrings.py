"""Removal of passages of twenty words or more that already occur earlier in the corpus.

Every window of twenty words has an anchor, the short word run in it with the smallest fingerprint, so equal
windows have equal anchors. A first pass notes in bitmaps of fixed size which anchors occur more than once; only
windows round these can repeat. Neighbouring windows with one anchor form a passage of at most 32 words, and
passages are dealt to tasks by anchor. A task streams the passages of an anchor, in the order of the corpus,
through a suffix automaton of those before: where the matching run has twenty words, a window repeats. Whole
copies of a passage are recognised by fingerprint, and words are told apart by 32 bits within the passages of an
anchor. Anchors too frequent for one automaton have their windows dealt and compared one by one.
A full bitmap costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.automata import SuffixAutomaton
from cardwatch.llm.bitmaps import MAP_BITS, bitmap_of, marked
from cardwatch.llm.components import settle
from cardwatch.llm.words import WHITE_SPACE, Words, mix, run_hashes, words

WINDOW, ANCHOR = 20, 8
#: The most passages that one automaton takes; it then holds some hundred megabytes.
MAX_PASSAGES = 10_000


def anchors(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each window the fingerprint of its anchor, and where that starts."""
    runs = mix(run_hashes(w.hashes, ANCHOR))
    n = max(len(w.hashes) - WINDOW + 1, 0)
    best, at = runs[:n].copy(), np.arange(n)
    for shift in range(1, WINDOW - ANCHOR + 1):
        other = runs[shift : shift + n]
        less = other < best
        best[less] = other[less]
        at[less] = np.flatnonzero(less) + shift
    return best, at


def slots_of_anchors(anchor: np.ndarray) -> np.ndarray:
    """The bit that stands for each anchor."""
    return (anchor >> np.uint64(3)).astype(np.int64) & ((1 << MAP_BITS) - 1)


def whole_windows(w: Words) -> np.ndarray:
    """Places of the windows that lie within one text."""
    return np.flatnonzero(np.repeat(w.bounds[1:], w.counts)[: max(len(w.hashes) - WINDOW + 1, 0)] - np.arange(max(len(w.hashes) - WINDOW + 1, 0)) >= WINDOW)


def repeated_anchors(documents: DataFrame, text: str, max_passages: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the anchors that occur at more than one place, and at more than max_passages places."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for w in words(batch.column(0), WHITE_SPACE):
                anchor, at = anchors(w)
                whole = whole_windows(w)
                found.append(slots_of_anchors(anchor[whole][np.unique(at[whole], return_index=True)[1]]))
            slot, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(n.astype(np.int64))], names=["slot", "n"])

    seen = settle(documents.select(F.col(text).cast("string")).mapInArrow(slots, "slot int, n long").groupBy("slot")
                  .agg(F.sum("n").alias("n")).where("n > 1"), "anchors")
    return bitmap_of(seen.select("slot")), bitmap_of(seen.where(F.col("n") > max_passages).select("slot"))


def passages(w: Words, repeated: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """group, digest, first window, number of windows, and number of words to compare of each passage that may repeat.

    Passages can only have equal windows within a group. Windows of frequent anchors are passages and groups of their
    own, told apart by fingerprint alone.
    """
    anchor, at = anchors(w)
    whole = whole_windows(w)
    slot = slots_of_anchors(anchor[whole])
    likely = marked(repeated, slot)
    whole, alone = whole[likely], marked(frequent, slot[likely])
    if not len(whole):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), whole, whole, whole
    # an anchor's windows are neighbours, and two documents' windows never are
    starts = np.flatnonzero(np.append(True, (at[whole][1:] != at[whole][:-1]) | (np.diff(whole) > 1) | alone[1:]))
    n = np.diff(np.append(starts, len(whole)))
    first = whole[starts]
    windows = run_hashes(w.hashes, WINDOW)
    digest = mix(windows[first] * np.uint64(0xA24BAED4963EE407) + mix(windows[first + n - 1] + n.astype(np.uint64)))
    return np.where(alone[starts], windows[first], anchor[first]), digest, first, n, np.where(alone[starts], 0, n + WINDOW - 1)


def repeated_windows(documents: DataFrame, key: str, text: str, max_passages: int) -> DataFrame:
    """id and runs, the places of the document's windows that occur earlier in the corpus: first ones and numbers."""
    bitmaps = documents.sparkSession.sparkContext.broadcast(repeated_anchors(documents, text, max_passages))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for w in words(batch.column(1), WHITE_SPACE):
                group, digest, first, n, size = passages(w, *bitmaps.value)
                document = np.searchsorted(w.bounds, first, "right") - 1
                owner, start = ids[w.first_text + document], first - w.bounds[document]
                order = np.lexsort((start, owner, digest, group))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (group[order[1:]] == group[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
                # copies of a passage at hand are settled here, and need not meet the others of their group
                group = np.where(again, mix(owner.astype(np.uint64)), group)
                short = w.hashes.astype(np.uint32)
                held = [None if a else short[i : i + m].tobytes() for a, i, m in zip(again.tolist(), first.tolist(), size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(group.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(owner, pa.int64()), pa.array(start.astype(np.int32)),
                    pa.array(n.astype(np.int32)), pa.array(held, pa.binary())], names=["group", "digest", "id", "start", "n", "words"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen, waiting, automaton = None, set(), b"", None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for group, digest, owner, start, n, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held is None:
                    found.append((owner, start, n))
                elif group != last:
                    last, seen, waiting, automaton = group, {digest}, held, None
                elif digest in seen:
                    found.append((owner, start, n))
                else:
                    if automaton is None:
                        automaton = SuffixAutomaton()
                        automaton.add(np.frombuffer(waiting, np.uint32).tolist())
                    passage = np.frombuffer(held, np.uint32).tolist()
                    found += [(owner, start + i, 1) for i, length in enumerate(automaton.matches(passage)[WINDOW - 1 :]) if length >= WINDOW]
                    automaton.add(passage)
                    seen.add(digest)
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["id", "start", "n"])

    found = documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        likely, "group long, digest long, id long, start int, n int, words binary")
    return (found.repartition("group").sortWithinPartitions("group", "id", "start").mapInArrow(later, "id long, start int, n int")
            .groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs")))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", max_passages: int = MAX_PASSAGES) -> DataFrame:
    """key, n_words, n_removed and text, the words that are left with one space between them.

    Keys are whole numbers and unique. A null text has no words and becomes empty. max_passages affects speed and memory alone.
    """
    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    marked = rows.join(repeated_windows(documents, key, text, max_passages), F.col(key) == F.col("id"), "left").select(key, "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for w in words(batch.column(1), WHITE_SPACE):
                for t, (first, last) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True)):
                    runs = batch.column(2)[w.first_text + t]
                    edge = np.zeros(last - first + 1, np.int64)
                    if runs.is_valid:
                        start, n = (c.to_numpy() for c in runs.values.flatten())
                        edge[start] += 1
                        edge[start + n + WINDOW - 1] -= 1
                    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + first
                    texts.append(b" ".join([w.word(i) for i in left.tolist()]))
                    sizes.append(last - first)
                    removed.append(last - first - len(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[key, "n_words", "n_removed", "text"])

    return marked.mapInArrow(cut, f"`{key}` {documents.schema[key].dataType.simpleString()}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
