"""Log-probabilities of texts under a smoothed bigram model held in Elias-Fano tries, one for each range of contexts.

Every pair of neighbouring words is sent once, packed, to the task that owns the range of its first word, the
context. That task counts the range's training pairs, smooths them, encodes them as a trie, and looks up all pairs
of the range. In the trie, the contexts' pointers and their successors are one monotone sequence: low bits in an
array, high bits in a bit vector whose zeros point to each context's successors. The tries grow with the corpus and
their number changes no score.

A context that fills much of a range is spread over several by its successors, and the few pairs that alone would do
so are counted first and scored where they are read. The model mixes a pair's share of its context with the single
word's probability. The mixture depends on the context's count alone, so it is the same in every range.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import settle
from cardwatch.llm.texts import fold
from cardwatch.llm.words import WHITE_SPACE, mix, words

#: Words with a probability of their own in the single-word model; rarer ones share the rest equally.
MAX_WORDS = 1 << 20
#: Words of a range of contexts, and the fewest and most ranges.
RANGE_WORDS, MIN_RANGES, MAX_RANGES = 1 << 23, 256, 1 << 18
#: Words that a task packs at a time.
BLOCK_WORDS = 1 << 20
#: The single word's weight is (1 + the context's count) to this power.
MIXTURE = -0.2
#: Log-probabilities are stored as whole numbers of this fraction of a power of ten.
LEVELS = 4096
END = np.uint64(0xE0D0C0B0A0908070)
_PAIR, _SUMS = ("i8", "i8", "u4"), ("u4", "i8", "i4", "f8")
_ROW = "range int, block long, n int, body binary, tokens array<long>"


class MonotoneSequence:
    """A sorted sequence of whole numbers in Elias-Fano form, mapped from a file; `at` finds a number's place."""

    def __init__(self, values: np.ndarray, width: int, parts: int) -> None:
        """Sorted values below parts * 2**width; width is the number of low bits."""
        self.width = width
        bits = np.zeros((len(values) + parts + 64) // 64 * 64, np.uint8)
        bits[(values >> width) + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.high = mapped(high)
        self.zeros = mapped(np.concatenate(([0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))))
        self.low = mapped((values & ((1 << width) - 1)).astype(np.uint16 if width <= 16 else np.uint32))

    def begin(self, part: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits: the place of the part-th zero, less the zeros before it."""
        word = np.maximum(np.searchsorted(self.zeros, part, "left") - 1, 0)
        rest, free, place = part - self.zeros[word], ~self.high[word], np.zeros(len(part), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(free & np.uint64((1 << step) - 1)).astype(np.int64)
            on = rest > below
            rest, place, free = rest - below * on, place + step * on, np.where(on, free >> np.uint64(step), free)
        return np.where(part > 0, word * 64 + place - part + 1, 0)

    def at(self, part: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value not below each wanted one among those with its high bits, and whether it is equal."""
        if not len(self.low):
            return np.zeros(len(part), np.int64), np.zeros(len(part), bool)
        starts = self.begin(np.arange(part.max(initial=0) + 2))
        first, stop = starts[part], starts[part + 1]
        last = stop
        while (first < last).any():
            middle = (first + last) // 2
            less = (first < last) & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            first, last = np.where(less, middle + 1, first), np.where(less, last, np.minimum(middle, last))
        place = np.minimum(first, len(self.low) - 1)
        return place, (first < stop) & (self.low[place] == low)


def mapped(x: np.ndarray) -> np.ndarray:
    """The array as a read-only map of a file that has no name and goes with the map."""
    if not x.nbytes:
        return x
    with tempfile.TemporaryFile() as file:
        file.write(x.tobytes())
        file.flush()
        return np.asarray(np.memmap(file, x.dtype, "r"))


def pack(*columns: np.ndarray) -> bytes:
    """Columns of one length, compressed; bytes of equal weight lie together, so that leading zeros cost nothing."""
    return pa.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), "zstd", asbytes=True)


def unpack(body: pa.Scalar, n: int, types: tuple[str, ...]) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in types]
    raw = np.frombuffer(pa.decompress(body.as_buffer(), sum(sizes) * n, "zstd"), np.uint8)
    parts = np.split(raw, np.cumsum(sizes)[:-1] * n)
    return [np.ascontiguousarray(p.reshape(s, n).T).view(t).ravel() for p, s, t in zip(parts, sizes, types, strict=True)]


class Lexicon:
    """The frequent words, numbered by how often they occur, and the single-word model."""

    def __init__(self, top: pa.Table, least: int, rest: tuple[int, int], total: int, kinds: int, share: float) -> None:
        """top has word, n (in training) and seen (in all texts); rest has the count and number of training words below least."""
        hashes, self.n, seen = (top[c].to_numpy() for c in ("word", "n", "seen"))
        order = np.lexsort((hashes, -seen))
        hashes, self.n, seen = hashes[order].view(np.uint64), self.n[order], seen[order]
        self.ids = np.argsort(hashes)
        self.hashes = hashes[self.ids]
        self.frequent = int((seen >= share).sum())
        #: Over how many ranges a context's successors are spread.
        self.parts = np.ceil(seen[: self.frequent] / share).astype(np.uint64)
        self.other = float(np.log10((rest[0] + rest[1] + 1) / (rest[1] + 1) / (total + kinds + 1)))
        self.single = np.where(self.n >= least, np.log10((self.n + 1) / (total + kinds + 1)), self.other)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or its fingerprint as a negative number."""
        outside = (hashes | np.uint64(1 << 63)).view(np.int64)
        if not len(self.hashes):
            return outside
        distinct, back = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where((self.hashes[at] == distinct)[back], self.ids[at][back], outside)

    def look_up(self, values: np.ndarray, codes: np.ndarray, other: float | np.ndarray) -> np.ndarray:
        """Numbered words' values, and the other value for the rest."""
        return np.where(codes >= 0, values[np.maximum(codes, 0)], other) if len(values) else np.zeros(len(codes), values.dtype) + other

    def ranges(self, context: np.ndarray, word: np.ndarray, ranges: int) -> np.ndarray:
        """The range that owns each pair."""
        spread = np.flatnonzero((context >= 0) & (context < self.frequent))
        key = mix(context.view(np.uint64) + np.uint64(1))
        key[spread] = mix(key[spread] + mix(word[spread].view(np.uint64)) % self.parts[context[spread]])
        return (key % np.uint64(ranges)).astype(np.uint16 if ranges <= 1 << 16 else np.int32)


def costs(n: np.ndarray, n_context: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Negative log-probabilities, quantised, of words that follow a context n of its n_context times."""
    weight = (1.0 + n_context) ** MIXTURE
    return np.rint(-np.log10((1 - weight) * n / np.maximum(n_context, 1) + weight * 10.0 ** single) * LEVELS).astype(np.int64)


def _neighbours(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: the first one's place, all words with an end after each text, the texts' bounds, and
    which words are for training. The batch holds text and learn in its last two columns."""
    learn = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
    for w in words(batch.column(batch.num_columns - 2), WHITE_SPACE, lower=True):
        bounds = w.bounds + np.arange(len(w.bounds))
        yield w.first_text, np.insert(w.hashes, w.bounds[1:], END), bounds, np.repeat(learn[w.first_text : w.first_text + w.n_texts], np.diff(bounds))


def _counted(keys: np.ndarray, learn: np.ndarray, name: str) -> pa.RecordBatch:
    distinct, back, seen = np.unique(keys, return_inverse=True, return_counts=True)
    n = np.bincount(back, learn, len(distinct)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), pa.array(seen)], names=[name, "n", "seen"])


def word_counts(texts: DataFrame) -> DataFrame:
    """word (fingerprint), n (in training texts) and seen (in all), ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, token, _, learn in _neighbours(batch):
                yield _counted(token, learn, "word")

    return texts.mapInArrow(run, "word long, n long, seen long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def frequent_pairs(texts: DataFrame, lexicon, share: float) -> pa.Table:
    """pair, n and seen of the pairs that make up a given share of all; only frequent words can form them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        for batch in batches:
            for _, token, _, learn in _neighbours(batch):
                of = known.codes(np.append(END, token))
                of[of >= known.frequent] = -1
                both = np.flatnonzero((of[:-1] >= 0) & (of[1:] >= 0))
                yield _counted(of[both] << 32 | of[both + 1], learn[both], "pair")

    found = texts.mapInArrow(run, "pair long, n long, seen long").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    return found.where(F.col("seen") >= share).orderBy("pair").toArrow()


def least_count(counts: DataFrame, limit: int) -> int:
    """The smallest n so that no more rows than the limit have that n or a higher one."""
    least, kept = 1 << 62, 0
    for r in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if kept + r["count"] > limit:
            break
        least, kept = r["n"], kept + r["count"]
    return least


def score_range(rows: pa.Table, known: Lexicon) -> pa.Table:
    """Each block's sums per text over the pairs of one range, from the trie of the range's training pairs."""
    head, rows = rows.filter(rows["tokens"].is_valid()), rows.filter(rows["tokens"].is_null())
    if not len(rows):
        return head
    sizes = rows["n"].to_numpy()
    context, word, text = (np.concatenate(c) for c in zip(*(unpack(b, n, _PAIR) for b, n in zip(rows["body"], sizes.tolist(), strict=True)), strict=True))
    learn, text = (text & 1).astype(bool), text >> 1
    contexts, context = np.unique(context, return_inverse=True)
    followers, word = np.unique(word, return_inverse=True)
    n_context = known.look_up(known.n, contexts, np.bincount(context[learn], minlength=len(contexts)))
    single = known.look_up(known.single, followers, known.other)

    width = max(len(followers) - 1, 1).bit_length()
    pairs, n = np.unique(context[learn] << width | word[learn], return_counts=True)
    trie = MonotoneSequence(pairs, width, len(contexts))
    before = pairs >> width
    stored = mapped(costs(n, n_context[before], single[pairs & ((1 << width) - 1)]).astype(np.uint32))
    place, found = trie.at(context, word)
    cost = costs(np.zeros(len(word)), n_context[context], single[word])
    cost[found] = stored[place[found]]

    rare = np.where(contexts < 0, n_context, 0)  # the numbered ones are summed where the text is read
    rare, rare_log = (rare > 0)[context], np.log10(rare + 1.0)[context]
    ends = np.cumsum(sizes)
    bodies, lengths = [], []
    for first, last in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        texts, back = np.unique(text[first:last], return_inverse=True)
        total = lambda x: np.bincount(back, x[first:last], len(texts))
        bodies.append(pack(texts, total(cost).astype(np.int64), total(rare).astype(np.int32), total(rare_log)))
        lengths.append(len(texts))
    columns = {"n": pa.array(lengths, pa.int32()), "body": pa.array(bodies, pa.binary())}
    for name, column in columns.items():
        rows = rows.set_column(rows.column_names.index(name), name, column)
    return pa.concat_tables([head, rows.cast(head.schema)])


def packed_pairs(texts: DataFrame, lexicon, frequent, ranges: int, kind: str) -> DataFrame:
    """Blocks of texts: one row with their keys, lengths and first sums, and one for each range with their pairs in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (hot, hot_cost) = lexicon.value, frequent.value
        block = TaskContext.get().partitionId() << 32

        def rows(keys: pa.Array, parts: list) -> pa.RecordBatch:
            token, sizes, learn = (np.concatenate(c) for c in zip(*parts, strict=True))
            of = known.codes(np.append(END, token))
            context, word, text = of[:-1], of[1:], np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            cost, left = np.zeros(len(word), np.int64), np.ones(len(word), bool)
            if len(hot):
                pair = np.where((context >= 0) & (word >= 0), context << 32 | word, -1)
                at = np.minimum(np.searchsorted(hot, pair), len(hot) - 1)
                left = hot[at] != pair
                cost = np.where(left, 0, hot_cost[at])
            n = known.look_up(known.n, word, 0)  # a text's contexts are its words and an end, as its tokens are
            total = lambda x: np.bincount(text, x, len(sizes))
            first = pack(np.arange(len(sizes), dtype=np.uint32), total(cost).astype(np.int64), total(n > 0).astype(np.int32), total(np.log10(n + 1.0)))
            context, word, text = context[left], word[left], (text << 1 | learn)[left].astype(np.uint32)
            owner = known.ranges(context, word, ranges)
            order = np.argsort(owner, kind="stable")
            owner, context, word, text = owner[order], context[order], word[order], text[order]
            own, begins, n = np.unique(owner, return_index=True, return_counts=True)
            bodies = [pack(context[a : a + b], word[a : a + b], text[a : a + b]) for a, b in zip(begins.tolist(), n.tolist(), strict=True)]
            empty = [None] * len(own)
            return pa.RecordBatch.from_arrays(
                [pa.array([block % ranges, *own.tolist()], pa.int32()), pa.array([block] * (len(own) + 1), pa.int64()), pa.array([len(sizes), *n.tolist()], pa.int32()),
                 pa.array([first, *bodies], pa.binary()), pa.array([sizes, *empty], pa.list_(pa.int64())),
                 pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), pa.nulls(len(own), pa.list_(keys.type))])],
                names=["range", "block", "n", "body", "tokens", "keys"])

        for batch in batches:
            parts, start, size = [], 0, 0
            for first, token, bounds, learn in _neighbours(batch):
                parts.append((token, np.diff(bounds), learn))
                size += len(token)
                stop = first + len(bounds) - 1
                if size >= BLOCK_WORDS or stop == batch.num_rows:
                    yield rows(batch.column(0).slice(start, stop - start), parts)
                    parts, start, size, block = [], stop, 0, block + 1

    return texts.mapInArrow(run, f"{_ROW}, keys array<{kind}>")


def score_texts(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                max_words: int = MAX_WORDS, ranges: int | None = None) -> DataFrame:
    """key, n_tokens, n_known, train_tokens, base_score and score (log10) of each text.

    The model learns from the rows where `learn` is true. base_score is the add-one unigram model's. A null text is
    empty and has its end alone; keys may be null or repeated, and each row is scored. An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key), F.col(text).cast("string"), F.coalesce(learn, F.lit(False)))
    counts = settle(word_counts(texts), "words")
    total, kinds, seen = (int(x or 0) for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("seen")).first())
    ranges = ranges or min(max(seen // RANGE_WORDS, MIN_RANGES), MAX_RANGES)
    share = max(seen / (4 * ranges), 1)
    least = least_count(counts.where("n > 0"), max_words)
    rest = counts.where(F.col("n").between(1, least - 1)).agg(F.sum("n"), F.count(F.lit(1))).first()
    top = counts.where((F.col("n") >= least) | (F.col("seen") >= share)).toArrow()
    known = Lexicon(top, least, tuple(int(x or 0) for x in rest), total, kinds, share)
    lexicon = spark.sparkContext.broadcast(known)
    hot = frequent_pairs(texts, lexicon, share)
    pair, n = hot["pair"].to_numpy(), hot["n"].to_numpy()
    frequent = spark.sparkContext.broadcast((pair, costs(n, known.n[pair >> 32], known.single[pair & 0xFFFFFFFF])))

    kind = documents.schema[key].dataType.simpleString()
    share_of_one = float(np.log10(total + kinds + 1))

    def add_up(rows: pa.Table) -> pa.Table:
        head = rows.filter(rows["tokens"].is_valid())
        tokens = head["tokens"].combine_chunks().flatten()
        sums = [np.zeros(len(tokens), t) for t in _SUMS[1:]]
        for body, n in zip(rows["body"], rows["n"].to_pylist(), strict=True):
            at, *parts = unpack(body, n, _SUMS)
            for s, p in zip(sums, parts, strict=True):
                s[at] += p
        return pa.table([head["keys"].combine_chunks().flatten(), tokens, pa.array(sums[1].astype(np.int64)), pa.array(sums[2] - tokens.to_numpy() * share_of_one),
                         pa.array(-sums[0] / LEVELS)], names=[key, "n_tokens", "n_known", "base_score", "score"])

    sums = packed_pairs(texts, lexicon, frequent, ranges, kind).groupBy("range").applyInArrow(
        lambda rows: score_range(rows, lexicon.value), f"{_ROW}, keys array<{kind}>")
    return sums.groupBy("block").applyInArrow(add_up, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double").select(
        key, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's text is, learnt from six sevenths of the documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = score_texts(documents, fold("doc_id", 7) != 2)
    return found.withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
