"""Toxicity by two class-conditional Kneser-Ney models of how words are spelt.

Each class has its own counts of byte n-grams inside words; below the highest order both share one
set of continuation counts. An expression that is rare in either class therefore falls back to the
same probability in both and speaks for neither. A text's evidence is the difference of its toxic and
ordinary log-likelihoods per word; a logistic curve, fitted on rows that the counts have not seen,
turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.texts import WordMemo, fold, keep_texts, map_texts
from cardwatch.llm.words import NOT_ALPHANUMERIC, Words, mix, words

#: Bytes in an n-gram of the highest order.
ORDER = 8
DISCOUNT = 0.75
#: Weight of the shared counts in a context, in texts: a class departs from them only on more evidence.
SHARED_TEXTS = 5.0
#: Log ratios up to this size are the noise of ordinary words and count as none.
NEUTRAL = 2.5
#: Labelled texts of each class that the model is fitted on, about.
MAX_TEXTS_PER_CLASS = 2_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_START, _END = 1, 2


@dataclass
class ToxicityModel:
    """Log ratios, toxic to ordinary, of seen n-grams and of the fallback after seen contexts."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    curve: np.ndarray

    def word_ratios(self, spelt: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log ratio of each word beyond the neutral band, given all words' bytes with their marks."""
        gram, context = _ngrams(_tails(spelt, bounds))
        seen, value = _look_up(self.grams, self.gram_ratio, gram)
        _, fallback = _look_up(self.contexts, self.context_ratio, context)
        if not len(gram):
            return np.zeros(0)
        ratio = np.add.reduceat(np.where(seen, value, fallback), (bounds - np.arange(len(bounds)))[:-1])
        return np.sign(ratio) * np.maximum(np.abs(ratio) - NEUTRAL, 0)

    def evidence(self, texts: pa.Array, memo: WordMemo) -> np.ndarray:
        """For each text: mean log ratio of its words, the same times the root of their number, and 1."""
        out = np.zeros((len(texts), 3))
        out[:, 2] = 1
        for w in words(texts, NOT_ALPHANUMERIC, lower=True):
            n = w.counts
            total = np.concatenate(([0.0], np.cumsum(memo(w))))
            mean = (total[w.bounds[1:]] - total[w.bounds[:-1]]) / np.maximum(n, 1)
            rows = slice(w.first_text, w.first_text + w.n_texts)
            out[rows, 0], out[rows, 1] = mean, mean * np.sqrt(n)
        return out

    def memo(self) -> WordMemo:
        return WordMemo(lambda w, at: self.word_ratios(*_spelling(w, at)))

    def scores(self, texts: pa.Array, memo: WordMemo) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts, memo) @ self.curve, -30, 30)))


def _spelling(w: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the given words, each between a start and an end mark, and their bounds."""
    sizes = w.ends[at] - w.starts[at]
    bounds = np.concatenate(([0], np.cumsum(sizes + 2)))
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes + 2)
    source = np.repeat(w.starts[at], sizes + 2) + place - 1
    spelt = w.data[np.clip(source, 0, max(len(w.data) - 1, 0))] if len(at) else np.empty(0, np.uint8)
    spelt[bounds[:-1]], spelt[bounds[1:] - 1] = _START, _END
    return spelt, bounds


def _tails(spelt: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each byte after a start mark: itself and the ORDER - 1 before it, as numbers; 0 before the word."""
    place = (np.arange(len(spelt)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.int32)
    code = np.concatenate((np.zeros(ORDER, np.uint8), spelt))
    real = np.flatnonzero(place > 0)
    place = place[real]
    return [code[real + ORDER - back] * (place >= back) for back in range(ORDER)]


def _ngrams(tails: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and the context before the byte."""
    context = np.zeros(len(tails[0]), np.uint64)
    for code in tails[:0:-1]:
        context = context * _BASE + code
    return mix(context * _BASE + tails[0]), mix(context)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is there, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    seen = keys[at] == wanted
    return seen, np.where(seen, values[at], 0.0)


def _shared(tails: list[np.ndarray]) -> np.ndarray:
    """Probability of the last byte of each n-gram of the highest order from lower orders' continuation counts.

    Each distinct n-gram comes once, so that a left extension counts once; the counts are over both classes.
    """
    p = np.full(len(tails[0]), 1 / 256)
    for order in range(1, ORDER):
        gram, context = _ngrams(tails[:order])
        longer = _ngrams(tails[: order + 1])[0]
        _, one = np.unique(longer, return_index=True)  # each distinct left extension counts once
        grams, some, n = np.unique(gram[one], return_index=True, return_counts=True)
        follows, back = np.unique(context[one][some], return_inverse=True)
        total, kinds = np.bincount(back, n), np.bincount(back)
        n_gram = _look_up(grams, n.astype(float), gram)[1]
        n_context = np.maximum(_look_up(follows, total, context)[1], 1)
        p = np.maximum(n_gram - DISCOUNT, 0) / n_context + DISCOUNT * _look_up(follows, kinds.astype(float), context)[1] / n_context * p
    return p


def fit_counts(vocabulary: list[str], toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """The model of words with the numbers of toxic and of ordinary texts that hold them, with an unfitted curve."""
    raw = [x.encode() for x in vocabulary]
    bounds = np.concatenate(([0], np.cumsum([len(x) + 2 for x in raw]))).astype(np.int64)
    spelt = np.frombuffer(b"".join(b"\x01" + x + b"\x02" for x in raw), np.uint8)
    tails = _tails(spelt, bounds)
    gram, context = _ngrams(tails)
    grams, first, back = np.unique(gram, return_index=True, return_inverse=True)
    contexts, of = np.unique(context[first], return_inverse=True)
    del gram, context

    def counted(count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = np.bincount(back, np.repeat(count, np.diff(bounds) - 1), len(grams))
        return n, np.bincount(of, n, len(contexts)), np.bincount(of, n > 0, len(contexts))

    n, total, kinds = counted(toxic + ordinary)
    shared = np.maximum(n - DISCOUNT, 0) / total[of] + (DISCOUNT * kinds / total)[of] * _shared([x[first] for x in tails])
    logs, gammas = [], []
    for count in (toxic, ordinary):
        n, total, kinds = counted(count)
        gamma = (DISCOUNT * kinds + SHARED_TEXTS) / (total + SHARED_TEXTS)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / (total + SHARED_TEXTS)[of] + gamma[of] * shared))
        gammas.append(np.log(gamma))
    return ToxicityModel(grams, logs[0] - logs[1], contexts, gammas[0] - gammas[1], np.array([1.0, 0.0, 0.0]))


def fit_curve(evidence: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton's method; with one class only, that class's share decides."""
    scale = np.maximum(np.abs(evidence).max(axis=0), 1e-9)
    x, beta = evidence / scale, np.zeros(evidence.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)),
                               x.T @ (weight * (label - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
    return beta / scale


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_texts_per_class: int = MAX_TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on a hash sample of about max_texts_per_class labelled texts of each class.

    labels holds the key and the label; rows without a label of 0 or 1 or without text are left out. With
    no labelled rows every text scores 0.5. The sample's labels are bounded, so they are broadcast and no text moves. What reaches Spark's driver is the sample's vocabulary and its evidence.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000.0
    share = [min(1.0, max_texts_per_class / max(sizes.get(x, 0), 1)) for x in (0, 1)]
    chosen = rows.where(part < F.when(F.col("label") == 1, share[1]).otherwise(share[0]))
    sample = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
              .join(F.broadcast(chosen), "key").withColumn("fits_curve", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)) == 0))
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                          F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))))
    counts = (sample.where("not fits_curve").select("label", word.alias("word"))
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).toPandas())
    model = fit_counts(list(counts["word"]), counts["toxic"].to_numpy(float), counts["ordinary"].to_numpy(float))
    held = map_texts(sample.where("fits_curve").select(F.struct("key", "label").alias("row"), "text"), "row", "text",
                     [T.StructField("evidence", T.ArrayType(T.DoubleType()))],
                     lambda texts, m=[]: [list(model.evidence(texts, m[0] if m else m.append(model.memo()) or m[0]))])
    held = held.select("row.label", "evidence").toPandas()
    if len(held):
        label = held["label"].to_numpy()
        model.curve = fit_curve(np.stack(held["evidence"]), label, 1 / np.array(share)[label])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and `score`, the probability of the toxic class, for every whole text.

    A text without words, or a null one, has no evidence and gets the curve's value there.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    memo: list[WordMemo] = []

    def work(texts: pa.Array) -> list:
        if not memo:
            memo.append(shared.value.memo())
        return [shared.value.scores(texts, memo[0])]

    return map_texts(documents, key, text, [T.StructField("score", T.DoubleType())], work)


def remove_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents whose score lies below the threshold, with all of their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    memo: list[WordMemo] = []

    def keep(texts: pa.Array) -> np.ndarray:
        if not memo:
            memo.append(shared.value.memo())
        return shared.value.scores(texts, memo[0]) < threshold

    return keep_texts(documents, text, keep)


def learnt_toxicity(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model of the documents' labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    return fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether a fifth of the labels, held out, includes it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_toxicity(documents, learnt_toxicity(spark, sf_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
