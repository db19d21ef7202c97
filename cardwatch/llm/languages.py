"""Language identification by nearest centroids of byte n-grams.

A text becomes a TF-IDF vector of hashed letter n-grams with unit length. Each language has several
centroids, found by clustering a bounded sample of its texts, so that prose, lists and shouted text of
one language need not share one. The nearest centroid by cosine names the language, and a text that is
far from all of them is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.texts import fold, map_texts
from cardwatch.llm.words import chunks, mix, text_bytes

FEATURES = 4096
CENTROIDS = 6
#: Texts of each language that its centroids are fitted on, about.
MAX_TEXTS_PER_LANGUAGE = 1_500
#: A text whose best cosine is lower is rejected.
MIN_COSINE = 0.15
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """For each text the counts of its hashed 2- to 4-byte runs; all that is no letter is a space."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for first, last in chunks(bounds):
        code = _LETTERS[data[bounds[first] : bounds[last]]]
        text = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
        gram = code
        for size in (2, 3, 4):
            gram = gram[:-1] * np.uint64(257) + code[size - 1 :] if len(code) >= size else code[:0]
            start = text[: len(gram)]
            blank = (code[: len(gram)] == 32) & (code[1 : len(gram) + 1] == 32)
            good = (start == text[size - 1 :]) & ~blank if len(gram) else start.astype(bool)
            place = start[good] * FEATURES + (mix(gram[good]) % np.uint64(FEATURES)).astype(np.int64)
            out[first:last] += np.bincount(place, minlength=(last - first) * FEATURES).reshape(-1, FEATURES)
    return out


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's nearest centroid, and the cosine to it."""
        cosine = unit_rows(np.log1p(counts) * self.weights) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spread first centres; no more centroids than distinct vectors."""
    centres = np.unique(vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)], axis=0)
    for _ in range(rounds):
        of = (vectors @ centres.T).argmax(axis=1)
        centres = unit_rows(np.stack([vectors[of == i].sum(axis=0) if (of == i).any() else centres[i] for i in range(len(centres))]))
    return centres


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  max_texts: int = MAX_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a hash sample of about max_texts texts of each language; null languages and texts are left out.

    A language whose sampled texts hold no letters gets no centroid and is never predicted. Without any centroid, as
    for an empty table, every text is `und`.
    Document frequencies come from the same sample. The clustering of each language is a task of its own.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(float(max_texts)) / F.count(F.lit(1))).alias("share")))
    sample = (rows.join(share, "lang").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000.0 < F.col("share"))
              .select("lang", "text"))

    def spread(parts):
        for batch in parts:
            yield pd.DataFrame({"n": [len(batch)], "df": [(ngram_counts(pa.array(batch["text"])) > 0).sum(axis=0).astype(float)]})

    seen = sample.mapInPandas(spread, "n long, df array<double>").toPandas()
    unfitted = LanguageModel([UNKNOWN], np.zeros((1, FEATURES), np.float32), np.ones(FEATURES, np.float32))
    if not len(seen):
        return unfitted
    weights = np.log((1 + seen["n"].sum()) / (1 + np.stack(seen["df"]).sum(axis=0))).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = ngram_counts(pa.array(group["text"].sort_values()))
        counts = counts[counts.any(axis=1)]
        found = cluster(unit_rows(np.log1p(counts) * weights), CENTROIDS) if len(counts) else counts
        return pd.DataFrame({"lang": pd.Series([group["lang"].iloc[0]] * len(found), dtype=object), "centroid": pd.Series(list(found.astype(float)), dtype=object)})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<double>").toPandas().sort_values("lang", kind="stable")
    if not len(found):
        return unfitted
    return LanguageModel(list(found["lang"]), np.stack(found["centroid"]).astype(np.float32), weights)


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each whole text: language, score (cosine to the nearest centroid) and rejected.

    A null text, or one without letters, is `und` with a score of 0 and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(texts: pa.Array) -> list:
        names, scores = [], []
        for first in range(0, len(texts), 512):
            part = texts[first : first + 512]
            best, cosine = shared.value.nearest(ngram_counts(part))
            letters = pc.match_substring_regex(part.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            names += [shared.value.languages[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)]
            scores.append(np.where(letters, cosine, 0.0).astype(float))
        score = np.concatenate(scores) if scores else np.zeros(0)
        return [pa.array(names, pa.string()), score, score < MIN_COSINE]

    return map_texts(documents, key, text, [T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
                                            T.StructField("rejected", T.BooleanType())], work)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")
