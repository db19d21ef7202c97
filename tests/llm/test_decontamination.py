"""Benchmark passages against brute force, with the benchmark in one shard and in many."""

import random
import re

import pytest

from cardwatch.llm import decontamination


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("shard_windows", [1_000_000, 12])
def test_hits_equal_brute_force(spark, shard_windows):
    draw = random.Random(8)
    prose = lambda n: [draw.choice("abcdeé") + draw.choice("xyz") for _ in range(n)]  # made-up words
    items = {"a": prose(14), "b": prose(30), "c": prose(4), "d": [], None: prose(11)}
    items["e"] = items["b"][5:20]
    texts = {i: prose(40) for i in range(12)}
    for i, name in enumerate(["a", "b", "c", None, "e"]):
        texts[i] = texts[i][:7] + items[name] + texts[i][7:]
    texts[5] += items["b"][3:14] + ["Gap"] + items["a"][:10]
    texts = {i: "-".join(w).upper().replace("É", "é") if i % 2 else " ".join(w) for i, w in texts.items()} | {12: None, 13: "", 14: "?!"}
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, hits string").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string")

    found = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark, shard_windows=shard_windows).collect()}
    hit_documents = set()
    for i, text in texts.items():
        own, hit, names = words_of(text), set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == item[k : k + size]:
                        hit |= set(range(j, j + size))
                        names |= {name} - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(names))
        hit_documents |= {i} if hit else set()
    assert len(hit_documents) >= 6
    kept = decontamination.remove_contaminated(documents, benchmark, shard_windows=shard_windows)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == texts.keys() - hit_documents
