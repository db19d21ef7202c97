"""Corpus operators against brute force on small rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import (decontamination, embeddings, languages, near_duplicates, packing, pseudonyms,
                           scoring, substrings, toxicity, urls)
from cardwatch.llm.automata import SuffixAutomaton

TEXT = "doc_id long, text string, n_words string"  # the extra column clashes with results' names


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    out = {i: [word() for _ in range(draw.randint(30, 90))] for i in range(40)}
    passage = [word() for _ in range(25)]
    for i in range(40, 50):
        out[i] = out[i - 40][:]
        out[i][draw.randrange(len(out[i]))] = "changed"
    for i in range(50, 56):
        out[i] = out[i - 50][:10] + passage + [word() for _ in range(12)]
    out[56] = ["same"] * 60
    result = {i: " ".join(w) for i, w in out.items()}
    return result | {57: result[1], 58: None, 59: "", 60: " \n\t ", 61: "one two", 62: "one  Two", 63: "x" * 5000}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], TEXT).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], TEXT)


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_matching_runs_of_a_suffix_automaton_equal_brute_force():
    random_ = random.Random(3)
    for _ in range(200):
        texts, automaton = [random_.choices("abc", k=random_.randrange(12)) for _ in range(4)], SuffixAutomaton()
        for i, text in enumerate(texts):
            held = {tuple(t[a:b]) for t in texts[:i] for b in range(len(t) + 1) for a in range(b + 1)} | {()}
            assert automaton.matches(text) == [max(n for n in range(b + 1) if tuple(text[b - n : b]) in held) for b in range(1, len(text) + 1)]
            automaton.add(text)


@pytest.mark.parametrize("max_passages", [10_000, 3, 0])
def test_repeated_passages_equal_brute_force(documents, texts, empty, max_passages):
    found, seen = rows_of(substrings.remove_repeated_passages(documents, max_passages=max_passages)), set()
    for i in sorted(texts):
        words, hit = split(texts[i]), set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            hit.update(range(j, j + 20) if window in seen else ())
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(hit))
        assert found[i].text == " ".join(w for j, w in enumerate(words) if j not in hit)
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_near_duplicate_groups_equal_brute_force(documents, texts, empty):
    sets = {}
    for i, t in texts.items():
        words = split((t or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows_of(near_duplicates.near_duplicate_groups(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.keep_one_of_each(documents).columns == documents.columns


def test_versions_of_a_missing_text_form_the_groups_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)  # the largest buckets take several blocks
    random_ = np.random.default_rng(3)
    versions = np.tile(random_.integers(0, 10**6, 300), (400, 1))
    for v in versions:
        v[random_.choice(300, 6, replace=False)] = random_.integers(10**6, 10**9, 6)
    sets = [{tuple(v[j : j + 5]) for j in range(296)} for v in versions.tolist()]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if group[a] != group[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, " ".join(map(str, v))) for i, v in enumerate(versions.tolist())], "doc_id long, text string")
    found = rows_of(near_duplicates.near_duplicate_groups(df))
    assert 1 < len(set(group)) < len(group) and [found[i].component_id for i in range(len(group))] == group


def test_one_of_each_stays_with_null_and_repeated_keys(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(7, one), (2, one + " end"), (3, two), (None, three), (None, two), (4, None), (None, "")]
    df = spark.createDataFrame(rows + rows[:4] + rows[5:6], "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(df).collect()]
    assert sorted(kept, key=str) == sorted([rows[1], rows[2], rows[3], rows[5], rows[6]], key=str)


def test_benchmark_windows(spark, documents, texts, empty):
    passage = " ".join(split(texts[3])[4:20])
    benchmark = spark.createDataFrame([("a", passage.upper().replace("É", "é")), ("b", "one, two"), ("c", None), (None, ""), ("d", passage)], "item_id string, text string")
    found = rows_of(decontamination.find_contamination(documents, benchmark))
    assert found[3]["items"] == ["a", "d"] and found[3].n_hit == 16
    assert found[61]["items"] == found[62]["items"] == ["b"] and found[58].n_words == 0 and found[20].n_hit == 0
    kept = {r.doc_id for r in decontamination.remove_contaminated(documents, benchmark).collect()}
    assert kept == {i for i, r in found.items() if not r.n_hit}
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_packing_keeps_every_token_once(documents, texts, empty):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer()
    tokenizer, windows = Tokenizer.from_file(path), {}
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for i, t in texts.items()}
    pieces = packing.pack_documents(documents, path).collect()
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack_documents(empty, path).count() == 0


def test_url_rules(spark):
    pages = ["http://A.Example.net/en/x?q=/", "https://example.net", "https://example.net/de", "notnet/en/", None, "x://badexample.com/de/",
             "x://example.com/de/1", "x://a.org/fr/", "x://a.org/frx/", "x://a.org/fr/"]
    rules = spark.createDataFrame(urls.PAGE_RULES, "host string, path string, verdict string")
    found = {r.url: (r.host, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame([(p,) for p in pages], "url string"), rules).collect()}
    assert found == {
        pages[0]: ("a.example.net", "example.net/en/", "allow"), pages[1]: ("example.net", None, "allow"), pages[2]: ("example.net", "net/", "block"),
        pages[3]: ("", None, "allow"), None: ("", None, "allow"), pages[5]: ("badexample.com", None, "allow"),
        pages[6]: ("example.com", "example.com/de/", "block"), pages[7]: ("a.org", "org/fr/", "allow"), pages[8]: ("a.org", None, "allow")}


def test_pseudonyms_keep_formats_and_links(spark):
    # Card, phone and mail values are made up for the test.
    text = "4111111111111111 4111111111111112 10.0.0.7 999.1.1.1 a.b@c.example 2024-02-29 2024-02-30"
    df = spark.createDataFrame([(1, text), (2, "x 4111 1111 1111 1111"), (3, None), (4, ""), (5, "3056 930902 5904 1234")], "doc_id int, text string")
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymise(df, "key").collect()}
    card, invalid, address, no_address, mail, day, no_day = new[1].split()
    digits = [int(d) for d in card[::-1]]
    assert card != text[:16] and len(card) == 16 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert new[2].replace(" ", "") == "x" + card and (invalid, no_address, no_day) == ("4111111111111112", "999.1.1.1", "2024-02-30")
    assert re.fullmatch(r"\d+(\.\d+){3}", address) and address != "10.0.0.7" and "c.example" not in mail and re.fullmatch(r"\d{4}-\d\d-\d\d", day)
    assert new[3] is None and new[4] == ""
    assert re.fullmatch(r"3\d{3} \d{6} \d{4} 1234", new[5]) and new[5] != "3056 930902 5904 1234"


def test_similar_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    x = np.repeat(random_.normal(size=(30, 8)), 6, axis=0) + random_.normal(size=(180, 8)) * 0.2
    x[7] = x[8]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = rows_of(embeddings.similar_vectors(df), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in x:
        group = np.where(near, group, len(x)).min(axis=1)
    assert near.sum() > 2 * len(x)
    assert [(found[i].n_links, found[i].component_id) for i in range(len(x))] == list(zip(near.sum(axis=1) - 1, group, strict=True))
    assert all((found[500 + i].n_links, found[500 + i].component_id) == (0, 500 + i) for i in range(4))


def test_outlines_lose_no_link_between_any_parts():
    random_ = np.random.default_rng(8)
    x = np.repeat(random_.normal(size=(3_000, 12)), 3, axis=0) + random_.normal(size=(9_000, 12)) * 0.15
    x = x[np.argsort(x[:, 0])] / np.linalg.norm(x[np.argsort(x[:, 0])], axis=1, keepdims=True)
    lines = embeddings.outlines(x, np.eye(12)[:5])
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    found = {(i, j): (set(one), set(two)) for i, j, one, two in embeddings.candidates(lines, lines, 0.95)}
    assert len(found) == 3 and near.any()
    for a, b in np.argwhere(np.triu(near)):
        i, j = a // embeddings.PART * embeddings.PART, b // embeddings.PART * embeddings.PART
        one, two = found[i, j]
        assert a in one and b in (one if i == j else two)


@pytest.mark.parametrize(("max_words", "ranges"), [(1 << 20, None), (1 << 20, 3), (60, 40), (0, 1)])
def test_scores_equal_brute_force_with_any_number_of_ranges(documents, texts, max_words, ranges):
    tokens = {i: [*split(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    learnt = [i for i in tokens if i % 3]
    count = Counter(t for i in learnt for t in tokens[i])
    pairs = Counter(p for i in learnt for p in pairwise([None, *tokens[i]]))
    total = count.total()
    least = next(n for n in range(1, total + 2) if sum(c >= n for c in count.values()) <= max_words)
    rare = [c for c in count.values() if c < least]
    base = lambda t: (count[t] + 1) / (total + len(count) + 1)
    single = lambda t: base(t) if count[t] >= least else (sum(rare) + len(rare) + 1) / (len(rare) + 1) / (total + len(count) + 1)

    def both(before, after):
        weight = (1 + count[before]) ** -0.2
        return (1 - weight) * pairs[before, after] / max(count[before], 1) + weight * single(after)

    found = rows_of(scoring.score_texts(documents, F.col("doc_id") % 3 != 0, max_words=max_words, ranges=ranges))
    assert found.keys() == tokens.keys()
    for i, t in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[x] > 0 for x in t), total)
        assert r.base_score == pytest.approx(sum(math.log10(base(x)) for x in t))
        assert r.score == pytest.approx(sum(math.log10(both(*p)) for p in pairwise([None, *t])), abs=len(t) / scoring.LEVELS)


def test_scores_without_training_texts_or_documents(documents, empty):
    assert all(r.n_known == 0 and r.score <= 0 for r in scoring.score_texts(documents, F.lit(False)).collect())
    assert scoring.score_texts(empty, F.lit(True)).count() == 0


def test_a_range_is_scored_in_time_proportional_to_its_pairs(monkeypatch):
    blocks, pairs, log10, taken = 50, 40, np.log10, []
    known = scoring.Lexicon(pa.table({c: pa.array([], pa.int64()) for c in ("word", "n", "seen")}), 1, (9, 3), 9, 3, 1.0)
    body = scoring.pack(-1 - np.arange(pairs), -1 - np.arange(pairs), np.ones(pairs, np.uint32))
    rows = pa.table({"n": pa.array([pairs] * blocks, pa.int32()), "body": [body] * blocks, "tokens": pa.nulls(blocks, pa.list_(pa.int64()))})
    monkeypatch.setattr(np, "log10", lambda x: taken.append(np.size(x)) or log10(x))
    assert scoring.score_range(rows, known)["n"].to_pylist() == [1] * blocks
    assert sum(taken) <= 4 * blocks * pairs


def test_scores_of_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a b"), ("x", "a b"), ("x", None), ("x", "c")], "doc_id string, text string")
    found = scoring.score_texts(rows, F.lit(None).cast("boolean") | (F.col("text") == "a b")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in found) == [("None", 3, 3), ("x", 1, 1), ("x", 2, 1), ("x", 3, 3)]


def test_elias_fano_places():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 24, 5000))
    for width in (3, 16, 20):
        find = lambda x: scoring.MonotoneSequence(values, width, 1 << 24 - width).at(x >> width, x & ((1 << width) - 1))
        place, found = find(values)
        assert found.all() and (place == np.arange(len(values))).all()
        assert not find(np.setdiff1d(np.arange(9000), values))[1].any()


def test_languages_and_toxicity_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").collect()}
    held = [r for r in languages.document_languages(spark, folder).collect() if r.held_out and known[r.doc_id].lang]
    assert np.mean([r.lang_pred == known[r.doc_id].lang for r in held]) > 0.97
    scored = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and known[r.doc_id].toxic is not None]
    assert np.mean([r.predicted == known[r.doc_id].toxic for r in scored]) > 0.9
