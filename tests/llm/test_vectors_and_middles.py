"""Rearranged texts, vector codes and vector search against brute force on rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from cardwatch.llm import fill_in_middle, vector_codes, vector_search

ODD = [None, [], [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]


def whole(v, scale):
    return np.floor(np.asarray(v, np.float64) * scale).astype(np.int64)


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector that fills a third of the table, ties, and rows that are no vectors."""
    draw = np.random.default_rng(4)
    x = np.repeat(draw.normal(size=(20, 8)), 15, axis=0) + draw.normal(size=(300, 8)) * 0.1
    x[100:200] = x[7]
    x[200:210] = np.round(x[200:210])
    return [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)]


def table(spark, rows, partitions=5):
    """`x` and `row` clash with names inside the operators."""
    return spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows], "vec_id long, embedding array<double>, row int, x string").repartition(partitions)


def expected_output(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    pre, mid, suf = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suf}<P>{pre}<M>{mid}"
    return "psm", a, b - a, f"<P>{pre}<S>{suf}<M>{mid}"


def test_rearranged_texts_equal_brute_force_and_restore(spark):
    texts = [(i, "añ😀b <c> "[: i % 10] * (i % 7)) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "with <S> mark"), (203, "<P<P"), (204, "x<" * 9000), (205, "é😀z" * 40_000), (206, "S><M")]
    texts += [(3, "another text"), (3, "another text"), (205, "é😀z" * 40_000)]
    df = spark.createDataFrame([(i, t, "y") for i, t in texts], "doc_id long, text string, piece string").repartition(4)
    want = sorted((i, len(t or ""), *expected_output(i, t), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    order = lambda rows: sorted(rows, key=repr)
    assert order(map(tuple, fill_in_middle.text_digests(df).collect())) == order((*w[:5], digest(w[5]), w[6]) for w in want)
    assert order(map(tuple, fill_in_middle.rearranged_texts(df).collect())) == order(w[:6] for w in want)
    assert fill_in_middle.text_digests(df.limit(0)).count() == 0
    assert [r.form for r in fill_in_middle.text_digests(spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()] == ["plain"]


def brute_codes(rows, parts, entries, rounds, scale):
    x = np.stack([whole(v, scale) for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[np.argsort([i for i, _ in rows], kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squares.argmin(-1)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (codes[:, p] == e).any():
                        books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, squares.min(-1).sum(-1), books


@pytest.mark.parametrize(("parts", "entries"), [(4, 16), (2, 1), (1, 250)])
def test_vector_codes_equal_plain_rounds(spark, vectors, parts, entries):
    coded, books = vector_codes.vector_codes(table(spark, vectors), carry=("row",), parts=parts, entries=entries, scale=64)
    good = [r for r in vectors if r[0] < 1000]
    codes, errors, expected = brute_codes(good, parts, entries, vector_codes.ROUNDS, 64)
    assert (books == expected).all()
    found = {r.vec_id: (r.row, bytes(r.codes), r.error) for r in coded.collect()}
    assert found == {i: (i % 3 or None, bytes(c.tolist()), e) for (i, _), c, e in zip(good, codes, errors, strict=True)}


def test_bounds_spare_comparisons_and_change_nothing():
    draw = np.random.default_rng(2)
    x = (np.repeat(draw.normal(size=(16, 1, 4)), 50, axis=0) * 1000 + draw.normal(size=(800, 1, 4)) * 20).astype(np.int64)
    history = x[::50].transpose(1, 0, 2)[None]
    state = vector_codes.Assignment.new(len(x), 1)
    for _ in range(5):
        state.update(x, history)
        assert (state.codes[:, 0] == ((x[:, 0, None] - history[-1, 0]) ** 2).sum(-1).argmin(-1)).all()
        history = np.concatenate([history, history[-1:] + draw.integers(-9, 9, history[-1:].shape)])
    assert state.compared < 2 * len(x)


def test_vector_codes_of_few_or_no_vectors(spark, vectors):
    coded, books = vector_codes.vector_codes(table(spark, [*vectors[:3], *vectors[-5:]]), parts=2)
    assert books.shape == (2, 3, 4) and [r.error for r in coded.collect()] == [0, 0, 0]
    coded, books = vector_codes.vector_codes(table(spark, vectors[-5:]))
    assert coded.count() == 0 and books.size == 0


def brute_search(rows, queries, k, scale):
    found = {}
    for q, v in queries:
        scores = sorted((-int(whole(v, scale) @ whole(w, scale)), i) for i, w in rows if i != q)
        found[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return found


def test_search_equals_brute_force(spark, vectors, monkeypatch):
    df, good = table(spark, vectors), [r for r in vectors if r[0] < 1000]
    want = brute_search(good, [r for r in good if r[0] % 7 == 0], 5, 256)
    for block, piece in ((2048, 1 << 14), (9, 40)):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        monkeypatch.setattr(vector_search, "SLICE", piece)
        rows = vector_search.top_products(df.where("vec_id % 7 = 0"), df.union(df)).collect()
        assert len(rows) == sum(map(len, want.values()))
        assert {q: [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in want} == want
    few = table(spark, [*vectors[:3], *vectors[-5:]])
    assert vector_search.top_products(few, few).count() == 6
    assert vector_search.top_products(few.limit(0), few).count() == vector_search.top_products(few, few.limit(0)).count() == 0


def test_search_reads_few_full_vectors():
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(4000, 32)) * 256).astype(np.int32)
    best = vector_search.Best(np.arange(50), x[:50], 5)
    for at in range(0, len(x), 1000):
        part = x[at : at + 1000]
        best.scan(np.arange(at, at + len(part)), *vector_search.quantise(part), part)
    scores = x[:50].astype(np.int64) @ x.T.astype(np.int64)
    scores[np.arange(50), np.arange(50)] = -(1 << 62)
    assert (np.sort(scores, axis=1)[:, :-6:-1] == best.scores).all()
    assert best.read < 0.1 * scores.size
