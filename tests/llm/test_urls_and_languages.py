"""Address rules against brute force, and language models of odd training texts; all rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from cardwatch.llm import languages, urls


def brute_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_equal_brute_force_on_any_address(spark):
    draw = random.Random(8)
    part = lambda n: ".".join(draw.choice(["a", "b", "c", ""]) for _ in range(draw.randint(1, n)))
    way = lambda n: "/" + "".join(draw.choice(["x/", "y/", "/", "z"]) for _ in range(draw.randint(0, n)))
    rules = sorted({(part(3) or "a", p if (p := way(2)).endswith("/") else "/", draw.choice(["allow", "block"])) for _ in range(25)})
    rules = list({r[:2]: r for r in rules}.values())
    pages = [f"http://{part(5).upper()}{draw.choice(['', '?q', '#f', way(4), way(4) + '?x=/y/'])}" for _ in range(400)]
    pages += [None, "", "no address", "://", "http://a" + "/x" * 10_000, "http://" + "a." * 5_000 + "b/x/", pages[0]]
    df = spark.createDataFrame([(p, "h", "r") for p in pages], "url string, host string, rule string")
    found = urls.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(set(pages))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == {p: brute_verdict(p, rules) for p in pages}
    assert sum(r.rule is not None for r in found) > 40
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in urls.judge_urls(df, none).collect()} == {"allow"} and urls.judge_urls(df.limit(0), none).count() == 0


def test_a_language_without_letters_leaves_the_others_alone(spark):
    rows = [(i, "the cat and the dog went out" if i % 2 else "der Hund und die Katze sind da", "en" if i % 2 else "de") for i in range(20)]
    rows += [(i, "7 1 3", "digits") for i in range(20, 30)] + [(30, None, "en"), (31, "", "de"), (32, "the dog " * 20_000, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = languages.fit_languages(df)
    found = {r.doc_id: (r.language, r.score) for r in languages.identify_languages(df, model).collect()}
    assert all(found[i][0] == rows[i][2] for i in range(20)) and found[32][0] == "en"
    assert all(found[i] == ("und", 0) for i in (20, 30, 31))
    for odd in (df.filter(F.col("lang") == "digits"), df.limit(0)):
        assert {r.language for r in languages.identify_languages(df, languages.fit_languages(odd)).collect()} == {"und"}
    assert languages.identify_languages(df.limit(0), model).count() == 0
