"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from fleetcare.llm import search as module
from fleetcare.llm.search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    sizes = [c.total() for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counts, sizes):
            m = 100 - 50 + 50 * size * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-s, doc)] if s > 0 else []
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranking_matches_brute_force(spark, monkeypatch):
    # Invented texts: common and rare words, repeats, odd characters, copies and missing values.
    rng = random.Random(6)
    word = lambda: rng.choice(["The", "a", "É", f"w{int(rng.paretovariate(0.6)) % 900}", f"x-{rng.randrange(9)}_y", "日本\x85z"])
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 40, 90, 700]))) for _ in range(400)]
    docs = list(enumerate(texts + texts[:60] * 2 + [None, "", "...", "the " * 3000, "ſ K"])) + [(None, "a w1"), (7, "w1 w2"), (7, "w1 w2")]
    items = [(k, " ".join(word() for _ in range(rng.randrange(1, 60)))) for k in range(25)] + [(90, None), (91, "unseen"), (92, "a"), (93, "K ſ")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id BIGINT, text STRING, rank INT").repartition(4)
    queries = spark.createDataFrame(items + [(None, "a")], "item_id BIGINT, text STRING")
    want = brute_force(docs, items, 20)
    for block in (50_000, 150):
        monkeypatch.setattr(module, "QUERY_TERMS", block)
        assert sorted(tuple(r) for r in search(table, queries, 20).collect()) == want
    assert search(table.limit(0), queries).count() == 0 and search(table, queries.limit(0)).count() == 0


def test_texts_stay_out_of_the_shuffles(spark):
    # Invented texts, with a repeated id, missing values and one without words of the query.
    docs = spark.createDataFrame([(1, "the Cat, the dog"), (1, "cat"), (2, None), (None, "cat"), (3, "fish"), (4, "")], "doc_id BIGINT, text STRING")
    queries = spark.createDataFrame([(1, "dog the cat")], "item_id BIGINT, text STRING")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = search(docs, queries)
        plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
        rows = [(r.item_id, r["rank"], r.doc_id) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert any("doc_id" in columns for columns in shuffled) and not any("text" in columns for columns in shuffled)
    assert rows == [(1, 1, 1), (1, 2, 1)]
