"""Periodic runs against a search that tries every period."""

import hashlib
import random

import numpy as np

from fleetcare.llm.hashing import word_hashes
from fleetcare.llm.runs import collapse_runs, find_runs


def brute_force(words):
    """All runs of a list of words, by comparing it with itself at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k + q - start >= max(6, 4 * q):
                found.setdefault((start, k + q - start), q)
            k += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng, n):
    """Invented words that repeat with nested periods, broken here and there."""
    words = []
    while len(words) < n:
        unit = [rng.choice("ab") if rng.random() < 0.5 else f"w{rng.randrange(50)}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 70]))]
        if rng.random() < 0.4:
            unit = unit[:2] * rng.randrange(2, 9) + unit[2:]
        part = unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit))]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "odd"
        words += part
    return words[:n]


def test_runs_match_brute_force():
    rng = random.Random(4)
    for n in [1, 5, 6, 7, 12, 40] + [rng.randrange(30, 900) for _ in range(150)]:
        words = made_up_words(rng, n)
        hashes, _ = word_hashes([" ".join(words).encode()])
        assert [tuple(r) for r in find_runs(hashes).tolist()] == brute_force(words), words
    for words in [["a"] * 3000, ["a"] * 900 + ["b"], (["a"] * 30 + ["b"]) * 9]:
        assert [tuple(r) for r in find_runs(word_hashes([" ".join(words).encode()])[0]).tolist()] == brute_force(words)


def test_collapsed_texts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng, rng.randrange(1, 500))) for _ in range(60)]
    texts += [None, "", " \n", "one", "a a a a a", "a a a a a a", "x\n" * 70_000 + "end", "same " * 8, "same " * 8, "a\x00 a\x00 é é é é é é"]
    docs = spark.createDataFrame([(k, t, "kept", 1.5) for k, t in enumerate(texts)], "id INT, text STRING, `period` STRING, `an other` DOUBLE").repartition(3)
    found = {r.id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 9999 else [(0, 70_000, 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = found[k]
        assert [tuple(x) for x in r.runs] == runs and r.n_runs == len(runs) and r.collapsed_text == kept
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest() and r["an other"] == 1.5 and r.text == text
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == top and r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
    assert collapse_runs(docs.limit(0)).count() == 0
    assert np.array_equal(find_runs(np.zeros(0, "u8")), np.zeros((0, 3)))
