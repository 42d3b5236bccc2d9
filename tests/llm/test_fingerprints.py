"""Fingerprints against plain sets of passages."""

import random
import re

from fleetcare.llm.fingerprints import compare_versions


def made_up_versions(seed=3):
    """Invented texts and edited versions: few and many changes, repeats, blanks and missing texts."""
    rng = random.Random(seed)
    sentence = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 9))) + rng.choice([".", "!", "?", "\n", " \n\n"])
    rows = []
    for n in [1, 2, 5, 9, 30, 80, 400, 2000]:
        old = [sentence() for _ in range(n)]
        for change in [0, 1, n // 2, n]:
            new = old[change:] + [sentence() for _ in range(change)]
            rows.append(("".join(old), "".join(new)))
    return rows + [("", ""), (None, ""), (None, None), ("a.", None), ("", "b"), (" \n", "."), ("same. same. other", "other\nsame.")]


def passages(text):
    return {p.strip(" \t\r") for p in re.sub("([.!?])", "\\1\n", text or "").split("\n")} - {""}


def test_differing_passages_are_found_whatever_their_number(spark):
    rows = [(k, *texts, 0, 0.5) for k, texts in enumerate(made_up_versions())]
    docs = spark.createDataFrame(rows, "id INT, text STRING, `new text` STRING, row INT, near_new DOUBLE").repartition(3)
    found = {r.id: r for r in compare_versions(docs, "text", {"new": "new text"}).collect()}
    assert len(found) == len(rows)
    for k, old, new, *_ in rows:
        a, b, r = passages(old), passages(new), found[k]
        assert (sum(x.n == 1 for x in r.new_differing), sum(x.n == -1 for x in r.new_differing)) == (len(a - b), len(b - a))
        assert abs(r.near_new - (2 * len(a & b) / (len(a) + len(b)) if a or b else 1)) < 1e-12
        assert (r.fingerprint == r.new_fingerprint) == (a == b) and r.row == 0 and r.text == old


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "text STRING, other STRING")
    assert compare_versions(docs, "text", {"other": "other"}).count() == 0
