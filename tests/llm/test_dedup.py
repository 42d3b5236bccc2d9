"""Near duplicates, repeated passages and similar lines against brute force on small rows."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from fleetcare.llm import lines as lines_module
from fleetcare.llm.components import components
from fleetcare.llm.lines import drop_lines, similar_lines
from fleetcare.llm.near_duplicates import group_near_duplicates
from fleetcare.llm.repeats import _locate, _phrase_hashes, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, n: int = 60, length: int = 120) -> list[tuple[int, str | None]]:
    """Invented word salad with exact copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    salad = lambda k: [f"w{rng.randrange(400)}" for _ in range(k)]
    texts = [" ".join(salad(rng.randrange(1, length))) for _ in range(n)]
    shared = " ".join(salad(55))
    for k in range(0, n, 3):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "Edited"
        texts.append(" ".join(words))
        texts.append(" ".join(salad(9)) + "\n" + shared + "\t" + " ".join(salad(9)))
    odd = [None, "", " \n\t", "one", "ONE", "ein wort", "a b c d", "a b c d e", "x " * 300, "same\x0bwords here again now"]
    return list(enumerate(texts + odd + odd[3:5]))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicate_groups_match_brute_force(spark, seed):
    rows = made_up_texts(seed)
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = group_near_duplicates(table(spark, rows), block=8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_take_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3)], "doc_id BIGINT, text STRING, n BIGINT")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in group_near_duplicates(docs).collect())
    assert [(x[0], x[2]) for x in found] == [(0, True), (1, True), (1, True)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.component_id for r in components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("window", [50, 12])
def test_repeated_passages_match_brute_force(spark, window):
    rows = made_up_texts(3)
    first, expected = {}, {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k:k + window]), i) < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeats(table(spark, rows), window).collect()}
    assert found == expected
    assert any(x[1] for x in expected.values())
    assert remove_repeats(table(spark, rows).limit(0)).count() == 0


def test_a_widely_shared_passage_is_passed_on_once():
    rng = random.Random(8)
    shared = [f"s{k}" for k in range(60)]
    texts = [" ".join([f"a{rng.random()}", *shared, f"b{rng.random()}"]) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"row_id": range(300), "doc_id": range(300), "text": texts, "phrases": [_phrase_hashes(" ".join(shared[20:26])).view("i8").tolist()] * 300})
    passed = [w for out in _locate(50)([batch]) for ws in out.column("windows").to_pylist() for w in ws or []]
    assert len(passed) == len(set(passed)) >= 11


@pytest.mark.parametrize("percent", [90, 80, 70])
def test_similar_lines_match_brute_force(spark, percent):
    rng = random.Random(percent)
    lines = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    for k in range(60):
        words = rng.choice(lines).split(" ")
        words[rng.randrange(len(words))] = "other"
        lines.append(" ".join(words))
    rng.shuffle(lines)
    rows = [(k, "\n".join(lines[3 * k:3 * k + 3])) for k in range(40)] + [(50, None), (51, ""), (None, lines[0])]
    seen, expected = [], set()
    for i, text in rows[:40]:
        for k, line in enumerate(text.split("\n")):
            words = set(WORD.findall(line))
            if any(words == s or min(len(words), len(s)) >= 4 and 100 * len(words & s) >= percent * len(words | s) for s in seen):
                expected.add((i, k))
            seen.append(words)
    docs = table(spark, rows)
    found = similar_lines(docs, percent)
    assert {tuple(r) for r in found.collect()} == expected
    left = {r.doc_id: r.text for r in drop_lines(docs, found).collect()}
    for i, text in rows[:40]:
        kept = "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in expected)
        assert left.get(i, "") == kept


def test_few_near_copies_of_a_line_meet_all_others(spark, monkeypatch, scratch_dir):
    rng = random.Random(5)
    original = [f"w{k}" for k in range(70)]
    rows = [(0, " ".join(original))]
    for i in range(1, 200):
        words = list(original)
        for k in rng.sample(range(70), rng.randrange(1, 7)):
            words[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(lines_module, "new_work_dir", lambda *_: scratch_dir)
    assert {tuple(r) for r in similar_lines(table(spark, rows)).collect()} == {(i, 0) for i in range(1, 200)}
    assert spark.read.parquet(f"{scratch_dir}/rest/pairs").count() < 200 * 199 / 2 / 8


def test_similar_lines_take_an_empty_table(spark):
    assert similar_lines(table(spark, [(1, "a b c d e f")]).limit(0)).count() == 0


def test_short_lines_go_when_repeated(spark):
    rows = [(1, "All rights reserved.\n\none"), (2, "All rights reserved.\n\nAll rights"), (3, "reserved. rights All\none\n \t")]
    assert {tuple(r) for r in similar_lines(table(spark, rows)).collect()} == {(2, 0), (3, 0), (3, 1)}


def test_any_column_name_survives_dropped_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb", 1, 2, 3), (2, "a", 1, 2, 3), (None, "a", 1, 2, 3), (3, None, 1, 2, 3)],
                                 "doc_id BIGINT, text STRING, _gone INT, numbers INT, `left row` INT")
    gone = spark.createDataFrame([(1, 0), (2, 0)], "doc_id BIGINT, line_no INT")
    found = drop_lines(docs, gone)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "b", 1, 2, 3), (3, None, 1, 2, 3), (None, "a", 1, 2, 3)]


def test_a_replaced_word_in_ten_leaves_lines_similar(spark):
    rows = [(1, "one two three four five six seven eight nine ten"), (2, "one two three four five six seven eight nine other")]
    assert [tuple(r) for r in similar_lines(table(spark, rows)).collect()] == [(2, 0)]
