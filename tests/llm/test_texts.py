"""Token ids, packing, chat formatting, quality facts and test items: round trips and brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from fleetcare.llm import benchmark, chat, language, lengths, packing, quality, toxicity
from fleetcare.llm.tokens import default_tokenizer, encode

#: Odd characters: controls, double blanks, marks, names of special tokens.
ODD = ["", " ", "\n", "a\n\n b", "  x  y ", "<|endoftext|> it's", "a <|endoftext|><|endoftext|>\n<|endoftext", "é漢🎉́ ½", "a\x00b\x1c c", "no break", "x" * 5000]


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*ODD, "a" + " " * 2_000_000 + "b"]:
        assert np.frombuffer(encode(default_tokenizer(), text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once_within_the_limits(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choice(["alpha", "be", "c"]) for _ in range(rng.randrange(300))), "why? " * rng.randrange(9)) for k in range(80)]
    rows += [(100 + k, t, None) for k, t in enumerate(ODD)] + [(200, None, None), (200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, question STRING").repartition(2)
    pieces = packing.pack(docs, default_tokenizer(), max_tokens=128, max_segments=5, max_loss_tokens=100, prompt="question").collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, question in rows[:-2]:
        whole = b"".join(p.ids for p in sorted(by_doc[doc_id], key=lambda p: p.start))
        assert whole == encode(default_tokenizer(), question) + encode(default_tokenizer(), text) + bytes(4)
    assert len(by_doc[200]) == 2
    for s in by_sequence.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == np.cumsum([0] + [p.length for p in s])[:-1].tolist()
        assert sum(p.length for p in s) <= 128 and len(s) <= 5 and sum(p.loss_tokens for p in s) <= 100
    assert packing.pack(docs.limit(0), default_tokenizer()).count() == 0


def test_length_report_answers_every_limit(spark):
    docs = spark.createDataFrame([(t,) for t in [*ODD, None, "two words", "two words"]], "text STRING")
    sizes = [len(encode(default_tokenizer(), r.text)) // 4 for r in docs.collect()]
    histogram = lengths.token_lengths(docs, default_tokenizer())
    for r in lengths.length_report(histogram).collect():
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes)
        assert r.docs_at_least == sum(n >= r.n_tokens for n in sizes)
        assert abs(r.quantile - sum(n <= r.n_tokens for n in sizes) / len(sizes)) < 1e-9
    assert [(r.context_limit, r.tokens) for r in lengths.tokens_within(histogram, [3]).collect()] == [(3, sum(min(n, 3) for n in sizes))]


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings, backslashes and missing values.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\n\\<|x"), (1, 2, "user", None),
             (1, 3, "assistant", "\\\\|>"), (1, 4, "user", "bye <\\|"), (2, 5, "system", "alone"), (None, None, None, "?")]
    df = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    examples = chat.expand(df).collect()
    assert sorted((r.conv_id or 0, r.example, r.loss_length > 0) for r in examples) == [
        (0, 1, False), (1, 2, True), (1, 4, True), (1, 5, False), (2, 1, False)]
    assert not any(s in r.formatted.replace("<|end|>\n", "") for r in examples for s in ("</s>", "[INST]", "<|end|>"))
    found = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    plain = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    loss = "<|end|>\n\\<|x" + "\\\\|>"
    assert found[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (5, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_roles_with_the_end_of_a_header_are_read_back(spark):
    # Made-up roles that hold control strings.
    for role in ("a|>\nb", "<|>", "|", "\\|>"):
        df = spark.createDataFrame([(1, 0, role, "x")], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
        assert chat.format_conversations(df).first().turns_sha256 == hashlib.sha256(f"{role}\nx\n".encode()).hexdigest()


def test_quality_facts_match_brute_force():
    rng = random.Random(9)
    for text in [*ODD, None, *(" ".join(rng.choice("ab#\n") for _ in range(rng.randrange(30))) for _ in range(200))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality._facts(text)[:5] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                                            len(lines) - len(set(lines)), len(covered))


def test_votes_find_the_accurate_rules():
    rng = random.Random(2)
    patterns: Counter = Counter()
    truth = []
    for _ in range(4000):
        good = rng.random() < 0.8
        votes = tuple(int(good) if rng.random() < p else int(not good) for p in (0.95, 0.9, 0.6)) + (2,)
        patterns[votes] += 1
        truth.append((good, votes))
    prior, weights = quality.estimate(patterns)
    judged = [prior + sum(w[v] for w, v in zip(weights, votes)) > 0 for _, votes in truth]
    assert sum(j == good for j, (good, _) in zip(judged, truth)) / len(truth) > 0.93
    assert quality.estimate({}) == (0.0, [])


def _distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, last = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_and_items_match_brute_force(spark):
    rng = random.Random(4)
    items = [(k, " ".join("".join(rng.choices("abcde", k=rng.randrange(2, 7))) for _ in range(12))) for k in range(6)]
    docs = []
    for k in range(60):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randrange(7)):
            text[rng.randrange(len(text))] = rng.choice(["", "a", "zz"])
        docs.append((k, "Before. " + "".join(text).upper() + ", after"))
    docs += [(90, None), (91, "")]
    expected = {}
    for k, text in docs:
        for i, item in items:
            edits = _distance(benchmark.normalise(item), benchmark.normalise(text))
            if edits <= int(len(benchmark.normalise(item)) * 0.05):
                expected[k, i] = edits
    table = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    tests = spark.createDataFrame([*items, items[0], (7, None), (8, "short")], "item_id BIGINT, text STRING")
    for block in (2_000_000, 100):
        found = benchmark.find_items(table, tests, block_chars=block).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in found} == expected and expected
    assert benchmark.find_items(table, tests.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "He asked: is the SKY blue?"), (2, "is the sky bluer"), (3, "basis the sky blue"), (4, "is the sky blu")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, "Is the sky blue?"), (2, "?!"), (3, "")], "item_id BIGINT, text STRING")
    assert [tuple(r) for r in benchmark.find_items(docs, items).collect()] == [(1, 1, 0)]


def test_languages_of_seen_and_unseen_words(spark):
    # Made-up sentences in three languages.
    taught = [("the cat and the dog are in the house", "en"), ("der hund und die katze sind im haus", "de"),
              ("le chat et le chien sont dans la maison", "fr")] * 3
    docs = spark.createDataFrame([(k, t, lang) for k, (t, lang) in enumerate(taught)] + [(50, None, "en"), (51, "x", None)],
                                 "doc_id BIGINT, text STRING, lang STRING")
    model = language.train(docs)
    assert [model.predict(t)[0] for t in ("The house", "DIE KATZE", "dans la maisonnette", None, "12 ½ !")] == ["en", "de", "fr", "und", "und"]
    assert language.identify(docs, model).count() == docs.count()
    assert language.train(docs.limit(0)).predict("the")[0] == "und"


def test_a_language_with_one_short_text_takes_no_others():
    # Made-up words stand for two languages.
    rng = random.Random(6)
    common = Counter("".join(rng.choices("abcdefgh", k=6)) for _ in range(2_000))
    model = language.LanguageModel({"large": common, "small": {"tuk": 2, "vosp": 1, "zurk": 1}})
    for _ in range(50):
        assert model.predict(" ".join(rng.choices(list(common), k=20)))[0] == "large"
    assert model.predict("Zurk tuk vosp")[0] == "small"


def test_only_texts_with_toxic_terms_are_read_word_by_word():
    # Invented terms and texts, with odd characters around and inside of words.
    model = toxicity.ToxicityModel({"moron": 5.0, "grubl*": 4.0})
    for text in (None, "", " \n", "Just a plain text, with no such word.", "Öde Wörter; não!", "mor_on m0ron moróns grub-l"):
        assert not model.matches(text).any()
    assert not model.memo
    kinds = lambda text: [toxicity.KINDS[k] for k in np.flatnonzero(model.matches(text))]
    assert [kinds(t) for t in ("2MORON3", "é_moron", "GRUBLER²", "you, Moron", "you\x1cmoron", "grubl")] == [["I"], ["I"], ["I"], ["I"], ["I>"], []]


def test_toxic_grammar_and_held_out_accuracy(spark):
    model = toxicity.ToxicityModel({"moron": 5.0, "grubl*": 4.0})
    kinds = lambda text: {toxicity.KINDS[k] for k in np.flatnonzero(model.matches(text))}
    assert kinds("what a moron") == {"I"}
    assert kinds("you utter moron") == {"I>"}
    assert kinds("you are not a moron") == {"I-"}
    assert kinds("he said you are a Grublock") == {"I'"}
    assert kinds("not now. moron") == {"I"}
    assert kinds(None) == set()
    rng = random.Random(3)  # made-up words stand for insults
    rows = []
    for k in range(600):
        words = [f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["zorkface", "blithead", "grubler"])
        rows.append((k, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    trained = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    right = [(trained.score(t) >= toxicity.TOXIC) == bool(y) for k, t, y in rows if k >= 400]
    assert sum(right) / len(right) > 0.97
    assert toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0)).score("moron") == 0
