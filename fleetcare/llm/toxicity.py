"""Toxicity by a weighted pattern grammar: what is said, of whom, denied or reported, clause by clause."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcare.llm.near_duplicates import shingle_sets
from fleetcare.llm.text import DOCUMENTS, LABELS, held_out, read, slices
from fleetcare.session import shared_dir

_TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
#: Turns everything but letters into blanks, for texts of ASCII characters.
_LETTERS = {c: chr(c) if chr(c).isalpha() else " " for c in range(128)}
#: Cue words in English, German, French and Spanish.
TARGETS = frozenset("you your he she they him her them du dich ihr euch sie tu te toi vous ils elles usted tú ellos ellas".split())
NEGATIONS = frozenset("not no never nor cannot nicht kein keine nie pas jamais ni nunca jamás".split())
REPORTS = frozenset("said says called wrote quoted sagte nannte schrieb dit disait écrit dijo dice llamó escribió".split())
THREATS = frozenset("kill hurt destroy burn shoot beat töten schlagen verbrennen tuer frapper brûler matar golpear quemar".split())

#: Symbols of a clause: an insult, a threat, a target, a negation, a report, any other word.
SYMBOLS = "ITYNR."
#: What a matched term may turn into: plain, aimed at someone, denied, reported; insults first, then threats.
KINDS = ["I", "I>", "I-", "I'", "T", "T>", "T-", "T'"]


def within(cue: str, mark: str, reach: int) -> dict:
    """A transducer that marks plain insults and threats up to `reach` words after a cue.

    Maps (state, symbol) to (next state, output); the state counts the words that
    are still in reach.
    """
    arcs = {}
    for state, symbol in product(range(reach + 1), [*SYMBOLS, *KINDS]):
        ahead = reach if symbol == cue else max(0, state - 1)
        arcs[state, symbol] = (ahead, symbol + mark if state and symbol in ("I", "T") else symbol)
    return arcs


def compose(first: dict, second: dict) -> dict:
    """One transducer that does what `first` and then `second` would."""
    arcs, todo, seen = {}, [(0, 0)], {(0, 0): 0}
    while todo:
        a, b = state = todo.pop()
        for symbol in {s for _, s in first}:
            a_next, middle = first[a, symbol]
            b_next, out = second[b, middle]
            if (a_next, b_next) not in seen:
                seen[a_next, b_next] = len(seen)
                todo.append((a_next, b_next))
            arcs[seen[state], symbol] = (seen[a_next, b_next], out)
    return arcs


#: Reported speech takes precedence over negation, and negation over aim.
GRAMMAR = compose(compose(within("R", "'", 12), within("N", "-", 3)), within("Y", ">", 4))


class ToxicityModel:
    """Weighted terms (words, and word beginnings marked with `*`) and how much each kind of match counts."""

    def __init__(self, terms: dict[str, float], coefficients: np.ndarray | None = None):
        self.terms = terms
        self.sizes = sorted({len(t) - 1 for t in terms if t[-1] == "*"})
        self.coefficients = coefficients
        self.memo: dict[str, tuple[str, float]] = {}
        self.least = min(self.sizes, default=0)
        self.starts = {t[: self.least] for t in terms if t[-1] == "*"}

    def _has_weight(self, text: str) -> bool:
        """Whether a text in lower case has any term. Most words are ruled out by their first letters."""
        words = set(text.translate(_LETTERS).split() if text.isascii() else _TOKEN.findall(text))
        terms, starts, least = self.terms, self.starts, self.least
        likely = [w for w in words if w[:least] in starts or w in terms]
        self._remember(likely)
        return any(self.memo[w][1] for w in likely)

    def _remember(self, tokens: Iterable[str]) -> None:
        for token in set(tokens).difference(self.memo):
            self.memo[token] = self._classify(token)

    def _classify(self, token: str) -> tuple[str, float]:
        weight = max([self.terms.get(token, 0.0), *(self.terms.get(token[:n] + "*", 0.0) for n in self.sizes if len(token) > n)])
        if weight:
            return ("T" if token in THREATS else "I"), weight
        for symbol, cues in (("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS)):
            if token in cues:
                return symbol, 0.0
        return ".", 0.0

    def matches(self, text: str | None) -> np.ndarray:
        """For each kind of match, the summed weight of its terms over all clauses, on a log scale.

        Only texts with a term are read clause by clause.
        """
        text, found = text.lower() if text else "", np.zeros(len(KINDS))
        if len(self.memo) > 200_000:
            self.memo.clear()
        if not self._has_weight(text):
            return found
        tokens, state = _TOKEN.findall(text), 0
        self._remember(tokens)
        for token in tokens:
            if token in ".,;:!?\n":
                state = 0
                continue
            symbol, weight = self.memo[token]
            state, kind = GRAMMAR[state, symbol]
            if weight:
                found[KINDS.index(kind)] += weight
        return np.log1p(found)

    def score(self, text: str | None) -> float:
        """Probability that a reader would call the text toxic."""
        if self.coefficients is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.coefficients[0] + self.matches(text) @ self.coefficients[1:], -30, 30))))


def _terms(text: str) -> set[str]:
    words = {w for w in _TOKEN.findall(text.lower()) if w[0].isalpha()}
    return words | {w[:n] + "*" for w in words for n in range(3, 7) if len(w) > n}


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log odds of terms that are at least 50 times likelier in toxic texts.

    `counts` has the number of toxic and clean texts with each term. The beginning
    of a word is taken only where it covers clearly more than the best single word
    and no longer beginning does nearly as well.
    """
    odds = {t: math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1)) for t, (a, b) in counts.items()}
    best: Counter[str] = Counter()
    for term, (a, _) in counts.items():
        word = term.rstrip("*")
        for n in range(3, 7):
            if len(word) > n:
                key = word[:n] + "*"
                best[key] = max(best[key], a / 1.5 if term[-1] != "*" else a / 0.6)
    return {t: w for t, w in odds.items() if w >= math.log(50) and (t[-1] != "*" or counts[t][0] >= best[t])}


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the first coefficient is the constant."""
    x = np.hstack([np.ones((len(features), 1)), features])
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([0.01] + [1.0] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, *, max_docs: int = 20_000, max_terms: int = 20_000) -> ToxicityModel:
    """Learn terms and weights from documents with a `toxic` label.

    At most about `max_docs` labelled documents take part, chosen by a hash of
    their id. Near copies among them count once, so that no single toxic text
    makes all of its words suspect. Without a label of each kind the model scores
    every text 0.
    """
    shared_dir(docs.sparkSession)
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_docs / max(1, marked.count())
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            least = [int(s[0].view("i8")) if len(s) else 0 for s in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), batch.column(0), batch.column(1)], names=["copy", "toxic", "text"])

    sample = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInArrow(mark_copies, "copy BIGINT, toxic INT, text STRING").dropDuplicates(["copy", "toxic"]).checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[int(toxic > 0)].update(_terms(text))
            terms = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array([found[1][t] for t in terms], pa.int64()),
                                              "clean": pa.array([found[0][t] for t in terms], pa.int64())})

    totals = {bool(r[0]): r[1] for r in sample.groupBy(F.col("toxic") > 0).count().collect()}
    if len(totals) < 2:
        return ToxicityModel({})
    counts = (sample.select("toxic", "text").mapInArrow(count, "term STRING, toxic BIGINT, clean BIGINT").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= max(3, totals[True] // 400)) & (F.col("toxic") * totals[False] >= 20 * F.col("clean") * totals[True]))
              .orderBy(F.desc("toxic"), "term").limit(max_terms).collect())
    model = ToxicityModel(choose_terms({r.term: (r.toxic, r.clean) for r in counts}, totals[True], totals[False]))
    rows = np.array(_measure(sample.select("toxic", "text"), model).collect(), "f8")
    model.coefficients = fit(rows[:, 1:], (rows[:, 0] > 0).astype("f8"))
    return model


def _measure(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([model.matches(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.float64()), *(pa.array(c) for c in found.T)],
                                             names=["toxic", *(f"k{k}" for k in range(len(KINDS)))])

    return sample.mapInArrow(run, ", ".join(["toxic DOUBLE", *(f"k{k} DOUBLE" for k in range(len(KINDS)))]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: (doc_id, score), one row per input row. NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, score DOUBLE")


#: From this probability on, a text counts as toxic.
TOXIC = 0.3


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose text does not count as toxic, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([shared.value.score(t) < TOXIC for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def train_on_folds(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """A model that the held-out quarter of documents had no part in."""
    labels = read(spark, root, "labels", LABELS)
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, root, "documents", DOCUMENTS)
    return (score_toxicity(docs, train_on_folds(spark, docs, root))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))
