"""Language identification: known words first, shorter and shorter character n-grams for the rest."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetcare.llm.text import DOCUMENTS, held_out, read, slices

_WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies of words and of character n-grams for each language.

    A word from the training texts is scored by its frequencies. Any other word
    is scored by its n-grams of `longest` characters, word ends included; if none
    of them is known, by those one character shorter, and so on.
    """

    def __init__(self, counts: dict[str, dict[str, int]], longest: int = 5):
        self.langs, self.longest = sorted(counts), longest
        words: dict[str, list[int]] = defaultdict(lambda: [0] * len(self.langs))
        grams: dict[str, list[int]] = defaultdict(lambda: [0] * len(self.langs))
        for k, lang in enumerate(self.langs):
            for word, n in counts[lang].items():
                words[word][k] += n
                for size in range(1, longest + 1):
                    for gram in _grams(word, size):
                        grams[gram][k] += n
        totals = [sum(counts[lang].values()) or 1 for lang in self.langs]
        self.words = _log_shares(words, totals)
        by_size: dict[int, dict] = defaultdict(dict)
        for gram, n in grams.items():
            if sum(n) > 1:
                by_size[len(gram)][gram] = n
        self.grams: dict[str, tuple[float, ...]] = {}
        for table in by_size.values():
            self.grams |= _log_shares(table, [sum(n[k] for n in table.values()) or 1 for k in range(len(self.langs))])
        self.memo: dict[str, tuple[float, ...] | None] = {}

    def _unseen(self, word: str) -> tuple[float, ...] | None:
        for size in range(self.longest, 0, -1):
            known = [self.grams[g] for g in _grams(word, size) if g in self.grams]
            if known:
                return tuple(sum(x) / len(known) for x in zip(*known))
        return None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 without a letter."""
        words = Counter(_WORD.findall(text.lower())) if text else Counter()
        if not self.langs or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        if len(self.memo) > 200_000:
            self.memo.clear()
        totals = [0.0] * len(self.langs)
        for word, n in words.items():
            scores = self.words.get(word)
            if scores is None:
                if word not in self.memo:
                    self.memo[word] = self._unseen(word)
                scores = self.memo[word]
            if scores:
                for k, x in enumerate(scores):
                    totals[k] += n * x
        best = max(range(len(totals)), key=totals.__getitem__)
        return self.langs[best], 1 / sum(math.exp(max(-700.0, x - totals[best])) for x in totals)


def _grams(word: str, size: int) -> list[str]:
    if size == 1:
        return list(word)
    bounded = f"^{word}$"
    return [bounded[i: i + size] for i in range(len(bounded) - size + 1)]


def _log_shares(table: dict[str, list[int]], totals: list[int]) -> dict[str, tuple[float, ...]]:
    """Logarithms of shares; a count of 0 has the same share in every language, a tenth of one in the largest.

    With a share of its own, the language with the least training text would lose least by a word that it lacks.
    """
    none = math.log(0.1 / max(totals, default=1))
    return {key: tuple(math.log(x / total) if x else none for x, total in zip(n, totals)) for key, n in table.items()}


def train(docs: DataFrame, *, max_docs: int = 5_000, max_words: int = 30_000) -> LanguageModel:
    """Learn from the `text` of rows with a `lang`.

    At most about `max_docs` documents of each language are used, chosen by a hash
    of their text, and its `max_words` most frequent words are kept, which bounds
    the model whatever the size of the corpus. Rows without text or language teach
    nothing; without any such row the model answers `und`.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    totals = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, max_docs / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[str, Counter[str]] = defaultdict(Counter)
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang].update(_WORD.findall(text.lower()))
            rows = [(lang, w, n) for lang, words in found.items() for w, n in words.items()]
            yield pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in
                                              enumerate((("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())))})

    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words = (chosen.mapInArrow(count, "lang STRING, word STRING, n BIGINT").groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= max_words))
    counts: dict[str, dict[str, int]] = {lang: {} for lang in totals}
    for r in words.select("lang", "word", "n").toLocalIterator():
        counts[r.lang][r.word] = r.n
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score), one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, lang_pred STRING, score DOUBLE")


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that a quarter of them had no part in."""
    docs = read(spark, root, "documents", DOCUMENTS)
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
