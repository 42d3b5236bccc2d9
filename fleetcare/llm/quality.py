"""Text quality by weak supervision: rules vote, and their accuracies are estimated from how they agree."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetcare.llm.text import BLANKS, DOCUMENTS, byte_words, read, slices

SYMBOLS = "#*$%&|<>"
FACTS = ("doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
         "n_repeat_words BIGINT, n_lines BIGINT, n_letters BIGINT, n_distinct_words BIGINT")


def _facts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = byte_words(text)
    lines, seen, copies = [x for x in text.split("\n") if x.strip(BLANKS)], set(), 0
    for line in lines:
        copies += line in seen
        seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered, upto = 0, 0  # words before `upto` are settled
    if often:
        for k, window in enumerate(windows):
            if window in often:
                covered += k + 3 - max(k, upto)
                upto = k + 3
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), copies, covered,
            len(lines), sum(map(str.isalpha, text)), len(set(words)))


def text_facts(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, one row per input row; a NULL text counts as empty."""

    names = [f.split()[0] for f in FACTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_facts(text) for text in batch.column(1).to_pylist()]
            columns = zip(*found) if found else [()] * (len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, FACTS)


def _rule(measure: Column, bad: Column, good: Column) -> Column:
    """0 for a vote against the text, 1 for one in favour, 2 for abstaining."""
    return F.when(measure.isNull(), 2).when(bad, 0).when(good, 1).otherwise(2)


def votes() -> dict[str, Column]:
    """The rules, as expressions over the columns of `text_facts`."""
    c, words = F.col, F.nullif(F.col("n_words"), F.lit(0))
    symbols, repeats = c("n_symbols") / words, c("n_repeat_words") / words
    lines = c("n_dup_lines") / F.nullif(c("n_lines"), F.lit(0))
    letters, length = c("n_letters") / F.nullif(c("word_chars"), F.lit(0)), c("word_chars") / words
    fresh = c("n_distinct_words") / words
    return {
        "symbols": _rule(symbols, symbols > 0.1, symbols < 0.02),
        "repeats": _rule(repeats, repeats > 0.2, repeats < 0.05),
        "lines": _rule(lines, lines > 0.3, lines < 0.1),
        "letters": _rule(letters, letters < 0.7, letters > 0.85),
        "length": _rule(length, (length < 2.5) | (length > 12), (length > 3.5) & (length < 9)),
        "variety": _rule(fresh, (fresh < 0.2) & (c("n_words") < 1000), fresh > 0.35),
    }


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Fit a two-class model to vote patterns and their counts by expectation-maximisation.

    Returns the prior log odds of good text and, for each rule, the log odds that
    each of its votes adds. Starts from the majority vote. Votes are taken as
    independent within a class.
    """
    if not patterns:
        return 0.0, []
    rules = len(next(iter(patterns)))
    good = {p: (1 + 2 * p.count(1)) / (2 + 2 * p.count(1) + 4 * p.count(0)) for p in patterns}
    prior, weights = 0.0, [dict.fromkeys(range(3), 0.0) for _ in range(rules)]
    for _ in range(rounds):
        sums = [sum(n * good[p] for p, n in patterns.items()), sum(n * (1 - good[p]) for p, n in patterns.items())]
        prior = math.log((sums[0] + 1) / (sums[1] + 1))
        for k in range(rules):
            for vote in range(3):
                yes = sum(n * good[p] for p, n in patterns.items() if p[k] == vote)
                no = sum(n * (1 - good[p]) for p, n in patterns.items() if p[k] == vote)
                weights[k][vote] = math.log((yes + 0.5) / (sums[0] + 1.5)) - math.log((no + 0.5) / (sums[1] + 1.5))
        last, good = good, {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, p))))))
                            for p in patterns}
        if max(abs(good[p] - last[p]) for p in good) < 1e-9:
            break
    return prior, weights


def judge(facts: DataFrame) -> DataFrame:
    """Add `quality`, the posterior probability of good text, to rows of `text_facts`.

    All rows take part in the estimate. Only the counts of vote patterns reach the
    driver, at most three to the power of the number of rules. `facts` is read
    twice, so it should be stored. Texts without words get votes of none.
    """
    rules = votes()
    voted = facts.withColumns({f"_{name}": vote for name, vote in rules.items()})
    names = [f"_{name}" for name in rules]
    patterns = {tuple(r[:-1]): r[-1] for r in voted.groupBy(*names).count().collect()}
    prior, weights = estimate(patterns)
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.element_at(F.array(*[F.lit(weight[v]) for v in range(3)]), F.col(name) + 1)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).drop(*names)


def judge_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base limits and verdict for every document."""
    from fleetcare.session import shared_dir

    shared_dir(spark)
    facts = text_facts(read(spark, root, "documents", DOCUMENTS)).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judge(facts).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality"))
