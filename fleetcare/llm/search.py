"""Ranked lexical search: bit-sliced Bloom signatures bound the scores of all documents, and the rest is scored exactly."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from fleetcare.llm.hashing import mix, word_hashes
from fleetcare.llm.text import BENCHMARK, DOCUMENTS, read, slices
from fleetcare.session import new_work_dir

#: A signature holds a term once more for each of these numbers of occurrences that it reaches.
STEPS = (1, 2, 3, 5, 9, 17, 33)
BITS, HASHES = 12, 5  # bits of a signature for each entry, at least, and bits that an entry sets
VOCABULARY = 500_000  # terms that a task counts before it passes them on
QUERY_TERMS = 10_000  # about so many terms of queries are searched at a time

#: ASCII letters in lower case, digits, and a blank for every other ASCII character.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(128)).lower() + bytes(range(128, 256)))


def term_text(text: str | None) -> bytes:
    """The terms of a text between blanks: runs of ASCII letters, digits and other characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES) if text else b""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, docs, uses) of the texts of a task; the empty term counts documents with terms and all uses."""
    docs, uses = Counter(), 0
    def out():
        return pa.RecordBatch.from_pydict({"term": pa.array([t.decode() for t in docs], pa.string()), "docs": pa.array(docs.values(), pa.int64()),
                                           "uses": pa.array([uses if not t else 0 for t in docs], pa.int64())})
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            terms = term_text(text).split()
            if terms:
                docs.update({b"", *terms})
                uses += len(terms)
        if len(docs) > VOCABULARY:
            yield out()
            docs, uses = Counter(), 0
    yield out()


def lexicon(docs: DataFrame) -> DataFrame:
    """How many documents hold each term: (term, docs, uses). The empty term has the number of documents with terms and of all terms."""
    counts = docs.select("text").mapInArrow(_count_terms, "term STRING, docs BIGINT, uses BIGINT")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))


def _bits(terms: np.ndarray, step: int, width: int) -> np.ndarray:
    """The bits that entries set in a signature: one row for each of `HASHES`."""
    entry = mix(terms + np.uint64((step + 1) * 0xD1B54A32D192ED03 % 2**64))
    first, stride = entry >> np.uint64(32), entry & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((first + np.arange(HASHES, dtype="u8")[:, None] * stride) % np.uint64(width)).astype("i8")


SIGNATURES = "doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, width BIGINT, slices BINARY"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of `SIGNATURES` for (doc_id, text). Documents with about as many entries share a block, as wide as these need."""
    for batch in slices(batches, 2048):
        texts = [term_text(t) for t in batch.column(1).to_pylist()]
        hashes, bounds = word_hashes(texts)
        sizes = np.diff(bounds)
        of = np.repeat(np.arange(len(texts)), sizes)
        order = np.argsort(hashes)
        order = order[np.argsort(of[order].astype("u2"), kind="stable")]
        hashes, of = hashes[order], of[order]
        starts = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])[: len(of)])
        uses = np.diff(np.append(starts, len(of)))
        hashes, of = hashes[starts], of[starts]
        entries = sum(np.bincount(of[uses >= least], minlength=len(texts)) for least in STEPS)
        ids, rows = batch.column(0).to_numpy(zero_copy_only=False), []
        classes = np.where(entries > 0, np.frexp(entries)[1], 0)
        for size in np.unique(classes[classes > 0]).tolist():
            docs = np.flatnonzero(classes == size)
            column = np.zeros(len(texts), "i8")
            column[docs] = np.arange(len(docs))
            width, inside = BITS << size, classes[of] == size
            table = np.zeros((width, -(-len(docs) // 8)), "u1")
            for step, least in enumerate(STEPS):
                held = inside & (uses >= least)
                at = column[of[held]]
                np.bitwise_or.at(table, (_bits(hashes[held], step, width), at >> 3), np.broadcast_to((128 >> (at & 7)).astype("u1"), (HASHES, len(at))))
            rows.append((ids[docs], sizes[docs], width, table.tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_pydict({"doc_ids": pa.array(columns[0], pa.list_(pa.int64())), "sizes": pa.array(columns[1], pa.list_(pa.int64())),
                                          "width": pa.array(columns[2], pa.int64()), "slices": pa.array(columns[3], pa.binary())})


def sign(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents with terms, in blocks: row k of `slices` has bit k of every document of the block."""
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_sign, SIGNATURES)


class Queries:
    """A block of queries with the weights of their terms, and how documents score for them."""

    def __init__(self, rows: list[Row], docs: int, uses: int):
        self.docs, self.uses = docs, uses
        self.ids = [r.item_id for r in rows]
        self.weights = {r.item_id: {t.term.encode(): t.weight for t in r.terms} for r in rows}
        terms = sorted({t for w in self.weights.values() for t in w})
        self.hashes = word_hashes([b" ".join(terms)])[0]
        self.number = {t: k for k, t in enumerate(terms)}

    def matrix(self) -> np.ndarray:
        """The weight of each term in each query; in single precision if that is exact for every sum of weights."""
        exact = max(sum(w.values()) for w in self.weights.values()) < 2**24
        table = np.zeros((len(self.hashes), len(self.ids)), "f4" if exact else "f8")
        for k, item in enumerate(self.ids):
            for term, weight in self.weights[item].items():
                table[self.number[term], k] = weight
        return table

    def damping(self, size):
        return 50 + 50 * size * self.docs // self.uses

    def score(self, item_id: int, counts: Counter, size: int) -> int:
        """The exact score of a document of `size` terms."""
        m = 20 * self.damping(size)
        return sum(w * (1_000_000_000 * counts[t] // (1000 * counts[t] + m)) for t, w in self.weights[item_id].items() if t in counts)

    def bounds(self, weights: np.ndarray, sizes: np.ndarray, width: int, table: bytes) -> np.ndarray:
        """What each document of a block can score at most, for each query.

        A signature may show terms that a document lacks, but never lacks one. The slices of a
        term are joined bit by bit, and their weighted sums bound the scores.
        """
        table = np.frombuffer(table, "u1").reshape(width, -1)
        m = 20 * self.damping(sizes)
        total, below = np.zeros((len(self.ids), len(sizes))), np.zeros(len(sizes), "i8")
        left, shown = np.arange(len(self.hashes)), np.full((1, 1), 255, "u1")
        for step, most in enumerate([*(s - 1 for s in STEPS[1:]), None]):
            shown = shown & np.bitwise_and.reduce(table[_bits(self.hashes[left], step, width)], axis=0)
            some = shown.any(axis=1)
            left, shown = left[some], shown[some]
            if not len(left):
                break
            uses = sizes if most is None else np.minimum(most, sizes)
            upto = 1_000_000_000 * uses // (1000 * uses + m)
            held = np.unpackbits(shown, axis=1, count=len(sizes)).astype(weights.dtype)
            total += (weights[left].T @ held).astype("f8") * (upto - below)
            below = upto
        return total


BOUNDED = "item_id BIGINT, doc_id BIGINT, bound DOUBLE"


def _pairs(items: np.ndarray, docs: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"item_id": pa.array(items, pa.int64()), "doc_id": pa.array(docs, pa.int64()), "bound": pa.array(bounds, pa.float64())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices(batches, 1):
        ids, sizes, width, table = (c[0] for c in batch.columns)
        yield ids.values.to_numpy(), sizes.values.to_numpy(), width.as_py(), table.as_py()


def _best(queries: Queries, k: int):
    """Arrow function over `SIGNATURES`: for each query the k documents of the task with the highest bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.matrix()
        best, docs = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), "i8")
        for ids, sizes, width, table in _blocks(batches):
            best = np.concatenate([best, queries.bounds(weights, sizes, width, table)], axis=1)
            docs = np.concatenate([docs, np.broadcast_to(ids, (len(docs), len(ids)))], axis=1)
            if best.shape[1] > k:
                top = np.argpartition(best, -k, axis=1)[:, -k:]
                best, docs = np.take_along_axis(best, top, 1), np.take_along_axis(docs, top, 1)
        of, at = np.nonzero(best > 0)
        yield _pairs(np.array(queries.ids)[of], docs[of, at], best[of, at])

    return run


def _not_excluded(queries: Queries, least: dict[int, int]):
    """Arrow function over `SIGNATURES`: documents whose bound reaches the least score that counts for the query."""
    floors = np.array([least.get(i, 1) for i in queries.ids], "f8")[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.matrix()
        for ids, sizes, width, table in _blocks(batches):
            bounds = queries.bounds(weights, sizes, width, table)
            of, at = np.nonzero(bounds >= floors)
            yield _pairs(np.array(queries.ids)[of], ids[at], bounds[of, at])

    return run


def _top(scores: DataFrame, by: str, k: int) -> DataFrame:
    """The k rows of each query with the highest `by`, smaller doc_ids first on ties, with their `rank`."""
    order = Window.partitionBy("item_id").orderBy(F.desc(by), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_words(docs: DataFrame, queries: Queries) -> DataFrame:
    """Documents reduced to what their scores depend on: (doc_id, size, words).

    `size` counts all terms; `words` has those that queries use, each as often as the
    document does. They are sorted, so repeated ones compress well in a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, known = [term_text(t).split() for t in batch.column(1).to_pylist()], queries.number
            words = [b" ".join(sorted(t for t in each if t in known)).decode() for each in terms]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "size": pa.array(map(len, terms), pa.int64()), "words": pa.array(words, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, size BIGINT, words STRING")


def _score(docs: DataFrame, pairs: DataFrame, queries: Queries, folder: str) -> DataFrame:
    """Exact scores above 0 of pairs, from the `_query_words` of all documents: (item_id, doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for doc_id, size, words, items in zip(*(c.to_pylist() for c in batch.columns)):
                counts = Counter(words.encode().split())
                found += [(i, doc_id, queries.score(i, counts, size)) for i in items]
            items, ids, scores = zip(*found) if found else ((),) * 3
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(items, pa.int64()), "doc_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    pairs.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")).write.parquet(folder)
    wanted = docs.sparkSession.read.parquet(folder)  # stored, so that its size decides how it is joined
    return docs.join(wanted, "doc_id").select("doc_id", "size", "words", "items").mapInArrow(
        run, "item_id BIGINT, doc_id BIGINT, score BIGINT").where("score > 0")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents that match each query text best: (item_id, rank, doc_id, score), rank 1 first.

    A term weighs floor(1000 * ln((2 N + 2) / (2 df + 1))), with N documents that have
    terms and df that hold it. Each different term of the query adds its weight times
    10^9 tf div (1000 tf + 20 m), where m grows with the document's length from 50 on and is
    about 100 for one of average length. Only scores above 0 count; smaller doc_ids win ties.

    1. All documents get signatures, stored in slices: a block has a row of bits for each
       bit of the signature. One block answers for hundreds of documents at once.
    2. Weighted sums of slices bound every document's score from above. The k documents with
       the highest bounds are scored exactly; the least of these scores is a floor.
    3. All documents whose bound reaches the floor are scored exactly. No other can be
       among the best.

    Queries go through in blocks of about `QUERY_TERMS` terms. Rows with a NULL doc_id or
    item_id take no part; a NULL or empty text matches nothing. Documents that repeat a doc_id
    are ranked each on its own; of repeated item_ids, the terms are united. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "search")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    lexicon(docs).write.parquet(f"{folder}/lexicon")
    sign(docs).write.parquet(f"{folder}/signatures")
    words, signed = spark.read.parquet(f"{folder}/lexicon"), spark.read.parquet(f"{folder}/signatures")
    total = words.where("term = ''").first()
    none = spark.createDataFrame([], "item_id BIGINT, rank INT, doc_id BIGINT, score BIGINT")
    if total is None:
        return none

    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(i, t.decode()) for i, text in zip(*(c.to_pylist() for c in batch.columns)) for t in set(term_text(text).split())]
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([r[0] for r in rows], pa.int64()), "term": pa.array([r[1] for r in rows], pa.string())})

    terms = items.select(F.col("item_id").cast("bigint"), "text").where("item_id IS NOT NULL").mapInArrow(item_terms, "item_id BIGINT, term STRING").distinct()
    weight = F.floor(1000 * F.log((2 * total.docs + 2) / (2 * F.col("docs") + 1)))
    (terms.join(words, "term").withColumn("weight", weight).where("weight > 0").groupBy("item_id")
     .agg(F.collect_list(F.struct("term", "weight")).alias("terms")).write.parquet(f"{folder}/items"))
    weighed = spark.read.parquet(f"{folder}/items")
    blocks = (weighed.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    found = none
    for block in range(blocks):
        rows = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            queries = Queries(rows, total.docs, total.uses)
            _query_words(docs, queries).write.parquet(f"{folder}/words-{block}")
            reduced = spark.read.parquet(f"{folder}/words-{block}")
            likely = _top(signed.mapInArrow(_best(queries, k), BOUNDED), "bound", k)
            floors = _top(_score(reduced, likely, queries, f"{folder}/likely-{block}"), "score", k).where(F.col("rank") == k)
            least = {r.item_id: r.score for r in floors.collect()}
            open_pairs = signed.mapInArrow(_not_excluded(queries, least), BOUNDED)
            found = found.unionAll(_top(_score(reduced, open_pairs, queries, f"{folder}/open-{block}"), "score", k).select(*found.columns))
    return found


def search_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest to each test item by their words."""
    return search(read(spark, root, "documents", DOCUMENTS), read(spark, root, "benchmark", BENCHMARK))
