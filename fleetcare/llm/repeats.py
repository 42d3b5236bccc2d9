"""Repeated passages: confirmed phrases, compiled into automata, find where documents copy earlier ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcare.llm.hashing import windows, word_hashes
from fleetcare.llm.text import DOCUMENTS, byte_words, read, slices
from fleetcare.session import new_work_dir

PHRASE = 6  # words
SIEVE = 1 << 20  # buckets of rows, at most so many of which are broadcast


def _least(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each `reach` values in a row."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _phrase_hashes(text: str) -> np.ndarray:
    """A fingerprint for each phrase of a text, in order."""
    return windows(word_hashes([text.encode()])[0], PHRASE)


def _phrases(window: int):
    """Arrow function over (row_id, doc_id, text): fingerprints of phrases of which every window holds at least one.

    Each window offers its phrase with the least fingerprint, so equal windows
    offer the same phrase wherever they stand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, ids, texts = (c.to_pylist() for c in batch.columns)
            found = [np.unique(_least(_phrase_hashes(text), window - PHRASE + 1)) for text in texts]
            sizes = [len(x) for x in found]
            yield pa.RecordBatch.from_pydict({"row_id": pa.array(np.repeat(np.array(rows, "i8"), sizes)), "doc_id": pa.array(np.repeat(np.array(ids, "i8"), sizes)),
                                              "phrase": pa.array(np.concatenate([np.zeros(0, "u8"), *found]).view("i8"))})

    return run


PASSAGES = "row_id BIGINT, doc_id BIGINT, first BIGINT, stop BIGINT, windows ARRAY<BIGINT>"


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also stand in a document with a smaller id, among those given."""
    order = np.lexsort((docs, hashes))
    hashes, sorted_docs = hashes[order], docs[order]
    begins = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(order)]
    later = np.zeros(len(order), bool)
    later[order] = sorted_docs > sorted_docs[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    return later


def _locate(window: int):
    """Arrow function over (row_id, doc_id, text, phrases): passages that may occur elsewhere.

    The phrases of a shard of documents make one automaton, and each document of
    the shard runs through it. The windows around the places found are described
    by fingerprints. Of equal windows in the shard only those with the least doc_id
    are passed on; the others are settled, and come as word ranges without
    fingerprints. So a passage that many documents share leaves the shard once.
    """
    import ahocorasick

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            automaton = ahocorasick.Automaton()
            rows, ids, texts, phrases = (c.to_pylist() for c in batch.columns)
            for text, own in zip(texts, phrases):
                words = text.encode().split()
                for at in np.flatnonzero(np.isin(_phrase_hashes(text).view("i8"), own)).tolist():
                    automaton.add_word(f" {b' '.join(words[at: at + PHRASE]).decode()} ", True)
            automaton.make_automaton()
            places, found = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
            for text in texts:
                words = text.encode().split()
                plain = b" ".join(words).decode()
                spaces = np.cumsum([len(w) + 1 for w in plain.split(" ")])  # in " plain ", the place after each word
                ends = np.fromiter((end for end, _ in automaton.iter(f" {plain} ")), "i8")
                seen = np.zeros(len(words) - PHRASE + 2, "i8")
                seen[np.searchsorted(spaces, ends) - PHRASE + 2] = 1
                seen = np.cumsum(seen)
                reach = window - PHRASE + 1
                at = np.flatnonzero(seen[reach:] > seen[:-reach])  # windows that hold a phrase
                places.append(at)
                found.append(windows(word_hashes([text.encode()])[0], window).view("i8")[at])
            of = np.repeat(np.arange(len(texts)), [len(x) for x in places[1:]])
            at, hashes = np.concatenate(places), np.concatenate(found)
            rows, ids = np.array(rows, "i8"), np.array(ids, "i8")
            settled = _later(hashes, ids[of])
            new = (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1) | (settled[1:] != settled[:-1])
            starts = np.flatnonzero(np.concatenate([[True], new])[: len(of)])
            stops = np.append(starts[1:], len(of))[: len(starts)]
            lists = [None if settled[a] else hashes[a:b] for a, b in zip(starts, stops)]
            yield pa.RecordBatch.from_pydict({
                "row_id": pa.array(rows[of[starts]]), "doc_id": pa.array(ids[of[starts]]), "first": pa.array(at[starts]),
                "stop": pa.array(at[stops - 1] + window), "windows": pa.array(lists, pa.list_(pa.int64()))})

    return run


def _sieved(rows: DataFrame, wanted: DataFrame, kind: str) -> DataFrame:
    """Rows that may be wanted (left_semi), or those that are surely not (left_anti), told by buckets of their row_id."""
    bucket = F.pmod("row_id", F.lit(SIEVE)).cast("int").alias("bucket")
    return rows.withColumn("bucket", bucket).join(F.broadcast(wanted.select(bucket).distinct()), "bucket", kind).drop("bucket")


def copied_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges [first, stop) of each document that repeat an earlier one: (row_id, first, stop).

    `docs` has row_id, doc_id and text. A range is one or more windows of `window`
    words in a row, each of which also stands in a document with a smaller doc_id.
    Ranges may overlap.

    1. Every window offers the fingerprint of one phrase; those offered by two documents recur.
    2. Each shard of documents compiles the recurring phrases of its documents into
       an Aho-Corasick automaton and streams the documents through it. An automaton
       is as large as its shard, so the work grows in proportion to the corpus.
    3. The least doc_id of each window around the places found is a plain minimum,
       and the windows of later documents are copies. No task ever holds all
       documents that share a passage.
    """
    offered = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("row_id", "doc_id", "text").mapInArrow(
        _phrases(window), "row_id BIGINT, doc_id BIGINT, phrase BIGINT")
    recurring = offered.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    folder = new_work_dir(docs.sparkSession, "repeats")
    offered.join(recurring, "phrase").groupBy("row_id").agg(F.collect_set("phrase").alias("phrases")).write.parquet(f"{folder}/phrases")
    own = docs.sparkSession.read.parquet(f"{folder}/phrases")
    (_sieved(docs.select("row_id", "doc_id", "text"), own, "left_semi").join(own, "row_id").select("row_id", "doc_id", "text", "phrases")
     .mapInArrow(_locate(window), PASSAGES).write.parquet(f"{folder}/passages"))
    passages = docs.sparkSession.read.schema(PASSAGES).parquet(f"{folder}/passages")
    single = passages.select("row_id", "doc_id", "first", F.posexplode("windows").alias("place", "window"))
    least = single.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("window", "low")
    at = F.col("first") + F.col("place")
    copies = single.join(least, "window").where("doc_id > low").select("row_id", at.alias("first"), (at + window).alias("stop"))
    return passages.where("windows IS NULL").select("row_id", "first", "stop").unionAll(copies)


def _keep(text: str | None, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    words = byte_words(text)
    kept, upto = [], 0
    for part in sorted((r["first"], r["stop"]) for r in ranges or []):
        kept += words[upto: max(upto, part[0])]
        upto = max(upto, part[1])
    kept += words[upto:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeats(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """Remove passages of `window` words or more that an earlier document has.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words, joined by
    one space) and, if asked for, kept_text; one row per input row. Windows are
    judged on the input, not on what is left. A NULL text has no words. Rows with a
    NULL doc_id are neither cut nor a reason to cut. Rows that repeat a doc_id are
    not earlier than each other. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("row_id"))
    folder = new_work_dir(docs.sparkSession, "repeats")
    copied_ranges(rows, window).groupBy("row_id").agg(F.collect_set(F.struct("first", "stop")).alias("ranges")).write.parquet(f"{folder}/ranges")
    ranges = docs.sparkSession.read.parquet(f"{folder}/ranges")
    cut = _sieved(rows, ranges, "left_semi").join(ranges, "row_id", "left").select("doc_id", "text", "ranges")  # only these texts are shuffled
    whole = _sieved(rows, ranges, "left_anti").select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept_sha256 STRING" + ", kept_text STRING" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_keep(*x) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            out = {"doc_id": batch.column(0), "n_words": pa.array([x[0] for x in found], pa.int64()),
                   "n_removed": pa.array([x[1] for x in found], pa.int64()),
                   "kept_sha256": pa.array([hashlib.sha256(x[2]).hexdigest() for x in found], pa.string())}
            if with_text:
                out["kept_text"] = pa.array([x[2].decode() for x in found], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return cut.unionByName(whole).mapInArrow(run, schema)


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeats(read(spark, root, "documents", DOCUMENTS), with_text=False)
