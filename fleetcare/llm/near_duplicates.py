"""Near-duplicate documents: banded MinHash finds candidates, odd sketches sift them, full sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetcare.llm.components import components
from fleetcare.llm.groups import in_blocks, together, whole_groups
from fleetcare.llm.hashing import mix, windows, word_hashes
from fleetcare.llm.text import DOCUMENTS, read, slices
from fleetcare.session import shared_dir

WORDS = 5  # of a shingle
BANDS, ROWS = 36, 7  # a pair of similarity 0.85 shares no band once in a million times
SAMPLES = BANDS * ROWS
BITS = 512  # of an odd sketch
SIGNATURE = "doc_id BIGINT, n_shingles BIGINT, key ARRAY<BIGINT>, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit fingerprints.

    A-Z count as a-z. A text of fewer than five words has all of them as its one
    shingle; a text without words has none.
    """
    words, starts = word_hashes([(t or "").encode().lower() for t in texts])
    every = windows(words, WORDS)
    sets = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if 0 < end - start < WORDS:
            sets.append(windows(words[start:end], end - start) ^ np.uint64(end - start))
        else:
            sets.append(np.unique(every[start: max(start, end - WORDS + 1)]))
    return sets


def signatures(docs: DataFrame) -> DataFrame:
    """For each row its set size, a 128-bit key of the set, its bands and its odd sketch.

    An odd sketch holds one bit for each hash value: how often, modulo 2, the
    MinHash samples fall on it. Samples that two texts share cancel out when their
    sketches are combined by XOR.
    """
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**32, SAMPLES, "u4") | np.uint32(1)
    shifts = rng.integers(0, 2**32, SAMPLES, "u4")
    salts = rng.integers(0, 2**64, SAMPLES, "u8") | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1).to_pylist())
            full = [k for k, s in enumerate(sets) if len(s)]
            bands = sketch = np.zeros((0, 1), "i8")
            if full:
                every = np.concatenate([sets[k] for k in full])
                begins = np.cumsum([0] + [len(sets[k]) for k in full])[:-1]
                short, samples = (every >> np.uint64(32)).astype("u4"), np.empty((len(full), SAMPLES), "u8")
                for j in range(SAMPLES):
                    samples[:, j] = np.minimum.reduceat(short * factors[j] + shifts[j], begins)
                salted = mix((samples + np.uint64(1)) * salts)
                bands = mix(salted.reshape(len(full), BANDS, ROWS).sum(axis=2, dtype="u8")).view("i8")
                places = (salted >> np.uint64(55)).astype("i8") + np.arange(len(full))[:, None] * BITS
                odd = (np.bincount(places.ravel(), minlength=len(full) * BITS) & 1).astype("u1")
                sketch = np.packbits(odd).view("i8").reshape(len(full), BITS // 64)
            where = dict(zip(full, range(len(full))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([[int(s.sum(dtype="u8").view("i8")), int(mix(s).sum(dtype="u8").view("i8"))] for s in sets], pa.list_(pa.int64())),
                "bands": pa.array([bands[where[k]] if k in where else [] for k in range(len(sets))], pa.list_(pa.int64())),
                "sketch": pa.array([sketch[where[k]] if k in where else [] for k in range(len(sets))], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SIGNATURE)


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by the number of bits in which their odd sketches differ."""
    differing = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(BITS // 64)), F.lit(0))
    return 1 + BITS / (4 * SAMPLES) * F.log(F.greatest(F.lit(1e-9), 1 - 2 * differing / BITS))


SIFT = 0.12  # how far below the threshold an estimate may lie: five standard errors


class Forest:
    """Union-find over the rows of one group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> list[int]:
        """Unite row i with others; returns one of each group that was separate."""
        roots, first = np.unique(self.root[others], return_index=True)
        new = roots != self.root[i]
        self.root[np.isin(self.root, roots)] = self.root[i]
        return others[first[new]].tolist()


def _estimates(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    differing = np.bitwise_count(sketches ^ one).sum(axis=-1, dtype="i8")
    return 1 + BITS / (4 * SAMPLES) * np.log(np.maximum(1e-9, 1 - 2 * differing / BITS))


def _links(sketches: np.ndarray, least: float, sets: list[np.ndarray] | None = None, percent: int = 0) -> list[tuple[int, int]]:
    """Links that connect the rows of a group just as all their links would.

    Without sets, a link is an estimate of `least` or more. With sets, it must also
    hold on the full sets: 100 * intersection >= percent * union.
    """
    forest, found = Forest(len(sketches)), []
    if sets:
        sizes = np.array([len(s) for s in sets])
        _, local = np.unique(np.concatenate(sets), return_inverse=True)
        local = np.split(local, np.cumsum(sizes)[:-1])
        mine = np.zeros(max(int(x.max()) for x in local) + 1, bool)
    for i in range(len(sketches) - 1):
        later = np.flatnonzero(forest.root[i + 1:] != forest.root[i]) + i + 1
        if not later.size:
            continue
        later = later[_estimates(sketches[later], sketches[i]) >= least]
        if sets and later.size:
            later = later[100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])]
            if later.size:
                mine[local[i]] = True
                shared = np.add.reduceat(mine[np.concatenate([local[j] for j in later])].astype("i8"),
                                         np.cumsum(np.concatenate([[0], sizes[later][:-1]])))
                mine[local[i]] = False
                later = later[100 * shared >= percent * (sizes[later] + sizes[i] - shared)]
        if later.size:
            found += [(i, j) for j in forest.join(i, later)]
    return found


def _sift(least: float):
    """Arrow function over (meeting, doc_id, sketch): pairs that connect whoever may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, ids = (table.column(k).combine_chunks().to_numpy(zero_copy_only=False) for k in range(2))
            sketches = table.column(2).combine_chunks().flatten().to_numpy(zero_copy_only=False).view("u8").reshape(len(ids), -1)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            lengths = np.diff(np.append(starts, len(ids)))
            first = np.repeat(starts, lengths)
            near = _estimates(sketches, sketches[first]) >= least
            star = np.repeat(np.logical_and.reduceat(near, starts), lengths)  # all are near the first: nothing else to try
            a, b = [ids[first[star]]], [ids[star]]
            for k in np.flatnonzero(~star[starts] & (lengths > 2)):
                at = slice(starts[k], starts[k] + lengths[k])
                if pairs := _links(sketches[at], least):
                    a.append(ids[at][[p[0] for p in pairs]])
                    b.append(ids[at][[p[1] for p in pairs]])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})

    return run


def _confirm(percent: int):
    """Arrow function over (meeting, doc_id, sketch, text): pairs that connect whoever is similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(slices(batches, 256)):
            keys, ids = (table.column(k).combine_chunks().to_numpy(zero_copy_only=False) for k in range(2))
            sketches = table.column(2).combine_chunks().flatten().to_numpy(zero_copy_only=False).view("u8").reshape(len(ids), -1)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])).tolist()
            pairs = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                sets = [s for k in range(start, end, 256)
                        for s in shingle_sets(table.column(3).slice(k, min(256, end - k)).to_pylist())]
                pairs += [(ids[start + i], ids[start + j])
                          for i, j in _links(sketches[start:end], percent / 100 - SIFT, sets, percent)]
            yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()),
                                              "b": pa.array([p[1] for p in pairs], pa.int64())})

    return run


def group_near_duplicates(docs: DataFrame, percent: int = 85, block: int = 2048) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that a chain of
    similar documents reaches) and kept (true for that document), one row per
    input row.

    1. Documents with equal sets become one.
    2. Those that share a band of MinHash samples meet, and odd sketches tell who
       may be similar at all; the chains of such pairs are candidate groups.
    3. Within each group the full sets decide. Pairs that are connected already
       are not compared again, so a large group of copies costs little.

    Groups of more than `block` documents are compared block by block, in as many
    tasks as there are pairs of blocks.

    NULL and empty texts have no shingles and are linked with nothing. Rows with a
    NULL doc_id are kept and linked with nothing. Rows that repeat a doc_id are
    each judged by their own text. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    least = percent / 100 - SIFT
    signed = signatures(docs).checkpoint()
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = usable.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    one = usable.join(firsts, "key").where("doc_id = first_id").dropDuplicates(["key"]).select("doc_id", "bands", "sketch").checkpoint()

    bands = one.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    meetings = in_blocks(bands.join(shared, "band"), "band", "n", "doc_id", 2 * block).select("meeting", "doc_id")
    sketches = one.select("doc_id", "sketch")
    maybe = together(meetings.join(sketches, "doc_id").select("meeting", "doc_id", "sketch")).mapInArrow(_sift(least), "a BIGINT, b BIGINT")
    candidates = components(maybe)

    sizes = candidates.groupBy("component_id").agg(F.count("*").alias("n"))
    members = in_blocks(candidates.join(sizes, "component_id"), "component_id", "n", "node", block).select("meeting", F.col("node").alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(candidates.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    full = members.join(sketches, "doc_id").join(texts, "doc_id").select("meeting", "doc_id", "sketch", "text")
    groups = components(together(full).mapInArrow(_confirm(percent), "a BIGINT, b BIGINT"))

    component = F.coalesce("component_id", "first_id", "doc_id")
    return (signed.join(firsts, "key", "left").join(groups, F.col("first_id") == F.col("node"), "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def group_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read(spark, root, "documents", DOCUMENTS))
