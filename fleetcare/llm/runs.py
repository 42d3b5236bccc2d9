"""Periodic runs of words, found through string synchronising sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetcare.llm.hashing import mix, windows, word_hashes
from fleetcare.llm.text import slices

SMALL = 8  # periods up to this are found by comparing each word with the one so far ahead
LEAST = 6  # words in a run, and four periods at least
BYTES = 2_000_000  # of short texts that are searched together


def _next_false(flags: np.ndarray) -> np.ndarray:
    """For each place, the first place from there on that is false; one after the last is."""
    at = np.where(flags, len(flags), np.arange(len(flags)))
    return np.minimum.accumulate(at[::-1])[::-1]


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words equal those `period` ahead, at least four periods long: starts and stops of the runs."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]]) if len(words) > period else np.zeros(2, bool)
    edge = np.flatnonzero(same[1:] != same[:-1])
    starts, stops = edge[::2], edge[1::2] + period
    long = stops - starts >= max(LEAST, 4 * period)
    return starts[long], stops[long]


def _reach(words: np.ndarray, period: int) -> np.ndarray:
    """For each place, how many words from there on repeat with the period."""
    same = np.zeros(len(words), bool)
    same[:-period] = words[:-period] == words[period:]
    return np.minimum(_next_false(same) - np.arange(len(words)) + period, len(words) - np.arange(len(words)))


def _sync_places(words: np.ndarray, tau: int, plain: np.ndarray) -> np.ndarray:
    """Places chosen by the 2 * tau words that follow them alone, one at least in every tau places that are not highly periodic.

    A place is chosen if the window of tau words there, or the one tau further on, has
    the least fingerprint of all windows that start between the two. `plain` marks the
    windows that take part; highly periodic ones do not, or they would all be chosen.
    """
    ids = np.where(plain, windows(words, tau), np.uint64(2**64 - 1))
    least, done = ids, 1
    while done < tau + 1:  # the least of each tau + 1 fingerprints in a row
        step = min(done, tau + 1 - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    first, last = ids[: len(least)], ids[tau:]
    return np.flatnonzero(((first == least) | (last == least)) & (least != np.uint64(2**64 - 1)))


class _Extender:
    """Compares stretches of words of any length by sums of their fingerprints."""

    def __init__(self, words: np.ndarray, longest: int):
        self.n, self.levels = len(words), [words]
        while (1 << len(self.levels)) <= longest:
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + mix(last[half:])))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from places a and b > a on are the same."""
        size = np.zeros(len(a), "i8")
        for k in range(len(self.levels) - 1, -1, -1):
            fits = b + size + (1 << k) <= self.n
            x, y = (a + size)[fits], (b + size)[fits]
            fits[fits] = self.levels[k][x] == self.levels[k][y]
            size += fits.astype("i8") << k
        return size

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before places a and b > a are the same."""
        size = np.zeros(len(a), "i8")
        for k in range(len(self.levels) - 1, -1, -1):
            fits = a - size - (1 << k) >= 0
            x, y = (a - size)[fits] - (1 << k), (b - size)[fits] - (1 << k)
            fits[fits] = self.levels[k][x] == self.levels[k][y]
            size += fits.astype("i8") << k
        return size


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in a row of word fingerprints: (start, length, period), by start, then period.

    A run repeats with its smallest period, has four periods and `LEAST` words at
    least, and cannot be extended. `longest` bounds the length of a run, if known.

    Small periods come from comparing words a few places apart. For larger ones, each
    scale tau, a power of two, finds the periods from tau up to 2 * tau: a run of such a
    period has a chosen place that is chosen again one period later, as both see the same
    2 * tau words. So chosen places are paired with the next one of equal context, their
    distance is proposed as a period, and is extended both ways. Where all windows of a
    scale are highly periodic, no place is chosen; the small periods there are known.
    """
    longest = len(words) if longest is None else longest
    found = []
    for period in range(1, min(SMALL, longest // 4) + 1):
        starts, stops = _stretches(words, period)
        found.append(np.stack([starts, stops, np.full(len(starts), period)], 1))
    tau = SMALL
    if 4 * tau <= longest:
        reach, known, extender = np.zeros(len(words), "i8"), 0, _Extender(words, longest)
    while 4 * tau <= longest:
        while known < min(SMALL, tau // 3):
            known += 1
            reach = np.maximum(reach, _reach(words, known))
        at = _sync_places(words, tau, reach[: len(words) - tau + 1] < tau)
        context = windows(words, 2 * tau)
        at = at[at < len(context)]
        order = np.lexsort((at, context[at]))
        a, b = at[order[:-1]], at[order[1:]]
        fits = (context[a] == context[b]) & (b - a >= tau) & (b - a < 2 * tau)
        a, b = a[fits], b[fits]
        starts, stops = a - extender.behind(a, b), b + extender.ahead(a, b)
        fits = stops - starts >= 4 * (b - a)
        found.append(np.unique(np.stack([starts[fits], stops[fits], (b - a)[fits]], 1), axis=0))
        tau *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), "i8")
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch found with several periods has the smallest of them
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]
    runs[:, 1] -= runs[:, 0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUNS = ("n_runs BIGINT, start BIGINT, length BIGINT, period BIGINT, exponent_milli BIGINT, runs_sha256 STRING, collapsed_sha256 STRING, "
        "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed_text STRING")


def _describe(words: list[bytes], runs: np.ndarray) -> tuple:
    """The values of `RUNS` for one text."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period: start + length] = False
    collapsed = b" ".join(words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()])
    rows = runs.tolist()
    best = max(rows, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in rows)
    return (len(rows), *top, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(),
            [dict(zip(("start", "length", "period"), r)) for r in rows], collapsed.decode())


def _batches(texts: list[bytes]) -> Iterator[range]:
    """Texts in a row of about `BYTES` together, or a single longer one."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if k > start and size + len(text) > BYTES:
            yield range(start, k)
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield range(start, len(texts))


def texts_runs(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text, see `find_runs`.

    Texts of similar length are searched in one row, with a word after each that equals no other.
    """
    found = [np.zeros((0, 3), "i8")] * len(texts)
    hashes, bounds = word_hashes(texts)
    marks = mix(np.arange(1, len(texts) + 1, dtype="u8") + np.uint64(2**63))
    classes = np.frexp(np.diff(bounds))[1]  # by the power of two above the length
    for size in np.unique(classes).tolist():
        of = np.flatnonzero(classes == size)
        parts = [part for k in of for part in (hashes[bounds[k]: bounds[k + 1]], marks[k: k + 1])]
        starts = np.cumsum([0, *(bounds[of + 1] - bounds[of] + 1)])
        runs = find_runs(np.concatenate(parts), 1 << size)
        cuts = np.searchsorted(runs[:, 0], starts)
        for k, start, low, high in zip(of.tolist(), starts.tolist(), cuts, cuts[1:]):
            found[k] = runs[low:high] - [start, 0, 0]
    return found


def collapse_runs(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Find where the words of a text repeat with a period, and what is left when each run keeps one period.

    Adds the columns of `RUNS`: the number of runs; start, length, period and
    1000 * length / period of the run with the most repeats (the first, then the
    shortest period on ties; NULL without runs); digests of the list of all runs and of
    the text that is left, its words joined by one space; and, if asked for, both in
    full. Word numbers start at 0. Other columns stay, but the text itself only if asked
    for; those of the same names are replaced. A NULL or blank text has no words and no runs.
    """
    added = StructType.fromDDL(RUNS).fields[: None if with_text else 7]
    types = [to_arrow_type(field.dataType) for field in added]
    kept = [c for c in docs.columns if c not in {field.name for field in added} and (with_text or c != text)]
    rows = docs.select(F.col(f"`{text}`").alias("_text"), *(F.col(f"`{c}`") for c in kept))
    schema = StructType(rows.schema.fields[1:] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            for part in _batches(texts):
                some = texts[part.start: part.stop]
                values = zip(*(_describe(t.split(), runs)[: len(types)] for t, runs in zip(some, texts_runs(some))))
                columns = batch.slice(part.start, len(part)).columns[1:] + [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
