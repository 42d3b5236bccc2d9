"""Find test items inside documents, allowing for a few edits."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcare.llm.text import BENCHMARK, DOCUMENTS, read, slices

_WORD = re.compile(r"[^\W_]+")


def normalise(text: str | None) -> str:
    """Lower-case words with one space around each, without punctuation."""
    return f" {' '.join(_WORD.findall(text.lower()))} " if text else "  "


def least_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The fewest edits that turn a pattern into some part of `text`, by Myers' bit-parallel method.

    `masks` has, for each character, a bit for every place where the pattern has it.
    """
    every, top = (1 << length) - 1, 1 << (length - 1)
    up, down, now, best = every, 0, length, length  # where the column rises and falls from one row to the next
    for char in text:
        same = masks.get(char, 0)
        diagonal = same | down
        level = (((same & up) + up) ^ up) | same
        right, left = down | (every & ~(level | up)), up & level
        now += bool(right & top) - bool(left & top)
        best = min(best, now)
        right, left = (right << 1) & every, (left << 1) & every
        up, down = left | (every & ~(diagonal | right)), right & diagonal
    return best


class ItemFinder:
    """Finds items with at most `error_share` of their characters edited, and those under `min_chars` characters unedited.

    An item with a budget of k edits is cut into k + 1 pieces, one of which must
    occur unchanged. One automaton finds all pieces; the text around a hit is then
    measured.
    """

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        import ahocorasick

        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            budget = int(len(text) * error_share) if len(text) - 2 >= min_chars else 0
            masks: dict[str, int] = defaultdict(int)
            for k, char in enumerate(text):
                masks[char] |= 1 << k
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((len(self.items), start))
            self.items.append((item_id, text, budget, dict(masks)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The fewest edits of each item that the text holds."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                item_id, item, budget, masks = self.items[k]
                start = end + 1 - length - offset  # of the item, if nothing before the piece was edited
                if found.get(item_id, budget + 1) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                if text.startswith(item, max(0, start)):
                    found[item_id] = 0
                    continue
                edits = least_distance(masks, len(item), text[max(0, start - budget): start + len(item) + budget])
                if edits <= budget:
                    found[item_id] = min(edits, found.get(item_id, edits))
        return found


def find_items(docs: DataFrame, items: DataFrame, *, error_share: float = 0.05, min_chars: int = 25,
               block_chars: int = 2_000_000) -> DataFrame:
    """Test items that occur in documents: (doc_id, item_id, edits), one row per pair.

    Case, punctuation and spacing do not count. `edits` is the least number of
    inserted, deleted or changed characters, at most `error_share` of the item.
    Items of fewer than `min_chars` characters must occur as they are, in whole words;
    short phrases occur anywhere, so the caller decides what they mean. Items without a
    letter or digit are never found. Items go to the tasks in blocks of `block_chars` characters;
    each further block reads the documents once more. NULL texts hold nothing, and
    a NULL doc_id is reported as such. Repeated rows are reported once.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    room = block_chars
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        text = normalise(text)
        if text.isspace() or item_id is None:
            continue
        if len(text) > room and blocks[-1]:
            blocks.append([])
            room = block_chars
        blocks[-1].append((item_id, text))
        room -= len(text)

    def search(block: list[tuple[int, str]]):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_share, min_chars) if shared.value else None
            for batch in slices(batches):
                rows = [(doc, item, edits) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                        for item, edits in (finder.find(normalise(text)).items() if finder else ())]
                yield pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], pa.int64())
                                                  for k, name in enumerate(("doc_id", "item_id", "edits"))})

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, item_id BIGINT, edits BIGINT")

    found = search(blocks[0])
    for block in blocks[1:]:
        found = found.unionAll(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def find_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items inside all documents."""
    return find_items(read(spark, root, "documents", DOCUMENTS), read(spark, root, "benchmark", BENCHMARK))
