"""Pack token pieces into training sequences by vector bin packing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcare.llm.text import DOCUMENTS, read, slices
from fleetcare.llm.tokens import default_tokenizer, encode

PIECES = ("doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT, loss_tokens BIGINT")
SEQUENCES = PIECES + ", ids BINARY"


class Packer:
    """Places pieces of documents into sequences under three limits at once.

    A piece needs tokens, one segment and loss-bearing tokens. It goes to the
    open sequence that can take it whole and has the largest dot product of
    needs and free room, both as shares of the limits. When none can, a new
    sequence opens; with `open_sequences` open, the piece is cut to fill the one
    with the largest dot product. What is still open at the end is joined up,
    and the last rest is cut into sequences of a power of two, which need no
    padding.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, open_sequences: int = 32):
        if min(max_tokens, max_segments, max_loss) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array([max_tokens, max_segments, max_loss], "i8")
        self.room = np.zeros((open_sequences, 3), "i8")
        self.held: list[list[tuple]] = [[] for _ in range(open_sequences)]
        self.used = 0  # sequences that are open: the first rows of room
        self.done: list[list[tuple]] = []

    def _close(self, k: int) -> None:
        self.used -= 1
        self._whole(self.held[k])
        self.held[k], self.room[k] = self.held[self.used], self.room[self.used]
        self.held[self.used] = []

    def _put(self, k: int, doc: tuple, start: int, end: int) -> None:
        self.held[k].append((doc, start, end))
        self.room[k] -= (end - start, 1, _loss(doc, start, end))
        if not self.room[k].all():
            self._close(k)

    def add(self, doc: tuple) -> None:
        """`doc` is (id, number of tokens, position of the first loss-bearing token, ids)."""
        start, end = 0, doc[1]
        whole = int(min(self.limits[0], self.limits[2]))
        while end - start >= whole:  # fills a sequence alone
            self._whole([(doc, start, start + whole)])
            start += whole
        while start < end:
            need = np.array([end - start, 1, _loss(doc, start, end)], "i8")
            room = self.room[: self.used]
            fits = np.flatnonzero((room >= need).all(axis=1))
            match = (room / self.limits) @ (need / self.limits)
            if fits.size:
                self._put(int(fits[match[fits].argmax()]), doc, start, end)
                return
            if self.used < len(self.held):
                self.room[self.used] = self.limits
                self.used += 1
                self._put(self.used - 1, doc, start, end)
                return
            k = int(match.argmax())
            cut = _cut(doc, start, end, self.room[k])
            self._put(k, doc, start, cut)
            start = cut

    def finish(self) -> None:
        """Join up the open sequences, and cut the last one into powers of two."""
        rest = [piece for held in self.held[: self.used] for piece in held]
        self.held, self.used = [[] for _ in self.held], 0
        now, room = [], self.limits.copy()
        for doc, start, end in rest:
            while start < end:
                cut = _cut(doc, start, end, room)
                now.append((doc, start, cut))
                room -= (cut - start, 1, _loss(doc, start, cut))
                start = cut
                if not room.all():
                    self._whole(now)
                    now, room = [], self.limits.copy()
        self._whole(now)

    def _whole(self, pieces: list[tuple]) -> None:
        """Finish a sequence; a short one is cut where its length has a binary digit."""
        left = sum(end - start for _, start, end in pieces)
        while left:
            size = left if left == self.limits[0] else 1 << (left.bit_length() - 1)
            left -= size
            now = []
            while size:
                doc, start, end = pieces.pop(0)
                cut = min(end, start + size)
                now.append((doc, start, cut))
                size -= cut - start
                if cut < end:
                    pieces.insert(0, (doc, cut, end))
            self.done.append(now)


def _loss(doc: tuple, start: int, end: int) -> int:
    return max(0, end - max(start, doc[2]))


def _cut(doc: tuple, start: int, end: int, room: np.ndarray) -> int:
    """How far the document can go from `start` with this much room."""
    return int(min(end, start + room[0], max(start, doc[2]) + room[2]))


def pack(docs: DataFrame, tokenizer: str, *, max_tokens: int = 1024, max_segments: int = 256,
         max_loss_tokens: int | None = None, prompt: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack texts into sequences; one row per piece, with its place in its sequence.

    `docs` has `doc_id` and `text`, and may have a column `prompt` whose tokens
    come first and bear no loss. Each document ends with token 0. NULL texts
    count as empty, repeated rows are packed each for itself, and an empty table
    gives no rows. Other columns are ignored.

    Tasks pack their own rows, so nothing is shuffled and a lost task repeats the
    same sequences; a task leaves no sequence with padding unless the segment
    or loss limit closed it. `ids` holds the piece's little-endian 32-bit ids.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    columns = [F.col("doc_id").cast("bigint"), F.col("text"), (F.col(prompt) if prompt else F.lit(None)).cast("string")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(*limits), TaskContext.get().partitionId() << 33

        def rows() -> pa.RecordBatch:
            nonlocal number
            out = []
            for pieces in packer.done:
                offset = 0
                for doc, start, end in pieces:
                    ids = doc[3][4 * start: 4 * end]
                    out.append((doc[0], start, end - start, zlib.crc32(ids), doc[1], number, offset,
                                _loss(doc, start, end), *([ids] if with_ids else [])))
                    offset += end - start
                number += 1
            packer.done = []
            columns = zip(*out) if out else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in slices(batches):
            ids, texts, prompts = (c.to_pylist() for c in batch.columns)
            for doc_id, text, context in zip(ids, texts, prompts):
                head = encode(tokenizer, context)
                every = head + encode(tokenizer, text) + b"\0\0\0\0"
                packer.add((doc_id, len(every) // 4, len(head) // 4, every))
            yield rows()
        packer.finish()
        yield rows()

    fields = [tuple(f.split()) for f in (SEQUENCES if with_ids else PIECES).split(", ")]
    schema = pa.schema([(n, pa.binary() if t == "BINARY" else pa.int64()) for n, t in fields])
    return docs.select(*columns).mapInArrow(run, SEQUENCES if with_ids else PIECES)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, described piece by piece."""
    return pack(read(spark, root, "documents", DOCUMENTS), default_tokenizer(), with_ids=False)
