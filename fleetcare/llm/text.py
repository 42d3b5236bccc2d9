"""Shared helpers: table readers, training folds, and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABELS = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK = "item_id BIGINT, text STRING"
CONVERSATIONS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Read table `name` below `root` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from (a NULL id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that long texts never pile up in a worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of anything but `BLANKS`."""
    return text.encode().split() if text else []
