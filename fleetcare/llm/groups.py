"""Stream groups of rows through Arrow functions, with large groups dealt out in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F


def in_blocks(rows: DataFrame, key: str, size: str, member: str, most: int) -> DataFrame:
    """Key rows so that any two of one group meet under some `meeting`, in at most about 2 * `most` rows.

    `size` names the column with the number of rows in the group. A group of up to
    `most` rows meets once. A larger one is split into blocks by a hash of
    `member`, and each pair of blocks meets; no row is left out.
    """
    blocks = F.ceil(F.col(size) / most)
    block = F.pmod(F.xxhash64(member), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), (blocks - 1).cast("bigint")))
    return (rows.withColumn("_block", block).withColumn("_other", other)
            .withColumn("meeting", F.xxhash64(key, F.least("_block", "_other"), F.greatest("_block", "_other")))
            .drop("_block", "_other"))


def together(rows: DataFrame, key: str = "meeting") -> DataFrame:
    """Bring the rows of each key into one partition, one after another."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key)


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.Table]:
    """Regroup Arrow batches sorted by column `key` so that no group spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if keys[0] != keys[-1]:
            cut = pc.index(keys, keys[-1]).as_py()  # where the last group begins
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
