"""Small fingerprints of texts that reveal which passages two versions differ in, in plain DataFrame functions.

A fingerprint is an invertible Bloom lookup table. Every passage of a text goes
into three cells; a cell keeps how many passages it took and the exclusive or of
their digests and of the digests' own hashes. Where two tables are subtracted,
the passages that both texts have vanish, and cells left with a single digest
give the others away one after another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SIDE = 5  # cells in each of the three parts of a table
FULL = 16  # passages of two texts from which a table is not tried before they are dealt out to larger ones
ROUNDS = 12  # of taking out single digests, at most; what is left then is split up and tried again

# Parts of the expression in `_DECODE`. Each uses variables that the lambda around it binds.
_PLACES = " | ".join(f"shiftleft(1, CAST({SIDE * part} + (shiftrightunsigned(key, {16 * part}) & 65535) % {SIDE} AS INT))" for part in range(3))
_MARKED = f"transform({{0}}, key -> struct(key, xxhash64(key) AS check, {_PLACES} AS places))"
_MINUS = "named_struct('n', cell.n - x.n, 'key', cell.key ^ x.key, 'check', cell.check ^ x.check)"
_CELLS = (f"transform(sequence(0, {3 * SIDE - 1}), place -> aggregate(filter({{0}}, x -> getbit(x.places, place) = 1),"
          " named_struct('n', 0, 'key', 0L, 'check', 0L),"
          " (cell, x) -> named_struct('n', cell.n + 1, 'key', cell.key ^ x.key, 'check', cell.check ^ x.check)))")
_SINGLE = (f"array_distinct(transform(filter({{0}}, x -> abs(x.n) = 1 AND xxhash64(x.key) = x.check),"
           f" x -> transform(array(x.key), key -> struct(key, x.n AS n, x.check AS check, {_PLACES} AS places))[0]))")
_TABLE = f"zip_with({_CELLS.format('t.a')}, {_CELLS.format('t.b')}, (cell, x) -> {_MINUS})"
_START = f"transform(array({_TABLE}), cells -> named_struct('cells', cells, 'single', {_SINGLE.format('cells')}, 'found', CAST(array() AS ARRAY<STRUCT<key: BIGINT, n: INT>>)))[0]"
_TAKEN = f"transform(state.cells, (c, place) -> if(c.key = 0, c, aggregate(filter(state.single, x -> getbit(x.places, place) = 1), c, (cell, x) -> {_MINUS})))"
_PEEL = (f"aggregate(sequence(1, {ROUNDS}), {_START}, (state, k) -> if(size(state.single) = 0, state, transform(array({_TAKEN}), cells -> named_struct("
         f"'cells', cells, 'single', {_SINGLE.format('cells')}, 'found', concat(state.found, transform(state.single, x -> struct(x.key, x.n)))))[0]))")
_FITS = f"size(t.a) + size(t.b) <= {FULL}"
_TRIED = f"transform(filter(work.left, t -> {_FITS}), t -> struct(t.a AS a, t.b AS b, {_PEEL} AS peeled))"
_OPEN = "exists(t.peeled.cells, x -> x.n != 0 OR x.key != 0)"
_SPLIT = "filter(t.{0}, x -> (shiftrightunsigned(x.check, 3 * level) & 7) = part)"
_DECODE = ("aggregate(sequence(0, 20), named_struct('left', array(struct({0} AS a, {1} AS b)), 'found', CAST(array() AS ARRAY<STRUCT<key: BIGINT, n: INT>>)),"
           f" (work, level) -> if(size(work.left) = 0, work, transform(array({_TRIED}), tried -> named_struct("
           f"'left', flatten(transform(concat(transform(filter(tried, t -> {_OPEN}), t -> struct(t.a, t.b)), filter(work.left, t -> NOT ({_FITS}))), t -> transform(sequence(0, 7), part -> struct({_SPLIT.format('a')} AS a, {_SPLIT.format('b')} AS b)))),"
           f" 'found', concat(work.found, flatten(transform(filter(tried, t -> NOT {_OPEN}), t -> t.peeled.found)))))[0])).found")


def passages(text: str) -> Column:
    """The distinct passages of a text as 64-bit digests: its lines, cut after sentence marks. Blank ones do not count."""
    lines = F.split(reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit(mark + "\n")), ".!?", F.coalesce(F.col(text), F.lit(""))), "\n")
    return F.array_remove(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r"))))), F.xxhash64(F.lit("")))


def fingerprint(digests: str) -> Column:
    """The table of a set of passages as text: the cells' counts, digests and checks in hexadecimal digits."""
    cells = F.expr(f"transform(array({_MARKED.format(digests)}), marked -> {_CELLS.format('marked')})[0]")
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), " ")


def differing(a: str, b: str) -> Column:
    """The digests that only one of two sets of passages has: (key, n), where n is 1 for set `a` and -1 for `b`.

    The tables of both are subtracted and emptied. Long texts start with several tables,
    to which their hashes deal the passages out. Where a table fails because too much
    differs, eight more take its passages, and so on until all are found.
    """
    return F.expr(_DECODE.format(_MARKED.format(a), _MARKED.format(b)))


def compare_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    `others` maps short names to columns. Adds `fingerprint` and, for each name,
    `<name>_fingerprint`, `<name>_differing` (digests of passages that only one of
    the two texts has, with n = 1 for the first and -1 for the other) and
    `near_<name>`, twice the shared passages by the passages of both, from 0 to 1.

    Rows keep their other columns; added ones replace columns of the same name. A
    NULL text counts as empty, two empty texts are alike, and an empty one is unlike
    any other. Repeated passages count once, and their order does not count.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    named = {"": text} | {f"{name}_": column for name, column in others.items()}
    sets = docs.select(F.struct(*kept).alias("row"), *(passages(f"`{column}`").alias(f"{name}set") for name, column in named.items()))
    judged = sets.select("*", *(differing("set", f"{name}_set").alias(f"{name}_differing") for name in others))
    added = {f"{name}fingerprint": fingerprint(f"{name}set") for name in named}
    for name in others:
        both = F.size("set") + F.size(f"{name}_set")
        added[f"{name}_differing"] = F.col(f"{name}_differing")
        added[f"near_{name}"] = F.when(both == 0, 1.0).otherwise((both - F.size(f"{name}_differing")) / both)
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *(c.alias(name) for name, c in added.items()))
