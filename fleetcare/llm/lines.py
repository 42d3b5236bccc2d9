"""Near-identical lines across documents, by an exact set-similarity join in plain DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetcare.llm.text import DOCUMENTS, read
from fleetcare.session import new_work_dir

BUCKETS = 65_536  # of words, for counting how common they are
SIEVE = 1 << 20  # buckets of lines, at most so many of which are broadcast


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line_no (from 0), line, and text_key, a fingerprint of the line.

    A text has a line at least, so the outer form adds no rows; it spares the check for empty arrays, which splits twice.
    """
    return (docs.select(F.col("doc_id").cast("bigint"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("text_key", F.xxhash64("line")))


def _words(line: str) -> Column:
    """The words of a line; double blanks leave an empty word."""
    column = F.col(line)
    for blank in "\t\r\x0b\x0c":
        column = F.replace(column, F.lit(blank), F.lit(" "))
    return F.split(column, " ")


def _fingerprints(line: str) -> Column:
    """The distinct words of a line as 64-bit fingerprints."""
    return F.array_remove(F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word))), F.xxhash64(F.lit("")))


def _commonness(docs: DataFrame) -> list[int]:
    """For each bucket of words, on a scale of powers of the fourth root of 2, how many words of the corpus fall into it."""
    bucket = F.xxhash64("word").bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    counts = _lines(docs).select(F.explode_outer(_words("line")).alias("word")).groupBy(bucket.alias("b")).count()
    scale = [0] * BUCKETS
    for r in counts.withColumn("c", F.least(F.lit(127), F.floor(4 * F.log2("count")))).select("b", "c").collect():
        scale[r.b] = r.c
    return scale


def _tokens(line: str, commonness: list[int]) -> Column:
    """The distinct words of a line as 64-bit numbers, rarest first: commonness above, fingerprint below."""
    scale = F.split(F.lit(",".join(str(c << 56) for c in commonness)), ",").cast("array<bigint>")  # folded to one constant

    def code(h: Column) -> Column:
        return scale[h.bitwiseAND(F.lit(BUCKETS - 1))].bitwiseOR(F.shiftrightunsigned(h, 8))

    return F.sort_array(F.transform(_fingerprints(line), code))


def _may_match(a: str, b: str, percent: int) -> Column:
    """False only for two sets that cannot be similar enough, by their sizes and parities.

    A parity has 64 bits; each word flips one. Two parities differ in at most as many bits as words are in one set only.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    differing = F.bit_count(F.col(f"{a}parity").bitwiseXOR(F.col(f"{b}parity")))
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * differing <= (100 - percent) * (n_a + n_b)))


def _led(sets: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set b and an earlier `head` that has the same `word` and may match it."""
    return (sets.join(heads, "word").where((F.col("set_key") != F.col("head.set_key")) & (F.col("head.doc_id") <= F.col("doc_id"))
                                           & _may_match("", "head.", percent))
            .select(F.col("head.set_key").alias("a"), F.col("set_key").alias("b")).distinct())


def _leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set b and the earliest one with the same word, for each of the last two words of its prefix.

    Rare words that set a copy apart come first in its prefix, so copies share the last ones.
    """
    met = (sets.select("set_key", "n", F.col("at.doc_id").alias("doc_id"), "parity", F.explode(F.slice(F.reverse("prefix"), 1, 2)).alias("word"))
           .repartition("word"))
    return _led(met, met.groupBy("word").agg(F.min(F.struct("doc_id", "set_key", "n", "parity")).alias("head")), percent)


def _central(sets: DataFrame, settled: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs (a, b) of a set b that is not settled and an earlier one that settled several others.

    In a large group of near copies such a set is most likely nearer to the text that all were made from than they are
    to each other. For every word of its prefixes, the one that settled the most leads.
    """
    hits = settled.groupBy(F.col("match").alias("set_key")).agg(F.count("*").alias("hits")).where("hits >= 4")
    posted = sets.select("set_key", "n", F.col("at.doc_id").alias("doc_id"), "parity", F.explode("prefix").alias("word"))
    (posted.join(hits, "set_key").groupBy("word").agg(F.max(F.struct("hits", "doc_id", "set_key", "n", "parity")).alias("head"))
     .write.parquet(folder))
    heads = sets.sparkSession.read.parquet(folder)
    sieve = F.pmod("word", F.lit(SIEVE)).alias("bucket")  # keeps most words out of the shuffle
    met = posted.withColumn("bucket", sieve).join(F.broadcast(heads.select(sieve).distinct()), "bucket", "left_semi")
    return _led(met, heads, percent).join(settled.select(F.col("set_key").alias("b")), "b", "left_anti").select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """Later sets of the pairs (a, b) whose whole lines are similar enough, by 64-bit word fingerprints: (set_key, match).

    A set has one row, with the first of the earlier sets that it matches.
    """
    spark = docs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets.join(ends, "set_key", "left_semi").select("set_key", "at.*").write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    sieve = F.pmod("text_key", F.lit(SIEVE)).cast("int").alias("bucket")  # keeps most other lines out of the shuffle
    lines = _lines(docs).withColumn("bucket", sieve).join(F.broadcast(ends.select(sieve).distinct()), "bucket", "left_semi")
    (lines.join(ends, ["doc_id", "line_no", "text_key"]).dropDuplicates(["set_key"])
     .select("set_key", F.struct("doc_id", "line_no", "text_key").alias("at"), _fingerprints("line").alias("words")).write.parquet(f"{folder}/words"))
    texts = spark.read.parquet(f"{folder}/words")
    both = (pairs.join(texts.select(F.col("set_key").alias("a"), F.col("at").alias("at_a"), F.col("words").alias("words_a")), "a")
            .join(texts.select(F.col("set_key").alias("b"), F.col("at").alias("at_b"), F.col("words").alias("words_b")), "b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    a, b = (F.struct(F.col(f"at_{x}").alias("at"), F.col(x).alias("key")) for x in "ab")
    return (both.where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared))
            .select(F.least(a, b).alias("match"), F.greatest(a, b)["key"].alias("set_key"))
            .groupBy("set_key").agg(F.min("match")["key"].alias("match")))


def similar_lines(docs: DataFrame, percent: int = 80, min_words: int = 4) -> DataFrame:
    """Lines that resemble an earlier one: (doc_id, line_no), numbers from 0.

    Two lines match if their sets of words have a Jaccard similarity of `percent`
    or more. Earlier means a smaller doc_id, or the same and a smaller number. All
    lines are judged on the input, so a line goes even if its match goes too. Lines
    of fewer than `min_words` different words match only lines of the same words,
    and blank lines match none. Lines with a NULL doc_id and NULL texts take no
    part; rows that repeat a doc_id and its text count as one.

    Lines with equal sets become one. The rest is a prefix-filter join: with words
    ordered from rare to common, two similar sets must share two of their first
    few words. Lengths and the places of the shared words rule out most pairs
    before any text is compared.

    Each set is first compared with the earliest sets that share some of its rarer words,
    then with those that settled several others. That settles most lines of a large group
    of near copies, which then need not meet all others.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    common = 2 if percent * min_words > 100 else 1  # words that the prefixes of two similar sets share at least
    # 31 bits of each word are enough to propose pairs, which are confirmed by their whole lines
    prefix = F.expr(f"transform(slice(tokens, 1, n - CAST(({percent} * n + 99) DIV 100 AS INT) + {common}), t -> CAST(t & 2147483647 AS INT))")
    parity = F.expr("aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, CAST(token & 63 AS INT)))")
    (_lines(docs).withColumn("tokens", _tokens("line", _commonness(docs))).withColumn("n", F.size("tokens"))
     .select("doc_id", "line_no", "text_key", F.xxhash64("tokens").alias("set_key"), "n", prefix.alias("prefix"), parity.alias("parity")).write.parquet(f"{folder}/lines"))
    # filtered after the write: a filter on n before it would compute all tokens twice
    rows = spark.read.parquet(f"{folder}/lines").where("n > 0").withColumn("at", F.struct("doc_id", "line_no", "text_key"))
    (rows.groupBy("set_key").agg(F.min("at").alias("at"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
                                 F.first("parity").alias("parity"))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    pairable = sets.where((F.col("n") >= min_words) & (100 * F.col("n") >= percent * (F.col("n") + 1)))  # a smaller set matches itself alone
    _confirm(_leaders(pairable, percent), sets, docs, percent, f"{folder}/leaders").write.parquet(f"{folder}/settled/step=1")
    settled = spark.read.parquet(f"{folder}/settled/step=1")
    central = _central(pairable, settled, percent, f"{folder}/heads")
    _confirm(central, sets, docs, percent, f"{folder}/central").write.parquet(f"{folder}/settled/step=2")
    settled = spark.read.parquet(f"{folder}/settled").select("set_key")

    # A settled set has a negative size: it fits as the earlier of a pair, but never as the later one. Both sides of
    # the join use the same columns and no filter of their own, so the words are shuffled once.
    size = F.coalesce(F.when(F.col("settled").isNull(), F.col("n")).otherwise(-F.col("n")), F.lit(0))  # never NULL, or each side would filter it
    posted = (pairable.join(settled.withColumn("settled", F.lit(True)), "set_key", "left")
              .select("set_key", F.col("at.doc_id").alias("doc_id"), size.alias("n"), "parity", F.posexplode("prefix").alias("place", "token"))
              .repartition("token"))
    a, b = posted.withColumn("n", F.abs("n")).alias("a"), posted.alias("b")
    left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.doc_id") <= F.col("b.doc_id"))
                    & (F.col("a.set_key") != F.col("b.set_key"))
                    & _may_match("a.", "b.", percent)
                    & ((100 + percent) * (left + common - 1) >= percent * (F.col("a.n") + F.col("b.n"))))
             .groupBy(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).count().where(F.col("count") >= common).select("a", "b"))
    similar = _confirm(pairs, sets, docs, percent, f"{folder}/rest").select("set_key").unionAll(settled)

    # stored, so that its size decides whether all lines must be shuffled to meet it
    (sets.where("copies > 1").select("set_key", F.col("at").alias("first"), F.lit(False).alias("similar"))
     .unionByName(similar.select("set_key", F.lit(None).cast("struct<doc_id:bigint,line_no:int,text_key:bigint>").alias("first"), F.lit(True).alias("similar")))
     .groupBy("set_key").agg(F.max("first").alias("first"), F.max("similar").alias("similar")).write.parquet(f"{folder}/gone"))
    gone = spark.read.parquet(f"{folder}/gone")
    return (rows.select("set_key", "at").join(gone, "set_key").where(F.col("similar") | (F.col("first") < F.col("at")))
            .select("at.doc_id", "at.line_no").distinct())


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents without the given lines (doc_id, line_no); a document that loses its last word goes too.

    Documents with a NULL doc_id or text stay as they are, and so do all other columns, whatever their names.
    """
    gone = lines.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("numbers"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(gone, F.col("row.doc_id") == F.col("id"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, k: ~F.array_contains("numbers", k)), "\n")
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(kept)
    return (rows.withColumn("left", text).where(F.col("numbers").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))


def similar_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all documents that resemble an earlier line."""
    return similar_lines(read(spark, root, "documents", DOCUMENTS))
