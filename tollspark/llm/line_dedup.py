"""Repeated line runs across a corpus, deleted from all but their first place.

The lines of all documents, in order of their ids, are one long sequence.
Prefix doubling ranks its suffixes: by their first line, then by their first
two, four and so on, where the rank of a run comes from the ranks of its two
halves. A suffix drops out once no other one starts with the same run. Ranks are
exact, so suffixes with equal ranks have a common prefix and lie together in the
suffix order.

A passage is a run of lines of one document with at least ``min_chars``
characters. The suffixes that share one form an interval of common prefixes; its
first member keeps the passage and the others lose it. The passages that overlap
add up to the longest repeated runs. With ``min_chars`` 1 every repeated line goes.

All steps are DataFrame functions. Lines and passages that many documents share
are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About twenty words: far longer than what lines share by chance.
MIN_CHARS = 100
# A key of more than this part of all lines is dealt over several tasks. There are
# at most twice as many such keys as the part's inverse, so they are broadcast.
HOT_SHARE = 1 / 1_000
BLANKS = " \t\r\f\x0b"


def _document(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Identifies a document; rows that repeat id and text are the same one."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("copy"))


def numbered_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that is not blank, and one past the last: doc, its
    position ``at`` in the text, number ``i``, two hashes that tell lines apart (null
    past the last), and where the shortest passages ``opens`` and ``closes`` that
    start or end before this line."""
    end = F.array(F.lit(None).cast("string"))
    lines = (documents.where(F.col("text").isNotNull())
             .select(_document().alias("doc"), F.posexplode(F.concat(F.split("text", "\n"), end)).alias("at", "line"))
             .where(F.col("line").isNull() | (F.btrim("line", F.lit(BLANKS)) != ""))
             .select("doc", "at", F.when(F.col("line").isNotNull(), F.xxhash64("line")).alias("line"),
                     F.when(F.col("line").isNotNull(), F.xxhash64(F.lit(1), "line")).alias("proof"),
                     F.coalesce(F.length("line"), F.lit(0)).cast("long").alias("size"))
             .repartition("doc").dropDuplicates(["doc", "at"]))
    order = Window.partitionBy("doc").orderBy("at")
    numbered = lines.select("doc", "at", "line", "proof", F.row_number().over(order).alias("i"),
                            (F.sum("size").over(order) - F.col("size")).alias("start"))
    along = Window.partitionBy("doc").orderBy("start")
    return numbered.select(
        "doc", "at", "line", "proof", "i",
        F.min("i").over(along.rangeBetween(min_chars, Window.unboundedFollowing)).alias("closes"),
        F.max("i").over(along.rangeBetween(Window.unboundedPreceding, -min_chars)).alias("opens"))


def join_dealt(rows: DataFrame, facts: DataFrame, key: list[str], most: int) -> DataFrame:
    """``rows`` (with doc and i) joined with the ``facts`` of their key, where ``n`` says
    how many rows hold it. A key of more than ``most`` rows is dealt over parts."""
    parts = F.ceil(F.col("n") / most).cast("int")
    hot = F.broadcast(facts.where(F.col("n") > most).select(*key, parts.alias("parts")))
    dealt = rows.join(hot, key, "left").withColumn(
        "part", F.coalesce(F.pmod(F.hash("doc", "i"), "parts"), F.lit(0))).drop("parts")
    copies = facts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copies, [*key, "part"]).drop("part")


def rank_runs(runs: DataFrame, key: list[str], most: int) -> DataFrame:
    """doc, i and ``rank`` of the runs whose key occurs more than once, in the order of the keys."""
    ranks = (runs.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
             .repartitionByRange(*key).sortWithinPartitions(*key)
             .withColumn("rank", F.monotonically_increasing_id()).checkpoint())
    return join_dealt(runs, ranks, key, most).select("doc", "i", "rank").checkpoint()


def suffix_ranks(lines: DataFrame, longest: int, most: int) -> DataFrame:
    """Prefix doubling: doc, i, k and the ``rank`` of the suffix from line ``i`` on by its
    first 2^k lines, up to ``longest`` lines, for every such run that occurs again."""
    level = rank_runs(lines.where("line is not null").select("doc", "i", "line", "proof"), ["line", "proof"], most)
    out, k = level.withColumn("k", F.lit(0)), 0
    along = Window.partitionBy("doc").orderBy("i")
    while 2 << k <= longest and not level.isEmpty():
        second = F.first("rank").over(along.rangeBetween(1 << k, 1 << k))
        halves = level.select("doc", "i", F.col("rank").alias("head"), second.alias("tail")).where("tail is not null")
        level, k = rank_runs(halves, ["head", "tail"], most), k + 1
        out = out.union(level.withColumn("k", F.lit(k)))
    return out


def repeated_runs(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document that repeats earlier passages, ``cuts``: the runs of
    line positions (first, last) to delete, apart from each other."""
    lines = numbered_lines(documents, min_chars).checkpoint()
    most = 1 + int(lines.count() * HOT_SHARE)
    # A shortest passage has at most min_chars lines, as none is empty.
    ranks = suffix_ranks(lines, min_chars, most)
    passages = (lines.where("closes is not null and line is not null").select("doc", "i", F.col("closes").alias("end"))
                .union(lines.where("opens is not null").select("doc", "opens", "i")).distinct()
                .withColumn("k", F.floor(F.log2(F.col("end") - F.col("i"))).cast("int")))
    # Two runs of 2^k lines, from the start and up to the end, cover a passage.
    found = (passages.join(ranks.withColumnRenamed("rank", "head"), ["doc", "i", "k"])
             .withColumn("j", F.col("end") - F.pow(F.lit(2), F.col("k")).cast("int"))
             .join(ranks.select("doc", F.col("i").alias("j"), "k", F.col("rank").alias("tail")), ["doc", "j", "k"])
             .select("doc", "i", "end", "head", "tail", (F.col("end") - F.col("i")).alias("size")).checkpoint())
    interval = ["size", "head", "tail"]
    first = (found.groupBy(*interval).agg(F.min(F.struct("doc", "i")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").checkpoint())
    later = (join_dealt(found, first, interval, most).where(F.struct("doc", "i") != F.col("first"))
             .select("doc", "i", "end"))
    along = Window.partitionBy("doc").orderBy("i", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = (later.withColumn("opens", F.coalesce(F.col("i") > reach, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(along))
            .groupBy("doc", "run").agg(F.min("i").alias("i"), (F.max("end") - 1).alias("last")))
    places = lines.select("doc", "i", "at")
    return (runs.join(places.withColumnRenamed("at", "first_at"), ["doc", "i"]).drop("i")
            .join(places.select("doc", F.col("i").alias("last"), F.col("at").alias("last_at")), ["doc", "last"])
            .groupBy("doc").agg(F.collect_list(F.struct("first_at", "last_at")).alias("cuts")))


def delete_repeats(documents: DataFrame, min_chars: int = MIN_CHARS, drop_emptied: bool = False) -> DataFrame:
    """The documents with repeated passages cut from ``text``, other columns
    as they are, whatever their names.

    Every line that exists keeps its first place. A document that only repeats
    others ends up with a blank text, or is left out with ``drop_emptied``. Null
    and empty texts stay as they are, and rows that repeat id and text are
    treated as one document. Documents without an id come before all others.
    """
    runs = repeated_runs(documents, min_chars)
    rows = documents.select(F.struct("*").alias("row"), _document().alias("doc")).join(runs, "doc", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.exists(
        F.col("cuts"), lambda cut: at.between(cut["first_at"], cut["last_at"])))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    rows = rows.select("row", "cuts", text.alias("kept"))
    if drop_emptied:
        rows = rows.where(F.col("cuts").isNull() | F.col("kept").rlike(r"\S"))
    return rows.select(*[F.col("kept").alias(c) if c.lower() == "text" else F.col("row").getField(c).alias(c)
                         for c in documents.columns])
