"""Fixity audit of archive replicas through Merkle trees.

Every record of a WARC file is a leaf. Records of one range of offsets make a
node, ranges join into wider ones, and the widest is the file's root. Two
replicas are compared from the roots down, following only the ranges whose
hashes differ, so that what is read again shrinks with every level until the
damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Widths of the ranges as powers of two, from a root (any offset) to 1 MiB.
WIDTHS = (63, 32, 26, 20)


def _range(width: int) -> Column:
    return F.shiftright("offset", width)


def leaves(records: DataFrame) -> DataFrame:
    """Hash of each record: warc_file, offset, digest. Exact repeats count once.
    A null file or offset is read as "" or -1, and null content has its own digest."""
    return records.select(
        F.coalesce("warc_file", F.lit("")).alias("warc_file"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null")).alias("digest")).distinct()


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of a replica's trees, roots first and leaves last. A node
    hashes its parts in the order of their offsets. Each level is kept, so that the
    next ones and the comparison read it instead of the leaves."""
    levels = [leaves(records).checkpoint()]
    for width in reversed(WIDTHS):
        parts = F.sort_array(F.collect_list(F.struct("offset", "digest")))
        start = F.shiftleft(_range(width), width).alias("offset")
        levels.insert(0, levels[0].groupBy("warc_file", start).agg(
            F.sha2(F.to_json(parts), 256).alias("digest")).checkpoint())
    return levels


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per record that differs: warc_file, offset and ``state``, which
    is changed, missing (from the replica) or added (in the replica).

    Both inputs have warc_file, offset and content; other columns are not
    read. Two sound replicas, or two empty ones, give an empty result.
    """
    differing = None
    key = ["warc_file", "offset"]
    for depth, (ours, theirs) in enumerate(zip(tree(primary), tree(replica))):
        if differing is not None:
            inside = _range(WIDTHS[depth - 1])
            above = differing.select("warc_file", inside.alias("range")).distinct().checkpoint()
            ours, theirs = (side.withColumn("range", inside).join(above, ["warc_file", "range"], "left_semi")
                            for side in (ours, theirs))
        pairs = (ours.groupBy(key).agg(F.sort_array(F.collect_set("digest")).alias("ours"))
                 .join(theirs.groupBy(key).agg(F.sort_array(F.collect_set("digest")).alias("theirs")), key, "full"))
        differing = pairs.where(~F.col("ours").eqNullSafe(F.col("theirs")))
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select(*key, state.alias("state"))
