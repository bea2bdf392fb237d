"""Join and numbering helpers shared by the operators.

These are the pieces where a naive plan would not survive a large cluster:
broadcasting a dimension that grew, numbering rows with an unpartitioned
window (which moves every row into one task), and looking back over a window
whose single key holds a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# What a dimension may hold to be broadcast. The check reads no more rows than
# this; beyond either bound the join shuffles, and adaptive execution splits
# partitions of skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20

# Ids per numbering bucket: ids are unique, so a bucket holds at most this
# many rows and one task never sorts more than that.
ID_BUCKET_WIDTH = 1 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and, with eight bytes for
    every value that is no text, at most ``max_bytes``."""
    width = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    rows, size = df.limit(max_rows + 1).select(width.alias("width")).agg(F.count("*"), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def dimension_join(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join facts to a dimension, broadcasting it only when proven small.

    Select just the needed dimension columns before calling, so a broadcast
    carries as little as possible. Broadcasting also sidesteps key skew in
    the facts (the fleet plate); the shuffled fallback relies on adaptive
    execution's skew-join splitting.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on, how)


def max_id(df: DataFrame, column: str = "id") -> int:
    """Highest id of a table, 0 when empty (one aggregate value to the Spark driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def positions_by_id(df: DataFrame, id_col: str, name: str, start: int = 0,
                    descending: bool = False, width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row by a unique integer id.

    Deterministic and distributed: rows fall into buckets of ``width``
    consecutive ids; bucket sizes (one small row per bucket) become offsets,
    and a row number within each bucket is added to its offset. Because ids
    are unique a bucket holds at most ``width`` rows, so no task sorts more,
    however skewed other columns are.
    """
    key = -F.col(id_col) if descending else F.col(id_col)
    keyed = df.withColumn("_bucket", F.floor(key / F.lit(width)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = F.col(id_col).desc() if descending else F.col(id_col).asc()
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    return (
        dimension_join(keyed, offsets, "_bucket", "inner")
        .withColumn(name, (F.lit(int(start)) + F.col("_offset") + within).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def positions_by_sort(df: DataFrame, order: list[Column], name: str, start: int = 0,
                      keep_order: bool = False) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row in a total order.

    The rows are range-partitioned and sorted by Spark (a distributed sort),
    then checkpointed to the shared checkpoint folder so partition contents
    are fixed even if executors are lost and tasks re-run. Per-partition
    counts (one row per partition) become offsets. ``order`` must be a total
    order (end it with a unique column). With ``keep_order`` the result stays
    sorted by ``name``.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per partition: a proven bound, so it is broadcast.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    out = (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(int(start)) + F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
    return out.sortWithinPartitions(name) if keep_order else out


def with_previous(df: DataFrame, key: str, order: list[Column], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` = the value of ``v`` in the previous row of the same
    ``key`` in ``order`` (NULL for a key's first row); ``order`` must be a
    total order within a key.

    A window partitioned by ``key`` would sort a key holding a third of the
    rows in one task. Instead Spark range-partitions and sorts by (key,
    order), which splits a hot key over many partitions; the result is
    checkpointed so partition contents stay fixed. The previous row is then
    found within each (key, partition) segment, and a segment's first row
    takes the last row of the key's preceding segment (one row per segment,
    so a small table).
    """
    ordered = (
        df.orderBy(F.col(key), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segment = Window.partitionBy(key, "_part").orderBy("_mono")
    within = ordered.withColumns({f"{prefix}{v}": F.lag(v).over(segment) for v in values}).withColumn(
        "_first", F.row_number().over(segment) == 1)
    segments = ordered.groupBy(key, "_part").agg(
        F.max_by(F.struct(*values), "_mono").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_part")
    stitched = segments.select(key, "_part", F.lag("_last").over(earlier).alias("_prev_last"))
    joined = dimension_join(within, stitched, [key, "_part"], "left")
    return joined.withColumns({
        f"{prefix}{v}": F.when(F.col("_first"), F.col(f"_prev_last.{v}")).otherwise(F.col(f"{prefix}{v}"))
        for v in values
    }).drop("_part", "_mono", "_first", "_prev_last")


def assign_ids(df: DataFrame, order: list[Column], start: int, name: str = "id") -> DataFrame:
    """Give new rows dense ids start+1, start+2, ... in the given total order."""
    return positions_by_sort(df, order, name, start=start)


def id_bitmaps(df: DataFrame, column: str, *also: Column) -> DataFrame:
    """Per ``bucket`` of 32,768 consecutive ids: ``ids``, how many different ones occur,
    and further aggregates. Tasks send a bitmap per bucket through the shuffle, not every id."""
    return df.groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(column))).alias("ids"), *also)
