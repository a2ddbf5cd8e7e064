"""Shards of near-equal bytes by sampled splitters, in DataFrame operations only.

Rows are ordered by the hash of their text and by doc_id, so equal texts lie
together.  A sample in which large rows are more likely gives the quantiles at
which this order is cut into many ranges.  Ranges that hold too much are
divided further.  The exact sizes of the ranges then decide which consecutive
ones make up a shard.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20
#: Bytes or rows beyond which a range is divided.
RANGE_BYTES, RANGE_ROWS = 128 << 20, 1_000_000


def _range_of(splitters: list, key: Column) -> Column:
    """How many splitters lie at or below ``key``, by binary search in one array."""
    if not splitters:
        return F.lit(0)
    array = F.from_json(F.lit(json.dumps([{"h": h, "i": i} for h, i in splitters])), "array<struct<h: long, i: long>>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))])

    def go(at: Column, step: Column) -> Column:
        to = at + step
        return F.when((to <= len(splitters)) & (F.get(array, to - 1) <= key), to).otherwise(at)

    return F.aggregate(steps, F.lit(0), go)


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, ...) into a shard.

    Returns the rows with their own columns and size (UTF-8 bytes of the text
    plus 8), shard (0 to ``shards`` - 1) and slot, the row's place in its shard
    without gaps from 0.  Shards differ in bytes by about one range, or one row
    if that is larger; with few rows some shards may be empty.  A null text has
    size 8.  Repeated rows each get a slot of their own.  Columns named size,
    shard or slot are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    key = F.struct(F.xxhash64("text").alias("h"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("i"))
    sized = docs.select(
        F.struct(*own).alias("row"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), key.alias("key")
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = shards * RANGES_PER_SHARD

    # a row's weight is its share of the bytes and of the rows, so that no range has too many of either
    weight = (F.col("size") * (rows / max(total, 1)) + 1) / 2
    draw = (F.xxhash64("key", F.lit(seed)).bitwiseAND((1 << 40) - 1)) / float(1 << 40)
    expected = ranges * SAMPLES_PER_RANGE / max(rows, 1)
    chosen = sized.where(draw < weight * expected).select("key", F.greatest(F.lit(1.0), weight * expected).alias("stands_for"))
    ordered = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("stands_for").over(ordered) / F.sum("stands_for").over(Window.partitionBy())
    cells = chosen.withColumn("cell", F.floor(share * ranges))
    cut = cells.groupBy("cell").agg(F.min("key").alias("key")).orderBy("key").collect()  # one row for each range at most
    placed = sized.withColumn("range", _range_of([tuple(r.key) for r in cut], F.col("key")))

    # divide overfull ranges by a hash of doc_id, which equal texts do not share
    full = placed.groupBy("range").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    parts = F.ceil(F.greatest(F.col("b") / RANGE_BYTES, F.col("n") / RANGE_ROWS)).cast("int")
    over = {r.range: r.parts for r in full.select("range", parts.alias("parts")).where("parts > 1").collect()}
    if over:
        table = F.create_map(*[F.lit(x) for pair in over.items() for x in pair])
        part = F.pmod(F.xxhash64("key.i", F.lit(1)), F.coalesce(F.try_element_at(table, F.col("range")), F.lit(1)))
    else:
        part = F.lit(0)
    placed = placed.withColumn("part", part.cast("int"))

    held = placed.groupBy("range", "part").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("b").over(before), F.lit(0)) + F.col("b") / 2
    held = held.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
    inside = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("first", F.coalesce(F.sum("n").over(inside), F.lit(0))).select("range", "part", "shard", "first")
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key")) - 1
    return (
        placed.withColumn("place", place)
        .join(held, ["range", "part"])
        .select("row.*", "size", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to its own folder, in slot order within each file."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
