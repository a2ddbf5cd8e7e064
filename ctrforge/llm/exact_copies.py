"""Exact copies by splitting texts on successive bytes, most significant first.

All texts start in groups of equal length.  Each round splits every group by
the next bytes of its texts.  A text leaves when it is alone in its group or
when the group's texts have ended; those are equal byte for byte, and no digest
takes part in that decision.  The number of bytes read grows from round to
round, so that long copies take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.llm.scratch import Scratch

FIRST_BYTES = 64
GROWTH = 32

#: The same result in SQL, for comparison.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copy_groups(docs: DataFrame, first_bytes: int = FIRST_BYTES, growth: int = GROWTH) -> DataFrame:
    """Find equal texts among the rows of ``docs`` and the row to keep of each.

    Returns every row with its own columns and keep_id (the largest doc_id of
    the rows with this text), group_size (how many there are) and kept.  A null
    text counts as empty.  Rows that repeat both doc_id and text are all
    returned, and one of them is kept.  Of rows whose doc_ids are all null, one
    is kept.  Columns named keep_id, group_size or kept are replaced.

    A group's rows are counted before they are shuffled, and the join that
    hands the counts back may be skewed: Spark splits it.
    """
    own = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    scratch = Scratch(docs.sparkSession, "exact-copies")
    length = F.octet_length(F.coalesce("text", F.lit("")))
    open_ = docs.select(F.struct(*own).alias("row"), length.alias("bytes"), F.lit(0).cast("long").alias("in_group"))
    done, begin, size, turn = [], 0, first_bytes, 0
    while True:
        part = F.coalesce("row.text", F.lit("")).cast("binary").substr(F.lit(begin + 1), F.lit(size))
        keyed = open_.withColumn("part", part)
        groups = keyed.groupBy("bytes", "in_group", "part").agg(F.max("row.doc_id").alias("top"), F.count("*").alias("n"))
        groups = groups.where("n > 1").withColumn("new_group", F.monotonically_increasing_id())
        groups = scratch.table(groups, f"groups-{turn}")  # the numbers are fixed once written
        # the groups grow with the texts, so they are never broadcast
        split = keyed.join(groups.hint("merge"), ["bytes", "in_group", "part"], "left")
        ended = F.col("n").isNull() | (F.col("bytes") <= begin + size)
        split = split.select("row", "bytes", F.col("new_group").alias("in_group"), "top", "n", ended.alias("ended"))
        split = scratch.table(split, f"round-{turn}")
        done.append(split.where("ended").withColumn("turn", F.lit(turn)))
        open_ = split.where("not ended").select("row", "bytes", "in_group")
        begin, size, turn = begin + size, size * growth, turn + 1
        if open_.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    found = found.withColumn("on_top", F.col("n").isNotNull() & F.col("row.doc_id").eqNullSafe(F.col("top")))
    place = F.row_number().over(Window.partitionBy("turn", "in_group").orderBy(F.xxhash64("row")))
    kept = found.where("on_top").withColumn("kept", place == 1)  # over one row, but for repeated doc_ids
    other = found.where("not on_top").withColumn("kept", F.col("n").isNull())
    return kept.union(other).select(
        "row.*",
        F.when(F.col("n").isNull(), F.col("row.doc_id")).otherwise(F.col("top")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        "kept",
    )
