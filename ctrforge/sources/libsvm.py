"""LibSVM text: ``label id:value id:value ...`` with 1-based, strictly ascending ids.

Lines are validated with built-in expressions; rejected lines keep a reason so
they can be quarantined instead of failing the job.  Read rows keep ``indices``
(0-based) and ``values`` arrays and a fixed ``size``; entries with value 0 are
left out, as the format's reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``label``, ``ids``, ``vals`` and ``reject`` (NULL when the line is readable).

    Trailing spaces are ignored; ``+1`` reads as 1.  Reasons: ``bad_label``,
    ``bad_id`` (not an integer >= 1), ``bad_value``, ``not_ascending``.
    """
    tokens = F.split(F.rtrim(F.col(line), F.lit(" ")), " ")
    label = F.get(tokens, 0).try_cast("double")
    pairs = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    ids = F.transform(
        pairs, lambda p: F.when(F.instr(p, ":") > 0, F.substring_index(p, ":", 1)).try_cast("int")
    )
    vals = F.transform(
        pairs, lambda p: F.when(F.instr(p, ":") > 0, F.substr(p, F.instr(p, ":") + 1)).try_cast("double")
    )
    staged = df.select("*", label.alias("label"), ids.alias("ids"), vals.alias("vals"))
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size("ids") - 1, F.lit(1))),
        lambda i: (F.size("ids") < 2) | (F.get(F.col("ids"), i) > F.get(F.col("ids"), i - 1)),
    )
    reject = (
        F.when(F.col("label").isNull() | F.isnan("label"), F.lit("bad_label"))
        .when(F.exists("ids", lambda i: i.isNull() | (i < 1)), F.lit("bad_id"))
        .when(F.exists("vals", lambda v: v.isNull()), F.lit("bad_value"))
        .when(~ascending, F.lit("not_ascending"))
    )
    return staged.withColumn("reject", reject)


def max_id(ids: Column) -> Column:
    return F.coalesce(F.array_max(ids), F.lit(0))


def to_sparse(parsed: DataFrame, num_features: int) -> DataFrame:
    """Readable rows within ``num_features`` as ``label, indices, values, size``.

    Rows with an id above the width are rejected with ``id_out_of_range``.
    """
    out = parsed.withColumn(
        "reject",
        F.when(F.col("reject").isNotNull(), F.col("reject")).when(
            max_id(F.col("ids")) > F.lit(num_features), F.lit("id_out_of_range")
        ),
    )
    entries = F.filter(F.arrays_zip(F.col("ids").alias("i"), F.col("vals").alias("v")), lambda e: e["v"] != 0)
    return out.select(
        "*",
        F.transform(entries, lambda e: (e["i"] - 1).cast("int")).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
        F.lit(num_features).cast("int").alias("size"),
    )


def dense_array(indices: Column, values: Column, size: int) -> Column:
    """Dense array of ``size`` doubles from 0-based ascending sparse entries, zeros elsewhere."""
    gaps = F.transform(indices, lambda i, k: i - F.coalesce(F.get(indices, k - 1), F.lit(-1)) - 1)
    filled = F.zip_with(gaps, values, lambda gap, v: F.concat(F.array_repeat(F.lit(0.0), gap), F.array(v)))
    rest = F.lit(size - 1) - F.coalesce(F.get(indices, F.size(indices) - 1), F.lit(-1))
    return F.flatten(F.concat(filled, F.array(F.array_repeat(F.lit(0.0), rest))))
