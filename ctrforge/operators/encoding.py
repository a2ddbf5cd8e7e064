"""Translate between feature arrays and sparse ``(indices, values)`` with a vocabulary.

Encoding looks features up where the rows are, so rows are not shuffled.  For a
vocabulary too large for that, and for decoding, entries are exploded, joined to
the vocabulary and regrouped by row; adaptive execution then splits features that
many rows hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.functions.stats import double_text

# Features of a vocabulary that every task can hold.
MOST_LOOKED_UP = 200_000


def _exploded(rows: DataFrame, entries: Column, others: list[str]) -> DataFrame:
    """``_row, _others, _pos, _entry``; a row's other columns travel with its first entry.

    Row numbers are taken once, before entries are exploded.  Rows come straight
    from files, so a retried task numbers them as before.
    """
    numbered = rows.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_others"), entries.alias("_entries")
    )
    out = numbered.select("_row", "_others", F.posexplode_outer("_entries").alias("_pos", "_entry"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return out.withColumn("_others", F.when(first, F.col("_others")))


def _regrouped(entries: DataFrame, found: Column, *fields: Column) -> DataFrame:
    """One row per ``_row`` with its ``found`` entries as a sorted array of ``fields``."""
    return entries.groupBy("_row").agg(
        F.first("_others", ignorenulls=True).alias("_others"),
        F.array_sort(F.collect_list(F.when(found, F.struct(*fields)))).alias("_e"),
    )


def encode(rows: DataFrame, vocab: DataFrame, features: str = "features") -> DataFrame:
    """Replace ``features`` by ``indices`` (ascending distinct ids) and ``values``.

    String features get value 1.0; struct features ``(feature, value)`` carry
    their value, the first occurrence winning.  Unknown features are dropped
    but the row is kept.
    """
    structs = rows.schema[features].dataType.elementType.simpleString().startswith("struct")
    others = [c for c in rows.columns if c != features]
    known = vocab.where(F.col("feature").isNotNull()).select("feature", F.col("feature_id").cast("int").alias("id"))
    table = known.limit(MOST_LOOKED_UP + 1).toArrow().combine_chunks()
    if len(table) > MOST_LOOKED_UP:
        return _encode_by_join(rows, known, features, others, structs)
    found = _lookup(rows.sparkSession.sparkContext.broadcast(table), structs)(F.col(features))
    return rows.select(*others, found.alias("_e")).select(*others, "_e.indices", "_e.values")


def _lookup(vocabulary, structs: bool):
    """Function from a features column to its ``indices`` and ``values``."""

    @F.arrow_udf("struct<indices:array<int>,values:array<double>>")
    def looked_up(features: pa.Array) -> pa.Array:
        known, flat = vocabulary.value, features.flatten()
        names, values = flat.flatten() if structs else (flat, pa.array(np.ones(len(flat))))
        sizes = pa.compute.fill_null(pa.compute.list_value_length(features), 0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(features)), sizes)
        place = pa.compute.index_in(names, value_set=pa.compute.cast(known["feature"], names.type))
        entry = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        ids = known["id"].to_numpy()[place.drop_null().to_numpy(zero_copy_only=False)]
        order = np.lexsort((ids, row[entry]))  # stable: of equal ids the first occurrence leads
        entry, ids = entry[order], ids[order]
        first = np.flatnonzero((np.diff(row[entry], prepend=-1) != 0) | (np.diff(ids, prepend=-1) != 0))
        entry, ids = entry[first], ids[first]
        ends = np.searchsorted(row[entry], np.arange(len(features) + 1)).astype(np.int32)
        columns = [pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(ends, values.take(pa.array(entry)))]
        return pa.StructArray.from_arrays(columns, ["indices", "values"])

    return looked_up


def _encode_by_join(rows: DataFrame, known: DataFrame, features: str, others: list[str], structs: bool) -> DataFrame:
    entries = _exploded(rows, F.col(features), others).select(
        "_row", "_others", "_pos",
        F.col("_entry.feature" if structs else "_entry").alias("feature"),
        (F.col("_entry.value") if structs else F.lit(1.0)).alias("value"),
    )
    grouped = _regrouped(
        entries.join(known, "feature", "left"), F.col("id").isNotNull(), F.col("id"), F.col("_pos"), F.col("value")
    )
    firsts = F.filter("_e", lambda e, i: (i == 0) | (F.get(F.col("_e"), i - 1)["id"] != e["id"]))
    return grouped.withColumn("_e", firsts).select(
        "_others.*",
        F.transform("_e", lambda e: e["id"]).alias("indices"),
        F.transform("_e", lambda e: e["value"]).alias("values"),
    )


def decode(rows: DataFrame, vocab: DataFrame, ids: str = "ids", values: str = "vals") -> DataFrame:
    """Replace ``ids`` and ``values`` by ``features``, their vocabulary names in id order, and ``values``.

    An id that the vocabulary lacks fails the job.
    """
    pairs = F.arrays_zip(F.col(ids).alias("id"), F.col(values).alias("value"))
    entries = _exploded(rows, pairs, [c for c in rows.columns if c not in (ids, values)]).select(
        "_row", "_others", "_pos", F.col("_entry.id").alias("id"), F.col("_entry.value").alias("value")
    )
    named = entries.join(vocab.select(F.col("feature_id").cast("int").alias("id"), "feature"), "id", "left")
    unknown = F.raise_error(F.concat(F.lit("the vocabulary lacks id "), F.col("id").cast("string"))).cast("string")
    name = F.when(F.col("id").isNotNull() & F.col("feature").isNull(), unknown).otherwise(F.col("feature")).alias("feature")
    grouped = _regrouped(named, F.col("id").isNotNull(), F.col("id"), F.col("_pos"), name, F.col("value"))
    return grouped.select(
        "_others.*",
        F.transform("_e", lambda e: e["feature"]).alias("features"),
        F.transform("_e", lambda e: e["value"]).alias("values"),
    )


def libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """``label id:value ...``; a row without entries is the label and one space."""
    entries = F.zip_with(indices, values, lambda i, v: F.concat(i.cast("string"), F.lit(":"), double_text(v)))
    return F.concat(label.cast("string"), F.lit(" "), F.array_join(entries, " "))
