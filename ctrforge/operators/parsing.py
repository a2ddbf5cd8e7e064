"""Parse log lines into labelled impressions and feature arrays.

All steps are narrow projections (no shuffle) built from the expressions in
``ctrforge.functions.tokens``, so they fuse with the Parquet scan and with
whatever aggregation follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.functions import tokens as T

ERROR_SHORT_LINE = "short_line"
ERROR_BAD_LABEL = "bad_label"
ERROR_BAD_TOKEN = "bad_token"
ERROR_MISSING_NUMBER = "missing_number"
ERROR_BAD_NUMBER = "bad_number"


def parse_impressions(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``label``, ``ts``, ``body`` and ``error`` to a table of log lines.

    The line is split at its first two tabs.  Fewer than two tabs is
    ``short_line``; a label other than exactly ``0`` or ``1`` is ``bad_label``.
    A bad time is not an error: ``ts`` is NULL.  Error rows get NULL label, ts
    and body, so callers can route them to quarantine with their line.
    """
    parts = F.col("_parts")
    short = F.size(parts) < 3
    label = T.label_from_text(F.get(parts, 0))
    error = F.when(short, F.lit(ERROR_SHORT_LINE)).when(label.isNull(), F.lit(ERROR_BAD_LABEL))
    ok = error.isNull()
    # Generated columns are computed once for each row; projected ones again for every use.
    split = logs.select("*", F.explode(F.array(T.split_line(F.col(line_col)))).alias("_parts"))
    return split.select(
        *logs.columns,
        F.when(ok, label).alias("label"),
        F.when(ok, T.strict_timestamp(F.get(parts, 1))).alias("ts"),
        F.when(ok, F.get(parts, 2)).alias("body"),
        error.alias("error"),
    )


def good_impressions(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows of :func:`parse_impressions` without error."""
    return parse_impressions(logs, line_col).where(F.col("error").isNull())


def extract_categorical(
    parsed: DataFrame, allowed: Sequence[str] = T.DEFAULT_ALLOWED, keep_bad: bool = False
) -> DataFrame:
    """Add ``features``: allow-listed ``category=value`` strings, numbers ignored.

    Rows holding a token that cannot be parsed are left out (``keep_bad=True``
    keeps them with a ``bad_token`` flag instead).
    """
    body = F.col("body")
    if keep_bad:
        return parsed.select(
            "*",
            T.has_bad_token(body).alias("bad_token"),
            T.categorical_features(body, allowed).alias("features"),
        )
    return parsed.where(~T.has_bad_token(body)).withColumn(
        "features", T.categorical_features(body, allowed)
    )


def extract_mixed(
    parsed: DataFrame,
    allowed: Sequence[str] | None = T.DEFAULT_ALLOWED,
    marker: str = T.NUMERIC_MARKER,
) -> DataFrame:
    """Add ``features`` (array of ``struct(feature, value)``) and ``error``.

    Every token left after the ``$`` filter must carry a number, otherwise the
    row is ``missing_number``; an allow-listed numeric feature whose number is
    not a double is ``bad_number``.  Error rows keep NULL features.  A row
    whose ``error`` is already set keeps that error.
    """
    body = F.col("body")
    prior = F.col("error") if "error" in parsed.columns else F.lit(None).cast("string")
    cols = [c for c in parsed.columns if c != "error"]

    def outcome(found: Column) -> Column:
        error = (
            F.when(prior.isNotNull(), prior)
            .when(T.has_bad_token(body), F.lit(ERROR_BAD_TOKEN))
            .when(T.has_missing_number(body), F.lit(ERROR_MISSING_NUMBER))
            .when(T.has_bad_number(found), F.lit(ERROR_BAD_NUMBER))
        )
        return F.struct(found.alias("_feats"), error.alias("_error"))

    # Generated columns are computed once for each row; projected ones again for every filter on them.
    outcomes = F.transform(F.array(T.mixed_features(body, allowed, marker)), outcome)
    return parsed.select(*cols, F.inline(outcomes)).select(
        *cols, F.when(F.col("_error").isNull(), F.col("_feats")).alias("features"), F.col("_error").alias("error"))


def token_breakdown(parsed: DataFrame, allowed: Sequence[str] = T.DEFAULT_ALLOWED) -> DataFrame:
    """One row per token of each body, with its parts and its categorical feature."""
    exploded = parsed.select(
        "log_id", "dt", F.posexplode(T.parsed_tokens(F.col("body"))).alias("pos", "p")
    )
    p = F.col("p")
    has_dollar = p["token"].contains("$")
    is_allowed = F.array_contains(F.array(*[F.lit(a) for a in allowed]), p["category"])
    return exploded.select(
        "log_id",
        "dt",
        (F.col("pos") + 1).cast("int").alias("position"),
        p["token"].alias("token"),
        p["category"].alias("category"),
        p["value"].alias("value"),
        F.when(p["number"] != "", p["number"]).alias("number"),
        has_dollar.alias("has_dollar"),
        is_allowed.alias("allowed"),
        F.when(~has_dollar & is_allowed, F.concat(p["category"], F.lit("="), p["value"])).alias(
            "categorical_feature"
        ),
    )


def first_value(features, prefix: str):
    """Value of the first ``prefix=`` feature of a string feature array, NULL if absent."""
    hit = F.get(F.filter(features, lambda f: f.startswith(prefix + "=")), 0)
    return F.substr(hit, F.lit(len(prefix) + 2))
