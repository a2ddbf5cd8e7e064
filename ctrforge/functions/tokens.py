"""Column expressions that parse impression log lines and their feature tokens.

A log line is ``label TAB time TAB token TAB token ...`` and a token is
``category&value:number``.  Everything here is a built-in Spark expression
(string functions and higher-order array functions), so parsing runs in the
JVM next to the scan instead of in Python.

Token rules, applied in this order:

1. Trailing tabs after the last token are ignored; an empty body is one empty token.
2. Tokens containing ``$`` (cross features) are dropped.
3. The name is the text before the first ``:``; trailing ``&`` are stripped from it.
4. A name without ``&`` gives the category itself and the value ``AIOOBE``.
   Otherwise the category is the text before the first ``&`` and the value the
   text up to the next ``&`` (possibly empty).
5. The number is the text between the first ``:`` and the next ``:``.
6. A token made only of ``:`` or whose name is only ``&`` cannot be parsed.
7. In mixed mode a category containing ``ctr`` that has a value is numeric: its
   key is the category alone and it carries its number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categories kept by default, compared exactly (case, spaces and Unicode count).
DEFAULT_ALLOWED = ("os", "nets")
# A category containing this marker keeps its number in mixed mode.
NUMERIC_MARKER = "ctr"
# Value given to a feature whose name has no value part.
NO_VALUE = "AIOOBE"

# Strict event-time layout, yyyy-MM-dd_HH:mm:ss, ASCII digits only.
_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})_(\d{2}):(\d{2}):(\d{2})$"


def split_line(line: Column) -> Column:
    """Split a log line at its first two tabs: ``[label, time, body]``."""
    return F.split(line, "\t", 3)


def label_from_text(text: Column) -> Column:
    """1 for exactly ``'1'``, 0 for exactly ``'0'``, else NULL; nothing is trimmed."""
    return F.when(text == "1", F.lit(1)).when(text == "0", F.lit(0)).cast("int")


def strict_timestamp(text: Column) -> Column:
    """Read ``yyyy-MM-dd_HH:mm:ss`` strictly as TIMESTAMP_NTZ, NULL if invalid.

    Independent of the session time zone: the layout is checked by one pattern,
    fields are cut at fixed positions and the calendar check is done by
    ``try_make_timestamp_ntz``.
    """

    def field(pos: int, length: int) -> Column:
        return F.substr(text, F.lit(pos), F.lit(length)).try_cast("int")

    sec = field(18, 2)
    made = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), sec.cast("decimal(8,6)")
    )
    return F.when(text.rlike(_TIME_PATTERN) & (sec < 60), made).cast("timestamp_ntz")


def strip_trailing_tabs(body: Column) -> Column:
    return F.rtrim(body, F.lit("\t"))


def body_tokens(body: Column) -> Column:
    """Tokens of a body: split on tabs, trailing empty tokens ignored."""
    return F.split(strip_trailing_tabs(body), "\t")


# A kept token made only of ':' or whose name is only '&' (rule 6).
_BAD_TOKEN = r"(^|\t)(:+|&+(:[^\t$]*)?)(?=\t|$)"


def has_bad_token(body: Column) -> Column:
    """The body (trailing tabs ignored) holds a token that cannot be parsed.

    Such a token starts with ``:`` or ``&``; a literal search for that rules
    out almost every row before the pattern runs.
    """
    lead = F.concat(F.lit("\t"), body)
    suspect = lead.contains("\t:") | lead.contains("\t&")
    return F.when(suspect, strip_trailing_tabs(body).rlike(_BAD_TOKEN)).otherwise(F.lit(False))


# A token without '$' that has no ':', or nothing between the first ':' and the next one.
_WITHOUT_NUMBER = r"[^:$\t]*+(?::(?::[^$\t]*+)?)?(?=\t|\z)"
# The tokens before it are passed over as a whole, so each is looked at once.
_MISSING_NUMBER = rf"\A(?:(?!{_WITHOUT_NUMBER})[^\t]*+\t)*+{_WITHOUT_NUMBER}"


def has_missing_number(body: Column) -> Column:
    """Some token without ``$`` lacks a non-empty number (empty tokens included)."""
    return strip_trailing_tabs(body).rlike(_MISSING_NUMBER)


def token_name(token: Column) -> Column:
    return F.substring_index(token, ":", 1)


def token_category(token: Column) -> Column:
    """Text before the first ``&`` of the name (trailing ``&`` do not change it)."""
    return F.substring_index(token_name(token), "&", 1)


def token_keyed(token: Column) -> Column:
    """The name keeps an ``&`` after trailing ``&`` are stripped, so it has a value part."""
    return F.instr(F.rtrim(token_name(token), F.lit("&")), "&") > 0


def token_value(token: Column) -> Column:
    """Text between the first and second ``&`` of the name, or ``AIOOBE`` without a value part."""
    second = F.substring_index(F.substring_index(token_name(token), "&", 2), "&", -1)
    return F.when(token_keyed(token), second).otherwise(F.lit(NO_VALUE))


def token_number(token: Column) -> Column:
    """Text between the first ``:`` and the next one; NULL without ``:``."""
    return F.when(
        F.instr(token, ":") > 0, F.substring_index(F.substring_index(token, ":", 2), ":", -1)
    )


def token_parts(token: Column) -> Column:
    """Struct of a token's parts, for audits."""
    return F.struct(
        token.alias("token"),
        token_category(token).alias("category"),
        token_value(token).alias("value"),
        token_number(token).alias("number"),
    )


def parsed_tokens(body: Column) -> Column:
    """Array of token part structs for every token of the body, ``$`` tokens included."""
    return F.transform(body_tokens(body), token_parts)


def _allowed(category: Column, allowed: Sequence[str]) -> Column:
    return F.array_contains(F.array(*[F.lit(a) for a in allowed]), category)


def _has_category(token: Column, allowed: Sequence[str]) -> Column:
    """The token's category is one of ``allowed``: it is the name, or the name then ``&`` or ``:``."""
    hit = None
    for name in allowed:
        one = (token == name) | token.startswith(name + "&") | token.startswith(name + ":")
        hit = one if hit is None else (hit | one)
    return hit if hit is not None else F.lit(False)


def allowed_tokens(body: Column, allowed: Sequence[str] | None = DEFAULT_ALLOWED) -> Column:
    """Tokens without ``$`` whose category is allow-listed (None: any), in order.

    Prefix tests only (no per-token substring work), so the common case of a
    token that is not allow-listed costs a few byte comparisons.
    """
    if allowed is None:
        return F.filter(body_tokens(body), lambda t: ~t.contains("$"))
    return F.filter(
        body_tokens(body), lambda t: _has_category(t, allowed) & ~t.contains("$")
    )


def categorical_features(body: Column, allowed: Sequence[str] = DEFAULT_ALLOWED) -> Column:
    """Allow-listed ``category=value`` strings in token order, repeats kept."""
    return F.transform(
        allowed_tokens(body, allowed),
        lambda t: F.concat(token_category(t), F.lit("="), token_value(t)),
    )


def is_numeric(token: Column, marker: str = NUMERIC_MARKER) -> Column:
    return token_keyed(token) & token_category(token).contains(marker)


def token_outcomes(body: Column, numbers: bool = True) -> Column:
    """``struct(category, value)`` of every token without ``$``; with ``numbers``, numeric ones give their number as text."""
    def outcome(t: Column) -> Column:
        number = (token_number(t).try_cast("double") + F.lit(0.0)).cast("string")
        value = F.when(is_numeric(t), number).otherwise(token_value(t)) if numbers else token_value(t)
        return F.struct(token_category(t).alias("category"), value.alias("value"))

    return F.transform(allowed_tokens(body, None), outcome)


def mixed_features(
    body: Column, allowed: Sequence[str] | None = DEFAULT_ALLOWED, marker: str = NUMERIC_MARKER
) -> Column:
    """Allow-listed ``struct(feature, value)`` in token order.

    Numeric features are keyed by category and carry their number (NULL when it
    is not a number); the others are ``category=value`` with value 1.0.
    """
    return F.transform(
        allowed_tokens(body, allowed),
        lambda t: F.when(
            is_numeric(t, marker),
            F.struct(
                token_category(t).alias("feature"),
                token_number(t).try_cast("double").alias("value"),
            ),
        ).otherwise(
            F.struct(
                F.concat(token_category(t), F.lit("="), token_value(t)).alias("feature"),
                F.lit(1.0).alias("value"),
            )
        ),
    )


def has_bad_number(features: Column) -> Column:
    return F.exists(features, lambda f: f["value"].isNull())
