"""Parsing of numeric text lines into feature arrays, with invalid lines flagged.

Accepted forms:

* dense vector ``[x1,...,xk]`` with k at least 1;
* sparse vector ``(k,[i1,...],[v1,...])`` with distinct indices below k, densified;
* labelled point ``(label,vector)`` or ``label,f1 f2 ...``.

A number is a decimal literal with optional sign, digits before or after an
optional point and an optional exponent, with optional surrounding spaces.
NaN, infinities and anything else make the line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal literal with optional surrounding spaces.
NUMBER = r" *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *"
# Longest sparse vector that is written out in full; a longer one is invalid.
MOST_FEATURES = 1_000_000
_INT = r" *\d+(?:\.0*)? *"
DENSE_VECTOR = rf"\[{NUMBER}(?:,{NUMBER})*\]"
SPARSE_VECTOR = rf"\({_INT},\[(?:{_INT}(?:,{_INT})*)?\],\[(?:{NUMBER}(?:,{NUMBER})*)?\]\)"
_NUMBER_ONLY = rf"\A{NUMBER}\z"


def _to_double(text: Column) -> Column:
    return F.trim(text).cast("double")


def _split_list(inner: Column) -> Column:
    return F.when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(F.split(inner, ",", -1))


def _dense(value: Column) -> Column:
    inner = F.regexp_extract(value, r"\A\[(.*)\]\z", 1)
    return F.transform(F.split(inner, ",", -1), _to_double)


def _sparse(value: Column) -> Column:
    size = F.regexp_extract(value, r"\A\(([^,]*),", 1)
    idx_text = F.regexp_extract(value, r"\A\([^,]*,\[([^\]]*)\]", 1)
    val_text = F.regexp_extract(value, r"\],\[([^\]]*)\]\)\z", 1)
    # What does not fit an integer becomes NULL, which makes the line invalid below.
    k = _to_double(size).try_cast("int")
    idx = F.transform(_split_list(idx_text), lambda x: _to_double(x).try_cast("int"))
    vals = F.transform(_split_list(val_text), _to_double)
    ok = (
        k.between(1, MOST_FEATURES)
        & (F.size(idx) == F.size(vals))
        & (F.size(F.array_distinct(idx)) == F.size(idx))
        & F.forall(idx, lambda i: i < k)
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.least(k, F.lit(MOST_FEATURES)) - 1),
        lambda i: F.coalesce(
            F.when(F.array_position(idx, i) > 0, F.element_at(vals, F.array_position(idx, i).cast("int"))),
            F.lit(0.0),
        ),
    )
    return F.when(ok, dense)


def _finite(features: Column) -> Column:
    # A literal such as 1e400 overflows to infinity, which is not a valid number.
    return F.when(F.forall(features, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), features)


def parse_vector(value: Column) -> Column:
    """Features of a dense or sparse vector text; NULL when the text is not one."""
    return _finite(
        F.when(value.rlike(rf"\A{DENSE_VECTOR}\z"), _dense(value))
        .when(value.rlike(rf"\A{SPARSE_VECTOR}\z"), _sparse(value))
    )


def parse_labeled_point(value: Column) -> Column:
    """STRUCT<label DOUBLE, features ARRAY<DOUBLE>> of a labelled point text, or NULL.

    ``(label,vector)`` takes a vector as in :func:`parse_vector`; ``label,f1 f2``
    takes the text before the first comma as the label and the trimmed rest, split on
    single spaces, as the features.  No second part, or a further comma, is invalid.
    """
    paren_label = F.regexp_extract(value, rf"\A\(({NUMBER}),", 1)
    paren_vector = F.regexp_extract(value, rf"\A\({NUMBER},(.*)\)\z", 1)
    paren_ok = value.rlike(rf"\A\({NUMBER},(?:{DENSE_VECTOR}|{SPARSE_VECTOR})\)\z")
    paren = F.struct(_to_double(paren_label).alias("label"), parse_vector(paren_vector).alias("features"))

    comma = F.instr(value, ",")
    head = F.substring(value, F.lit(1), comma - 1)
    rest = F.trim(F.substring(value, comma + 1, F.length(value)))
    pieces = F.split(rest, " ", -1)
    plain_ok = (
        (comma > 0)
        & ~F.substring(value, comma + 1, F.length(value)).contains(",")
        & head.rlike(_NUMBER_ONLY)
        & F.forall(pieces, lambda p: p.rlike(_NUMBER_ONLY))
    )
    plain = F.struct(_to_double(head).alias("label"), _finite(F.transform(pieces, _to_double)).alias("features"))

    parsed = F.when(value.startswith("(") & paren_ok, paren).when(~value.startswith("(") & plain_ok, plain)
    # A sparse vector that breaks its own rules leaves features NULL: the line is invalid.
    finite_label = ~F.isnan(parsed.label) & (F.abs(parsed.label) < F.lit(float("inf")))
    return F.when(parsed.features.isNotNull() & finite_label, parsed)
