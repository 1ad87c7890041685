"""Text cleaning used before every string comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Upper-case with surrounding blanks removed; NULL stays NULL."""
    return F.upper(F.trim(_c(c)))


def norm_empty(c) -> Column:
    """As norm, with NULL turned into the empty string."""
    return F.upper(F.trim(F.coalesce(_c(c), F.lit(""))))


def leading_token(c) -> Column:
    """Text before the first space, slash, comma or hyphen; NULL if empty."""
    token = F.regexp_extract(_c(c), r"^[^ /,\-]*", 0)
    return F.when(token != "", token)


def literal_map(mapping: dict) -> Column:
    """A string-to-string map literal built from two array literals.

    Each array crosses to the JVM as one value, so a map of hundreds of
    entries costs three calls instead of one per key and value; Catalyst folds
    the result into a single constant. A None value is stored as the empty
    string, which ``map_get`` turns back into NULL.
    """
    keys = sorted(mapping)
    values = ["" if mapping[k] is None else str(mapping[k]) for k in keys]
    return F.map_from_arrays(
        F.lit(np.array(keys, dtype=np.str_)).cast("array<string>"),
        F.lit(np.array(values, dtype=np.str_)).cast("array<string>"),
    )


def map_get(m: Column, key: Column) -> Column:
    """Value of key in a ``literal_map``; NULL when absent or stored as None."""
    return F.nullif(F.try_element_at(m, key), F.lit(""))


def map_lookup(c, mapping: dict, default=None) -> Column:
    """Look a column up in a small literal mapping without a join.

    The mapping is compiled into a map literal, so the lookup runs inside
    whole-stage codegen and needs neither a broadcast nor a shuffle.
    """
    c = _c(c)
    if not mapping:
        return F.lit(default) if default is not None else F.lit(None).cast("string")
    hit = map_get(literal_map(mapping), c)
    return F.coalesce(hit, F.lit(default)) if default is not None else hit
