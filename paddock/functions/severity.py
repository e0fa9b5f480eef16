"""Severity resolution and ranking for code-scan findings.

A finding's severity is its ``properties.severity`` when that is set, otherwise its
``level``, upper-cased without trimming. Only four values carry a rank; everything else
(the standard SARIF levels ``error``, ``warning`` and ``note`` included) never fails the gate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity ranks of the gate, lowest first.
SEVERITY_RANKS = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}
DEFAULT_THRESHOLD = "HIGH"


def threshold_rank(threshold: str | None, ranks: Mapping[str, int] = SEVERITY_RANKS) -> int:
    """Rank of a threshold name, case-insensitive; a missing or unknown name means HIGH."""
    name = (threshold or "").upper()
    return ranks.get(name, ranks[DEFAULT_THRESHOLD])


def rank_of(severity: Column, ranks: Mapping[str, int] = SEVERITY_RANKS) -> Column:
    """The rank of a resolved severity, or null when it has none."""
    expr = None
    for name, rank in ranks.items():
        expr = (F.when if expr is None else expr.when)(severity == F.lit(name), F.lit(rank))
    return expr


def resolve(prop_severity: Column, level: Column) -> Column:
    """Severity from text fields: a non-empty property wins, then a non-empty level, else ''."""
    return F.upper(
        F.coalesce(F.nullif(prop_severity, F.lit("")), F.nullif(level, F.lit("")), F.lit(""))
    )


def _set_text(v: Column) -> Column:
    """Text of a JSON value that counts as set, else null.

    Unset means missing, null, an empty string, the number zero, false, or an empty
    array or object. Numbers are given as their digits (3 gives '3').
    """
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    unset = (
        v.isNull()
        | (kind == F.lit("VOID"))
        | ((kind == F.lit("STRING")) & (text == F.lit("")))
        | ((kind == F.lit("BOOLEAN")) & (text == F.lit("false")))
        | (kind.startswith("ARRAY") & (F.to_json(v) == F.lit("[]")))
        | (kind.startswith("OBJECT") & (F.to_json(v) == F.lit("{}")))
        | (
            ~kind.isin("STRING", "BOOLEAN", "VOID")
            & ~kind.startswith("ARRAY")
            & ~kind.startswith("OBJECT")
            & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
        )
    )
    shown = F.when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.to_json(v)).otherwise(text)
    return F.when(~unset, shown)


def resolve_json(result: Column) -> Column:
    """Severity of one result held as a parsed JSON value (VARIANT).

    ``properties.severity`` is used when it is set, else ``level`` when set, else ''.
    A non-string property such as the number 3 gives '3', which has no rank.
    """
    prop = F.try_variant_get(result, "$.properties.severity", "variant")
    level = F.try_variant_get(result, "$.level", "variant")
    return F.upper(F.coalesce(_set_text(prop), _set_text(level), F.lit("")))
