"""Name rules that turn raw vocabulary ids into graph labels and edge types.

Both rules run as JVM-side column expressions (``split``/``transform``/``regexp_replace``),
so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the label and bulk edge-type rules: ASCII letters and digits.
_NON_ALNUM = "[^A-Za-z0-9]+"
# Characters kept by the online edge-type rule: ASCII letters, digits and underscore.
_NON_ALNUM_UNDERSCORE = "[^A-Za-z0-9_]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_label(c: Column | str) -> Column:
    """UpperCamelCase label of a domain id.

    Splits at every run of characters other than ASCII letters and digits, upper-cases the
    first character of each piece, keeps the rest unchanged and concatenates. NULL or an
    id without letters and digits gives ''. ``initcap`` is not used: it would lower-case
    the rest of each word ('mixedCASE' must give 'MixedCASE').
    """
    pieces = F.split(F.coalesce(_as_col(c), F.lit("")), _NON_ALNUM)
    return F.array_join(
        F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        "",
    )


def reltype(c: Column | str, dialect: str = "bulk") -> Column:
    """UPPER_SNAKE_CASE edge type of a relationship id.

    ``bulk``: every run of characters other than ASCII letters and digits (underscore
    included) becomes one '_', '_' is trimmed at both ends, then upper-cased.
    ``online``: every run of characters other than ASCII letters, digits and '_' becomes
    one '_', nothing is trimmed, then upper-cased. NULL or '' gives '' in both.
    """
    s = F.coalesce(_as_col(c), F.lit(""))
    if dialect == "bulk":
        return F.upper(F.btrim(F.regexp_replace(s, _NON_ALNUM, "_"), F.lit("_")))
    if dialect == "online":
        return F.upper(F.regexp_replace(s, _NON_ALNUM_UNDERSCORE, "_"))
    raise ValueError(f"unknown edge-type dialect {dialect!r}; use 'bulk' or 'online'")
