"""Column-expression helpers shared by all operators.

Everything here returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation. Rounding of ratios is done in
integer arithmetic so that halves always round up, independent of floating
point summation order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailsight.rules import Rules


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_round(num: str | Column, den: str | Column, scale: int = 0) -> Column:
    """Round ``num / den`` half up to ``scale`` decimals, for non-negative integers.

    Uses ``(2 * num * 10^scale + den) div (2 * den)`` so the result is exact.
    NULL when ``den`` is 0 or NULL.
    """
    n = col(num).cast("decimal(30,0)")
    d = col(den).cast("decimal(30,0)")
    factor = 10 ** scale
    two = F.lit(2).cast("decimal(1,0)")
    q = F.call_function("div", F.lit(2 * factor).cast("decimal(5,0)") * n + d, two * d)
    q = F.when(d > 0, q)
    return q.cast("int") if scale == 0 else (q / F.lit(float(factor))).cast("double")


def pct(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` decimals; NULL on an empty denominator."""
    return ratio_round(F.lit(100) * col(num).cast("long"), den, scale)


def round_half_up(x: str | Column, scale: int = 1) -> Column:
    """Round a double half up (away from zero) to ``scale`` decimals via decimal arithmetic."""
    return F.round(col(x).cast("decimal(38,12)"), scale).cast("double")


def avg_round(x: str | Column, scale: int = 1) -> Column:
    """Mean of a non-negative integer column, rounded half up exactly (integer arithmetic).

    NULL when the group has no non-NULL values.
    """
    c = col(x).cast("decimal(38,0)")
    return ratio_round(F.sum(c), F.count(c), scale).cast("double")


def clamp(x: Column, lo: int, hi: int) -> Column:
    """Clamp a non-NULL value; unlike ``least``/``greatest`` this keeps NULL as NULL."""
    return F.when(x.isNull(), F.lit(None)).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def band(score: str | Column, rules: Rules) -> Column:
    s = col(score)
    return (F.when(s.isNull(), F.lit(None))
            .when(s <= rules.band_low_max, F.lit("low"))
            .when(s <= rules.band_medium_max, F.lit("medium"))
            .otherwise(F.lit("high")))


def map_lookup(key: str | Column, mapping: Mapping, default=None) -> Column:
    """Look a value up in a literal mapping with a ``CASE`` chain (NULL-safe, exact match)."""
    k = col(key)
    expr = None
    for name, value in mapping.items():
        expr = (F.when(k == F.lit(name), F.lit(value)) if expr is None
                else expr.when(k == F.lit(name), F.lit(value)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def in_range(x: Column, bounds: tuple[int | None, int | None]) -> Column:
    lo, hi = bounds
    conds = []
    if lo is not None:
        conds.append(x >= lo)
    if hi is not None:
        conds.append(x <= hi)
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def url_path(url: str | Column) -> Column:
    """Path of an http(s) URL from the first '/' after the host, query and fragment kept.

    NULL for a NULL URL, a bare host, or a value that is not an http(s) URL.
    """
    extracted = F.regexp_extract(col(url), r"(?s)^https?://[^/]+(/.*)$", 1)
    return F.when(col(url).isNotNull() & (extracted != ""), extracted)


def page_path(url: str | Column) -> Column:
    """Path of the page that an http(s) URL names: without query, fragment and trailing slashes, '/' if nothing is left.

    NULL for a NULL URL or one that does not start with http:// or https:// in any case.
    """
    path = F.regexp_replace(F.regexp_extract(col(url), r"(?is)^https?://[^/?#]*([^?#]*)", 1), "/+$", "")
    return F.when(col(url).rlike("(?i)^https?://"), F.when(path == "", "/").otherwise(path))


def url_host(url: str | Column) -> Column:
    """Lower-cased host of a URL (without port or credentials); NULL when there is none."""
    h = F.regexp_extract(col(url), r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(h != "", F.lower(h))


def first_param(params: str | Column, key: str) -> Column:
    """First entry of a key/value parameter list with the given key, or NULL."""
    return F.get(F.filter(col(params), lambda p: p["key"] == F.lit(key)), 0)


def snake_label(text: str) -> str:
    """State text as a column name: lower case, each run of non-letters one underscore."""
    import re

    return re.sub(r"[^a-z]+", "_", text.lower()).strip("_")
