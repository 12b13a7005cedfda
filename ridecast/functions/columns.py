"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.schema import MAPE_EPSILON

# Any Unicode white space or separator (tabs, no-break spaces, ...).
_SPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip surrounding white space of any kind, Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def squeeze_spaces(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one plain space."""
    return F.regexp_replace(trim_spaces(c), rf"{_SPACE_CLASS}+", " ")


def parse_feed_date(c: str | Column) -> Column:
    """Text date of the feed to DATE, or null when it is not a real date.

    Accepts ``yyyy-MM-dd`` and ``yyyy/MM/dd`` after trimming surrounding
    white space; impossible dates such as 2011-02-30 give null. Well-formed
    text (the bulk of the feed) skips the trimming regex.
    """
    raw = _col(c)
    shape = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"
    text = F.when(raw.rlike(shape), raw).otherwise(trim_spaces(raw))
    return (F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                   F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy/MM/dd")))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def code_label(c: str | Column, labels: Mapping[int, str]) -> Column:
    """Look a code up in a small fixed label table; unknown or null gives null."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def label_code(c: str | Column, labels: Mapping[int, str]) -> Column:
    """Reverse of :func:`code_label`: exact label to its integer code."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(label), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def day_type(weekday: str | Column, weekend_days: Iterable[int]) -> Column:
    """'Weekend' if the weekday code is in ``weekend_days``, else 'Weekday'."""
    w = _col(weekday)
    return (F.when(w.isin(list(weekend_days)), F.lit("Weekend"))
            .when(w.isNotNull(), F.lit("Weekday")))


def daylight_period(hour: str | Column) -> Column:
    """1 morning [5,12), 2 afternoon [12,17), 3 evening [17,21), else 4."""
    h = _col(hour)
    return (F.when((h >= 5) & (h < 12), 1)
            .when((h >= 12) & (h < 17), 2)
            .when((h >= 17) & (h < 21), 3)
            .otherwise(4))


def hour_from_cyclic(sin_col: str | Column, cos_col: str | Column) -> Column:
    """Recover the hour of day from its period-24 sine and cosine.

    Rounded to 9 decimals so that round-trip error (13 -> 12.9999...) does
    not move an hour across a period boundary.
    """
    angle = F.atan2(_col(sin_col), _col(cos_col))
    return F.round(F.pmod(angle * 24.0 / (2.0 * math.pi), F.lit(24.0)), 9)


def daylight_label(hour: str | Column) -> Column:
    """Daylight period names for a (possibly fractional) hour of day."""
    h = _col(hour)
    return (F.when((h >= 5) & (h < 12), "morning")
            .when((h >= 12) & (h < 17), "afternoon")
            .when((h >= 17) & (h < 21), "evening")
            .otherwise("night"))


def in_hours_flag(hour: str | Column, hours: Iterable[int]) -> Column:
    """1 if the hour is one of ``hours``, else 0 (null hour gives 0)."""
    return F.when(_col(hour).isin(list(hours)), 1).otherwise(0)


def cyclic_pair(c: str | Column, period: float) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*x/period for the integer value x."""
    x = _col(c).cast("int").cast("double")
    angle = x * (2.0 * math.pi / float(period))
    return F.sin(angle), F.cos(angle)


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x); null when x is null or x <= -1."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def sqrt_or_null(c: str | Column) -> Column:
    """Square root; null when x is null or negative."""
    x = _col(c)
    return F.when(x >= 0, F.sqrt(x))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairwise-complete rows.

    Null with fewer than two such rows or when either side has zero
    variance (where ``corr`` would divide by zero).
    """
    xs, ys = _col(x), _col(y)
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    sxy = F.regr_sxy(ys, xs)
    return F.when((sxx > 0) & (syy > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))


def self_corr(x: str | Column) -> Column:
    """Correlation of a column with itself: 1, or null when it is constant."""
    return F.when(F.var_pop(_col(x)) > 0, F.lit(1.0))


def sample_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    Null with fewer than three values, 0 for a constant column.
    """
    x = _col(c)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(x) == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def abs_error(actual: str | Column, predicted: str | Column) -> Column:
    return F.abs(_col(actual) - _col(predicted))


def pct_error(actual: str | Column, predicted: str | Column) -> Column:
    """|a - p| / max(|a|, eps): the per-row term of MAPE, as a fraction."""
    a = _col(actual)
    return abs_error(a, predicted) / F.greatest(F.abs(a), F.lit(MAPE_EPSILON))
