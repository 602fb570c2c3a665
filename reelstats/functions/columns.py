"""Column expressions shared by the analytics.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters that separate words: the characters Python's
# str.split() treats as white space, U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# One word: a maximal run of characters that are not white space.
WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"

# Ratings are half steps from 0.5 to 5.0.
MIN_RATING = 0.5
MAX_RATING = 5.0

# The first year of the release-year analytics and the width of a period.
PERIOD_ORIGIN = 2000
PERIOD_WIDTH = 5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null text counts 0."""
    return F.coalesce(F.regexp_count(col_of(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("int")


def is_blank(text: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    return word_count(text) == 0


def release_year(date: str | Column) -> Column:
    return F.year(col_of(date))


def profit_pct(budget: str | Column = "budget", revenue: str | Column = "revenue") -> Column:
    """Profit as a percentage of budget in double arithmetic; null when budget is 0 or null."""
    b = col_of(budget).cast("double")
    r = col_of(revenue).cast("double")
    return F.try_divide(F.lit(100.0) * (r - b), b)


def known_amount(c: str | Column) -> Column:
    """An amount that is present and not the 0 placeholder for unknown."""
    c = col_of(c)
    return c.isNotNull() & (c != 0)


def period_start(year: str | Column, origin: int = PERIOD_ORIGIN, width: int = PERIOD_WIDTH) -> Column:
    y = col_of(year)
    return F.lit(origin) + F.lit(width) * F.floor((y - F.lit(origin)) / F.lit(width)).cast("int")


def period_label(year: str | Column, origin: int = PERIOD_ORIGIN, width: int = PERIOD_WIDTH) -> Column:
    """Label of the period holding ``year``, such as ``2005-2009``."""
    start = period_start(year, origin, width)
    return F.concat(start.cast("string"), F.lit("-"), (start + F.lit(width - 1)).cast("string"))


def is_half_step_rating(rating: str | Column = "rating") -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0 (false for null)."""
    r = col_of(rating)
    return F.coalesce(
        (r >= MIN_RATING) & (r <= MAX_RATING) & (F.floor(r * 2) == r * 2),
        F.lit(False),
    )


def is_usable_rating(rating: str | Column = "rating", rated_at: str | Column = "rated_at",
                     ingested_at: str | Column = "ingested_at") -> Column:
    """A rating row the models may use: a half-step value made no later than it arrived."""
    return is_half_step_rating(rating) & F.coalesce(col_of(rated_at) <= col_of(ingested_at), F.lit(False))


def format_percent(value: str | Column, decimals: int = 6) -> Column:
    """A percentage as text with a fixed number of decimals (half-up) and a percent sign; null stays null."""
    v = F.round(col_of(value), decimals)
    return F.when(v.isNotNull(), F.format_string(f"%.{decimals}f%%", v))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def nulls_lowest(c: str | Column) -> Column:
    """A sort key on which null sorts below every value, for struct orderings."""
    c = col_of(c)
    return F.struct(c.isNotNull().alias("present"), F.coalesce(c, F.lit(0.0)).alias("value"))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86_400)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
