"""Column helpers shared by the operators.

All are built from Spark SQL functions, so they compile into whole-stage
generated code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSIONS = ["FP1", "FP2", "FP3", "Q", "R"]  # session codes the feed may carry


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_driver(c="driver") -> Column:
    """Driver code as typed by hand -> trimmed and upper case."""
    return F.upper(F.trim(col_(c)))


def norm_team(c="team") -> Column:
    """Team name as typed by hand -> trimmed and lower case."""
    return F.lower(F.trim(col_(c)))


def norm_text(c) -> Column:
    """Lower case, runs of white space made one space, then trimmed."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"\s+", " "))


def usable_seconds(c="quali_s") -> Column:
    """A typed-in time in seconds: NaN, zero and negative mean 'no time'."""
    c = col_(c)
    return F.when(F.isnan(c) | (c <= 0), F.lit(None).cast("double")).otherwise(c)


def ms_to_s(c) -> Column:
    """Milliseconds -> fractional seconds."""
    return col_(c) / F.lit(1000.0)


def interval_seconds(c) -> Column:
    """A day-time interval (e.g. a lap time from a timing client) -> exact
    fractional seconds. Intervals cannot be cast to double directly, and a
    cast to long would drop the milliseconds; the decimal cast keeps them."""
    return col_(c).cast("decimal(18,6)").cast("double")


def interval_to_ms(c) -> Column:
    """A day-time interval -> whole milliseconds, the unit the tables use."""
    return F.round(interval_seconds(c) * 1000).cast("bigint")


def safe_div(num, den) -> Column:
    """num / den, null when den is null or 0 (ANSI division would raise)."""
    den = col_(den)
    return F.try_divide(col_(num), F.when(den != 0, den))


def seconds_label(c) -> Column:
    """Seconds -> text with exactly three decimals, rounded to whole
    milliseconds with halves away from zero (lap times are positive)."""
    # Round to 6 decimals of a millisecond first: a mean of whole
    # milliseconds that ends in .5 must count as an exact half.
    ms = F.floor(F.round(F.abs(col_(c)) * 1000, 6) + F.lit(0.5)).cast("bigint")
    sign = F.when(col_(c) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (ms / 1000).cast("bigint").cast("string"), F.lit("."),
                     F.lpad((ms % 1000).cast("string"), 3, "0"))


def place_label(rank, driver, seconds, missing: str = "no time") -> Column:
    """'P1: ABC 92.345 s', or 'P1: ABC no time' when seconds is null."""
    head = F.concat(F.lit("P"), col_(rank).cast("string"), F.lit(": "), col_(driver), F.lit(" "))
    return F.when(col_(seconds).isNull(), F.concat(head, F.lit(missing))) \
        .otherwise(F.concat(head, seconds_label(seconds), F.lit(" s")))
