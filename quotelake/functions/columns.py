"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An ISO-8601 instant with an explicit zone designator.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)
BARE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(col) -> Column:
    """The value when it is a number, else NULL (NaN becomes NULL)."""
    c = _c(col)
    return F.when(is_number(c), c)


def percent_change(new, base) -> Column:
    """(new - base) / base * 100, unrounded.

    NULL when base is 0 or either side is NULL; otherwise NaN when either
    side is NaN. ``try_divide`` gives NULL for a zero divisor whatever the
    session's ANSI setting.
    """
    n, b = _c(new), _c(base)
    return F.try_divide(n - b, b) * F.lit(100.0)


def parse_decimal(text) -> Column:
    """Text to double: a decimal number, or 'nan' as NaN; anything else NULL."""
    t = _c(text)
    return (F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
            .when(t == "nan", F.lit(float("nan"))))


def parse_measure(text) -> Column:
    """Like :func:`parse_decimal`, and also 'True' as 1 and 'False' as 0."""
    t = _c(text)
    return (F.when(t == "True", F.lit(1.0)).when(t == "False", F.lit(0.0))
            .otherwise(parse_decimal(t)))


def iso_instant(text) -> Column:
    """An ISO-8601 instant with a zone designator as a timestamp, else NULL."""
    t = _c(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def iso_instant_or_date(text) -> Column:
    """An ISO-8601 instant, or a bare date meaning midnight UTC; else NULL."""
    t = _c(text)
    return (F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))
            .when(t.rlike(BARE_DATE_PATTERN), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp")))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def offset_date(ts, offset_hours: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset (hours)."""
    micros = F.unix_micros(_c(ts)) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def local_time_instant(day, hhmmss, offset_hours: int) -> Column:
    """The instant of a local time of day on a date at a fixed UTC offset."""
    parts = F.split(_c(hhmmss), ":")
    seconds = (F.get(parts, 0).cast("long") * 3600 + F.get(parts, 1).cast("long") * 60
               + F.get(parts, 2).cast("long") - F.lit(offset_hours * 3600))
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * F.lit(MICROS_PER_DAY)
                              + seconds * F.lit(1_000_000))


def evaluate_once(df, keep: list[str], columns: list[Column]):
    """Evaluate ``columns`` once per row, so later filters test the results.

    Catalyst pushes a filter through projections by substituting each
    column's expression, so a filter on several fields parsed from one text
    re-parses the text per field, and it even moves the parse below a
    repartition meant to spread it. A one-row ``inline`` generator keeps the
    parsed fields as real columns that filters stay above.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
