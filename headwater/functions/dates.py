"""Date expressions: strict ISO parsing, date-text shapes and horizon cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_date(value) -> dt.date:
    """Accept a ``date`` or ``'YYYY-MM-DD'`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def cutoff(as_of, days: int) -> dt.date:
    """First day inside a trailing horizon of ``days`` days ending at ``as_of`` (inclusive)."""
    return as_date(as_of) - dt.timedelta(days=days)


def strict_iso_date(text: Column) -> Column:
    """Parse text that is exactly ``YYYY-MM-DD`` and a real calendar day; anything else is NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a UTC instant (the session time zone is UTC)."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def date_text_shape(text: Column) -> Column:
    """Classify the shape of a date text.

    ``null``; ``empty`` (only white space); ``iso`` (exactly YYYY-MM-DD, a real day); ``iso_padded``
    (that after trimming white space); ``iso_time`` (YYYY-MM-DDThh:mm:ss); ``day_first``
    (DD/MM/YYYY); else ``other``.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(F.length(stripped) == 0, F.lit("empty"))
        .when(strict_iso_date(text).isNotNull(), F.lit("iso"))
        .when(strict_iso_date(stripped).isNotNull(), F.lit("iso_padded"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit("iso_time"))
        .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.lit("day_first"))
        .otherwise(F.lit("other"))
    )
