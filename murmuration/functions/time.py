"""Strict parsing and UTC rendering of post and stored times.

Posts carry ``created_at`` as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus a ``±hhmm``
offset. Anything else (the ``Sun Sep 13 ...`` form, a trailing ``Z``, an
impossible day, empty or null) gives null: there is no fallback to the
current time. Stored rows carry ``date`` as ``yyyy-MM-dd'T'H:mm:ss'Z'`` with a
one- or two-digit hour. Rendering assumes the session zone is UTC
(:func:`murmuration.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CREATED_AT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"
_CREATED_AT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_STORED_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{1,2}:\d{2}:\d{2}Z$"
_STORED_PATTERN = "yyyy-MM-dd'T'H:mm:ssX"

DAY_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "yyyy-MM-dd HH"
# Second precision with an unpadded hour and a literal Z, as the detail rows store it.
SECOND_FORMAT = "yyyy-MM-dd'T'H:mm:ss'Z'"


def parse_created_at(created_at: Column) -> Column:
    """The posting instant, or null when ``created_at`` is not in the strict form."""
    return F.when(
        created_at.rlike(_CREATED_AT_SHAPE),
        F.try_to_timestamp(created_at, F.lit(_CREATED_AT_PATTERN)),
    )


def parse_stored_date(date: Column) -> Column:
    """The instant of a stored ``date`` such as ``2020-09-13T9:05:02Z``, or null."""
    return F.when(date.rlike(_STORED_SHAPE), F.try_to_timestamp(date, F.lit(_STORED_PATTERN)))


def render(ts: Column, fmt: str) -> Column:
    """Format an instant in the session zone (UTC)."""
    return F.date_format(ts, fmt)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, fractions dropped."""
    return F.unix_seconds(ts)
