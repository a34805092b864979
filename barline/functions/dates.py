"""Lenient date parsing: invalid text becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd: four-digit year, two-digit month and day, nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """The date written as ``yyyy-MM-dd``, or null for any other text.

    ``try_to_date`` alone accepts one-digit fields and trailing time text, so
    the shape is checked first; impossible days such as 2023-02-30 give null.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_ok(text: Column) -> Column:
    """False only when non-null text failed to parse."""
    return text.isNull() | parse_iso_date(text).isNotNull()
