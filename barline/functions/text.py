"""Rendering columns as report text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def format_dates(df: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Render every date and timestamp column as text in ``pattern``, chosen from the schema."""
    return df.withColumns({f.name: F.date_format(f.name, pattern) for f in df.schema.fields
                           if isinstance(f.dataType, _DATE_TYPES)})
