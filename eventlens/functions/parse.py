"""Strict parsing of delimited text lines into typed columns.

Lines are split at every comma with no quoting. An integer field is an
optional sign followed only by ASCII digits and must fit its type; spaces, a
byte-order mark, decimals or exponents make it invalid. Text fields are kept
exactly as written, an empty field giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z and not $, which would also match before a final line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"),
                  line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """All comma-separated fields, trailing empty fields included."""
    return F.split(line, ",", -1)


def strict_integer(field: Column, dtype: str) -> Column:
    """The field as ``dtype`` ('bigint' or 'int'), NULL unless it is a clean integer."""
    clean = field.rlike(INTEGER_PATTERN)
    return F.when(clean, field.try_cast(dtype))


def text_or_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("string")).otherwise(field)
