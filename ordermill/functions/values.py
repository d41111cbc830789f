"""Validation and type conversion for field values, which all arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType

from ordermill.model import PLACEHOLDER_DATES

# Patterns end in \z because $ would also accept a trailing line break.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_blank(text: Column) -> Column:
    """Return true unless the string is null, empty or only spaces."""
    return is_true(trim(text) != "")


def is_date(text: Column) -> Column:
    """Return true for a valid date in yyyy-MM-dd format. A cast alone would accept other formats."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()


def is_number(text: Column, kind: DecimalType) -> Column:
    """Return true for a plain decimal that fits ``kind`` without rounding."""
    integer_digits = kind.precision - kind.scale
    return text.rlike(rf"\A-?[0-9]{{1,{integer_digits}}}(\.[0-9]{{1,{kind.scale}}})?\z")


def is_invalid(text: Column, kind: DataType) -> Column:
    """Return true if the string is not valid for the type ``kind``. Null and blank values are accepted as null."""
    is_valid = is_date(text) if isinstance(kind, DateType) else is_number(text, kind)
    return is_not_blank(text) & ~is_valid


def normalize_notation(text: Column, kind: DataType) -> Column:
    """Normalize the source's known alternative date and number formats. Valid values are unchanged."""
    if isinstance(kind, DateType):
        compact_as_iso = regexp_replace(
            text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
        )
        iso_date = regexp_replace(
            compact_as_iso, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
        )
        return when(text != "0000-00-00", iso_date)
    return translate(regexp_replace(text, r"(?s)\A(.*)-\z", "-$1"), ",", ".")


def parse_change_sequence(text: Column) -> Column:
    """Return the change sequence, or null if invalid. At a fixed 35 digits, string order equals numeric order."""
    return when(text.rlike(r"\A[0-9]{35}\z"), text)


def parse_commit_time(text: Column) -> Column:
    """Parse a UTC timestamp in yyyy-MM-ddTHH:mm:ss.SSS format, returning null if invalid."""
    utc_text = concat(text, lit("Z"))
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        utc_text.try_cast("timestamp"),
    )


def nullify_placeholder_date(date: Column) -> Column:
    """Replace placeholder dates that mean "no date" with null."""
    return when(
        ~date.isin([lit(text).cast("date") for text in PLACEHOLDER_DATES]), date
    )


def as_typed(text: Column, kind: DataType) -> Column:
    """Cast a string to ``kind``, or return null. Blanks are checked first because a failing cast is slow."""
    return when(is_not_blank(text), text.try_cast(kind))


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def sum_quantity(quantity: Column | str) -> Column:
    """Sum the quantities, returning 0 if there are none."""
    return zero_if_null(F.sum(quantity)).cast("decimal(23,3)")
