"""Parse the text fields of price and trend files into typed values. Malformed values become null.

Spark's casts are more permissive than the file formats ("NaN", "1d", "2024-1", padding), so each value is
validated against a regex first. Nothing here depends on ANSI mode or on the time parser policy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source formats: MM/dd/yyyy daily dates, yyyy-MM-dd weekly dates, decimal numbers and integer trend values.
_MONTH_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"^[+-]?[0-9]++\z"

# Sentinel price for a missing quote, and the multiplier for each volume suffix.
MISSING_PRICE = -1
VOLUME_SUFFIXES = {"K": 1e3, "M": 1e6, "B": 1e9}


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``MM/dd/yyyy`` format."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_MONTH_FIRST_DATE), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def strip_thousands(text: Column) -> Column:
    """Remove all commas from ``text``, regardless of position."""
    return F.replace(text, F.lit(","), F.lit(""))


def _null_if_infinite(number: Column) -> Column:
    """Replace infinities with null. ``nullif`` evaluates ``number`` once; a conditional would parse its text twice."""
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_number(text: Column, precision: str = "double") -> Column:
    """Parse a decimal number as type ``precision``, ignoring commas and surrounding spaces. Overflow becomes null."""
    cleaned = F.trim(strip_thousands(text))
    return _null_if_infinite(
        F.when(cleaned.rlike(_DECIMAL), cleaned.try_cast(precision))
    )


def mask_sentinel(price: Column) -> Column:
    """Replace the missing-price sentinel with null. Zero and other negative values are preserved."""
    return F.nullif(price, F.lit(MISSING_PRICE))


def parse_price(text: Column, precision: str = "float") -> Column:
    """Parse a price, returning null if it is malformed or equals the missing-price sentinel."""
    return mask_sentinel(parse_number(text, precision))


def parse_trend(text: Column) -> Column:
    """Parse a trend value as a 32-bit integer. Exports use ``<1`` for very low interest, which becomes null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def _without_last_character(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)


def parse_volume(text: Column) -> Column:
    """Parse a volume, scaling it by its optional K, M or B suffix."""
    trimmed = F.trim(text)
    multiplier = F.coalesce(
        *[
            F.when(trimmed.endswith(suffix), scale)
            for suffix, scale in VOLUME_SUFFIXES.items()
        ]
    )
    number_text = F.when(multiplier.isNull(), trimmed).otherwise(
        _without_last_character(trimmed)
    )
    return _null_if_infinite(
        parse_number(number_text) * F.coalesce(multiplier, F.lit(1.0))
    )


def parse_percent(text: Column) -> Column:
    """Parse the number before a required trailing percent sign."""
    trimmed = F.trim(text)
    return parse_number(F.when(trimmed.endswith("%"), _without_last_character(trimmed)))
