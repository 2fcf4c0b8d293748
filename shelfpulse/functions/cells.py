"""Lenient parsing of exported string values. Malformed values become null instead of failing the job."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts alone are too permissive: they accept '4f', 'NaN', '2024-3' and time zone offsets.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

_YEAR = "(?!0000)[0-9]{4}"
_TWO_DIGITS = "[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_DATE = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}"
_SLASH_DATE_TIME = f"({_TWO_DIGITS})/({_TWO_DIGITS})/({_YEAR})((?: {_CLOCK})?)"


class TimeFormat(NamedTuple):
    """A timestamp format: a full-match regex ``pattern`` and, for non-ISO formats, a replacement that yields ISO."""

    name: str
    pattern: str
    as_iso: str | None = None

    def read(self, cell: Column) -> Column:
        """Parse the cell as ``timestamp_ntz``, or return null if it does not match or is not a valid date and time."""
        anchored_pattern = rf"\A\s*+{self.pattern}\s*+\z"
        iso = (
            F.regexp_replace(cell, anchored_pattern, self.as_iso)
            if self.as_iso
            else cell
        )
        return F.when(cell.rlike(anchored_pattern), iso.try_cast("timestamp_ntz"))


ISO = TimeFormat("iso", f"{_ISO_DATE}(?:[ T]{_CLOCK})?")
TIME_FORMATS = (
    ISO,
    TimeFormat("iso_fraction", rf"{_ISO_DATE}[ T]{_CLOCK}\.[0-9]{{1,6}}"),
    TimeFormat("month_first", _SLASH_DATE_TIME, "$3-$1-$2$4"),
    TimeFormat("day_first", _SLASH_DATE_TIME, "$3-$2-$1$4"),
)

# Formats in the order in which they are tried.
TimeFormats = Sequence[TimeFormat]
ISO_ONLY = (ISO,)


def as_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    # A single literal, constant-folded into an array, is much faster to plan than one literal per marker.
    markers = F.split(F.lit(",".join(MISSING_MARKERS)), ",")
    return F.when(~F.array_contains(markers, cell), cell)


def as_number(cell: Column) -> Column:
    """Parse the cell as a double, or return null if it is not a finite decimal number."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def as_timestamp(cell: Column, formats: TimeFormats = ISO_ONLY) -> Column:
    """Parse the cell with the first format that succeeds, or return null. Defaults to ``YYYY-MM-DD[ HH:MM:SS]``."""
    return F.coalesce(*(time_format.read(cell) for time_format in formats))


def detect_time_format(cell: Column, formats: TimeFormats) -> Column:
    """Return the name of the format that :func:`as_timestamp` uses, or 'missing' or 'unreadable' if none applies."""
    names = (
        F.when(time_format.read(cell).isNotNull(), time_format.name)
        for time_format in formats
    )
    return F.coalesce(
        *names, F.when(as_text(cell).isNull(), "missing").otherwise("unreadable")
    )


def parse_column(
    name: str, data_type: str = "string", time_formats: TimeFormats = ISO_ONLY
) -> Column:
    """Parse the named column as ``data_type``. Non-string columns are cast to string first."""
    parsers = {
        "string": as_text,
        "double": as_number,
        "timestamp_ntz": lambda cell: as_timestamp(cell, time_formats),
    }
    return parsers[data_type](F.col(name).cast("string"))


def parse_columns(
    names: Iterable[str], types: Mapping[str, str], time_formats: TimeFormats = ISO_ONLY
) -> list[Column]:
    """Parse the named columns according to ``types``, defaulting to string and preserving column names."""
    return [
        parse_column(name, types.get(name, "string"), time_formats).alias(name)
        for name in names
    ]
