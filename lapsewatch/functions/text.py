"""Text cleaning and parsing helpers for the billing data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in reports in place of a missing document number or remark (Russian for "absent").
MISSING_PLACEHOLDER = "Отсутствует"
LIST_SEPARATOR = ", "


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def fill_missing(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(MISSING_PLACEHOLDER))


def extends_prefix(name: Column, prefixes: Sequence[str]) -> Column:
    """Check whether ``name`` is one of the prefixes followed by at least one more character."""
    conditions = (name.startswith(prefix) & (name != prefix) for prefix in prefixes)
    return reduce(or_, conditions, F.lit(False))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only its letters and digits. Return null if there are none."""
    return empty_as_null(F.lower(F.regexp_replace(name, r"[^\p{L}\p{Nd}]+", "")))


def parse_recipients(recipients: Column | str) -> Column:
    """Parse a comma-separated list into distinct addresses, trimmed and ASCII-lowercased."""
    lowercased = F.translate(recipients, ascii_uppercase, ascii_lowercase)
    addresses = F.filter(F.split(lowercased, ","), lambda token: token.contains("@"))
    return F.array_distinct(F.transform(addresses, lambda address: F.trim(address)))


def parse_recipients_or_default(recipients: Column | str, fallback: str) -> Column:
    """Like :func:`parse_recipients`, but return ``[fallback]`` if the list has no addresses."""
    return F.coalesce(
        F.nullif(parse_recipients(recipients), F.array()), F.array(F.lit(fallback))
    )


def parse_date(text: Column | str) -> Column:
    """Parse a manually entered ``DD.MM.YYYY`` or ``DD.MM.YYYY HH:MM:SS`` date; null if invalid."""
    trimmed = F.trim(text)
    pattern = r"\A\d\d\.\d\d\.(?!0000)\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
    day, month, year = (
        F.substring(trimmed, *span) for span in ((1, 2), (4, 2), (7, 4))
    )
    return F.when(
        trimmed.rlike(pattern), F.concat_ws("-", year, month, day).try_cast("date")
    )
