"""Strict CSV field parsing.

Spark's CSV reader is permissive: it accepts stray quotes, ``+5`` and ``2017-1-5``. Audits must
reject such lines, so these expressions accept only the exact export format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CONTENT_AND_COMMA = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null for malformed quoting."""
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CONTENT_AND_COMMA)
    )
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, extracted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def to_integer(text: Column, max_digits: int | None = 18) -> Column:
    """Parse digits with an optional leading minus as a bigint. Return null for invalid input."""
    return when(
        text.rlike(rf"\A-?[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )


def to_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for invalid input."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date. Return null for invalid input."""
    return coalesce(
        to_iso_date(text), to_iso_date(regexp_replace(text, _US_DATE, "$3-$1-$2"))
    )
