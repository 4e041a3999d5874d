"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting and requires one schema for all lines. Deciding which
input lines to quarantine requires parsing without repairs and allowing a different header per file.
"""

import csv
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SIGNS_AND_DIGITS_PATTERN = r"\A[-+0-9]*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Type widening order: each type accepts all values of the preceding types.
TYPES_BY_WIDTH = ["int", "bigint", "double", "string"]

# Candidate types for schema inference, narrowest first, with the pattern their values must match.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "decimal(38,0)": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9:.]++)?",
}


def parse_header(line: str) -> list[str]:
    """Parse a header line into column names. Return an empty list if it is empty or has malformed quoting."""
    return (
        next(csv.reader([line]))
        if re.fullmatch(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+", line)
        else []
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an odd number of quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the candidate types compatible with the field, or null if it is empty."""
    checks = (
        field.rlike(rf"\A(?:{pattern})\z") & field.try_cast(dtype).isNotNull()
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    return F.when(
        field != "",
        sum(check.cast("int") * (1 << bit) for bit, check in enumerate(checks)),
    )


def narrowest_type(type_masks: Iterable[int | None]) -> str:
    """Return the narrowest type common to all `compatible_type_mask` results. A column with no values is a string."""
    masks = [mask for mask in type_masks if mask is not None] or [0]
    return next(
        (
            dtype
            for bit, dtype in enumerate(_TYPE_PATTERNS)
            if all(mask >> bit & 1 for mask in masks)
        ),
        "string",
    )


def parse_fields(line: Column) -> Column:
    """Parse a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_only_signs_and_digits(*texts: Column | str) -> Column:
    """Check that `texts` contain only signs and digits. An integer cast validates the rest but accepts whitespace."""
    return F.concat_ws("", *texts).rlike(_SIGNS_AND_DIGITS_PATTERN)


def type_width(field: Column) -> Column:
    """Return the index in `TYPES_BY_WIDTH` of the narrowest type compatible with the field."""
    return (
        F.when(~field.rlike(_DECIMAL_PATTERN), 3)
        .when(field.contains("."), 2)
        .when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
