"""Column expressions for reading delivered CSV text.

Everything here is a built-in Spark expression (regular expressions, split,
casts), so line parsing stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.schemas import MISSING_MARK

# One CSV field: either enclosed in double quotes, where a doubled quote stands
# for one quote, or a run of characters holding neither a comma nor a quote.
# Possessive quantifiers: a field of any length is matched without recursion or backtracking.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# A whole line made of comma-separated fields.  \z anchors at the true end of
# the text, so a stray carriage return is never taken for a line end.
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"

# An optionally signed decimal integer without spaces.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_TOKEN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

BYTE_ORDER_MARK = "\ufeff"


def clean_line(line: Column, line_no: Column, strip_bom: bool) -> Column:
    """Drop one trailing carriage return and, on line 1, one leading BOM.

    Byte-level ``endswith`` / ``substr`` rather than a regular expression:
    this runs on every delivered line.
    """
    text = F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    if strip_bom:
        text = F.when(
            (line_no == 1) & text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        ).otherwise(text)
    return text


def split_fields(text: Column) -> Column:
    """Split a well-formed CSV line into its raw (still quoted) fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes of a field and undouble the quotes inside."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def integer_or_missing(token: Column) -> tuple[Column, Column]:
    """Decode a measure token that is '-' or an integer.

    Returns ``(value, ok)``: ``value`` is the integer or NULL, and ``ok`` is
    false when the token is neither the missing mark nor an integer that fits.
    """
    value = F.when(token.rlike(INTEGER_TOKEN), token.try_cast("int"))
    ok = (token == MISSING_MARK) | value.isNotNull()
    return value, ok


def decimal_or_missing(token: Column) -> tuple[Column, Column]:
    """Decode a token that is '-' or a decimal number into a double."""
    value = F.when(token.rlike(DECIMAL_TOKEN), token.try_cast("double"))
    ok = (token == MISSING_MARK) | value.isNotNull()
    return value, ok


def required_integer(token: Column) -> tuple[Column, Column]:
    """Decode a token that must be an integer (no missing mark allowed)."""
    value = F.when(token.rlike(INTEGER_TOKEN), token.try_cast("int"))
    return value, value.isNotNull()


def _strict_cast(text: Column, type_name: str) -> Column:
    """'-' (or NULL) becomes NULL; other text is cast, and text that does not
    cast fails the query whatever the session's ANSI setting."""
    value = text.try_cast(type_name)
    failure = F.raise_error(F.concat(F.lit(f"not {type_name} or '{MISSING_MARK}': "), text))
    return F.when(text.isNull() | (text == MISSING_MARK), F.lit(None).cast(type_name)).otherwise(
        F.coalesce(value, failure.cast(type_name))
    )


def text_to_int(text: Column) -> Column:
    """'-' becomes NULL, anything else is cast to int (non-numbers fail)."""
    return _strict_cast(text, "int")


def text_to_double(text: Column) -> Column:
    """'-' becomes NULL, anything else is cast to double (non-numbers fail)."""
    return _strict_cast(text, "double")
