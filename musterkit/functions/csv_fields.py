"""Regex patterns and column expressions for parsing CSV fields.

Fields are comma-delimited. A field that starts with a quote extends to its closing quote, and
``""`` inside it is an escaped quote. Other quotes and all backslashes are literal, and whitespace
is not trimmed. Repeated groups are possessive, so lines of any length match without recursion.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

# Field values parsed as null. These match the default NA values in pandas.
MISSING_TOKENS = (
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

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")

FIELD = r'(?:"[^"]*(?:""[^"]*)*+"|(?!")[^,]*)'
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _digit_range_pattern(limit: int) -> str:
    """Build a regex for integers 0 to ``limit``: fewer digits, smaller at some digit, or equal."""
    digits = str(limit)
    shorter = f"[0-9]{{1,{len(digits) - 1}}}+"
    smaller = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter, *smaller, digits])})"


def _integer_pattern(bits: int) -> str:
    limit = 2 ** (bits - 1)
    return rf"(?:\+?{_digit_range_pattern(limit - 1)}|-{_digit_range_pattern(limit)})"


NUMBER_PATTERNS = {
    IntegerType(): _integer_pattern(32) + r"(?:\.0++)?",
    LongType(): _integer_pattern(64) + r"(?:\.0++)?",
    DoubleType(): DECIMAL_NUMBER,
}


def field_pattern(data_type: DataType) -> str:
    """Build a regex for a raw field, quoted or not, that is missing or a valid ``data_type``."""
    if data_type == StringType():
        return FIELD
    if data_type not in NUMBER_PATTERNS:
        raise TypeError(
            f"CSV lines cannot be checked against {data_type.simpleString()}"
        )
    value_pattern = "|".join(
        [NUMBER_PATTERNS[data_type], *map(re.escape, MISSING_TOKENS)]
    )
    return rf'(?>(?:"(?:{value_pattern})"|{value_pattern})(?=,|\z))'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return true where the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_raw_fields(line: Column) -> Column:
    """Split a correctly quoted CSV line into raw fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"), 1)


def nullify_missing_tokens(
    text: Column, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    return when(~text.isin(*tokens), text)


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def unquote_field(field: Column) -> Column:
    """Unquote a raw field and convert missing-value tokens to null."""
    return nullify_missing_tokens(unquoted(field))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a raw field as ``data_type``. The field must match `field_pattern`."""
    if data_type == StringType():
        return unquote_field(field)
    number = nullify_missing_tokens(replace(field, lit('"')))
    if data_type != DoubleType():
        number = substring_index(number, ".", 1)
    return number.try_cast(data_type)


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest of `INFERRED_TYPES` that fits every value in the group.

    As in pandas, a single missing value widens an integer column to double.
    """
    type_index = (
        when(matches_pattern(text, _integer_pattern(64)), 0)
        .when(text.isNull() | matches_pattern(text, DECIMAL_NUMBER), 1)
        .otherwise(2)
    )
    return get(lit(list(INFERRED_TYPES)), F.max(type_index))
