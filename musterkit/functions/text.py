"""String splitting, parsing of ``Family, Title. Given names``, and percentage formatting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    split,
    trim,
    try_divide,
)

from musterkit.functions.columns import ColumnOrName, to_column


def _validate_separator(separator: str) -> str:
    if not separator:
        raise ValueError("the separator must not be empty")
    return separator


def split_literal(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, preserving whitespace and empty parts."""
    return split(to_column(text), re.escape(_validate_separator(separator)))


def count_split_parts(text: ColumnOrName, separator: str) -> Column:
    """Count the parts `split_literal` would return, without splitting; null for null input."""
    value = to_column(text)
    removed_bytes = octet_length(value) - octet_length(
        replace(value, lit(_validate_separator(separator)))
    )
    return (removed_bytes / len(separator.encode())).cast("int") + 1


def _extract_name_part(full_name: ColumnOrName, pattern: str) -> Column:
    return nullif(trim(regexp_extract(to_column(full_name), pattern, 1)), lit(""))


def family_name(full_name: ColumnOrName) -> Column:
    """Extract the trimmed text before the first comma; null if absent or empty."""
    return _extract_name_part(full_name, r"^([^,]*),")


def title(full_name: ColumnOrName) -> Column:
    """Extract the trimmed text from the first comma to the next period; null if absent or empty."""
    return _extract_name_part(full_name, r"^[^,]*,([^.]*)\.")


def given_names(full_name: ColumnOrName) -> Column:
    """Extract the text after the title, or after the comma if there is no title; null if empty."""
    return _extract_name_part(full_name, r"(?s)^[^,]*,(?:[^.]*\.)?(.*)")


def format_percent(count: ColumnOrName, total: ColumnOrName, digits: int = 1) -> Column:
    """Format ``count / total`` as a percentage such as ``81.2%``; null when ``total`` is 0.

    Uses decimal division so that ties are represented exactly and round half to even.
    """
    count, total = (to_column(value).cast("decimal(16,0)") for value in (count, total))
    percent = bround(try_divide(count * 100, total), digits)
    return concat(percent.cast("string"), lit("%"))
