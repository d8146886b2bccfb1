"""String column helpers shared by the call and note jobs."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, concat, lit, nullif

PREVIEW_LENGTH = 50

_CONTROLS_AND_SPACE = "".join(map(chr, range(ord(" ") + 1)))


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace; false for null input."""
    return coalesce(text.rlike(r"\P{IsWhite_Space}"), lit(False))


def trim_controls(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(_CONTROLS_AND_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries; false for null input."""
    return coalesce(
        reduce(or_, (text.contains(substring) for substring in substrings)), lit(False)
    )


def preview(text: Column) -> Column:
    """Truncate the text for logging, always appending an ellipsis."""
    return concat(F.substring(text, 1, PREVIEW_LENGTH), lit("..."))


def fill_template(template: str, *values: Column | str) -> Column:
    """Substitute a column for each ``{}`` placeholder. Much cheaper per row than ``format_string``."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        column = col(value) if isinstance(value, str) else value
        parts += [column.cast("string"), lit(literal)]
    return concat(*parts)
