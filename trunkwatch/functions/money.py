"""Column functions for parsing dollar amounts that agents wrote in digits or words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    split,
    when,
)

# English number words in ascending order.
_ONE_TO_NINETEEN = (
    "one two three four five six seven eight nine ten "
    "eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
).split()
_TWENTY_TO_NINETY = "twenty thirty forty fifty sixty seventy eighty ninety".split()

_DIGITS_PATTERN = r"[0-9]{1,9}(?:\.[0-9]{2})?"
_NUMERIC_AMOUNT_PATTERN = rf"\A(?:\${_DIGITS_PATTERN}|{_DIGITS_PATTERN} dollars)\z"


def _spelled_amounts() -> list[str]:
    """Return 'one dollars' through 'ninety nine dollars'. Each amount's one-based index equals its value."""
    number_words = list(_ONE_TO_NINETEEN)
    for tens in _TWENTY_TO_NINETY:
        number_words += [tens, *(f"{tens} {unit}" for unit in _ONE_TO_NINETEEN[:9])]
    return [f"{number} dollars" for number in number_words]


def cents(amount: Column) -> Column:
    """Parse an amount like '$1,200.50', '45 dollars' or 'Twenty five dollars' into cents; null if unparseable."""
    normalized = replace(lower(amount), lit(","))
    numeric_dollars = regexp_extract(normalized, _DIGITS_PATTERN, 0).cast(
        "decimal(11,2)"
    )
    spelled_lookup = split(lit(",".join(_spelled_amounts())), ",")
    spelled_dollars = nullif(array_position(spelled_lookup, normalized), lit(0))
    return when(
        normalized.rlike(_NUMERIC_AMOUNT_PATTERN), (numeric_dollars * 100).cast("long")
    ).otherwise(spelled_dollars * 100)
