"""Column functions for phone numbers. Numbers are used exactly as the probes report them, without trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, startswith, substring

HOME_DIALING_PREFIX = "+1"
HOME_COUNTRY_CODES = ("CA", "US")
PREFIX_LENGTH = 4


def is_e164_like(address: Column | str) -> Column:
    """Check whether the address is in international format, as opposed to 'anonymous' or a bare extension."""
    return startswith(address, lit("+"))


def is_home(address: Column | str) -> Column:
    """Check whether the number belongs to the operator's own numbering plan."""
    return startswith(address, lit(HOME_DIALING_PREFIX))


def is_foreign(address: Column | str) -> Column:
    """Check whether the address is a number outside the operator's numbering plan."""
    return is_e164_like(address) & ~is_home(address)


def prefix(address: Column | str) -> Column:
    """Return the first four characters, including the plus sign, which identify the country and number range."""
    return substring(address, 1, PREFIX_LENGTH)


def mismatches_dialing_code(address: Column | str, dialing_code_col: str) -> Column:
    """Return true if the number does not start with its declared dialing code, or null if none is declared."""
    return ~startswith(address, concat(lit("+"), col(dialing_code_col).cast("string")))
