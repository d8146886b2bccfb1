"""Call message parsing, plus call filters and aggregations shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from trunkwatch.functions import clock, phone
from trunkwatch.functions.binding import with_column_once
from trunkwatch.functions.strict_json import PAYLOAD

# JSON keys of a call message.
CALL_FIELDS = (
    "from_address",
    "from_country_dialing_code",
    "from_country_code",
    "from_country",
    "from_location",
    "to_address",
    "to_country_dialing_code",
    "to_country",
    "to_country_code",
    "to_location",
    "call_id",
    "capture_zone",
    "direction",
    "service_provider",
)
INBOUND = "Terminating"
OUTBOUND = "Originating"
WINDOW_SECONDS = 5 * clock.MINUTE


def _parse_dialing_code(field_name: str) -> Column:
    """Parse a JSON integer or digit string as a 32-bit int, returning null if it is invalid or overflows."""
    text = PAYLOAD.string(field_name)
    return (
        when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))
        .otherwise(PAYLOAD.integer(field_name))
        .try_cast("int")
    )


def parse_calls(records: DataFrame) -> DataFrame:
    """Parse ``payload`` into call columns and add a ``readable`` flag that is true if it is a JSON object."""
    string_fields = [name for name in CALL_FIELDS if "dialing_code" not in name]
    parsed = with_column_once(
        PAYLOAD.parse(records), "_call", PAYLOAD.members(string_fields)
    )
    columns = {
        name: col("_call")[name] if name in string_fields else _parse_dialing_code(name)
        for name in CALL_FIELDS
    }
    return parsed.withColumns({"readable": col("_call").isNotNull(), **columns}).drop(
        "_call", PAYLOAD.parsed_name
    )


def international(calls: DataFrame) -> DataFrame:
    """Filter to calls from foreign numbers and add their ``country_prefix``."""
    return calls.filter(phone.is_foreign("from_address")).withColumn(
        "country_prefix", phone.prefix("from_address")
    )


def filter_cross_border_calls(calls: DataFrame) -> DataFrame:
    """Keep inbound calls from and outbound calls to foreign numbers, with ``foreign_address`` and ``home_address``."""
    is_inbound = col("direction") == INBOUND
    caller = col("from_address")
    callee = col("to_address")
    endpoint_cols = {
        "is_inbound": is_inbound,
        "foreign_address": when(is_inbound, caller).otherwise(callee),
        "home_address": when(is_inbound, callee).otherwise(caller),
    }
    directed_calls = calls.filter(col("direction").isin(INBOUND, OUTBOUND)).withColumns(
        endpoint_cols
    )
    return directed_calls.filter(
        phone.is_foreign("foreign_address") & col("home_address").isNotNull()
    )


def count_per_window(
    calls: DataFrame, key_col: str, time_col: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count ``calls`` per key and tumbling window, identified by ``window_start``. Empty windows produce no row."""
    return calls.groupBy(
        key_col, clock.window_start(time_col, seconds).alias("window_start")
    ).agg(count("*").alias("calls"))


def count_calls_by_prefix(
    calls: DataFrame, time_col: str = "record_ts", seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count international calls per ``country_prefix`` and window. This is the input to every detector."""
    return count_per_window(international(calls), "country_prefix", time_col, seconds)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``review_id`` and ``is_fraud`` from the fraud desk's latest conclusive verdict for each ``address``."""
    conclusive_reviews = reviews.filter(
        col("address").isNotNull() & col("verdict").isin("fraud", "clean")
    )
    return conclusive_reviews.groupBy("address").agg(
        F.max("review_id").alias("review_id"),
        max_by(col("verdict") == "fraud", "review_id").alias("is_fraud"),
    )
