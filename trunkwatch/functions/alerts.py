"""Column expressions for serializing alerts for downstream systems and analyzing them with an LLM.

The expressions reference alert columns by their standard names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    from_json,
    lit,
    lower,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)

from trunkwatch.functions.strict_json import JsonColumn
from trunkwatch.functions.text import contains_any, fill_template

# LLM prompts and generation parameters.
SYSTEM_PROMPT = "You are a telecom security analyst."
ALERT_PROMPT = """Analyze this SIP call anomaly:
Country Prefix: {}
Current Calls: {}
Average Calls: {}
Standard Deviation: {}
Is this a threat? Provide brief analysis."""
MAX_TOKENS = 150
TEMPERATURE = 0.3

# Keywords that indicate each threat level in an analysis, in descending order of severity.
THREAT_KEYWORDS = {
    "CRITICAL": ("critical", "severe"),
    "HIGH": ("high risk", "suspicious"),
    "MEDIUM": ("moderate",),
}

_STATISTIC_COLUMNS = (
    "rolling_average",
    "rolling_deviation",
    "threshold",
    "upper_bound",
)


def _format_two_decimals(name: str) -> Column:
    return format_string("%.2f", name)


def severity(exceeds_twice_upper_bound: Column) -> Column:
    """Return CRITICAL if the count exceeds twice its upper bound, otherwise WARNING."""
    return when(exceeds_twice_upper_bound, "CRITICAL").otherwise("WARNING")


def alert_id(prefix: Column | str, window_end: Column | str) -> Column:
    """Return a deterministic alert ID by hashing the prefix and window end."""
    return xxhash64(prefix, window_end)


def build_alert_message() -> Column:
    """Serialize the alert as JSON. Consumers expect the statistics as strings with two decimal places."""
    return to_json(
        struct(
            "country_prefix",
            "calls",
            "prev_calls",
            *(_format_two_decimals(name).alias(name) for name in _STATISTIC_COLUMNS),
            "is_anomaly",
            unix_millis("window_end").alias("timestamp"),
            "severity",
        )
    )


def parse_alert_message(message: Column) -> Column:
    """Parse :func:`build_alert_message` output into a struct of alert feed columns, or null for invalid input."""
    statistics_ddl = ", ".join(f"{name} string" for name in _STATISTIC_COLUMNS)
    alert = from_json(
        message,
        f"country_prefix string, calls long, prev_calls long, timestamp long, {statistics_ddl}",
    )
    window_end = timestamp_millis(alert["timestamp"])
    alert_struct = struct(
        alert_id(alert["country_prefix"], window_end).alias("alert_id"),
        window_end.alias("window_end"),
        *(
            alert[name].alias(name)
            for name in ("country_prefix", "calls", "prev_calls")
        ),
        *(alert[name].try_cast("double").alias(name) for name in _STATISTIC_COLUMNS),
    )
    return when(
        alert["country_prefix"].isNotNull() & window_end.isNotNull(), alert_struct
    )


def prompt() -> Column:
    """Build the LLM prompt for an alert."""
    statistics = _format_two_decimals("rolling_average"), _format_two_decimals(
        "rolling_deviation"
    )
    return fill_template(ALERT_PROMPT, "country_prefix", "calls", *statistics)


def build_chat_request(user_prompt: Column) -> Column:
    """Build the JSON body of a chat completion request."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    return to_json(
        struct(
            array(
                build_message("system", lit(SYSTEM_PROMPT)),
                build_message("user", user_prompt),
            ).alias("messages"),
            lit(MAX_TOKENS).alias("max_tokens"),
            lit(TEMPERATURE).alias("temperature"),
        )
    )


def extract_chat_content(response: JsonColumn) -> Column:
    """Extract the message content of a chat completion's first choice, or null if there are no choices."""
    return when(
        response.has("choices[0]"),
        coalesce(response.text("choices[0].message.content"), lit("")),
    )


def extract_chat_token_count(response: JsonColumn) -> Column:
    """Sum the billed prompt and completion tokens, treating missing or invalid counts as 0."""
    return sum(
        coalesce(response.integer(f"usage.{field}"), lit(0))
        for field in ("prompt_tokens", "completion_tokens")
    )


def threat_level(analysis: Column) -> Column:
    """Return the highest threat level with a keyword match in the analysis, or LOW. Negation is not handled."""
    lowercase_analysis = lower(analysis)
    matches = (
        when(contains_any(lowercase_analysis, keywords), level)
        for level, keywords in THREAT_KEYWORDS.items()
    )
    return coalesce(*matches, lit("LOW"))
