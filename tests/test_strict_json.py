"""Compare the strict JSON parser with Python's ``json`` module. All messages, valid or malformed, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, struct

from tests.support import evaluate, collect_dicts
from trunkwatch.functions import compact_json
from trunkwatch.functions.strict_json import PAYLOAD

SCALARS = [
    "null",
    "true",
    "0",
    "-0",
    "12",
    "-7",
    "1.50",
    "1E3",
    "2e-400",
    "9" * 19,
    "9" * 45,
    '""',
    '"12"',
    '"null"',
]
STRINGS = ['"[1]"', '"a \\"b\\" 1.0 \\\\"', '"\\u00e9\\ud83d\\ude00\\n\\/"', '"é"']
INVALID_JSON_TEXTS = [
    "",
    " ",
    "NaN",
    "01",
    "1.",
    "+1",
    "1 2",
    "1,2",
    "1] x",
    "[1,]",
    "{'a':1}",
    '{"a":1}}',
    '"a\tb"',
    "\ufeff{}",
]


class RawNumber(str):
    """A JSON number stored as its original source text."""


INVALID = object()
MISSING = object()


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def as_text(value):
    if isinstance(value, list | dict):
        return ""
    # A lone surrogate cannot be encoded as UTF-8 and is replaced with a question mark.
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str)
        else json.dumps(value)
    )


def as_integer(value):
    is_integer = (
        isinstance(value, RawNumber)
        and value.lstrip("-").isdigit()
        and abs(int(value)) < 2**63
    )
    return int(value) if is_integer else None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def generate_json(depth, kind):
        children = (
            [
                generate_json(depth - 1, rng.choice("ssao"))
                for _ in range(rng.randrange(4))
            ]
            if depth
            else []
        )
        separator = rng.choice([",", " ,\n\t"])
        if kind == "a":
            return f"[{separator.join(children)}]"
        if kind == "o":
            return (
                "{"
                + separator.join(
                    f'"{rng.choice("aaAb")}":{child}' for child in children
                )
                + "}"
            )
        return rng.choice(SCALARS + STRINGS)

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", '"', ",", "]", "}", "\\", " ", "0"])
            + text[pos + rng.randrange(2) :]
        )

    valid_texts = [generate_json(2, rng.choice("oooooas")) for _ in range(1500)]
    return [
        None,
        *INVALID_JSON_TEXTS,
        *SCALARS,
        *valid_texts,
        *map(mutate, valid_texts),
    ]


def test_accessors_match_python_json(spark, texts):
    parsed_df = PAYLOAD.parse(
        spark.createDataFrame([(text,) for text in texts], "payload string")
    )
    accessors = {
        "valid": PAYLOAD.is_valid(),
        "object": PAYLOAD.is_object(),
        "has": PAYLOAD.has("a"),
        "string": PAYLOAD.string("a"),
        "integer": PAYLOAD.integer("a"),
        "text": PAYLOAD.text("a"),
        "size": PAYLOAD.size("a"),
        "texts": PAYLOAD.texts("a"),
    }
    for row in collect_dicts(
        parsed_df.withColumns(accessors).drop(PAYLOAD.parsed_name)
    ):
        document = load(row["payload"])
        value = document.get("a", MISSING) if isinstance(document, dict) else MISSING
        elements = value if isinstance(value, list) else []
        assert row == {
            "payload": row["payload"],
            "valid": document is not INVALID,
            "object": isinstance(document, dict),
            "has": value is not MISSING,
            "string": as_text(value) if type(value) is str else None,
            "integer": as_integer(value),
            "text": None if value is MISSING else as_text(value),
            "size": len(elements),
            "texts": [as_text(element) for element in elements],
        }


def test_minify_json_preserves_values_and_leaves_flat_compact_objects_unchanged(
    spark, texts
):
    value = col("value")
    result_col = struct(
        compact_json.minify_json(value).alias("text"),
        compact_json.is_flat_compact_object(value).alias("plain"),
    )
    for text, result in zip(texts, evaluate(spark, result_col, texts), strict=True):
        assert load(result["text"]) == load(text)
        assert result["text"] == text or not result["plain"]


def test_minify_json_preserves_key_order_and_unescapes_unicode(spark):
    raw_json = '{ "z": null,\n "a": [1.50, "\\u00e9\\/\\ud83d\\ude00\\t"], "z": 10 }'
    assert evaluate(spark, compact_json.minify_json(col("value")), [raw_json]) == [
        '{"z":10,"a":[1.50,"é/😀\\t"]}'
    ]
