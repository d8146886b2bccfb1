"""Rewriting JSON in one compact form."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    forall,
    json_object_keys,
    lit,
    pandas_udf,
)

from trunkwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_MEMBER_PATTERN = (
    rf"{_STRING_PATTERN}:(?:{_STRING_PATTERN}|0|[1-9][0-9]*+|null|true|false)"
)
_FLAT_COMPACT_OBJECT_PATTERN = rf"\A\{{{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN})*+\}}\z"


class _RawNumber(str):
    """A JSON number in its original spelling."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _serialize(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize(key)}:{_serialize(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _compact_text(text: str) -> str | None:
    try:
        value = json.loads(
            text,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )
        # Half a surrogate pair has no UTF-8 form, so it stays an escape.
        return _serialize(value).encode(errors="backslashreplace").decode()
    except (ValueError, RecursionError):
        return None


def _compact_series(texts: pd.Series) -> pd.Series:
    return texts.map(_compact_text, na_action="ignore")


def is_flat_compact_object(text: Column) -> Column:
    """Whether the text is a flat object that :func:`compact` would leave as it is; never null.

    Nearly all messages are, and callers use this to keep them away from Python.
    """
    has_distinct_keys = forall(
        array(json_object_keys(text)), lambda keys: array_distinct(keys) == keys
    )
    return coalesce(
        text.rlike(_FLAT_COMPACT_OBJECT_PATTERN) & has_distinct_keys, lit(False)
    )


def minify_json(text: Column) -> Column:
    """The JSON value without white space, needless escapes or repeated keys; null if it is not JSON.

    Keys keep their order and numbers their spelling. No built-in does this: ``parse_json`` sorts
    keys and ``get_json_object`` keeps repeated ones.
    """
    return pandas_udf(_compact_series, "string")(text)
