"""Strict RFC 8259 JSON parsing built on Spark's variant type.

``from_json`` cannot distinguish a missing key from a null, ``12`` from ``"12"``, or an array from a
string that looks like one. The jobs route messages on these distinctions, and a variant preserves them.
This module extends ``try_parse_json`` to reject trailing content, keep the last value for duplicate
keys, and preserve the original formatting of numbers.
"""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from trunkwatch.functions.binding import bind_once, with_column_once
from trunkwatch.session import ensure_required_settings

# Unguessable key appended to the input. It parses at the expected position only if the input is exactly one JSON value.
_END_SENTINEL = f"end{secrets.token_hex(8)}"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)([-+.0-9eE]++)'
_LOSSLESS_TYPES = ("STRING", "BOOLEAN", "VOID")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or contains only JSON whitespace."""
    return coalesce(text.rlike(r"\A[ \t\r\n]*+\z"), lit(True))


def starts_like_object(text: Column) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _as_text(value: Column, null: str | None) -> Column:
    value_type = schema_of_variant(value)
    return (
        when(value_type.isin("STRING", "BOOLEAN"), value.cast("string"))
        .when(value_type == "VOID", null)
        .otherwise("")
    )


class JsonColumn:
    """Accessor for a JSON string column. :meth:`parse` runs once per row; the other methods query its result.

    A ``path`` is a top-level key or a nested path such as ``choices[0].message``.
    Keys are case-sensitive. If the text is not valid JSON, every path is treated as missing.
    """

    def __init__(self, name: str) -> None:
        self.parsed_name = f"_parsed_{name.rpartition('.')[2]}"
        self._text = name

    def parse(self, df: DataFrame, only_if: Column | bool = True) -> DataFrame:
        """Add the ``parsed_name`` column. Rows that fail ``only_if`` are not parsed and are treated as invalid."""
        ensure_required_settings(df.sparkSession)
        wrapped_json = when(
            lit(only_if),
            concat(lit("["), self._text, lit(f',{{"{_END_SENTINEL}":0}}]')),
        )

        def unwrap(wrapper: Column) -> Column:
            has_sentinel = try_variant_get(
                wrapper, f"$[1].{_END_SENTINEL}", "variant"
            ).isNotNull()
            return when(has_sentinel, try_variant_get(wrapper, "$[0]", "variant"))

        return with_column_once(
            df, self.parsed_name, bind_once(try_parse_json(wrapped_json), unwrap)
        )

    def is_valid(self) -> Column:
        """Check whether the text is exactly one JSON value of any type; false for null input."""
        return col(self.parsed_name).isNotNull()

    def is_object(self) -> Column:
        """Check whether the text is exactly one JSON object; false for null input."""
        return self.is_valid() & starts_like_object(col(self._text))

    def value(self, path: str) -> Column:
        """Return the value at ``path`` as a variant, or null if it is missing."""
        return self._get(path, "variant")

    def has(self, path: str) -> Column:
        """Check whether ``path`` exists, even if its value is a JSON null."""
        return self.value(path).isNotNull()

    def string(self, path: str) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(_is_string(self.value(path)), self._get(path, "string"))

    def integer(self, path: str) -> Column:
        """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
        return when(
            schema_of_variant(self.value(path)) == "BIGINT", self._get(path, "bigint")
        )

    def text(self, path: str, null: str | None = "null") -> Column:
        """Return the value as text: scalars as written, "" for arrays and objects, and ``null`` for a JSON null."""
        return coalesce(
            self.string(path),
            when(self.has(path), _as_text(self._as_written(path, "variant"), null)),
        )

    def size(self, path: str) -> Column:
        """Return the array length, or 0 if the value is not an array."""
        return coalesce(array_size(self._get(path, "array<variant>")), lit(0))

    def texts(self, path: str) -> Column:
        """Return the array elements formatted as in :meth:`text`, or an empty array if the value is not an array."""

        def to_strings(elements: Column) -> Column:
            reparsed = transform(
                self._as_written(path, "array<variant>"),
                lambda element: _as_text(element, "null"),
            )
            return when(~forall(elements, _is_string), reparsed).otherwise(
                elements.cast("array<string>")
            )

        return coalesce(
            bind_once(self._get(path, "array<variant>"), to_strings), array()
        )

    def members(self, keys: Sequence[str]) -> Column:
        """Return a struct of top-level values: strings unescaped, others as compact JSON, null if null or missing.

        Values are read from the parsed variant, which does not preserve number formatting or key order.
        The few rows where a requested value is a number, array or object are therefore parsed again.
        """
        string_schema = StructType([StructField(key, StringType()) for key in keys])
        is_lossy = reduce(
            or_,
            (
                ~schema_of_variant(self.value(key)).isin(*_LOSSLESS_TYPES)
                for key in keys
            ),
        )
        tagged_json = regexp_replace(
            self._text, _NEXT_NUMBER_PATTERN, f'$1"{_END_SENTINEL}$2"'
        )

        def restore_numbers(values: Column) -> Column:
            tagged_number_pattern = rf'"{_END_SENTINEL}([^"]*+)"|\A{_END_SENTINEL}'
            return struct(
                *(
                    regexp_replace(values[key], tagged_number_pattern, "$1").alias(key)
                    for key in keys
                )
            )

        reparsed = bind_once(from_json(tagged_json, string_schema), restore_numbers)
        from_variant = col(self.parsed_name).cast(string_schema)
        return when(self.is_object(), when(is_lossy, reparsed).otherwise(from_variant))

    def _get(self, path: str, data_type: str) -> Column:
        return try_variant_get(self.parsed_name, f"$.{path}", data_type)

    def _as_written(self, path: str, data_type: str) -> Column:
        """Reparse with numbers quoted to preserve their formatting. Only needed for the few non-string values."""
        quoted_json = regexp_replace(self._text, _NEXT_NUMBER_PATTERN, '$1"$2"')
        return try_variant_get(try_parse_json(quoted_json), f"$.{path}", data_type)


PAYLOAD = JsonColumn("payload")
