"""Column functions for parsing CSV text stored in a string column.

Each file has its own header, so ``from_csv`` and its fixed schema cannot be used. All regexes use
possessive quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    split,
    transform,
    translate,
    when,
)

_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _split_with_fast_path(text: Column, quote_aware_fields: Column) -> Column:
    """Split on commas if the text has no quotes (the common case); otherwise use the quote-aware result."""
    return when(text.contains('"'), quote_aware_fields).otherwise(split(text, ","))


def split_line(line: Column) -> Column:
    """Split an export line into fields and remove all double quotes.

    A comma is a delimiter if an even number of quotes follows it, so lines with an unbalanced quote
    parse unambiguously. Prepending a quote to such lines allows them to be parsed left to right.
    """
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    balanced_line = concat(repeat(lit('"'), quote_count % 2), line, lit(","))
    raw_fields = regexp_extract_all(balanced_line, lit(r'((?:[^",]++|"[^"]*+")*+),'), 1)
    return _split_with_fast_path(
        line, transform(raw_fields, lambda field: replace(field, lit('"')))
    )


def records(text: Column) -> Column:
    """Split standard CSV text into records. Quoted fields may span lines; empty lines are skipped."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_into_chunks(text: Column, records_per_chunk: int) -> Column:
    """Split standard CSV text into chunks of ``records_per_chunk`` records. The last chunk may be smaller."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{records_per_chunk}}}+"), 0
    )


def first_record(text: Column) -> Column:
    """Return the first record of standard CSV text, or an empty string if there is none."""
    return regexp_extract(text, _RECORD_PATTERN, 0)


def fields(record: Column) -> Column:
    """Split a standard CSV record into unquoted fields."""

    def unquote(field: Column) -> Column:
        body, suffix = (
            regexp_extract(field, rf'(?s)"({_QUOTED_BODY_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(body, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return _split_with_fast_path(record, transform(raw_fields, unquote))


def position(header: Column, column_name: str) -> Column:
    """Return the zero-based index of the first ``column_name`` in the header, or null if it is missing."""
    return (nullif(array_position(header, column_name), lit(0)) - 1).cast("int")


def decode(content: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8 or any single-byte code page, replacing undefined bytes with U+FFFD.

    Spark does not support legacy code pages, so these are decoded as Latin-1 and then translated.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return make_valid_utf8(content.cast("string"))
    decoder_cls = codecs.getincrementaldecoder(encoding)
    char_map = {
        chr(byte): decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    }
    if any(len(char) != 1 for char in char_map.values()):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte encoding")
    replacements = {
        latin1_char: char
        for latin1_char, char in char_map.items()
        if latin1_char != char
    }
    return translate(
        F.decode(content, "ISO-8859-1"),
        "".join(replacements),
        "".join(replacements.values()),
    )
