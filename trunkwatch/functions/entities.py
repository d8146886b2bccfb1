"""The seven entity types found in customer notes, and column functions for building their entity lists."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from trunkwatch.functions.text import contains_any

# Maps each entity model label to its output column.
LIST_COLUMNS = {
    "SERVICE": "services",
    "ISSUE": "issues",
    "AMOUNT": "amounts",
    "PERSON": "persons",
    "ACTION": "actions",
    "ORG": "orgs",
    "LOCATION": "locations",
}
LABELS = tuple(LIST_COLUMNS)
LISTS_SCHEMA = ", ".join(f"{name} array<string>" for name in LIST_COLUMNS.values())

# Keyword fallback rules: label -> (entity to emit, trigger keywords).
KEYWORD_RULES = {
    "SERVICE": ("telecom_service", ("internet", "phone")),
    "ISSUE": ("customer_issue", ("problem", "complaint")),
    "AMOUNT": ("payment_related", ("$", "dollar")),
}


def empty_entity_list() -> Column:
    """Return an empty string array. Entity lists are never null."""
    return array().cast("array<string>")


def contains_keyword(text: Column, label: str) -> Column:
    """Check whether the text contains any of the label's keywords, using a case-insensitive substring match."""
    _, keywords = KEYWORD_RULES[label]
    return contains_any(lower(text), keywords)


def entities_from_keywords(text: Column, label: str) -> Column:
    """Return the label's keyword fallback list: its fixed entity if a keyword matches, otherwise empty."""
    if label not in KEYWORD_RULES:
        return empty_entity_list()
    entity, _ = KEYWORD_RULES[label]
    return when(contains_keyword(text, label), array(lit(entity))).otherwise(
        empty_entity_list()
    )


def entities_from_spans(spans: Column, label: str) -> Column:
    """Return the label's distinct span texts from an ordered array of ``label`` and ``span_text`` structs."""
    matching_spans = F.filter(spans, lambda span: span["label"] == label)
    return coalesce(array_distinct(matching_spans["span_text"]), empty_entity_list())


def alias_lists_by_label(labels: Iterable[str] = LABELS) -> list[Column]:
    """Alias the entity list columns to the uppercase labels used in JSON messages."""
    return [col(LIST_COLUMNS[label]).alias(label) for label in labels]


def response() -> Column:
    """Serialize the entity list columns in the entity model's JSON response format."""
    return to_json(struct(*alias_lists_by_label()))
