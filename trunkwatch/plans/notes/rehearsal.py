"""Generate test data for the entity model by augmenting archived notes with synthetic phrases.

Each random value is a hash of the row ID, the seed and a per-field salt, so the output for a given
seed is deterministic regardless of row order, partitioning or recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    pmod,
    when,
    xxhash64,
)

from trunkwatch.functions.text import fill_template
from trunkwatch.sources.tables import CARE_NOTES

# Probability of adding each phrase type, listed in the order the phrases are appended.
PHRASE_PROBABILITIES = {"amount": 0.3, "person": 0.2, "location": 0.15, "org": 0.1}

# Fictional people, towns and departments.
_GIVEN_NAMES = (
    "Arvel",
    "Brisa",
    "Corwen",
    "Delphy",
    "Edrin",
    "Fenna",
    "Galen",
    "Hesper",
    "Ilka",
    "Joren",
)
_FAMILY_NAMES = (
    "Ashgrove",
    "Brindlewick",
    "Calloran",
    "Dunmarrow",
    "Elderfield",
    "Farrowby",
    "Glenholt",
    "Harrowell",
)
_TOWN_PREFIXES = (
    "Alder",
    "Birch",
    "Cedar",
    "Dapple",
    "Ember",
    "Flint",
    "Gorse",
    "Heron",
)
_TOWN_SUFFIXES = ("mere", "wick", "holm", "stead", "combe")
_DEPARTMENTS = (
    "Line Repair Desk",
    "Account Care Unit",
    "Credit Approvals",
    "Field Dispatch",
)


def _seeded_random_int(id_col: str, seed: int, salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64(id_col, lit(seed), lit(salt)), lit(upper_bound))


def _seeded_random_choice(
    id_col: str, seed: int, salt: str, options: Sequence[str]
) -> Column:
    return lit(list(options))[
        _seeded_random_int(id_col, seed, salt, len(options)).cast("int")
    ]


def augment_notes(
    notes: DataFrame, id_col: str, text_col: str, seed: int = 0
) -> DataFrame:
    """Add ``augmented_text`` (the text plus up to four entity phrases) and ``added`` (the phrase types appended)."""

    def choice(salt: str, options: Sequence[str]) -> Column:
        return _seeded_random_choice(id_col, seed, salt, options)

    cents = _seeded_random_int(id_col, seed, "cents", 490_01) + 10_00
    phrases = {
        "amount": fill_template("Amount: ${}", (cents / 100).cast("decimal(5,2)")),
        "person": fill_template(
            "Handled by {} {}",
            choice("given", _GIVEN_NAMES),
            choice("family", _FAMILY_NAMES),
        ),
        "location": fill_template(
            "Location: {}{}",
            choice("stem", _TOWN_PREFIXES),
            choice("ending", _TOWN_SUFFIXES),
        ),
        "org": fill_template("Dept: {}", choice("department", _DEPARTMENTS)),
    }
    is_selected = {
        kind: _seeded_random_int(id_col, seed, kind, 10**6) < probability * 10**6
        for kind, probability in PHRASE_PROBABILITIES.items()
    }
    return notes.withColumns(
        {
            "augmented_text": concat_ws(
                " ",
                text_col,
                *(when(is_selected[kind], phrases[kind]) for kind in is_selected),
            ),
            "added": array_compact(
                array(*(when(is_selected[kind], kind) for kind in is_selected))
            ),
        }
    )


def augment_archived_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived notes with amount, person, location and department phrases randomly appended."""
    notes = CARE_NOTES.read(spark, data_dir).filter(col("note_text").isNotNull())
    return augment_notes(notes, "note_id", "note_text").select(
        "note_id", "augmented_text", "added"
    )
