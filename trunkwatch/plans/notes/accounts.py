"""Per-account views of the customer note archive.

A single business account can hold any share of the notes. To handle this skew, accounts are only
ever aggregated, which benefits from Spark's partial aggregation, or split into slices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from trunkwatch.functions import clock, money
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.note_records import known_type, mentions
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.operators.ranking import most_frequent
from trunkwatch.sources.endpoints import Source
from trunkwatch.sources.tables import CARE_NOTES, ENTITY_SPANS
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output

_REPEAT_CONTACT_SECONDS = 7 * clock.DAY


def _filter_notes_with_account(notes: DataFrame) -> DataFrame:
    return notes.filter(col("can") != "")


def _read_dated_account_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _filter_notes_with_account(CARE_NOTES.read(spark, data_dir))
        .select("note_id", "can", "start_ts")
        .dropna()
    )


def account_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's note count, most frequent note type and mentioned services and issues."""
    notes = _filter_notes_with_account(CARE_NOTES.read(spark, data_dir))
    type_stats = notes.groupBy("can", known_type().alias("type")).agg(
        count("*").alias("count"),
        F.min("start_ts").alias("first"),
        F.max("start_ts").alias("last"),
    )
    accounts = type_stats.groupBy("can").agg(
        F.sum("count").alias("notes"),
        F.min("first").alias("first_note_at"),
        F.max("last").alias("last_note_at"),
        most_frequent("type", "count").alias("top_note_type"),
    )

    def collect_entities(label: str) -> Column:
        return sort_array(collect_set(when(col("label") == label, col("entity"))))

    account_entities = (
        mentions(ENTITY_SPANS.read(spark, data_dir), "SERVICE", "ISSUE")
        .join(notes, "note_id")
        .groupBy("can")
        .agg(
            collect_entities("SERVICE").alias("services"),
            collect_entities("ISSUE").alias("issues"),
        )
    )
    entity_columns = {name: coalesce(name, array()) for name in ("services", "issues")}
    return accounts.join(account_entities, "can", "left").withColumns(entity_columns)


def account_credit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the monetary amounts tagged in each account's notes per UTC month, for finance."""
    spans = (
        ENTITY_SPANS.read(spark, data_dir)
        .filter(col("span_label") == "AMOUNT")
        .drop("span_label")
        .distinct()
    )
    return (
        spans.select("note_id", money.cents(col("span_text")).alias("cents"))
        .join(_read_dated_account_notes(spark, data_dir), "note_id")
        .groupBy("can", trunc(clock.utc_date("start_ts"), "month").alias("month_start"))
        .agg(
            count("*").alias("mentions"),
            count_if(col("cents").isNull()).alias("unreadable"),
            zeroifnull(F.sum("cents")).alias("total_cents"),
            F.max("cents").alias("max_cents"),
        )
    )


def repeat_issue_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes in which a customer raises an issue again within a week of last raising it."""
    issues = mentions(ENTITY_SPANS.read(spark, data_dir), "ISSUE").select(
        "note_id", col("entity").alias("issue")
    )
    contacts = materialize(
        issues.join(_read_dated_account_notes(spark, data_dir), "note_id")
    )
    ordered = OrderedRows(
        contacts, ["can", "issue"], [unix_micros("start_ts"), col("note_id")]
    )
    gap_micros = clock.micros_between("previous.start_ts", "start_ts")
    return (
        ordered.with_max_before(previous=struct("start_ts", "note_id"))
        .filter(gap_micros <= _REPEAT_CONTACT_SECONDS * clock.MICROS_PER_SECOND)
        .select(
            "note_id",
            "issue",
            "can",
            col("previous.note_id").alias("prev_note_id"),
            clock.floor_div(gap_micros, clock.MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def latest_note_table(path: str) -> ChangeLog:
    """Return the table of each account's latest note and ``notes`` count. A batch writes only its own accounts."""
    note_columns = ("note_id", "note_type", "note_text", "start_ts", "promo_end")

    def merge_notes(notes: DataFrame) -> DataFrame:
        # Nulls sort first in struct comparisons, so a note without a timestamp counts as the oldest.
        latest = max_by(struct(*note_columns), struct("start_ts", "note_id")).alias(
            "newest"
        )
        return (
            notes.groupBy("can")
            .agg(latest, F.sum("notes").alias("notes"))
            .select("can", "newest.*", "notes")
        )

    schema = (
        "can string, note_id bigint, note_type string, note_text string, start_ts timestamp, promo_end timestamp, "
        "notes bigint"
    )
    return ChangeLog(path, schema, merge_notes)


def merge_latest_notes(job: StreamJob, source: Source, table: str) -> Report:
    """Upsert each account's latest note, regardless of the order in which notes arrive."""
    notes = _filter_notes_with_account(job.read(source, CARE_NOTES.schema)).withColumn(
        "notes", lit(1)
    )
    return job.for_each_batch(
        job.counting(notes, merged=True), latest_note_table(table).merge
    )


def account_latest_note_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the note archive through :func:`merge_latest_notes` in several batches and return the table."""
    table_path = create_scratch_output(spark).path
    merge_latest_notes(
        Replay(spark), CARE_NOTES.in_batches(spark, data_dir), table_path
    )
    return latest_note_table(table_path).read(spark)
