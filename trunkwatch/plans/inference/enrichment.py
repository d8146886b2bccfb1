"""Streaming jobs that send notes to the entity model. Every note produces an output row, even if the model fails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    to_json,
    try_subtract,
    unix_millis,
    when,
)

from trunkwatch.functions import entities
from trunkwatch.functions.entities import LIST_COLUMNS, LISTS_SCHEMA
from trunkwatch.functions.text import preview
from trunkwatch.operators import note_csv
from trunkwatch.operators.materialize import cached
from trunkwatch.operators.models import (
    RESPONSE_JSON,
    FOLDER_LIMITS,
    HTTP_OK,
    MESSAGE_LIMITS,
    RELAY_LIMITS,
    Model,
    RecordedModel,
    RequestLimits,
)
from trunkwatch.operators.note_records import NOTE_KEYS, parse_notes
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_CSV_LINES, NOTE_MESSAGES
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.sampling import EveryNthSampler

ENRICHED_SCHEMA = (
    f"record_id bigint, can string, note_type string, preview string, {LISTS_SCHEMA}, inference_ms bigint, "
    "answered boolean"
)

_LOG_INTERVAL = 10
_LOGGED_LABELS = ("SERVICE", "ISSUE", "AMOUNT", "PERSON")


def tag_notes(
    notes: DataFrame, id_column: str, model: Model, limits: RequestLimits
) -> DataFrame:
    """Run inference on each note's ``can``, ``note_type`` and ``text``.

    Adds ``reply``, its seven entity list columns and ``answered``, which is true if the model returned
    HTTP 200 with valid JSON within the timeout.
    """
    responses = model.ask(notes, id_column, to_json(struct(*NOTE_KEYS)), limits)
    entity_columns = {
        name: RESPONSE_JSON.texts(label) for label, name in LIST_COLUMNS.items()
    }
    tagged = limits.parse_good_answers(responses).withColumns(
        {**entity_columns, "answered": RESPONSE_JSON.is_valid()}
    )
    return tagged.drop(RESPONSE_JSON.parsed_name)


def _enrich_notes(notes: DataFrame, model: Model) -> DataFrame:
    reply = col("reply")
    is_http_error = MESSAGE_LIMITS.answered() & (reply["status"] != HTTP_OK)
    return tag_notes(notes, "record_id", model, MESSAGE_LIMITS).select(
        "record_id",
        "topic_partition",
        "event_ms",
        "can",
        "note_type",
        preview(col("text")).alias("preview"),
        *LIST_COLUMNS.values(),
        when(col("answered") | is_http_error, reply["elapsed_ms"])
        .otherwise(0)
        .alias("inference_ms"),
        "answered",
    )


def _build_log_entries(results: DataFrame) -> DataFrame:
    latency = try_subtract(unix_millis(current_timestamp()), "event_ms").alias(
        "e2e_latency_ms"
    )
    text = col("preview").alias("text")
    entry = struct(
        "can",
        "note_type",
        "inference_ms",
        latency,
        text,
        *entities.alias_lists_by_label(_LOGGED_LABELS),
    )
    return results.select("record_id", to_json(entry).alias("entry"))


def enrich_notes(
    job: StreamJob,
    source: Source,
    model: Model,
    output: Sink,
    unreadable: Sink | None = None,
    sample_log: Sink | None = None,
) -> Report:
    """Enrich each note message with the entities the model extracts, leaving the lists empty if the model fails.

    Messages that cannot be parsed as notes go to the ``unreadable`` dead-letter sink. Every tenth result per
    topic partition is written to ``sample_log`` as JSON, with its end-to-end latency.
    """
    sampler = EveryNthSampler(job, _LOG_INTERVAL)
    is_readable = col("readable")
    is_answered = col("answered")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as records, cached(
            _enrich_notes(records.filter(is_readable), model)
        ) as results:
            output.write_batch(results, batch_id)
            if unreadable is not None:
                unreadable.write_batch(
                    records.filter(~is_readable).select("record_id", "payload"),
                    batch_id,
                )
            if sample_log is not None:
                sample_log.write_batch(
                    _build_log_entries(sampler.sample(results, batch_id)),
                    batch_id,
                    value="entry",
                )
            total_inference_ms = F.sum(when(is_answered, col("inference_ms")))
            job.tally(
                results,
                requests=count("*"),
                answered=count_if(is_answered),
                inference_ms=total_inference_ms,
            )
        job.report["mean_inference_ms"] = job.report["inference_ms"] // max(
            job.report["answered"], 1
        )

    messages = parse_notes(job.read(source, NOTE_MESSAGES.schema, spread=True)).select(
        "record_id",
        "topic_partition",
        "readable",
        "event_ms",
        *NOTE_KEYS,
        when(~is_readable, col("payload")).alias("payload"),
    )
    return job.for_each_batch(
        job.counting(messages, read=True, unreadable=~is_readable), process_batch
    )


def note_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the note topic through :func:`enrich_notes` using the recorded replies."""
    output = create_scratch_output(spark)
    model = RecordedModel(MODEL_REPLIES.read(spark, data_dir), "record_id")
    side_outputs = create_scratch_output(spark), create_scratch_output(spark)
    enrich_notes(
        Replay(spark), NOTE_MESSAGES.folder(data_dir), model, output, *side_outputs
    )
    return output.read(spark, ENRICHED_SCHEMA).drop("answered")


def enrich_note_folder(
    job: StreamJob, source: Source, model: Model, output: Sink
) -> Report:
    """Extract entities from each line of the CSV files landing in a folder, falling back to keywords if the model fails."""
    is_answered = col("answered")
    note_columns = [
        "line_id",
        "can",
        "note_type",
        col("text").alias("original_text"),
        (~is_answered).alias("used_fallback"),
    ]
    entity_columns = [
        when(is_answered, col(name))
        .otherwise(entities.entities_from_keywords(col("text"), label))
        .alias(name)
        for label, name in LIST_COLUMNS.items()
    ]
    message = to_json(
        struct("can", "note_type", "original_text", *entities.alias_lists_by_label())
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        tagged = tag_notes(
            note_csv.read_lines_by_position(lines), "line_id", model, FOLDER_LIMITS
        )
        results = tagged.select(*note_columns, *entity_columns).withColumn(
            "message", message
        )
        job.write_counted(
            results,
            output,
            batch_id,
            "message",
            notes=True,
            fallbacks=col("used_fallback"),
        )

    return job.for_each_batch(
        job.read(source, NOTE_CSV_LINES.schema, spread=True), process_batch
    )


def note_folder_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored CSV lines through :func:`enrich_note_folder` using the recorded replies."""
    output = create_scratch_output(spark)
    model = RecordedModel(MODEL_REPLIES.read(spark, data_dir), "line_id")
    enrich_note_folder(Replay(spark), NOTE_CSV_LINES.folder(data_dir), model, output)
    note_schema = "line_id bigint, can string, note_type string, original_text string"
    return output.read(spark, f"{note_schema}, used_fallback boolean, {LISTS_SCHEMA}")


def relay_messages(
    job: StreamJob, source: Source, model: Model, output: Sink
) -> Report:
    """Send each raw payload to the model and forward the response, or an error record if there is no response."""
    records = job.read(source, NOTE_MESSAGES.schema, spread=True).filter(
        col("payload").isNotNull()
    )
    reply = col("reply")
    failed = col("reply.status").isNull()
    error = when(reply.isNull(), "no reply").when(
        failed, coalesce(reply["error_text"], lit("null"))
    )
    response = when(~failed, coalesce(reply["body"], lit("")))
    error_record = to_json(struct(error.alias("error"), col("payload").alias("input")))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        results = model.ask(batch, "record_id", col("payload"), RELAY_LIMITS).select(
            "record_id",
            failed.alias("failed"),
            response.alias("response"),
            error.alias("error"),
            coalesce(response, error_record).alias("output"),
        )
        job.write_counted(
            results, output, batch_id, "output", requests=True, failures=col("failed")
        )

    return job.for_each_batch(records, process_batch)


def model_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the note topic through :func:`relay_messages` using the recorded replies."""
    output = create_scratch_output(spark)
    model = RecordedModel(MODEL_REPLIES.read(spark, data_dir), "record_id")
    relay_messages(Replay(spark), NOTE_MESSAGES.folder(data_dir), model, output)
    return output.read(
        spark,
        "record_id bigint, failed boolean, response string, error string, output string",
    )
