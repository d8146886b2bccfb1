"""Entity model inference with a hard per-request deadline and results in completion order."""

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from trunkwatch.functions.clock import MICROS_PER_SECOND
from trunkwatch.operators.admission import REQUEST_KEY, compute_start_times
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.models import (
    MESSAGE_LIMITS,
    Model,
    RecordedModel,
    RequestLimits,
)
from trunkwatch.operators.note_records import NOTE_KEYS, parse_notes
from trunkwatch.sources.endpoints import Sink, Source, column_names
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_MESSAGES
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.progress import WatermarkTracker, Step
from trunkwatch.streaming.sampling import SequenceNumberAssigner

_OUTCOME_SCHEMA = "timed_out boolean, status int, body string"
_REQUEST_SCHEMA = f"record_id bigint, topic_partition int, ready_us bigint, duration_us bigint, {_OUTCOME_SCHEMA}"
RESULT_SCHEMA = f"record_id bigint, topic_partition int, started_at timestamp, finished_at timestamp, position bigint, {_OUTCOME_SCHEMA}"


def _request_outcomes(
    notes: DataFrame, model: Model, limits: RequestLimits
) -> DataFrame:
    """Call the model and return each note's outcome and duration. A missing or late reply uses the timeout as its duration."""
    reply = col("reply")
    within_deadline = coalesce(reply["elapsed_ms"] <= limits.timeout_ms, lit(False))
    duration_ms = when(
        within_deadline, greatest(reply["elapsed_ms"], lit(0))
    ).otherwise(limits.timeout_ms)
    return model.ask(notes, "record_id", col("request"), limits).select(
        *REQUEST_KEY,
        unix_micros("arrived_at").alias("ready_us"),
        (duration_ms * 1000).alias("duration_us"),
        (~within_deadline).alias("timed_out"),
        *(
            when(within_deadline, reply[name]).alias(name)
            for name in ("status", "body")
        ),
    )


def _with_request_timing(
    requests: DataFrame, limits: RequestLimits, now_seconds: float
) -> DataFrame:
    """Add each request's start and finish times, and ``is_settled``, true once no later request can finish before it."""
    started_us = col("started_us")
    finished_us = col("finished_us")
    timed_requests = requests.join(compute_start_times(requests, limits), REQUEST_KEY)
    timed_requests = materialize(
        timed_requests.withColumn("finished_us", started_us + col("duration_us"))
    )
    last_start_lookup = SkewSafeLookup(
        timed_requests.groupBy("topic_partition").agg(
            F.max(started_us).alias("last_us")
        ),
        ["topic_partition"],
    )
    is_settled = (finished_us < col("last_us")) | (
        finished_us <= now_seconds * MICROS_PER_SECOND
    )
    return last_start_lookup.join(timed_requests, spread_by="record_id").withColumn(
        "is_settled", is_settled
    )


def request_under_deadline(
    job: StreamJob,
    source: Source,
    model: Model,
    output: Sink,
    deadline_ms: int = MESSAGE_LIMITS.timeout_ms,
    max_in_flight: int = MESSAGE_LIMITS.max_in_flight,
) -> Report:
    """Send notes to the model concurrently and write each outcome once, numbered in completion order.

    A request that exceeds its deadline always ends there and is marked ``timed_out``, with null status and body.
    Start and finish times are based on a note's arrival time, not its micro-batch. They are simulated from the
    measured durations, with each topic partition sending in offset order and at most ``max_in_flight`` requests
    open. Live requests apply that limit per task. A result is written once a later start in its partition, or
    the current time, guarantees that no other request can finish before it.
    """
    limits = RequestLimits(deadline_ms, max_in_flight)
    outcome_state = job.state("outcomes", _REQUEST_SCHEMA)
    in_flight_state = job.state("in_flight", _REQUEST_SCHEMA)
    sequencer = SequenceNumberAssigner(job, first_by=["finished_us"])
    is_readable = col("request").isNotNull()
    timestamp_columns = {
        "started_at": timestamp_micros("started_us"),
        "finished_at": timestamp_micros("finished_us"),
    }

    def process_batch(batch: DataFrame, step: Step) -> None:
        # Persist outcomes so a retried batch sees the same durations. Otherwise its output could conflict with the buffered rows.
        outcome_state.commit(
            step.batch_id, _request_outcomes(batch.filter(is_readable), model, limits)
        )
        requests = in_flight_state.read(before=step.batch_id).unionByName(
            outcome_state.read(before=step.batch_id + 1)
        )
        if requests.isEmpty():
            return
        timed_requests = _with_request_timing(requests, limits, step.now)
        pending = timed_requests.filter("NOT is_settled").withColumn(
            "ready_us", col("started_us")
        )
        in_flight_state.commit(step.batch_id, pending.select(requests.columns))
        results = sequencer.number(
            timed_requests.filter("is_settled"), step.batch_id
        ).withColumns(timestamp_columns)
        results = results.select(column_names(RESULT_SCHEMA))
        job.write_counted(
            results, output, step.batch_id, results=True, timeouts=col("timed_out")
        )

    request = when(col("readable"), to_json(struct(*NOTE_KEYS))).alias("request")
    notes = parse_notes(job.read(source, NOTE_MESSAGES.schema, spread=True)).select(
        *REQUEST_KEY, "arrived_at", request
    )
    # Topic partitions are independent here, so progress in one must not finalize results in another.
    return WatermarkTracker(job, disorder_seconds=inf).for_each_step(
        job.counting(notes, read=True, unreadable=~is_readable), process_batch
    )


def note_request_deadline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the note topic through :func:`request_under_deadline` using the recorded replies and durations."""
    output = create_scratch_output(spark)
    model = RecordedModel(MODEL_REPLIES.read(spark, data_dir), "record_id")
    request_under_deadline(
        Replay(spark, at_once=True), NOTE_MESSAGES.folder(data_dir), model, output
    )
    return output.read(spark, RESULT_SCHEMA)
