"""Store the entity model's inference results and detect messages that timed out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    posexplode,
    struct,
    unix_seconds,
)

from trunkwatch.functions import clock
from trunkwatch.functions.entities import LABELS
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.operators.models import (
    RESPONSE_JSON,
    HTTP_OK,
    MESSAGE_LIMITS,
    with_reply_struct,
)
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_MESSAGES
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.merge import DEFAULT_NUM_BUCKETS, MergedTable
from trunkwatch.streaming.progress import WatermarkTracker, Step

_IDS_PER_STRIPE = 2**20
# Replies are logged in send order, so the watermark tracks the log as an extra partition alongside the messages.
_REPLY_LOG_PARTITION = -1


def store_reply_entities(spark: SparkSession, source: Source, output: Sink) -> Report:
    """Flatten the model's successful replies into one row per entity, for analysts."""
    replies = with_reply_struct(
        source.read(spark, MODEL_REPLIES.schema, spread=True).filter(
            col("status") == HTTP_OK
        )
    )
    id_columns = ["reply_id", "record_id", "line_id"]
    entities = (
        RESPONSE_JSON.parse(replies)
        .select(
            *id_columns, *(RESPONSE_JSON.texts(label).alias(label) for label in LABELS)
        )
        .unpivot(id_columns, list(LABELS), "label", "list")
        .select(*id_columns, "label", posexplode("list").alias("index", "entity"))
        .select(
            "reply_id",
            "label",
            (col("index") + 1).alias("position"),
            "entity",
            "record_id",
            "line_id",
        )
    )
    entities, observation = observe_counts(entities, entities=True)
    output.write(entities)
    return observation.get


def model_reply_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`store_reply_entities` on the recorded replies and return the entity table."""
    output = create_scratch_output(spark)
    store_reply_entities(spark, MODEL_REPLIES.folder(data_dir), output)
    return output.read(
        spark,
        "reply_id bigint, label string, position int, entity string, record_id bigint, line_id bigint",
    )


def current_result_table(path: str, buckets: int = DEFAULT_NUM_BUCKETS) -> MergedTable:
    """Return the table of each message's latest valid reply, or its latest reply if none is valid.

    Rows are bucketed by stripes (ranges of consecutive record ids). Replies refer to recent messages,
    so a micro-batch touches few buckets.
    """

    def merge_replies(replies: DataFrame) -> DataFrame:
        reply = struct(
            "reply_id", "status", "body", "model_version", "needs_retry", "sent_at"
        )
        current = max_by(
            reply, struct(~col("needs_retry"), "sent_at", "reply_id")
        ).alias("current")
        merged = replies.groupBy("record_id").agg(
            current, F.sum("attempts").alias("attempts")
        )
        return merged.select("record_id", "current.*", "attempts")

    schema = (
        "record_id bigint, reply_id bigint, status int, body string, model_version string, attempts bigint, "
        "needs_retry boolean, sent_at timestamp"
    )
    return MergedTable.bucketed(
        path,
        schema,
        merge_replies,
        clock.floor_div(col("record_id"), _IDS_PER_STRIPE),
        buckets,
    )


def merge_inference_results(
    job: StreamJob, source: Source, table: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> Report:
    """Upsert the current result for each message as retries arrive. A failure never overwrites a success."""
    replies = with_reply_struct(
        job.read(source, MODEL_REPLIES.schema).filter(col("record_id").isNotNull())
    )
    attempts = (
        MESSAGE_LIMITS.parse_good_answers(replies)
        .withColumns({"attempts": lit(1), "needs_retry": ~RESPONSE_JSON.is_valid()})
        .drop("line_id", "error_text", "reply", RESPONSE_JSON.parsed_name)
    )
    return job.for_each_batch(
        job.counting(attempts, merged=True), current_result_table(table, buckets).merge
    )


def inference_result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the replies through :func:`merge_inference_results` in several batches and return the table."""
    table_path = create_scratch_output(spark).path
    merge_inference_results(
        Replay(spark), MODEL_REPLIES.in_batches(spark, data_dir), table_path
    )
    return current_result_table(table_path).read(spark).drop("sent_at")


def _find_timed_out_messages(
    messages: DataFrame, replies: DataFrame, deadline_seconds: int
) -> DataFrame:
    """Return messages with no HTTP 200 reply within the deadline, with their count of failed replies within it."""
    message_lookup = SkewSafeLookup(
        messages.select("record_id", "topic_partition", "arrived_at"), ["record_id"]
    )
    on_time_replies = message_lookup.join(
        replies.select("record_id", "reply_id", "status", "finished_at"),
        spread_by="reply_id",
    ).filter(
        col("finished_at").between(
            col("arrived_at"), clock.add_seconds("arrived_at", deadline_seconds)
        )
    )
    reply_counts = on_time_replies.groupBy("record_id").agg(
        count("*").alias("failed_in_time"),
        count_if(col("status") == HTTP_OK).alias("successes"),
    )
    joined = message_lookup.table.join(reply_counts, "record_id", "left").fillna(
        {"failed_in_time": 0, "successes": 0}
    )
    return joined.filter(col("successes") == 0).drop("successes")


def report_reply_timeouts(
    job: StreamJob,
    messages: Source,
    replies: Source,
    output: Sink,
    deadline_seconds: int = 10,
) -> Report:
    """Report the messages without a successful reply within ``deadline_seconds`` of their arrival.

    A message is evaluated only once every message partition and the reply log have advanced past its
    deadline, so any of them may run ahead. Until then it is buffered in the checkpoint, along with
    the replies that could match it.
    """
    arrivals = job.read(messages, NOTE_MESSAGES.schema).select(
        "record_id", "topic_partition", "arrived_at"
    )
    attempts = job.read(replies, MODEL_REPLIES.schema).select(
        "record_id",
        lit(_REPLY_LOG_PARTITION).alias("topic_partition"),
        col("sent_at").alias("arrived_at"),
        "reply_id",
        "status",
        clock.add_millis("sent_at", col("elapsed_ms")).alias("finished_at"),
    )
    is_reply = col("reply_id").isNotNull()
    finished_seconds = unix_seconds("finished_at")
    message_buffer = PendingRowBuffer(
        job, "messages", due=unix_seconds("arrived_at") + deadline_seconds + 1
    )
    reply_buffer = PendingRowBuffer(
        job, "replies", due=finished_seconds + deadline_seconds + 1
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        new_replies = batch.filter(is_reply).drop("topic_partition", "arrived_at")
        if not step.is_whole_stream:
            job.set_aside(
                new_replies.filter(finished_seconds < step.before),
                "replies",
                step.batch_id,
            )
        candidate_replies = new_replies.unionByName(
            reply_buffer.remember(new_replies, step)
        )
        if (
            due_messages := message_buffer.release(
                batch.filter(~is_reply).select(arrivals.columns), step
            )
        ) is not None:
            output.write_batch(
                _find_timed_out_messages(
                    due_messages, candidate_replies, deadline_seconds
                ),
                step.batch_id,
            )

    events = arrivals.unionByName(
        attempts.dropna(subset="record_id"), allowMissingColumns=True
    )
    events = job.counting(events, messages=~is_reply, replies=is_reply)
    return WatermarkTracker(job, also_awaited=[_REPLY_LOG_PARTITION]).for_each_step(
        events, process_batch
    )


def note_reply_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`report_reply_timeouts` on the recorded messages and replies and return the timed-out messages."""
    output = create_scratch_output(spark)
    report_reply_timeouts(
        Replay(spark),
        NOTE_MESSAGES.folder(data_dir),
        MODEL_REPLIES.folder(data_dir),
        output,
    )
    return output.read(
        spark,
        "record_id bigint, topic_partition int, arrived_at timestamp, failed_in_time bigint",
    )
