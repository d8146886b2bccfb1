"""Timeout and retry analysis for the entity model, based on its request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.models import (
    RESPONSE_JSON,
    HTTP_OK,
    MESSAGE_LIMITS,
    with_reply_struct,
)
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.sources.tables import MODEL_REPLIES

_CANDIDATE_TIMEOUTS_MS = [500, 1_000, 2_000, 5_000, 8_000, 10_000, 30_000]


def inference_timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valid replies lost and the mean wait time for each candidate timeout from 0.5 to 30 seconds."""
    replies = with_reply_struct(MODEL_REPLIES.read(spark, data_dir, spread=True))
    counts_by_latency = (
        RESPONSE_JSON.parse(replies, only_if=col("status") == HTTP_OK)
        .groupBy("elapsed_ms")
        .agg(
            count("*").alias("requests"),
            count_if(RESPONSE_JSON.is_valid()).alias("usable"),
        )
    )
    within_timeout = col("elapsed_ms") <= col("timeout_ms")
    valid_count = col("usable")
    return (
        counts_by_latency.withColumn("timeout_ms", explode(lit(_CANDIDATE_TIMEOUTS_MS)))
        .groupBy("timeout_ms")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(when(within_timeout, valid_count).otherwise(0)).alias("answered"),
            F.sum(when(within_timeout, 0).otherwise(valid_count)).alias("lost"),
            (
                F.sum(least("elapsed_ms", "timeout_ms") * col("requests"))
                / F.sum("requests")
            ).alias("avg_wait_ms"),
        )
    )


def inference_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry success rates by the outcome of a note's previous attempt, to show which failures to retry."""
    id_columns = ["record_id", "line_id"]
    replies = with_reply_struct(
        MODEL_REPLIES.read(spark, data_dir, spread=True).dropna(
            how="all", subset=id_columns
        )
    )
    attempts = materialize(
        MESSAGE_LIMITS.parse_good_answers(replies).select(
            struct(*id_columns).alias("note"),
            "reply_id",
            "sent_at",
            MESSAGE_LIMITS.outcome().alias("outcome"),
        )
    )
    ordered = OrderedRows(attempts, ["note"], [unix_micros("sent_at"), col("reply_id")])
    return (
        ordered.with_max_before(previous=struct("sent_at", "reply_id", "outcome"))
        .filter(col("previous").isNotNull())
        .groupBy(col("previous.outcome").alias("previous_outcome"))
        .agg(
            count("*").alias("retries"),
            count_if(col("outcome") == "ok").alias("succeeded"),
        )
        .withColumn("success_rate", col("succeeded") / col("retries"))
    )
