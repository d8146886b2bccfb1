"""Ledger of calls involving confirmed fraud numbers, updated retroactively when review verdicts change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, expr, lit, max_by, pmod

from trunkwatch.functions import phone
from trunkwatch.operators.call_records import get_latest_verdicts
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import cached
from trunkwatch.sources.endpoints import Source
from trunkwatch.sources.tables import CALL_EVENTS, CALLER_REVIEWS
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output

_CALL_COLUMNS = (
    "record_id",
    "topic_partition",
    "record_ts",
    "from_address",
    "to_address",
)
_CALL_SIDE_SCHEMA = "record_id bigint, topic_partition int, side string, address string, other_address string, record_ts timestamp"
_VERDICT_SCHEMA = "review_id bigint, is_fraud boolean"
_NUM_ADDRESS_BUCKETS = 2**16
# Pushing down a filter on more buckets than this would prune few row groups.
_MAX_PUSHDOWN_BUCKETS = 256


def _deduplicate_by_latest_review(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all non-verdict columns, keeping the one with the highest ``review_id``."""
    grouped = rows.groupBy(rows.drop("review_id", "is_fraud").columns)
    return grouped.agg(
        F.max("review_id").alias("review_id"),
        max_by("is_fraud", "review_id").alias("is_fraud"),
    )


def _ledger_change_log(table: str) -> ChangeLog:
    """Return the ledger's change log. An entry is retracted by writing it again with the review that clears it."""
    return ChangeLog(
        table, f"{_CALL_SIDE_SCHEMA}, {_VERDICT_SCHEMA}", _deduplicate_by_latest_review
    )


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """Read the current ledger: one row per call side whose ``address`` is flagged as fraud by review ``review_id``."""
    active_entries = _ledger_change_log(table).read(spark).filter("is_fraud")
    return active_entries.select(
        "record_id", "side", "address", "review_id", "other_address", "record_ts"
    )


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", pmod(F.hash("address"), lit(_NUM_ADDRESS_BUCKETS)))


def _explode_call_sides(calls: DataFrame) -> DataFrame:
    stack_expr = expr(
        "stack(2, 'caller', from_address, to_address, 'callee', to_address, from_address)"
    )
    sides = calls.select(
        "record_id",
        "topic_partition",
        "record_ts",
        stack_expr.alias("side", "address", "other_address"),
    )
    return sides.dropna(subset="address")


def _cluster_by_bucket(sides: DataFrame) -> DataFrame:
    """Cluster rows by bucket so lookups of a few addresses skip most files. A hot address spans several files."""
    return sides.repartitionByRange("bucket", "record_id").sortWithinPartitions(
        "bucket"
    )


def _merge_verdicts(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest verdict for each address that is flagged as fraud or was before this batch.

    ``is_new`` marks the verdicts that changed. An ``incoming`` verdict that duplicates a previous one is not new.
    """
    verdicts = previous.withColumn("earlier_id", col("review_id")).unionByName(
        incoming, allowMissingColumns=True
    )
    merged = verdicts.groupBy("address").agg(
        F.max("review_id").alias("review_id"),
        max_by("is_fraud", "review_id").alias("is_fraud"),
        F.max("earlier_id").alias("earlier_id"),
        max_by("is_fraud", "earlier_id").alias("was_fraud"),
    )
    is_new = ~(
        equal_null("review_id", "earlier_id") & equal_null("is_fraud", "was_fraud")
    )
    return merged.filter("is_fraud OR was_fraud").select(
        "address", "review_id", "is_fraud", is_new.alias("is_new")
    )


def _read_sides_to_reprocess(
    archived: DataFrame, domestic_archived: DataFrame, verdict_lookup: SkewSafeLookup
) -> DataFrame:
    """Return the archived call sides of addresses with a new verdict.

    No archive is scanned if there are no new verdicts. The domestic archive is scanned only if a domestic number has one.
    """
    new_verdicts = verdict_lookup.table.filter("is_new")
    buckets = _with_bucket(new_verdicts).select(
        "bucket", phone.is_home("address").alias("is_home")
    )
    # Sort domestic numbers first so the limited result still shows whether there are any.
    bucket_rows = buckets.orderBy(desc("is_home")).head(_MAX_PUSHDOWN_BUCKETS + 1)
    if any(row.is_home for row in bucket_rows):
        archived = archived.unionByName(domestic_archived)
    if len(bucket_rows) <= _MAX_PUSHDOWN_BUCKETS:
        archived = archived.filter(
            col("bucket").isin([row.bucket for row in bucket_rows])
        )
    # The new verdicts may be small enough to broadcast even if the full verdict table is not.
    lookup = (
        verdict_lookup
        if verdict_lookup.is_small
        else SkewSafeLookup(new_verdicts, ["address"])
    )
    return lookup.join(archived.drop("bucket"), spread_by="record_id").filter("is_new")


def keep_fraud_ledger(
    job: StreamJob, calls: Source, reviews: Source, table: str
) -> Report:
    """Maintain a ledger of all calls from or to numbers whose latest conclusive verdict is 'fraud'.

    A number's past calls are backfilled when it is flagged and retracted when it is cleared. The highest
    ``review_id`` takes precedence, so either stream may lag and batches may arrive out of order. Each batch
    writes only the entries it changes. Use ``read_ledger`` to read ``table``.
    """
    ledger = _ledger_change_log(table)
    verdict_log = ChangeLog(
        f"{job.checkpoint}/verdicts",
        f"address string, {_VERDICT_SCHEMA}",
        _deduplicate_by_latest_review,
    )
    archive = ChangeLog(
        f"{job.checkpoint}/call_sides",
        f"{_CALL_SIDE_SCHEMA}, bucket int",
        _cluster_by_bucket,
    )
    # Most call sides are domestic, but reviews target foreign numbers. Store them separately and sort only on compaction.
    domestic_archive = ChangeLog(
        f"{job.checkpoint}/home_sides",
        f"{_CALL_SIDE_SCHEMA}, bucket int",
        _cluster_by_bucket,
    )
    is_review = col("review_id").isNotNull()
    is_domestic = phone.is_home("address")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def read_history(log: ChangeLog) -> DataFrame:
            return log.changes(spark, before=batch_id)

        with cached(batch) as events:
            sides = _explode_call_sides(events.filter(~is_review))
            verdict_log.merge(
                get_latest_verdicts(events.filter(is_review)), batch_id, as_is=True
            )
            verdict_lookup = SkewSafeLookup(
                _merge_verdicts(
                    read_history(verdict_log), verdict_log.written_by(spark, batch_id)
                ),
                ["address"],
            )
            fraud_sides = verdict_lookup.join(sides, spread_by="record_id").filter(
                "is_fraud"
            )
            reprocessed_sides = _read_sides_to_reprocess(
                read_history(archive), read_history(domestic_archive), verdict_lookup
            )
            ledger.merge(
                fraud_sides.unionByName(reprocessed_sides).drop("is_new"), batch_id
            )
            archive.merge(_with_bucket(sides.filter(~is_domestic)), batch_id)
            domestic_archive.merge(
                _with_bucket(sides.filter(is_domestic)), batch_id, as_is=True
            )

    call_stream = job.read(calls, CALL_EVENTS.schema).select(*_CALL_COLUMNS)
    review_stream = job.read(reviews, CALLER_REVIEWS.schema).drop("reviewed_at")
    event_stream = call_stream.unionByName(review_stream, allowMissingColumns=True)
    return job.for_each_batch(
        job.counting(event_stream, calls=~is_review, reviews=is_review), process_batch
    )


def fraud_call_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored calls and reviews through :func:`keep_fraud_ledger` in several batches and return the ledger."""
    table = create_scratch_output(spark).path
    calls = CALL_EVENTS.in_batches(spark, data_dir, _CALL_COLUMNS)
    reviews = CALLER_REVIEWS.in_batches(spark, data_dir)
    keep_fraud_ledger(Replay(spark), calls, reviews, table)
    return read_ledger(spark, table)
