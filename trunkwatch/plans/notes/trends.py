"""Co-occurrence and trend analysis of the entities mentioned in customer notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, trunc, unix_date

from trunkwatch.functions import clock
from trunkwatch.functions.entities import LABELS
from trunkwatch.functions.text import null_if_empty
from trunkwatch.operators import spikes
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.note_records import mentions
from trunkwatch.operators.ranking import top_n_per_group
from trunkwatch.session import get_parallelism
from trunkwatch.sources.tables import CARE_NOTES, ENTITY_SPANS

_TOP_N_ENTITIES = 5


def _read_mentions_with_dates(
    spark: SparkSession, data_dir: str, *labels: str
) -> DataFrame:
    notes = CARE_NOTES.read(spark, data_dir).filter(col("start_ts").isNotNull())
    note_dates = notes.select(
        "note_id",
        null_if_empty("can").alias("can"),
        clock.utc_date("start_ts").alias("note_date"),
    )
    return mentions(ENTITY_SPANS.read(spark, data_dir), *labels).join(
        note_dates, "note_id"
    )


def service_issue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each service and issue mentioned in the same note."""
    entity_mentions = materialize(
        mentions(ENTITY_SPANS.read(spark, data_dir), "SERVICE", "ISSUE")
    )
    services, issues = (
        entity_mentions.filter(col("label") == label).select(
            "note_id", col("entity").alias(label.lower())
        )
        for label in ("SERVICE", "ISSUE")
    )
    paired_services = services.join(issues, "note_id", "semi")
    paired_issues = issues.join(services, "note_id", "semi")
    paired_note_count = paired_services.select(count_distinct("note_id")).scalar()
    marginal_product = col("service_notes").cast("double") * col("issue_notes")
    return (
        SkewSafeLookup(issues, ["note_id"])
        .join(
            services.repartition(get_parallelism(spark), "note_id", "service"),
            spread_by="service",
        )
        .groupBy("service", "issue")
        .agg(count("*").alias("notes"))
        .join(
            paired_services.groupBy("service").agg(count("*").alias("service_notes")),
            "service",
        )
        .join(
            paired_issues.groupBy("issue").agg(count("*").alias("issue_notes")), "issue"
        )
        .select("service", "issue", "notes", "service_notes", "issue_notes")
        .withColumn(
            "lift", col("notes").cast("double") * paired_note_count / marginal_product
        )
    )


def top_entities_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five entities by note count for each label and week (starting Monday, UTC)."""
    weekly_counts = (
        _read_mentions_with_dates(spark, data_dir, *LABELS)
        .groupBy(trunc("note_date", "week").alias("week_start"), "label", "entity")
        .agg(count("*").alias("notes"), count_distinct("can").alias("accounts"))
    )
    top_entities = top_n_per_group(
        weekly_counts, ["week_start", "label"], "notes", "entity", _TOP_N_ENTITIES
    )
    return top_entities.select(
        "week_start", "label", "position", "entity", "notes", "accounts"
    )


def issue_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an issue's note count spikes above its 12-day rolling baseline, such as during an outage."""
    issue_mentions = _read_mentions_with_dates(spark, data_dir, "ISSUE")
    daily_counts = issue_mentions.groupBy(
        col("entity").alias("issue"), "note_date"
    ).agg(count("*").alias("notes"))
    scored = spikes.score_zero_filled(
        daily_counts, "issue", unix_date("note_date"), count="notes"
    )
    return scored.filter("is_anomaly").select(
        "issue", "note_date", "notes", "rolling_average", "upper_bound"
    )


def promo_end_contact_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts and amount mentions by week offset from the customer's promotion end (negative is before)."""
    day_offset = clock.window_index("start_ts", clock.DAY) - clock.window_index(
        "promo_end", clock.DAY
    )
    notes = CARE_NOTES.read(spark, data_dir).filter(
        col("start_ts").isNotNull() & col("promo_end").isNotNull()
    )
    amounts = ENTITY_SPANS.read(spark, data_dir).filter(col("span_label") == "AMOUNT")
    return (
        notes.join(
            amounts.select("note_id").distinct().withColumn("has_amount", lit(True)),
            "note_id",
            "left",
        )
        .groupBy(clock.floor_div(day_offset, 7).cast("int").alias("week_offset"))
        .agg(
            count("*").alias("notes"),
            count_distinct(null_if_empty("can")).alias("accounts"),
            count("has_amount").alias("with_amount"),
        )
        .withColumn("amount_share", col("with_amount") / col("notes"))
    )
