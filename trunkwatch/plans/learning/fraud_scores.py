"""Score foreign numbers by how closely their calling behaviour resembles fraud confirmed by the fraud desk."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stack,
    when,
)

from trunkwatch.functions import clock, phone
from trunkwatch.operators.call_records import get_latest_verdicts
from trunkwatch.operators.materialize import cached, observe_counts, materialize
from trunkwatch.plans.learning import is_held_out
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS, CALLER_REVIEWS
from trunkwatch.streaming.job import Report, create_scratch_output

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "placed",
    "received",
    "callees",
    "callers",
    "active_hours",
    "busiest_hour",
)
_PLACED_SHARE_COLUMNS = ("callees", "busiest_hour", "false_claims")
FEATURES = [
    *(f"log_{name}" for name in _COUNT_COLUMNS),
    *(f"{name}_share" for name in _PLACED_SHARE_COLUMNS),
    "received_share",
]

# Round coarsely enough to mask differences caused by floating-point summation order during training.
_SCORE_DECIMALS = 4


def _aggregate_call_counts(calls: DataFrame) -> DataFrame:
    """Count calls per foreign ``address``, pre-aggregating by hour and by partner to limit skew from gateways."""
    endpoints = stack(
        lit(2),
        "from_address",
        "to_address",
        lit(True),
        "to_address",
        "from_address",
        lit(False),
    )
    is_caller = col("is_caller")

    def build_direction_aggs(
        matches_direction: Column, calls_alias: str, partners_alias: str
    ) -> list[Column]:
        return [
            F.sum(when(matches_direction, col("count"))).alias(calls_alias),
            count(when(matches_direction, col("partner"))).alias(partners_alias),
        ]

    partner_stats = (
        calls.select(endpoints.alias("address", "partner", "is_caller"))
        .filter(phone.is_foreign("address"))
        .groupBy("address", "partner", "is_caller")
        .count()
        .groupBy("address")
        .agg(
            *build_direction_aggs(is_caller, "placed", "callees"),
            *build_direction_aggs(~is_caller, "received", "callers"),
        )
    )
    hourly_stats = (
        calls.filter(phone.is_foreign("from_address"))
        .groupBy(
            col("from_address").alias("address"),
            clock.window_index("record_ts", clock.HOUR),
        )
        .agg(
            count("*").alias("calls"),
            count_if(
                phone.mismatches_dialing_code(
                    "from_address", "from_country_dialing_code"
                )
            ).alias("false_claims"),
        )
        .groupBy("address")
        .agg(
            count("*").alias("active_hours"),
            F.max("calls").alias("busiest_hour"),
            F.sum("false_claims").alias("false_claims"),
        )
    )
    return partner_stats.join(hourly_stats, "address", "left").fillna(0)


def build_caller_features(calls: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` for every foreign ``address`` that placed or received a call."""
    placed = col("placed")
    received = col("received")
    return _aggregate_call_counts(calls).select(
        "address",
        *(log1p(name).alias(f"log_{name}") for name in _COUNT_COLUMNS),
        *(
            (col(name) / greatest(placed, lit(1))).alias(f"{name}_share")
            for name in _PLACED_SHARE_COLUMNS
        ),
        (received / (placed + received)).alias("received_share"),
    )


def fit_scorer(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on the ``FEATURES``, which takes only a few passes over the data.

    A weak prior of one fraudulent and one clean example keeps the fit well defined when a class is missing.
    """
    prior = training_df.sparkSession.range(0, 2, 1, 1).select(
        *(lit(0.0).alias(name) for name in FEATURES),
        col("id").alias("label"),
        lit(0.01).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=0.005, tol=1e-4
        ),
    ]
    with cached(
        training_df.select(*FEATURES, "label", lit(1.0).alias("weight")).unionByName(
            prior
        )
    ) as weighted:
        return Pipeline(stages=stages).fit(weighted)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``score`` column with the probability that the fraud desk would confirm the number as fraudulent."""
    return model.transform(features).withColumn(
        "score", F.round("prediction", _SCORE_DECIMALS)
    )


def train_fraud_scorer(
    spark: SparkSession, calls: Source, reviews: Source, model_path: str, output: Sink
) -> Report:
    """Train on 80% of the fraud desk's verdicts, score every foreign number and evaluate on the holdout set."""
    labels = get_latest_verdicts(reviews.read(spark, CALLER_REVIEWS.schema)).select(
        "address",
        col("is_fraud").cast("double").alias("label"),
        when(is_held_out("review_id"), "test").otherwise("train").alias("split"),
    )
    features = build_caller_features(calls.read(spark, CALL_EVENTS.schema))
    dataset = materialize(
        features.join(labels, "address", "left").fillna({"split": "unlabelled"})
    )
    is_train = col("split") == "train"
    is_test = col("split") == "test"

    model = fit_scorer(dataset.filter(is_train))
    model.save(model_path)
    scored = score(dataset, model)
    scores, observation = observe_counts(
        scored.select("address", "split", "score"),
        scored=True,
        train=is_train,
        test=is_test,
    )
    output.write(scores)
    if observation.get["test"] == 0:
        return observation.get
    area_under_roc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored.filter(is_test)
    )
    return {**observation.get, "area_under_roc": area_under_roc}


def caller_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`train_fraud_scorer` and return every foreign number with its fraud score between 0 and 1."""
    model_path = create_scratch_output(spark).path
    output = create_scratch_output(spark)
    sources = CALL_EVENTS.folder(data_dir), CALLER_REVIEWS.folder(data_dir)
    report = train_fraud_scorer(spark, *sources, model_path, output)
    log.info("fraud scorer: %s", report)
    return output.read(spark, "address string, split string, score double")


def apply_fraud_scorer(
    spark: SparkSession, calls: Source, model_path: str, output: Sink
) -> Report:
    """Score foreign numbers with a saved model. ``calls`` should span as many days as the training data did."""
    features = build_caller_features(calls.read(spark, CALL_EVENTS.schema))
    scores, observation = observe_counts(
        score(features, PipelineModel.load(model_path)).select("address", "score"),
        scored=True,
    )
    output.write(scores)
    return observation.get
