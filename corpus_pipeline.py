"""Turn raw documents into shuffled training token ids: language ID, deduplication, PII masking, mixing and encoding.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage takes the Spark session, the previous
stage's output and the data directory. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from trunkwatch.llm import bpe, language_id, minhash, pii
from trunkwatch.llm.queries import balance_sources, load_vocabulary, read_table
from trunkwatch.operators.materialize import materialize
from trunkwatch.session import create_session

MIN_LANGUAGE_SCORE = 0.5


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so operators cannot overwrite the originals."""
    return docs.select(struct("*").alias("row"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language score is below ``MIN_LANGUAGE_SCORE`` and fill null ``lang`` with the prediction.

    Language profiles are fitted on the labelled documents. Texts that are null, empty, have no letters or are mostly
    in an unseen script are dropped. If no document is labelled, only texts without letters are dropped.
    """
    profiles = language_id.fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_languages(_pack_rows(docs, "text"), profiles)
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping one document (the lowest id) per cluster."""
    return minhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type and recompute ``n_chars``. Null texts stay null."""
    return pii.mask_personal_data(docs, pii.fit_pii_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the sources, then shuffle. Null counts as a source, and copies keep their id."""
    return balance_sources(_pack_rows(docs, "doc_id", "text", "source")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty texts produce no tokens."""
    return bpe.encode_texts(docs, load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_duplicates),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and save the token ids."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
