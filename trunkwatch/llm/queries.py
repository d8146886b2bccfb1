"""Queries that run each corpus operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

import hashlib
import os
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from trunkwatch.llm import bpe, language_id, licenses, mixing, pii, warc
from trunkwatch.llm.arrays import from_list_array, lengths_to_offsets
from trunkwatch.llm.embedding_dedup import find_near_duplicate_vectors
from trunkwatch.llm.frames import add_computed_columns
from trunkwatch.llm.lm_scoring import score_texts
from trunkwatch.llm.minhash import find_near_duplicate_clusters
from trunkwatch.llm.top_k import top_inner_products
from trunkwatch.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"

# Spark reads up to this many bytes in a single task, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is too small for one split per core."""
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df, total_bytes = spark.read.parquet(path), 0
    for file_size in files.iter_file_sizes(spark, path):
        if (total_bytes := total_bytes + file_size) >= num_cores * _MIN_SPLIT_BYTES:
            return df
    return df.repartition(num_cores)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def balance_sources(documents: DataFrame) -> DataFrame:
    """Sample one epoch, making each source's character share proportional to the square root of its current share."""
    length_with_eos = coalesce(length("text"), lit(0)) + 1
    return mixing.mix_sources(
        documents, mixing.temperature_weights(2), size=length_with_eos
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids are in no fold, so they stay in the training set."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    profiles = language_id.fit_language_profiles(documents.filter(~col("held_out")))
    return language_id.identify_languages(
        documents.select("doc_id", "held_out", "text"), profiles, keep_text=False
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read them back. Duplicate payloads are stored as revisit records."""
    archive_dir = f"{files.create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    headers = col("fields")
    payload = col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = col("http_fields")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(warc.payload_digest(payload))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the pattern-matched spans."""
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(documents, pii.fit_pii_tagger(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context-tree and unigram models trained on 80% of the documents."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(5, 1).alias("held_out"), "text"
    )
    return score_texts(documents, train=~col("held_out"))


def balanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the documents, upweighting small sources relative to large ones."""
    return balance_sources(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and their families as a sorted, comma-separated string."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(
        documents, licenses.fit_license_classifier(documents)
    ).select(
        "doc_id",
        array_join(array_sort(array_distinct("notices.family")), ",").alias("families"),
        size("notices").cast("long").alias("n_notices"),
        "notices",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(id_lists: pa.Array) -> list[list[str]]:
        ids, lengths = from_list_array(id_lists)
        return [
            [
                hashlib.sha256(row_ids).hexdigest()
                for row_ids in np.split(
                    ids.astype("<u4"), lengths_to_offsets(lengths)[1:-1]
                )
            ]
        ]

    vocabulary = load_vocabulary()
    encoded_df = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    hashed_df = add_computed_columns(
        encoded_df, col("token_ids"), hash_token_ids, "ids_sha256 string"
    )
    decoded_df = bpe.decode_ids(hashed_df, vocabulary)
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings (cosine similarity >= 0.95) and flag the one to keep in each cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5
    )
