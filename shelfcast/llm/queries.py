"""Predefined ``(spark, data_dir)`` queries that each apply one corpus operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    bpe,
    fingerprints,
    language,
    near_duplicates,
    neighbours,
    packing,
    pii,
    secret_scan,
    toxicity,
)
from shelfcast.llm.spans import summarize_spans
from shelfcast.sources.tables import read_table

END_OF_DOCUMENT_ID = 2


def load_codec(tokenizer_dir: str | None = None) -> bpe.BpeCodec:
    """Load the 50,257-token BPE codec from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            "Pass the folder that holds byte_bpe_50k.json, or set TOKENIZER_DIR"
        )
    return bpe.BpeCodec.from_file(os.path.join(resolved_dir, "byte_bpe_50k.json"))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on the ``labels`` table: seed-word categories, then ``toxic``."""
    labels_df = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    labelled_df = toxicity.labelled_sample(
        read_table(spark, data_dir, "documents"), labels_df
    )
    categories = [*toxicity.SEED_WORDS, "toxic"]
    return toxicity.train_chain(
        toxicity.with_seeded_categories(labelled_df), categories
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its overall and per-category probabilities."""
    chain = train_toxicity_chain(spark, data_dir)
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = docs_df.select(
        "doc_id", toxicity.toxicity("text", chain).alias("chances")
    )
    return scored_df.select(
        "doc_id",
        toxicity.is_flagged(F.col("chances"), chain).alias("toxic"),
        F.col("chances.toxic").alias("score"),
        *[F.col("chances")[name].alias(f"p_{name}") for name in toxicity.SEED_WORDS],
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    audit_df = docs_df.select(
        "doc_id", bpe.round_trip("text", load_codec()).alias("audit")
    )
    return audit_df.select("doc_id", "audit.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs_df = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs_df.filter(~_is_held_out()))
    predictions_df = language.identify_languages(docs_df, model, "doc_id").toDF(
        "doc_id", "lang_pred", "score"
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings_df), queries_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's placement."""
    docs_df = read_table(spark, data_dir, "documents")
    return packing.pack_chunks(
        packing.chunk_documents(docs_df, load_codec(), END_OF_DOCUMENT_ID)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by five-word shingles and flag which ones to keep."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by character-level edit distance."""
    return fingerprints.edit_distance_groups(read_table(spark, data_dir, "documents"))


def detected_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, per-rule match counts and maximum span probability."""
    docs_df = read_table(spark, data_dir, "documents")
    spans = secret_scan.find_secrets("text", secret_scan.bootstrap_scanner(docs_df))
    return docs_df.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *summarize_spans(F.col("found"), secret_scan.RULE_KINDS),
        F.array_max("found.probability").alias("max_probability"),
    )


def detected_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and per-rule match counts."""
    docs_df = read_table(spark, data_dir, "documents")
    spans = pii.find_pii("text", pii.bootstrap_tagger(docs_df))
    spans_df = docs_df.select("doc_id", spans.alias("found"))
    return spans_df.select("doc_id", *summarize_spans(F.col("found"), pii.PII_KINDS))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
