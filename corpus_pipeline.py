"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, so stages can be skipped or run independently. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.language import filter_by_language, train_language_model
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import chunk_documents, pack_chunks
from shelfcast.llm.pii import bootstrap_tagger, redact_pii
from shelfcast.llm.queries import END_OF_DOCUMENT_ID, load_codec, train_toxicity_chain
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.scaling.scratch import ScratchTable
from shelfcast.sources.tables import read_table

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language."""
    _limit_arrow_batch_size(spark)
    return filter_by_language(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the corpus's ``labels``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    _limit_arrow_batch_size(spark)
    redacted = redact_pii(docs, bootstrap_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk the documents and pack all chunks into sequences of at most 1,024 tokens."""
    _limit_arrow_batch_size(spark)
    return pack_chunks(chunk_documents(docs, load_codec(), END_OF_DOCUMENT_ID))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_harmless),
    ("near_dedup", keep_first_copies),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor only recomputes part of one stage. Each table is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in PIPELINE_STAGES:
        table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB for the rest of the session, unless a limit is already set.

    Executors retain Arrow buffers off-heap. At Spark's default of 64 MiB, these accumulate over
    several stages and exceed the usual memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 << 20))
