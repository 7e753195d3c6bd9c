"""Predefined queries that run each operator on a full table in a folder, with default settings.

Large outputs are hashed so that runs can be compared. Models are trained on the documents outside
the holdout fold (see ``held_out``), so the holdout rows measure performance on unseen text.
Queries write their files to new folders under the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playcast.llm import bpe, decontamination, quality_rules, simhash, warc
from playcast.llm.language_id import LanguageFilters
from playcast.llm.language_model import LanguageModel
from playcast.llm.tasks import in_small_batches
from playcast.llm.token_shards import TokenShards
from playcast.llm.tokenizing import load_tokenizer
from playcast.llm.toxicity import ToxicityModel
from playcast.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB reference query for ``archived_pages``.
ARCHIVED_PAGES_SQL = """
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', newest, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS newest
    FROM pages
)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _with_holdout_flag(results: DataFrame, is_holdout: Column) -> DataFrame:
    return results.select("doc_id", is_holdout.alias("held_out"), *results.columns[1:])


@in_small_batches
def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on a 90% split."""
    docs = read_table(spark, folder, "documents")
    is_holdout = held_out(10, 0)
    return _with_holdout_flag(
        LanguageModel.train(docs.where(~is_holdout)).score(docs), is_holdout
    )


@in_small_batches
def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


@in_small_batches
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with a model trained on a 75% split."""
    docs = read_table(spark, folder, "documents")
    is_holdout = held_out(4, 2)
    return _with_holdout_flag(
        LanguageFilters.train(docs.where(~is_holdout)).identify(docs), is_holdout
    )


@in_small_batches
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on a labelled two-thirds split."""
    docs = read_table(spark, folder, "documents")
    is_holdout = held_out(3, 1)
    labels = read_table(spark, folder, "labels").where(~is_holdout)
    return _with_holdout_flag(
        ToxicityModel.train(docs.where(~is_holdout), labels).score(docs), is_holdout
    )


@in_small_batches
def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, rebuild their WARC records, and describe them after a file round trip."""
    archive = warc.archive_pages(
        read_table(spark, folder, "pages"), scratch_path(spark, "archive")
    )
    warc_path = scratch_path(spark, "warc")
    warc.write_files(archive.records(), warc_path)
    return warc.describe(warc.read_files(spark, warc_path)).drop("record_id", "url")


@in_small_batches
def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to wavelet shards and read back each document's offset, count and CRC-32."""
    docs = read_table(spark, folder, "documents")
    tokenizer = load_tokenizer(BYTE_TOKENIZER)
    shards = TokenShards.write(docs, tokenizer, scratch_path(spark, "tokens"), end_id=0)
    stored_docs = shards.documents(as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@in_small_batches
def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard policy."""
    docs = read_table(spark, folder, "documents")
    metrics_df = quality_rules.write_metrics(docs, scratch_path(spark, "ledger"))
    return quality_rules.apply_policy(metrics_df, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps()).alias("base_failed"),
        "kept",
        "failed_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "policy",
    )


def round_trip_digests(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the token count and SHA-256 digests of the ids and the decoded text."""
    hashed_df = encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded_df = bpe.decode(hashed_df, tokenizer)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


@in_small_batches
def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer = load_tokenizer(WORD_TOKENIZER)
    return round_trip_digests(bpe.encode(docs, tokenizer), tokenizer)


@in_small_batches
def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    index = decontamination.build_index(read_table(spark, folder, "documents"))
    return decontamination.find_passages(
        index, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )
