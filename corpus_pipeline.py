"""Filter raw documents in four stages, then tokenize them with BPE.

Each stage takes a session, the output of the previous stage, and the directory of input tables.
The filters leave the document columns unchanged. See the underlying operators for how each stage
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playcast.llm import bpe
from playcast.llm.decontamination import drop_contaminated
from playcast.llm.language_id import LanguageFilters
from playcast.llm.queries import (
    WORD_TOKENIZER,
    held_out,
    read_table,
    round_trip_digests,
)
from playcast.llm.simhash import drop_near_duplicates
from playcast.llm.tasks import in_small_batches
from playcast.llm.tokenizing import load_tokenizer
from playcast.llm.toxicity import ToxicityModel
from playcast.session import build_session, scratch_path, materialize_to_disk


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents classified as toxic, holding out a third of the labels for evaluation."""
    is_train = ~held_out(3, 1)
    labels = read_table(spark, input_dir, "labels").where(is_train)
    return ToxicityModel.train(docs.where(is_train), labels).keep_clean(docs)


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that have no letters or cannot be assigned to a single corpus language."""
    return LanguageFilters.train(docs.where(~held_out(4, 2))).keep_recognised(docs)


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, input_dir, "benchmark"))


@in_small_batches
def encode_and_decode(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text.

    The ids are materialized before decoding so that each task needs only one Python worker.
    """
    tokenizer = load_tokenizer(WORD_TOKENIZER)
    encoded = materialize_to_disk(bpe.encode(docs, tokenizer))
    digests = round_trip_digests(
        encoded.withColumn("token_ids", encoded.ids), tokenizer
    )
    return digests.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage writes Parquet under the new directory ``output``, which the next stage reads.
    The default is a scratch directory that exists for the lifetime of this process.
    """
    output = output or scratch_path(spark, "corpus")
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
