"""A content-addressed archive of web records.

A record consists of a ``head`` (all bytes before the payload) and a ``payload``. Payloads are
deduplicated and keyed by SHA-256, and heads are stored verbatim in a separate table. Joining the
two reconstructs the original records.

Payloads are shuffled once, on write, after map-side deduplication. They are bucketed by address, so
reads only shuffle the heads. Heads that reference a hot (heavily duplicated) payload would skew its
bucket, so they use a non-bucketed join, where Spark can split skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.storage import read_bucketed, shuffle_partitions, write_bucketed
from playcast.session import absolute_path

HOT_PAYLOAD_THRESHOLD = 1000

_PAYLOADS_SCHEMA = "address binary, payload binary, popular boolean"
_HEADS_SCHEMA = "head binary, address binary, popular boolean"


def address_of(payload: Column) -> Column:
    """Return the SHA-256 address of ``payload``, or null if it is empty and so not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _payload_or_error(is_valid: Column, payload: Column, message: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{message}: "), F.hex("address")))
    return F.when(is_valid, payload).otherwise(error).alias("payload")


@dataclass(frozen=True)
class Archive:
    """A directory holding the ``layout``, ``payloads`` and ``heads`` (written last) tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        records: DataFrame,
        folder: str,
        popular_copies: int = HOT_PAYLOAD_THRESHOLD,
    ) -> Archive:
        """Write ``records`` to a new ``folder``, treating nulls as empty and keeping duplicates."""
        heads = records.select("head", address_of(F.col("payload")).alias("address"))
        return cls.write_parts(heads, records.select("payload"), folder, popular_copies)

    @classmethod
    def write_parts(
        cls,
        heads: DataFrame,
        payloads: DataFrame,
        folder: str,
        popular_copies: int = HOT_PAYLOAD_THRESHOLD,
    ) -> Archive:
        """Write ``heads`` and the ``payloads`` that their nullable ``address`` column references.

        The job fails if payloads with the same address differ in length or in a secondary hash.
        """
        spark = heads.sparkSession
        payload = F.col("payload")
        archive = cls(spark, absolute_path(spark, folder))
        n_buckets = shuffle_partitions(spark)
        layout = spark.range(1, numPartitions=1).select(
            F.lit(n_buckets).alias("buckets")
        )
        layout.write.parquet(f"{archive.folder}/layout")

        fingerprint = F.struct(F.length(payload), F.xxhash64(payload))
        no_collision = F.min("witness") == F.max("witness")
        distinct_payloads = (
            payloads.where(F.length(payload) > 0)
            .select(
                address_of(payload).alias("address"),
                payload,
                fingerprint.alias("witness"),
            )
            .groupBy("address")
            .agg(
                _payload_or_error(
                    no_collision,
                    F.first(payload),
                    "different payloads share the address",
                ),
                (F.count("*") >= popular_copies).alias("popular"),
            )
        )
        write_bucketed(
            distinct_payloads, f"{archive.folder}/payloads", "address", n_buckets
        )

        flagged_heads = heads.join(
            archive._popular().select("address", "popular"), "address", "left"
        )
        flagged_heads.select(
            F.coalesce("head", F.lit(b"")).alias("head"),
            "address",
            F.col("popular").isNotNull().alias("popular"),
        ).write.parquet(f"{archive.folder}/heads", compression="zstd")
        return archive

    def heads(self) -> DataFrame:
        """Return each record's ``head`` and payload ``address`` without reading any payloads."""
        return self.spark.read.schema(_HEADS_SCHEMA).parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` and its ``address``."""
        (n_buckets,) = (
            self.spark.read.schema("buckets int")
            .parquet(f"{self.folder}/layout")
            .first()
        )
        return read_bucketed(
            self.spark,
            f"{self.folder}/payloads",
            _PAYLOADS_SCHEMA,
            "address",
            n_buckets,
        )

    def records(self) -> DataFrame:
        """The ``head`` and ``payload`` of every record. A damaged or missing payload fails."""
        heads = self.heads()
        has_payload = F.col("address").isNotNull()
        checksum_matches = address_of(F.col("payload")) == F.col("address")

        def join_payloads(selected_heads: DataFrame, payloads: DataFrame) -> DataFrame:
            payload = _payload_or_error(
                checksum_matches, F.col("payload"), "damaged or missing payload"
            )
            return selected_heads.join(payloads, "address", "left").select(
                "head", payload
            )

        non_hot_heads = heads.where(has_payload & ~F.col("popular")).hint(
            "shuffle_hash"
        )
        return (
            join_payloads(non_hot_heads, self.payloads())
            .union(join_payloads(heads.where("popular"), self._popular()))
            .union(heads.where(~has_payload).select("head", F.lit(b"")))
        )

    def _popular(self) -> DataFrame:
        payloads = self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.folder}/payloads"
        )
        return payloads.where("popular")
