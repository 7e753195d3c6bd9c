"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same size and hash functions
and are stored slot by slot, one bit per language, so the AND of an n-gram's slots is a bitmask of
the languages that contain it. A text's matches are counted per language and corrected for each
filter's false positive rate, and the highest-scoring language is predicted.

N-grams are one to five characters of a lower-cased word padded with a space on each side.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcast.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    extend_keys,
    reduce_lists,
    sum_by_key,
)
from playcast.llm.tasks import (
    apply_text_udf,
    broadcast_object,
    iter_text_blocks,
    sanitized_text,
)
from playcast.llm.words import NOT_ALPHABETIC, split_words

UNDETERMINED = "und"

# A lower score indicates an unknown language or an even mix of several languages.
MIN_SCORE = 0.65

# Caps the size of the broadcast filters, which take 256 KiB per language.
MAX_LANGUAGES = 512

_LONGEST_NGRAM = 5
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
# An n-gram's three slot indices are bit fields of its 64-bit key.
_SLOT_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)


class _CharSequence:
    """A vocabulary as one code point array, with all but letters and marks replaced by spaces."""

    def __init__(self, vocabulary: pa.Array):
        lowered = pc.utf8_lower(vocabulary)
        joined = "".join(f" {word}" for word in lowered.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        categories = np.zeros(int(code_points.max(initial=0)) + 1, "S1")
        for code_point in np.flatnonzero(np.bincount(code_points)):
            categories[code_point] = unicodedata.category(chr(code_point))[0]
        self.bounds = sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
        self.letters = reduce_lists((categories == b"L")[code_points], self.bounds)
        self._inside = np.isin(categories, [b"L", b"M"])[code_points]
        self._points = np.where(self._inside, code_points, ord(" "))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram keys and their per-word offsets for each n-gram length."""
        keys = np.zeros(len(self._points), np.uint64)
        valid = self._inside
        for shift in range(_LONGEST_NGRAM):
            keys = extend_keys(keys, np.roll(self._points, -shift))
            yield keys[valid], sizes_to_offsets(reduce_lists(valid, self.bounds))
            if shift == 0:
                valid = valid | np.roll(valid, -1)
            else:
                valid = valid & np.roll(self._inside, -shift)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters.

    ``masks[slot]`` has one bit per entry in ``languages``, ordered by descending training text size.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, sample_bytes: int = 16 << 20, min_share: float = 0.25
    ) -> LanguageFilters:
        """Train on the ``text`` and ``lang`` columns of ``docs``, ignoring null languages.

        Whole documents are sampled by hash, up to about ``sample_bytes`` per language. An n-gram
        is added to a language's filter if its frequency there is at least ``min_share`` of its
        highest frequency in any language. This limits noise from quotations and wrong labels.
        """
        labelled = docs.where(F.col("lang").isNotNull()).select(
            "doc_id", F.col("lang").cast("string"), sanitized_text().alias("text")
        )
        sizes = labelled.groupBy("lang").agg(
            F.sum(F.octet_length("text") + 1).alias("size")
        )
        sizes = sizes.orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES + 1).collect()
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        languages = [row.lang for row in sizes]
        filters = np.zeros((len(languages), _SLOTS // 64), "<i8")
        if languages:
            text_bytes = np.array([row.size for row in sizes])
            sample_fractions = np.minimum(sample_bytes / text_bytes, 1.0)
            lang_idx = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
            uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), 1 << 40) / (1 << 40)
            sample = labelled.where(uniform_hash < F.lit(sample_fractions)[lang_idx])
            counts = _count_ngrams(sample.select(lang_idx.alias("language"), "text"))
            rate = (
                F.col("count") / F.lit(text_bytes * sample_fractions)[F.col("language")]
            )
            bitmaps = _build_filter_bitmaps(
                counts.withColumn("rate", rate), min_share
            ).toArrow()
            lang_idx, word_idx, bits = (column.to_numpy() for column in bitmaps.columns)
            filters[lang_idx, word_idx] = bits

        masks = np.zeros((_SLOTS, -(-len(languages) // 8)), np.uint8)
        for i, bits in enumerate(filters):
            masks[:, i // 8] |= (
                np.unpackbits(bits.view(np.uint8), bitorder="little") << i % 8
            )
        fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / _SLOTS
        return cls(languages, masks, fill_ratios ** len(_SLOT_SHIFTS))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

        The score is the fraction of the text's n-grams found in that language. Ties go to the
        language with more training text. Texts without letters get ``und`` and a score of 0, as
        do all texts if the model has no languages.
        """
        predictions = docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("found")
        )
        return predictions.select("doc_id", "found.*")

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to documents in a ``wanted`` language with a score of at least ``min_score``.

        ``wanted`` defaults to all trained languages. If the model has none, ``docs`` is returned
        unchanged, since there is no basis for filtering.
        """
        if not self.languages:
            return docs
        prediction = self._prediction(docs.sparkSession).alias("found")
        is_wanted = F.col("found.lang_pred").isin(
            *(self.languages if wanted is None else wanted)
        )
        scored = docs.select(F.struct("*").alias("row"), prediction)
        return scored.where(is_wanted & (F.col("found.score") >= min_score)).select(
            "row.*"
        )

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_model = broadcast_object(spark, self)
        return apply_text_udf(
            lambda texts: broadcast_model.value._predict(texts),
            "lang_pred string, score double",
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts), NOT_ALPHABETIC)
        codes, vocabulary = words.coded()
        chars = _CharSequence(vocabulary)
        ngram_masks = [
            (self._masks_of(keys), offsets) for keys, offsets in chars.ngrams()
        ]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return reduce_lists(word_values[codes], words.bounds)

        n_ngrams = np.maximum(
            sum_per_text(sum(np.diff(offsets) for _, offsets in ngram_masks)), 1
        )
        has_letter = sum_per_text(chars.letters) > 0
        best_lang = np.full(len(texts), len(self.languages))
        best_score = np.full(len(texts), -np.inf)
        for i, fp_rate in enumerate(self.false_positive_rates):
            hits = sum(
                reduce_lists(masks[:, i // 8] >> i % 8 & 1, offsets)
                for masks, offsets in ngram_masks
            )
            excess_hit_rate = sum_per_text(hits) / n_ngrams - fp_rate
            score = (excess_hit_rate / max(1 - fp_rate, 1e-9)).clip(0, 1)
            improved = has_letter & (score > best_score)
            best_lang[improved], best_score[improved] = i, score[improved]
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_lang), score=best_score.clip(0)
        )

    def _masks_of(self, keys: np.ndarray) -> np.ndarray:
        masks = np.uint8(0xFF)
        for shift in _SLOT_SHIFTS:
            masks = masks & self.masks.take(
                (keys >> shift).view(np.int64) & (_SLOTS - 1), axis=0
            )
        return masks


def _count_ngrams(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for language in block["language"].unique():
                texts = block["text"].filter(pc.equal(block["language"], language))
                codes, vocabulary = split_words(
                    pc.ascii_lower(texts), NOT_ALPHABETIC
                ).coded()
                word_counts = np.bincount(codes)
                for keys, offsets in _CharSequence(vocabulary).ngrams():
                    keys, counts = sum_by_key(
                        keys.view(np.int64), np.repeat(word_counts, np.diff(offsets))
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(keys)),
                            "key": keys,
                            "count": counts,
                        }
                    )

    counts = sample.mapInArrow(count_partition, "language int, key long, count long")
    return (
        counts.repartition("key")
        .groupBy("key", "language")
        .agg(F.sum("count").alias("count"))
    )


def _build_filter_bitmaps(rates: DataFrame, min_share: float) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    relative_rate = F.col("rate") / F.max("rate").over(Window.partitionBy("key"))
    frequent_ngrams = rates.withColumn("share", relative_rate).where(
        F.col("share") >= min_share
    )
    slots = [
        F.shiftrightunsigned("key", shift).bitwiseAND(_SLOTS - 1)
        for shift in _SLOT_SHIFTS
    ]
    return (
        frequent_ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    )
