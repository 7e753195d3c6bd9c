"""A toxicity classifier trained with weak supervision.

1. The voters (labeling functions) are the built-in lexicons and patterns, plus lexicons mined from
   any available labels.
2. A label model weights the voters by their accuracies and correlations, and assigns a toxicity
   probability to each text in a bounded sample, labeled or not.
3. A logistic regression over words and stems is fitted to these soft labels, which lets it learn
   terms that no voter covers.

Only the regression is applied to the full corpus, in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_offsets,
    parent_indices,
    reduce_lists,
)
from playcast.llm.label_model import LabelModel, sigmoid
from playcast.llm.simhash import shingle_hashes
from playcast.llm.tasks import select_id_and_text, apply_text_udf, iter_text_blocks
from playcast.llm.voters import (
    SOME_ENDING,
    STEM_LENGTHS,
    STOCK_VOTERS,
    Lexicon,
    TermCounter,
    Voter,
    compute_vote_masks,
    strip_term_marker,
    stem_length,
)
from playcast.operators.ranking import first_per_group
from playcast.session import checkpoint

THRESHOLD = 0.7

# Caps the terms per selection pass, and thus the size of the model serialized with each task.
MAX_TERMS = 1000

_MAX_VOTERS = 50
_DEDUP_SHINGLE_WORDS = 5

# Term selection thresholds: minimum log-likelihood gain, precision and support in toxic texts.
# Texts longer than _FULL_WEIGHT_WORDS are downweighted to count as that many words.
_MIN_GAIN = 8.0
_MIN_PRECISION = 0.6
_MIN_TOXIC_TEXTS = 1.5
_FULL_WEIGHT_WORDS = 500

_RIDGE, _STEPS = 0.002, 1000


class _Examples(NamedTuple):
    """Training examples: a sparse (COO) matrix of term strengths, with ``targets`` in [0, 1]."""

    terms: list[str]
    targets: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.targets)
        )

    def per_term(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], len(self.terms)
        )

    def supported(self) -> np.ndarray:
        toxic_counts = np.bincount(
            self.columns, self.targets[self.rows], len(self.terms)
        )
        return toxic_counts >= _MIN_TOXIC_TEXTS


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its ``voters`` and ``label_model`` are retained for inspection."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: list[Voter]
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = STOCK_VOTERS,
        max_labeled: int = 10_000,
        max_unlabeled: int = 10_000,
    ) -> ToxicityModel:
        """Train on ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

        At most ``max_labeled`` labeled and ``max_unlabeled`` unlabeled documents are sampled by
        id hash, then deduplicated. Null labels are ignored, and conflicting labels resolve to 1.
        Without any training signal, every text gets the same low score.
        """
        if len(voters) > _MAX_VOTERS:
            raise ValueError(f"there can be at most {_MAX_VOTERS} voters")
        sample_df = _sample_training_data(docs, labels, max_labeled, max_unlabeled)
        labeled_df = sample_df.where(F.col("label").isNotNull()).withColumnRenamed(
            "label", "target"
        )
        voters = [*voters, *_mine_lexicons(_build_examples(labeled_df))]

        vote_mask = apply_text_udf(
            lambda texts: compute_vote_masks(texts, voters), "long"
        )
        votes_df = checkpoint(sample_df.withColumn("ballot", vote_mask))
        vote_counts = (
            votes_df.groupBy("ballot", "label")
            .count()
            .orderBy("ballot", "label")
            .toArrow()
        )
        masks, known_labels, counts = (
            column.to_numpy() for column in vote_counts.columns
        )
        label_model = LabelModel.fit(_unpack_votes(masks, voters), counts, known_labels)

        unique_masks = np.unique(masks)
        posteriors = {
            "ballot": unique_masks,
            "target": label_model.posterior(_unpack_votes(unique_masks, voters)),
        }
        posteriors_df = docs.sparkSession.createDataFrame(pa.table(posteriors))
        lexicon_terms = [
            term
            for voter in voters
            if isinstance(voter, Lexicon)
            for term in voter.terms
        ]
        examples = _build_examples(
            votes_df.join(F.broadcast(posteriors_df), "ballot"), lexicon_terms
        )
        weights, bias = _fit_logistic_regression(examples)
        nonzero = np.flatnonzero(weights)
        return cls(
            [examples.terms[i] for i in nonzero],
            weights[nonzero],
            bias,
            voters,
            label_model,
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        Texts with none of the model's terms, including empty texts, get the lowest score.
        """
        scored_df = docs.select("doc_id", self._score().alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below ``threshold``."""
        return docs.where(self._score() < threshold)

    def _score(self) -> Column:
        terms = self.terms
        weights = self.weights
        bias = self.bias

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(bias + TermCounter(texts).strength(terms, weights)))

        return apply_text_udf(score_texts, "double")


def _unpack_votes(masks: np.ndarray, voters: Sequence[Voter]) -> np.ndarray:
    return masks[:, None] >> np.arange(len(voters)) & 1


def _sample_training_data(
    docs: DataFrame, labels: DataFrame | None, max_labeled: int, max_unlabeled: int
) -> DataFrame:
    """Sample ``text`` and ``label``. Only ids are shuffled, and only sampled ids are broadcast."""
    if labels is None:
        labels = docs.select("doc_id", F.lit(None).alias("toxic")).limit(0)
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("double")).alias("label")
    )
    ids_df = docs.select("doc_id").distinct().join(doc_labels_df, "doc_id", "left")

    def sample_ids(condition: Column, n: int) -> DataFrame:
        return ids_df.where(condition).orderBy(F.xxhash64("doc_id")).limit(n)

    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, _DEDUP_SHINGLE_WORDS)
        return pa.array(reduce_lists(hashes.view(np.int64), offsets, np.minimum))

    has_label = F.col("label").isNotNull()
    sampled_ids_df = sample_ids(has_label, max_labeled).union(
        sample_ids(~has_label, max_unlabeled)
    )
    sample_df = select_id_and_text(docs).join(F.broadcast(sampled_ids_df), "doc_id")
    # Deduplicate, since many near-duplicates of one toxic text would make all its words look toxic.
    hashed_df = sample_df.withColumn("copy", apply_text_udf(compute_minhash, "long"))
    deduped_df = first_per_group(hashed_df, ["copy"], [~has_label, "doc_id", "text"])
    return checkpoint(deduped_df.select("text", "label"))


def _select_predictive_terms(texts_df: DataFrame) -> list[str]:
    """Return the terms most predictive of a high ``target``, by descending log-likelihood gain."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            counter = TermCounter(batch["text"])
            vocab_size = len(counter.vocabulary)
            flat_indices, _ = np.unique_counts(
                parent_indices(counter.words.bounds) * vocab_size + counter.codes
            )
            text_idx, word_idx = np.divmod(flat_indices, max(vocab_size, 1))
            weights = _FULL_WEIGHT_WORDS / np.maximum(
                counter.words.sizes, _FULL_WEIGHT_WORDS
            )
            toxic_weights = weights * batch["target"].to_numpy()
            yield pa.record_batch(
                {
                    "word": counter.vocabulary.cast(pa.string()),
                    "toxic": np.bincount(
                        word_idx, toxic_weights[text_idx], vocab_size
                    ).astype(float),
                    "total": np.bincount(
                        word_idx, weights[text_idx], vocab_size
                    ).astype(float),
                }
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "total")]
    schema = "word string, toxic double, total double"
    partial_counts_df = texts_df.select("text", "target").mapInArrow(
        count_doc_frequencies, schema
    )
    word_counts_df = checkpoint(partial_counts_df.groupBy("word").agg(*sum_exprs))
    toxic_sum, total_sum = word_counts_df.agg(*sum_exprs).first()
    base_rate = ((toxic_sum or 0) + 1) / ((total_sum or 0) + 2)

    word = F.col("word")
    toxic = F.col("toxic")
    total = F.col("total")
    stems = [
        F.when(
            F.length(word) > length,
            F.concat(F.left(word, F.lit(length)), F.lit(SOME_ENDING)),
        )
        for length in STEM_LENGTHS
    ]
    precision = toxic / total
    gain = toxic * F.log(precision / base_rate) + (total - toxic) * F.log(
        F.greatest(1 - precision, F.lit(1e-9)) / (1 - base_rate)
    )
    top_terms_df = (
        word_counts_df.select(
            F.explode(F.array(word, *stems)).alias("term"), toxic, total
        )
        .where(F.length("term") > 0)
        .groupBy("term")
        .agg(*sum_exprs)
        .where((precision > max(base_rate, _MIN_PRECISION)) & (gain >= _MIN_GAIN))
        .orderBy(F.round(gain, 6).desc(), F.length("term").desc(), "term")
        .limit(MAX_TERMS)
    )
    return [row.term for row in top_terms_df.collect()]


def _build_examples(texts_df: DataFrame, extra_terms: Sequence[str] = ()) -> _Examples:
    """Featurize texts over the predictive terms and ``extra_terms``, collecting a sparse matrix."""
    terms = list(dict.fromkeys([*_select_predictive_terms(texts_df), *extra_terms]))

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, values = TermCounter(texts).strengths(terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_list_array(to_struct_array(column=columns, value=values), offsets)

    features = apply_text_udf(
        extract_features, "array<struct<column: long, value: double>>"
    ).alias("found")
    table = texts_df.select("target", features).toArrow()
    features = table["found"].combine_chunks()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    rows = parent_indices(list_offsets(features))
    return _Examples(terms, table["target"].to_numpy(), rows, columns, values)


def _mine_lexicons(examples: _Examples) -> list[Lexicon]:
    """Build lexicons for whole words, each stem length, and the best non-overlapping terms."""
    supported_terms = [examples.terms[i] for i in np.flatnonzero(examples.supported())]
    groups: dict[str, list[str]] = {}
    for term in supported_terms:
        length, stem = stem_length(term), strip_term_marker(term)
        groups.setdefault(
            f"mined_stems_{length}" if length else "mined_words", []
        ).append(term)
        selected = [
            strip_term_marker(other)
            for other in groups.setdefault("mined_clearest", [])
        ]
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        ):
            groups["mined_clearest"].append(term)

    def tune_threshold(terms: list[str]) -> float:
        """Return the threshold that maximizes F1, midway between two adjacent strength values."""
        strengths = examples.per_text(np.isin(examples.terms, terms)).round(9)
        levels, level_idx = np.unique(np.append(-strengths, 0), return_inverse=True)
        true_positives = np.bincount(
            level_idx[:-1], examples.targets, len(levels)
        ).cumsum()
        predicted_positives = np.bincount(
            level_idx[:-1], minlength=len(levels)
        ).cumsum()
        best_idx = np.argmax(
            (true_positives / (predicted_positives + examples.targets.sum()))[:-1]
        )
        return float(-(levels[best_idx] + levels[best_idx + 1]) / 2)

    return [
        Lexicon(name, terms, tune_threshold(terms))
        for name, terms in sorted(groups.items())
    ]


def _fit_logistic_regression(examples: _Examples) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft targets by accelerated gradient descent with safe step sizes.

    Weights are kept non-negative so that polite words cannot cancel out toxic ones.
    """
    # A single, probably clean pseudo-example determines the bias when there is no training data.
    prior_target = 0.1
    support_mask = examples.supported()
    row_sums = 1 + examples.per_text(support_mask)
    curvature = np.append(
        examples.per_term(row_sums) / 4 + _RIDGE, (row_sums.sum() + 1) / 4
    )
    params = lookahead = np.zeros(len(curvature))
    for step in range(_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = sigmoid(bias + examples.per_text(weights)) - examples.targets
        bias_gradient = errors.sum() + sigmoid(bias) - prior_target
        gradient = np.append(
            examples.per_term(errors) + _RIDGE * weights, bias_gradient
        )
        new_params = lookahead - gradient / curvature
        new_params[:-1] = new_params[:-1].clip(0) * support_mask
        params, lookahead = new_params, new_params + step / (step + 3) * (
            new_params - params
        )
    return params[:-1], float(params[-1])
