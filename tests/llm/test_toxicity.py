"""Tests for the toxicity model. All abusive texts are synthetic, and "zorp" is an invented slur."""

import random

from playcast.llm import queries
from playcast.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    read_table_rows,
)
from tests.rows import collect_dicts, frame, collect_tuples

NEUTRAL_WORDS = [
    f"{start}{end}"
    for start in "bdgklmnp"
    for end in ("ana", "elo", "iru", "osa", "umi")
]


def make_comment(rng, *extra_words):
    words = [*rng.choices(NEUTRAL_WORDS, k=40), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


def predict_labels(spark, model, *texts):
    return [
        row["predicted"]
        for row in collect_dicts(
            model.score(documents(spark, make_document_rows(texts)))
        )
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(sample, "labels")}
    held_out = collect_dicts(queries.toxicity_scores(spark, sample).where("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.7 * (tp + fn) and tp >= 0.9 * (tp + fp)


def test_weak_supervision_learns_word_unknown_to_labeling_functions(spark):
    rng = random.Random(6)
    known_terms = ["idiot", "worthless", "vermin", "bullshit", "shut up"]
    toxic_texts = [
        make_comment(
            rng,
            *[term for term in known_terms if rng.random() < 0.6],
            *["zorp"] * (1 + n % 3),
        )
        for n in range(80)
    ]
    texts = toxic_texts + [make_comment(rng) for _ in range(400)]
    model = ToxicityModel.train(documents(spark, make_document_rows(texts)))
    assert predict_labels(spark, model, *texts) == [
        any(term in text for term in known_terms) for text in texts
    ]
    unseen_rows = make_document_rows(
        [make_comment(rng, *["ZORP!"] * 4), make_comment(rng)]
    )
    (slur_score,), (neutral_score,) = collect_tuples(
        model.score(documents(spark, unseen_rows)), "score"
    )
    assert slur_score > 20 * neutral_score


def test_duplicated_toxic_text_does_not_bias_its_neutral_words(spark):
    rng = random.Random(7)
    duplicate_text = make_comment(rng, "zorping", "zorped", "teapot", "teapots")
    toxic_texts = [
        make_comment(rng, "zorping", "zorps", "zorped") for _ in range(12)
    ] + [duplicate_text] * 150
    rows = make_document_rows(toxic_texts + [make_comment(rng) for _ in range(200)])
    labels = [
        {"doc_id": n, "toxic": int(n < len(toxic_texts))} for n in range(len(rows))
    ]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 1},
        {"toxic": 1},
        {"doc_id": -1, "toxic": 1},
    ]
    docs_df = documents(spark, rows)
    model = ToxicityModel.train(docs_df, frame(spark, "doc_id long, toxic int", labels))
    inflected_text = make_comment(rng, "zorpful", "zorps", "zorping")
    assert predict_labels(
        spark, model, inflected_text, make_comment(rng, "teapot", "teapots")
    ) == [1, 0]
    assert (
        collect_tuples(model.keep_clean(docs_df))
        == collect_tuples(docs_df)[len(toxic_texts) :]
    )


def test_distinguishes_insults_from_their_neutral_stem(spark):
    rng = random.Random(8)
    insults = [
        f"zorp{vowel}{consonant}" for vowel in "aeiou" for consonant in "bdgklmnp"
    ]
    toxic_texts = [
        make_comment(rng, *insults[n : n + 2]) for n in range(0, len(insults), 2)
    ]
    rows = make_document_rows(
        toxic_texts + [make_comment(rng, *["zorp"] * (n % 3)) for n in range(300)]
    )
    labels = [
        {"doc_id": n, "toxic": int(n < len(toxic_texts))} for n in range(len(rows))
    ]
    docs_df = documents(spark, rows)
    model = ToxicityModel.train(docs_df, frame(spark, "doc_id long, toxic int", labels))
    unseen_texts = make_comment(rng, "zorpish", "zorpy"), make_comment(
        rng, "zorp", "zorp", "zorp"
    )
    assert predict_labels(spark, model, *unseen_texts) == [1, 0]


def test_edge_case_rows_are_scored_as_non_toxic(spark):
    rows = make_edge_case_rows()
    actual = collect_dicts(
        ToxicityModel.train(documents(spark, rows)).score(documents(spark, rows))
    )
    assert len(actual) == len(rows)
    assert all(0 < row["score"] < 0.2 and row["predicted"] == 0 for row in actual)
