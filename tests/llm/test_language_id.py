import random

import numpy as np

from playcast.llm import queries
from playcast.llm.language_id import LanguageFilters
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    read_table_rows,
)
from tests.rows import collect_dicts, collect_tuples

# Synthetic training sentences.
LABELLED_ROWS = [
    {
        "doc_id": 1,
        "lang": "en",
        "text": "The weather was with them through the night. " * 2,
    },
    {
        "doc_id": 2,
        "lang": "de",
        "text": "Über Nacht schließt sich die Straße zwischen uns.",
    },
    {"doc_id": 3, "lang": "ja", "text": "今日は天気がとてもいいですね。"},
    {"doc_id": 4, "lang": None, "text": "Ночью была хорошая погода."},
    {"doc_id": 5, "lang": "xx", "text": None},
]


def test_predicts_language_of_held_out_texts(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    held_out_rows = collect_dicts(
        queries.document_languages(spark, sample).where("held_out")
    )
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark):
    rows = make_edge_case_rows("123 ... 🎵 ́ «»", "погода")
    filters = LanguageFilters.train(documents(spark, LABELLED_ROWS))
    predictions = collect_dicts(filters.identify(documents(spark, rows)))
    for row, prediction in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert prediction["lang_pred"] in (filters.languages if has_letter else ["und"])
        assert 0 <= prediction["score"] <= has_letter


def test_filter_keeps_known_languages_regardless_of_label_and_case(spark):
    filters = LanguageFilters.train(documents(spark, LABELLED_ROWS))
    texts = [
        "the night",
        "ÜBER DIE STRAßE",
        "天気がとてもいいですね",
        "хорошая погода",
        "42",
        None,
    ]
    docs_df = documents(
        spark, [row | {"lang": "de"} for row in make_document_rows(texts)]
    )
    predictions = [
        lang for (lang,) in collect_tuples(filters.identify(docs_df), "lang_pred")
    ]
    assert predictions == ["en", "de", "ja", "en", "und", "und"]
    assert (
        collect_tuples(filters.keep_recognised(docs_df)) == collect_tuples(docs_df)[:3]
    )
    assert collect_tuples(
        filters.keep_recognised(docs_df, wanted=["ja"]), "doc_id"
    ) == [(2,)]


def test_scores_correct_for_saturated_filter_false_positives(spark):
    trained_filters = LanguageFilters.train(documents(spark, LABELLED_ROWS[:1]))
    noise = np.random.default_rng(5).random(trained_filters.masks.shape) < 0.85
    masks = trained_filters.masks | noise.astype(np.uint8) << 1
    rng = random.Random(5)
    unknown_text = " ".join("".join(rng.choices("bcfjkqvxz", k=5)) for _ in range(400))
    docs_df = documents(
        spark, make_document_rows([LABELLED_ROWS[0]["text"] * 22 + unknown_text])
    )

    def predict_language(false_positive_rate):
        filters = LanguageFilters(
            ["en", "noise"], masks, np.array([0, false_positive_rate])
        )
        return filters.identify(docs_df).first().lang_pred

    assert (predict_language(0), predict_language(0.85**3)) == ("noise", "en")


def test_supports_more_than_64_languages(spark):
    rows = [
        {"doc_id": n, "lang": f"l{n}", "text": chr(0x4E00 + n) * 3} for n in range(70)
    ]
    docs_df = documents(spark, rows)
    predictions = collect_tuples(
        LanguageFilters.train(docs_df).identify(docs_df), "doc_id", "lang_pred"
    )
    assert predictions == [(row["doc_id"], row["lang"]) for row in rows]


def test_empty_training_set_predicts_undetermined_and_keeps_all_rows(spark):
    filters = LanguageFilters.train(documents(spark, []))
    docs_df = documents(spark, make_document_rows(["hi"]))
    assert collect_tuples(filters.identify(docs_df)) == [(0, "und", 0.0)]
    assert filters.keep_recognised(docs_df).count() == 1
