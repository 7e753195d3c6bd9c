"""Tests for the corpus pipeline. All injected documents, including the toxic one, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playcast.llm import queries
from tests.llm.corpus import read_table_rows
from tests.rows import collect_tuples

TABLES = ("documents", "labels", "benchmark", "pages")


def test_each_stage_drops_its_injected_document(spark, sample, tmp_path):
    tables = {name: pq.read_table(f"{sample}/{name}.parquet") for name in TABLES}
    labels = {row["doc_id"]: row for row in read_table_rows(sample, "labels")}
    high_quality_docs = [
        row["text"].split()
        for row in read_table_rows(sample, "documents")
        if labels.get(row["doc_id"])
        == {"doc_id": row["doc_id"], "quality": 1, "toxic": 0}
    ]
    clean_text, toxic_base, contaminated_base = (
        " ".join(words[:-120:-1])
        for words in sorted(high_quality_docs, key=len)[-90::30]
    )
    injected_by_stage = {
        "toxicity": f"{toxic_base} You stupid idiot, you worthless moron and pathetic loser.",
        "language_id": "12345 67890 ... !",
        "simhash_near_dedup": clean_text.replace(" ", "\n"),
        "decontamination": f"{contaminated_base} {read_table_rows(sample, 'benchmark')[0]['text']}",
    }
    texts = enumerate([clean_text, *injected_by_stage.values()], start=10**6)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    injected_table = pa.Table.from_pylist(
        [*rows, {"doc_id": -1}], tables["documents"].schema
    )
    tables["documents"] = pa.concat_tables([tables["documents"], injected_table])
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    input_ids = set(tables["documents"]["doc_id"].to_pylist())
    for n, stage in enumerate(injected_by_stage, start=1):
        stage_output = pq.read_table(tmp_path / "stages" / stage)
        output_ids = set(stage_output["doc_id"].to_pylist())
        assert stage_output.column_names == injected_table.column_names
        assert (
            10**6 + n in input_ids - output_ids
            and output_ids < input_ids
            and len(output_ids) > 0.8 * len(input_ids)
        )
        input_ids = output_ids
    assert 10**6 in input_ids
    assert sorted(
        doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")
    ) == sorted(input_ids)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.archived_pages,
        queries.stored_token_ids,
        queries.quality_verdicts,
    ],
)
def test_empty_tables_return_no_rows(spark, sample, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert not collect_tuples(query(spark, str(tmp_path)))
