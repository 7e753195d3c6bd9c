"""Tests for BPE and token shards, compared against the tokenizers library run on full texts."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from playcast.llm import bpe, queries
from playcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from playcast.llm.token_shards import TokenShards
from playcast.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    random_texts,
    read_table_rows,
)
from tests.rows import collect_dicts, frame, collect_tuples

ROWS = make_edge_case_rows(*random_texts(8, 40))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def iter_reference_token_stream(rows):
    tokenizer = load_tokenizer(BYTE_TOKENIZER)
    start = 0
    for row in sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])):
        ids = [*ids_of(tokenizer, row["text"]), 0]
        yield row["doc_id"], start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = load_tokenizer(name)
    texts = {row["doc_id"]: row["text"] for row in ROWS}
    encoded_df = bpe.encode(documents(spark, ROWS), tokenizer, block_words=100)
    actual = collect_dicts(
        bpe.decode(encoded_df.withColumn("position", encoded_df.ids), tokenizer)
    )
    assert len(actual) == len(ROWS)
    for row in actual:
        assert row["position"] == ids_of(tokenizer, texts[row["doc_id"]])
        assert row["decoded"] == tokenizer.decode(
            row["position"], skip_special_tokens=False
        )


def test_tokens_containing_spaces_are_not_split(spark):
    tokenizer = Tokenizer(models.BPE({"b": 0, " ": 1, "b ": 2}, [("b", " ")]))
    assert collect_tuples(
        bpe.encode(documents(spark, make_document_rows(["b b"])), tokenizer)
    ) == [(0, [2, 0])]


def test_decode_skips_invalid_ids_and_handles_multiple_batches(spark, tiny_batches):
    id_lists = [None, [], [None, 0, 10**9, -1, 1], [2] * 500, [3] * 56, [4]]
    encoded_df = frame(
        spark, "doc_id long, ids array<int>", [{"ids": ids} for ids in id_lists]
    )
    decoded = [
        text
        for _, text in collect_tuples(
            bpe.decode(encoded_df, load_tokenizer(WORD_TOKENIZER))
        )
    ]
    assert decoded == ["", "", '! "', " ".join("#" * 500), " ".join("$" * 56), "%"]


def test_sample_digests_match_reference_tokenizer(spark, sample):
    tokenizer = load_tokenizer(WORD_TOKENIZER)

    def make_expected_row(row):
        ids = ids_of(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(map(make_expected_row, read_table_rows(sample, "documents")))
    assert sorted(collect_tuples(queries.bpe_round_trips(spark, sample))) == expected


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs_df = documents(spark, ROWS[::-1])
    output_dir = f"{tmp_path_factory.mktemp('ids')}/shards"
    return TokenShards.write(
        docs_df, load_tokenizer(BYTE_TOKENIZER), output_dir, 0, shard_tokens=400
    )


def test_shards_store_documents_in_doc_id_order(shards):
    assert shards.manifest().count() > 5
    assert collect_tuples(shards.documents().orderBy("start")) == list(
        iter_reference_token_stream(ROWS)
    )


def test_tokens_counts_and_occurrences_match_reference_stream(shards):
    stream = [
        (start + offset, token, doc_id, offset)
        for doc_id, start, _, ids in iter_reference_token_stream(ROWS)
        for offset, token in enumerate(ids)
    ]
    range_start = len(stream) - 1_500
    query_ids = [0, 198, 50_256, 49_999]
    assert (
        sorted(collect_tuples(shards.tokens(range_start, 10**12)))
        == stream[range_start:]
    )
    assert not collect_tuples(shards.tokens(10**12, 10**13))
    occurrences = [token for token in stream if token[1] in query_ids]
    assert sorted(collect_tuples(shards.occurrences(query_ids))) == occurrences
    ids, counts = np.unique([token[1] for token in occurrences], return_counts=True)
    assert sorted(collect_tuples(shards.count(query_ids))) == list(
        zip(ids, counts, strict=True)
    )


def test_single_symbol_shard_is_readable_without_bit_planes(spark, tmp_path):
    docs_df = documents(spark, make_document_rows([None, ""]))
    tokenizer = load_tokenizer(WORD_TOKENIZER)
    token_shards = TokenShards.write(
        docs_df, tokenizer, f"{tmp_path}/shards", end_id=70_000
    )
    assert sorted(collect_tuples(token_shards.documents())) == [
        (0, 0, 1, [70_000]),
        (1, 1, 1, [70_000]),
    ]
    assert collect_tuples(token_shards.count([70_000])) == [(70_000, 2)]


def test_sample_checksums_match_reference_tokenizer(spark, sample):
    expected = [
        (*doc_span, zlib.crc32(np.array(ids, "<u4")))
        for *doc_span, ids in iter_reference_token_stream(
            read_table_rows(sample, "documents")
        )
    ]
    assert sorted(collect_tuples(queries.stored_token_ids(spark, sample))) == expected
