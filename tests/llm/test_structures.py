"""The structures inside tasks, against plain lists."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playcast.llm import arrays, count_filter
from playcast.llm.byte_level import TextEncoder
from playcast.llm.fm_index import suffix_array
from playcast.llm.label_model import LabelModel
from playcast.llm.queries import BYTE_TOKENIZER
from playcast.llm.simhash import covering_masks
from playcast.llm.tokenizing import load_tokenizer
from playcast.llm.wavelet import WaveletMatrix
from playcast.llm.words import split_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

FRAGMENTS = [*"aZé9.,'s!漢😀× \n\n\t\r \u0085 　\x1c", "'ll", "<|endoftext|>", "the"]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@hypothesis_settings
@given(texts)
def test_words_never_span_texts(block):
    words = split_words(pa.array(["skipped", *block])[1:])
    found = arrays.to_list_array(words.spellings, words.bounds).to_pylist()
    assert found == [re.findall(r"[^ \t-\r]+", text) for text in block]


@hypothesis_settings
@given(texts, st.lists(st.integers(0, 2**40)))
def test_packing_loses_nothing(strings, numbers):
    packed = arrays.pack_strings(pa.array(strings, pa.string()))
    assert arrays.unpack_strings(packed).to_pylist() == strings
    assert arrays.unpack(arrays.pack(np.array(numbers, np.int64))).tolist() == numbers


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 5, 2**62])))
def test_sorting_is_stable_for_keys_of_any_size(keys):
    _, order = arrays.sort_with_indices(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 255, 256, 70_000])),
    st.sampled_from([1, 16, 64]),
)
def test_a_wavelet_matrix_answers_like_its_list(symbols, repeats):
    symbols *= repeats
    matrix = WaveletMatrix.of(np.array(symbols, np.int64))
    places = np.arange(len(symbols) + 1)
    assert matrix.symbols().tolist() == matrix.access(places[:-1]).tolist() == symbols
    for symbol in set(symbols):
        own = [place for place, other in enumerate(symbols) if other == symbol]
        assert matrix.select(symbol, np.arange(len(own))).tolist() == own
        ranks = matrix.rank(np.full(len(places), symbol), places)
        assert ranks.tolist() == np.searchsorted(own, places).tolist()


@hypothesis_settings
@given(st.lists(st.integers(1, 3)), st.integers(1, 9))
def test_suffixes_are_sorted_however_long_their_repeats(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


def test_filtered_counts_are_never_too_low_and_rarely_too_high():
    chance = np.random.default_rng(1)
    keys = chance.integers(2**64, size=40_000, dtype=np.uint64)
    counts = chance.zipf(1.5, 20_000)
    data = np.frombuffer(count_filter.build_section(keys[:20_000], counts, 6), np.uint8)
    start = np.zeros(len(keys), np.int64)
    found = count_filter.estimate_counts(data, start, start + len(data), keys, 6)
    excess = np.frexp(found)[1] - np.frexp(np.append(counts, np.zeros(20_000)))[1]
    assert excess.min() == 0 and (excess > 0).mean() < 1.3 / 2**6


@pytest.mark.parametrize("depth", range(4))
def test_any_four_bits_miss_some_mask_and_every_mask_fixes_more(depth):
    fixed = 0
    for _ in range(depth):
        fixed = min(
            covering_masks(4, fixed), key=lambda mask: (mask % 2**64).bit_count()
        )
    free = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    masks = np.array(covering_masks(4, fixed)).view(np.uint64)
    differences = np.array([sum(bits) for bits in combinations(free, 4)], np.uint64)
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert len(free) <= 4 or np.bitwise_count(masks).min() > 64 - len(free)


def test_cutting_into_words_changes_no_id(monkeypatch):
    monkeypatch.setattr("playcast.llm.tokenizing.MAX_TABLE_BYTES", 2_000)
    tokenizer = load_tokenizer(BYTE_TOKENIZER)
    encoder = TextEncoder(tokenizer)

    @settings(hypothesis_settings, max_examples=600)
    @given(texts)
    def agrees(block):
        found = arrays.to_list_array(
            *encoder.encode(pa.array(block, pa.string()))
        ).to_pylist()
        assert found == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in block
        ]

    agrees()


def test_the_label_model_finds_accuracies_and_echoes_without_labels():
    chance = np.random.default_rng(2)
    toxic = chance.random(60_000) < 0.15
    hits = np.array([0.8, 0.7, 0.6, 0.7, 0.3])
    false_alarms = np.array([0.01, 0.02, 0.01, 0.02, 0.03])
    votes = chance.random((len(toxic), 5)) < np.where(
        toxic[:, None], hits, false_alarms
    )
    votes = np.column_stack([votes, votes[:, 4]]).astype(np.int64)
    ballots, rows = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(ballots, rows, np.full(len(rows), np.nan))

    assert model.accuracies[:5] == pytest.approx(
        (hits + 1 - false_alarms) / 2, abs=0.05
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.15
    echoed, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert echoed < 0.3 and independent > 0.9
