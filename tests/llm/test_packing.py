import math
import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hearthfeed.llm import encoding
from hearthfeed.llm.encoding import Encoder, load_tokenizer_definition
from hearthfeed.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from hearthfeed.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER, best_fit_packing
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"asSté'.,;!?1<Σİß \n\t\x0b\x1c\x85\xa0́ \U0001f600\x00",
    "<|endoftext|>",
    "'ll",
    "word",
]


@pytest.fixture(scope="module")
def definition():
    return load_tokenizer_definition(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(definition):
    byte_level_definition = load_tokenizer_definition(CHAT_TOKENIZER)
    return (
        Encoder(definition),
        Encoder(byte_level_definition),
        Encoder(byte_level_definition, specials_as_text=True),
    )


def reference_packing(rows, definition, capacity) -> list[tuple]:
    tokenizer = Tokenizer.from_str(definition)
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append(
                (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            )
    return sort_rows(chunks)


def validate_sequence_lengths(packed_df, capacity) -> list[int]:
    """Assert that no sequence has gaps, overlaps or overflow, and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= capacity
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(CHAT_TOKENIZER))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    actual = Encoder(tokenizer.to_str()).encode(pa.array(["one, two."]))
    assert actual.to_pylist() == [
        tokenizer.encode("one, two.", add_special_tokens=False).ids
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    assert all(encoder.by_word for encoder in encoders)
    for encoder in encoders:
        expected = [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
            == expected
        )


def test_encoder_matches_tokenizer_when_cache_is_full(definition, monkeypatch):
    monkeypatch.setattr(encoding, "_BYTES_REMEMBERED", 2000)
    encoder = Encoder(definition)
    for text in (generate_text(1, 20), generate_text(1, 400), generate_text(1, 30)):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_bin_assignment_is_best_fit_not_first_fit():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([3, 3, 2, 3, 2], [9, 5, 0, 0, 7])
    assert best_fit_decreasing(np.array([7, 5, 4, 1]), 10)[0].tolist() == [0, 1, 1, 1]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_bin_loads_match_naive_best_fit_decreasing(sizes):
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + size <= 20), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + size)
    actual_loads = defaultdict(int)
    for bin_id, offset, size in sorted(
        zip(*best_fit_decreasing(np.array(sizes, np.int64), 20), sizes, strict=True)
    ):
        assert offset == actual_loads[bin_id]
        actual_loads[bin_id] += size
    assert sorted(actual_loads.values()) == sorted(expected_loads)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, definition):
    packed_df = best_fit_packing(spark, sample_dir)
    expected = reference_packing(
        sample_rows(sample_dir, "documents", "doc_id", "text"), definition, 4096
    )
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = validate_sequence_lengths(packed_df, 4096)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, definition):
    rows = make_edge_case_rows() + [
        (20 + count, "a " * count) for count in (510, 511, 512, 1023)
    ]
    packed_df = pack_documents(
        documents(spark, rows, clashing=True), definition, PackingConfig(capacity=512)
    )
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == reference_packing(rows, definition, 512)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(validate_sequence_lengths(packed_df, 512)) == sorted(
        len(ids) // 4 for ids in sequences.values()
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in collect_dicts(packed_df)
    )


@pytest.mark.parametrize("max_open", [1, 100])
def test_tree_merge_combines_underfull_bins_across_partitions(
    spark, definition, max_open
):
    rows = [(doc_id, "a " * Random(doc_id).randrange(12)) for doc_id in range(60)]
    config = PackingConfig(capacity=128, fan_in=2, max_open=max_open)
    packed_df = pack_documents(
        documents(spark, rows, partitions=13), definition, config
    )
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == reference_packing(rows, definition, 128)
    lengths = validate_sequence_lengths(packed_df, 128)
    assert len(lengths) <= math.ceil(sum(lengths) / 128) + 1


def test_empty_input_returns_no_rows(spark, definition):
    assert pack_documents(documents(spark, []), definition).collect() == []
