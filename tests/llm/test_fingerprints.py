"""Test chunk fingerprints for shift resistance and against a byte-by-byte reference implementation."""

import numpy as np
import pytest
import xxhash

from riskframe.llm.fingerprints import (
    GEAR,
    ChunkingConfig,
    containment,
    with_fingerprints,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def reference_chunks(text, config=ChunkingConfig()):
    data, (strict_threshold, loose_threshold), gear = (
        (text or "").encode(),
        config.limits(),
        GEAR.tolist(),
    )
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + gear[byte]) & 0xFFFF
        size = end - start
        is_boundary = size >= config.min_size and rolling_hash < (
            strict_threshold if size <= config.target_size else loose_threshold
        )
        if is_boundary or size == config.max_size or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def reference_fingerprint(text):
    entries = {
        xxhash.xxh3_64_intdigest(chunk) >> 8 << 8 | len(chunk)
        for chunk in reference_chunks(text)
    }
    return np.array(sorted(entries), "<u8").tobytes()


def test_fingerprints_match_reference_on_edge_cases(spark):
    fingerprints_df = with_fingerprints(
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "fingerprint"
        )
    )
    assert_rows_equal(
        fingerprints_df,
        [
            (doc_id, text, reference_fingerprint(text), "mine")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_higher_normalisation_reduces_chunk_size_variance():
    baseline, normalised = (
        reference_chunks(generate_text(0, 20_000), ChunkingConfig(normalisation=level))
        for level in (1, 2)
    )
    assert np.std(list(map(len, normalised))) < 0.8 * np.std(list(map(len, baseline)))


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    pairs = [
        (text, text),
        (text, "x" + text),
        (text, other_text + text + other_text),
        (text, text[: len(text) // 2]),
        (text, other_text),
        ("", None),
        ("", text),
        (text, ""),
    ]
    fingerprints_df = with_fingerprints(
        with_fingerprints(create_df(spark, pairs, "a string, b string"), "a", "a"),
        "b",
        "b",
    )
    scores = [
        score
        for (score,) in collect_tuples(fingerprints_df.select(containment("a", "b")))
    ]
    # A few of the roughly 200 chunks differ at each edit point until the chunk boundaries resynchronise.
    assert scores == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.05)
    left_chunks, right_chunks = (set(reference_chunks(side)) for side in pairs[3])
    assert scores[3] == sum(map(len, left_chunks & right_chunks)) / sum(
        map(len, left_chunks)
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_tuples(with_fingerprints(create_documents_df(spark, []))) == []


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkingConfig(min_size=8)
