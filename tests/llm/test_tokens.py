"""Test token encoding, counting and storage against the reference tokenizer libraries."""

import json
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from riskframe.llm import byte_bpe
from riskframe.llm.elias_fano import EliasFano
from riskframe.llm.ragged import slices_by_size
from riskframe.llm.token_counts import TokenCounter, count_tokens
from riskframe.llm.token_files import WordEncoder, read_token_files, write_token_files
from riskframe.llm.vocabulary import (
    WordCache,
    read_byte_level_tokenizer,
    get_vocabulary_path,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, physical_plan, collect_tuples

TOKENIZER = get_vocabulary_path("byte_bpe_50k.json")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FRAGMENTS = [
    *"aaethé7' .,!)*\n\t\u00a0\u2003\u0085你",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def small_memos():
    """Return word caches small enough to reach capacity frequently."""
    tokenizer_json = read_byte_level_tokenizer(TOKENIZER)
    return WordCache(
        TokenCounter(json.loads(tokenizer_json)).count_words, 50
    ), WordCache(WordEncoder(tokenizer_json), 50)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.BpeVocabulary.read(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoder(ranks):
    mergeable_ranks = {piece: rank for rank, piece in enumerate(ranks.pieces)}
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=mergeable_ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_per_word_tokenization_matches_full_text_tokenization(
    small_memos, library_ids, texts
):
    counts, ids = (cache.over(pa.array(texts)) for cache in small_memos)
    assert [token_ids.tolist() for token_ids in ids] == [
        library_ids(text) for text in texts
    ]
    assert counts.sums(counts.values).tolist() == ids.lengths.tolist()


def test_token_counts_match_reference_on_edge_cases(spark, library_ids):
    counts_df = count_tokens(
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "n_tokens"
        ),
        TOKENIZER,
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, text, len(library_ids(text)), "mine")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    invalid_utf8_df = spark.range(1).select(
        lit(b"ab \xff cd").cast("string").alias("text")
    )
    assert collect_tuples(
        count_tokens(invalid_utf8_df, TOKENIZER).select("n_tokens")
    ) == [(len(library_ids("ab \ufffd cd")),)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), get_vocabulary_path("word_bpe_49k.json")
        )


def test_slices_cover_all_rows_without_splitting_oversized_row():
    assert list(slices_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(slices_by_size(np.array([], np.int64), 10))


@pytest.mark.parametrize(
    ("vocabulary", "lexicon_words"),
    [
        ("byte_bpe_50k", 0),
        ("byte_bpe_50k", byte_bpe.MAX_LEXICON_WORDS),
        ("byte_bpe_multi_50k", 200),
    ],
)
def test_bpe_matches_tiktoken_and_round_trips(spark, vocabulary, lexicon_words):
    ranks = byte_bpe.BpeVocabulary.read(get_vocabulary_path(f"{vocabulary}.tiktoken"))
    rng = random.Random(0)
    reference_encode = make_tiktoken_encoder(ranks)
    rows = make_edge_case_rows() + [(200, "".join(rng.choices(FRAGMENTS, k=3000)))]
    encoded_df = byte_bpe.encode(
        add_conflicting_columns(create_documents_df(spark, rows), "ids", "word"),
        ranks,
        lexicon_words,
    )
    assert_rows_equal(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", ranks)),
        [
            (
                doc_id,
                text,
                reference_encode(text or ""),
                "mine",
                "mine",
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_tokenization_matches_reference_across_unicode_versions(
    spark, ranks, library_ids
):
    # An apostrophe starts a contraction after a letter or number; otherwise it is grouped with the preceding character.
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f" {chr(code_point)}'s" for code_point in code_points[start : start + 500]
        )
        for start in range(0, len(code_points), 500)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    reference_encode = make_tiktoken_encoder(ranks)
    assert_rows_equal(
        byte_bpe.encode(docs_df, ranks).select("doc_id", "ids"),
        list(enumerate(map(reference_encode, texts))),
    )
    counts_df = count_tokens(docs_df, TOKENIZER).select("doc_id", "n_tokens")
    assert_rows_equal(
        counts_df,
        [(doc_id, len(library_ids(text))) for doc_id, text in enumerate(texts)],
    )


def test_decode_handles_partial_utf8_sequences(spark, ranks):
    lead_byte_id = ranks.pieces.index("é".encode()[:1])
    ids_df = create_df(
        spark, [([lead_byte_id],), ([],), (None,), ([10**6, None],)], "ids array<int>"
    )
    expected = [("é".encode()[:1],), (b"",), (None,), ("\ufffd\ufffd".encode(),)]
    assert_rows_equal(ids_df.select(byte_bpe.decode("ids", ranks)), expected)


def test_bpe_merges_run_in_jvm_without_shuffling_text(spark, ranks):
    texts_df = spark.range(1).select(concat(lit("unbelievable "), "id").alias("text"))
    encoded_df = texts_df.select(ranks.ids_of(col("text")).alias("ids"))
    assert collect_tuples(encoded_df) == [
        (make_tiktoken_encoder(ranks)("unbelievable 0"),)
    ]
    assert "Python" not in physical_plan(encoded_df)
    assert "Exchange" not in physical_plan(byte_bpe.encode(texts_df, ranks))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 3000), st.integers(0, 2**45)),
        max_size=300,
    )
)
def test_elias_fano_supports_random_access(gaps):
    values = np.cumsum(gaps, dtype=np.int64)
    assert (
        EliasFano.encode(values).at(np.arange(len(gaps))[::-1]).tolist()
        == values[::-1].tolist()
    )


def test_elias_fano_overhead_is_under_three_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 10_000))
    encoded = EliasFano.encode(values)
    bits_per_value = (
        8
        * len(encoded.low_bits + encoded.high_bits + encoded.select_samples)
        / len(values)
    )
    assert bits_per_value < np.log2(values[-1] / len(values)) + 3
    assert (encoded.at(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        encoded.at([len(values)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_token_files_store_all_ids_in_document_order(
    spark, library_ids, tmp_path, setting
):
    # With so few shards, the long texts force one shard to span multiple blocks.
    setting("spark.sql.shuffle.partitions", "2")
    rows = make_edge_case_rows() + [
        (500, generate_text(seed, 150_000)) for seed in range(4)
    ]
    write_token_files(
        add_conflicting_columns(create_documents_df(spark, rows), "shard", "ids"),
        str(tmp_path),
        TOKENIZER,
        end_id=0,
    )

    rows.sort(
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        )
    )
    token_arrays = [np.array([*library_ids(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], offset, len(token_ids), token_ids.tobytes())
        for row, offset, token_ids in zip(rows, offsets, token_arrays)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path), [4, 100, 999]),
        [row for row in expected if row[0] in (4, 100)],
    )
    assert (
        max(
            Counter(
                collect_tuples(spark.read.parquet(f"{tmp_path}/blocks").select("shard"))
            ).values()
        )
        > 1
    )


def test_token_files_widen_dtype_for_large_ids_and_reject_overwrite(
    spark, library_ids, tmp_path
):
    write_token_files(
        create_documents_df(spark, [(1, "a b")]),
        str(tmp_path),
        TOKENIZER,
        end_id=70_000,
    )
    with pytest.raises(AnalysisException):
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), TOKENIZER, end_id=0
        )
    expected_bytes = np.array([*library_ids("a b"), 70_000], "<u4").tobytes()
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), [(1, 0, 3, expected_bytes)]
    )


def test_empty_input_returns_no_tokens(spark, ranks, tmp_path):
    empty_df = create_documents_df(spark, [])
    write_token_files(empty_df, str(tmp_path), TOKENIZER, end_id=0)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
    assert_rows_equal(count_tokens(empty_df, TOKENIZER), [])
    assert_rows_equal(byte_bpe.encode(empty_df, ranks), [])
