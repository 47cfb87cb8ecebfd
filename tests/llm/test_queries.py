"""Test the built-in corpus queries on the sample tables against independently computed results."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import queries, queries_sql
from riskframe.llm.vocabulary import get_vocabulary_path
from tests.llm.test_near_duplicates import brute_force_groups
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    records,
    read_table_rows,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_rows(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_length_bucket_batches(spark, sample_dir, ids):
    batch_plan = records(queries.length_bucket_batches(spark, sample_dir))
    tokens_per_doc = Counter()
    for row in batch_plan:
        tokens_per_doc[row["doc_id"]] += row["n_tokens"]
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert (
        sum(row["padded_length"] for row in batch_plan) < 1.15 * tokens_per_doc.total()
    )


def test_line_quality(spark, sample_dir):
    assert_matches_sql(
        queries.line_quality(spark, sample_dir),
        sample_dir,
        queries_sql.LINE_QUALITY_SQL,
    )


def test_bpe_round_trip(spark, sample_dir, texts, ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(texts[doc_id].encode()),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_groups(texts.items(), 2),
    )


def test_token_counts(spark, sample_dir, texts, ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in ids.items()
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_toxicity_scores(spark, sample_dir, texts):
    scored_rows = records(queries.toxicity_scores(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in scored_rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_personal_data_surrogates(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymized = {
        row["doc_id"]: row["text"]
        for row in records(queries.personal_data_surrogates(spark, sample_dir))
    }
    before, after = (
        [match for doc_id in texts for match in pii_pattern.findall(corpus[doc_id])]
        for corpus in (texts, pseudonymized)
    )
    assert before and not set(before) & set(after)
    assert (
        len(set(before)) == len(set(after)) == len(set(zip(before, after, strict=True)))
    )
    assert all(
        pseudonymized[doc_id] == text
        for doc_id, text in texts.items()
        if not re.search(r"\d", text)
    )


def test_token_file_index(spark, sample_dir, ids):
    token_arrays = [np.array([*token_ids, 0], "<u4") for token_ids in ids.values()]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for doc_id, offset, token_ids in zip(ids, offsets, token_arrays)
    ]
    assert_rows_equal(queries.token_file_index(spark, sample_dir), expected)


def test_secret_findings(spark, sample_dir, texts):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]

    def expected_row(doc_id, text):
        spans = sorted(
            (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
            for rule_index, (rule_name, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in spans)
        serialized_spans = ",".join(span for *_, span in spans)
        return (
            doc_id,
            counts[0],
            counts[1],
            counts[2],
            sha256(serialized_spans.encode()),
            serialized_spans,
        )

    assert_rows_equal(
        queries.secret_findings(spark, sample_dir),
        [expected_row(*row) for row in texts.items()],
    )


def test_secret_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    # These credentials are made up for the test.
    rows = [
        (1, "é😀 Token = '12345678'"),
        (2, "password=1234567"),
        (3, "secret:" + "0f" * 16),
        (4, None),
    ]
    create_df(spark, rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = [
        (1, 1, 0, 0, "assign:3:20"),
        (2, 0, 0, 0, ""),
        (3, 1, 0, 1, "assign:0:39,hex:7:39"),
        (4, 0, 0, 0, ""),
    ]
    expected = [(*counts, sha256(spans.encode()), spans) for *counts, spans in findings]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)
