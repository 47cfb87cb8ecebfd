"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import near_duplicates as grouping
from riskframe.llm import prefix_filter
from riskframe.llm.minhash import MinHash
from riskframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from riskframe.llm.prefix_filter import build_rare_shingle_buckets
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_groups(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if group_ids[left_id] != group_ids[right_id] and 100 * overlap >= 80 * (
            len(left) + len(right) - overlap
        ):
            target_id, source_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: target_id if group_id == source_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "cell_size"), [(2, 200), (2, 7), (5, 20)])
def test_groups_match_brute_force(spark, width, cell_size):
    rng = random.Random(width)
    # Cover variants near the similarity threshold (original excluded), a long edit chain and many exact duplicates.
    variants = [
        apply_random_edits(generate_text(10, 150), rng.randint(1, 24 // width), rng)
        for _ in range(150)
    ]
    chain = [generate_text(11, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 14 // width, rng))
    texts = (
        variants
        + chain
        + [generate_text(12, 30)] * 60
        + [generate_text(seed, 40) for seed in range(20, 60)]
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=width), cell_size
    )
    assert_rows_equal(groups_df, brute_force_groups(rows, width))


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text(0, 170)
    rows = [
        (doc_id, f"{passage} {generate_text(doc_id, 30)}") for doc_id in range(1, 301)
    ]
    # Add near-duplicates of some documents, and a duplicate id whose second text merges two groups.
    rows += [(1000 + doc_id, text + " more") for doc_id, text in rows[:40]] + [
        (1, rows[1][1] + " again")
    ]
    tile_visit_dfs = []
    original_tile_visits = grouping._tile_visits

    def tile_visits_spy(*args):
        tile_visit_dfs.append(original_tile_visits(*args))
        return tile_visit_dfs[-1]

    monkeypatch.setattr(grouping, "_tile_visits", tile_visits_spy)
    expected = brute_force_groups(rows, 5)
    assert_rows_equal(
        near_duplicates(create_documents_df(spark, rows), cell_size=10), expected
    )
    assert len({row[2] for row in expected}) == 299
    assert tile_visit_dfs[0].count() < len(rows)


def test_similar_sets_always_share_a_rare_shingle_bucket(spark):
    rng = random.Random(0)
    # Small sets from a small vocabulary produce many frequency ties and many pairs exactly at the threshold.
    shingle_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(0, 12))) for _ in range(300)
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, shingle_sets)))
    buckets = defaultdict(set)
    for doc_id, bucket in collect_tuples(
        build_rare_shingle_buckets(docs_df, MinHash(shingle_words=1))
    ):
        buckets[doc_id].add(bucket)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    assert len(similar_pairs) > 100
    assert all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_shared_passage_is_not_joined_per_document(spark, monkeypatch):
    joined_dfs = []
    original_lookup = prefix_filter.lookup

    def lookup_spy(*args):
        joined_dfs.append(original_lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(prefix_filter, "lookup", lookup_spy)
    passage = " ".join(f"shared{i}" for i in range(100))
    rows = [
        (doc_id, passage + "".join(f" own{doc_id}.{i}" for i in range(50)))
        for doc_id in range(200)
    ]
    assert (
        collect_tuples(
            build_rare_shingle_buckets(
                create_documents_df(spark, rows), MinHash(shingle_words=1)
            )
        )
        == []
    )
    assert sum(df.count() for df in joined_dfs) == 100


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    edge_cases = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "WORD",
        "É x",
        "é x",
        "",
        generate_text(5, 70).upper(),
    ]
    rows = make_edge_case_rows() + list(enumerate(edge_cases, 200))
    expected = brute_force_groups(rows, 2)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows),
        "kept",
        "digest",
        "bucket",
        "component_id",
        "count",
    )
    assert_rows_equal(near_duplicates(docs_df, MinHash(shingle_words=2)), expected)
    assert [row[2] for row in expected[-9:]] == [
        200,
        200,
        202,
        203,
        4,
        205,
        206,
        207,
        101,
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_estimate_is_unbiased_and_matches_between_spark_and_numpy(
    spark, bits
):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = [
        [" ".join(f"w{n}.{i}" for i in range(start, start + 90)) for start in (0, 30)]
        for n in range(100)
    ]
    signatures = [
        minhash.sketches(pa.array(pair)).field("signature").to_pylist()
        for pair in pairs
    ]
    estimates = [
        minhash.similarities(np.array(left), np.array([right])).item()
        for left, right in signatures
    ]
    assert len(signatures[0][0]) == -(-200 * bits // 64)
    assert np.mean(estimates) == pytest.approx(60 / 120, abs=0.02)
    signatures_df = create_df(spark, signatures, "a array<bigint>, b array<bigint>")
    assert_rows_equal(
        signatures_df.select(minhash.similarity("a", "b")),
        [(estimate,) for estimate in estimates],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (5, generate_text(1, 200)),
        (6, None),
        (7, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows), "kept")
    )
    assert_rows_equal(deduplicated_df, [(*row, "mine", "mine") for row in rows[2:]])


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(near_duplicates(create_documents_df(spark, []))) == []
