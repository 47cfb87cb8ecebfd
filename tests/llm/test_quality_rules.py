"""Test text statistics against a pure-Python reference, and boilerplate removal on worked examples."""

import random
import re
import uuid
from collections import Counter
from string import ascii_lowercase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe import workspace
from riskframe.llm.line_frequency import evaluate_quality, remove_frequent_lines
from riskframe.llm.queries import line_quality
from riskframe.llm.queries_sql import LINE_QUALITY_SQL
from riskframe.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import make_edge_case_rows, generate_text, add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, create_df

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab é#\n\n\r\x1c\u00a0  ", max_size=40), min_size=1, max_size=5)
)
def test_batch_statistics_match_per_text_reference(texts):
    actual = text_statistics(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_statistics(text) for text in texts
    ]


def test_computes_statistics_and_quality_flags_for_edge_cases(spark):
    half_repeated = " ".join(
        [generate_text(7, 25, 99)] * 2 + [generate_text(8, 50, 99)]
    )
    rows = [
        *make_edge_case_rows(),
        (200, generate_text(9, 49)),
        (201, generate_text(9, 50)),
        (202, half_repeated),
        (203, half_repeated[:-20]),
    ]
    docs_df = create_df(spark, [(*row, None) for row in rows], SOURCE_DOCS_SCHEMA)
    quality_df = evaluate_quality(
        add_conflicting_columns(
            docs_df, "kept", "n_words", "line", "document", "depleted"
        )
    )

    def expected_row(doc_id, text):
        statistics = reference_statistics(text or "")
        failed = statistics[0] < 50 or 2 * statistics[-1] > statistics[0]
        return doc_id, text, *statistics, failed, not failed, "mine"

    columns = ("doc_id", "text", *STATISTICS, "base_failed", "kept", "line")
    assert_rows_equal(quality_df.select(*columns), [expected_row(*row) for row in rows])
    assert [expected_row(*row)[-2] for row in rows[-4:]] == [False, True, True, False]


def test_removes_lines_above_per_host_frequency_threshold(spark):
    rows = [
        (1, "Page 1 of 20\nfirst body of some length\n\n---", "a"),
        (2, "second body of some length\nPAGE 2, of 7!\n\n---\npage 33 of 1", "a"),
        (3, "page 3 of 20\nx\n", "a"),
        (4, "Page 1 of 20\nbody\n\n---", "b"),
        (5, "Page 1 of 20\nPage 1 of 20\nPage 1 of 20\n---", "b"),
        (None, "menu\none body", None),
        (None, "two bodies\nmenu", None),
        (6, "menu", None),
        (6, "menu", None),
        (7, "---", "a"),
    ]
    assert_rows_equal(
        remove_frequent_lines(
            create_df(spark, rows, SOURCE_DOCS_SCHEMA).repartition(3), max_documents=2
        ),
        [
            (1, "first body of some length\n\n---", "a", 1, 12, False),
            (2, "second body of some length\n\n---", "a", 2, 27, False),
            (3, "x\n", "a", 1, 12, True),
            (*rows[3], 0, 0, False),
            (*rows[4], 0, 0, False),
            (None, "one body", None, 1, 4, False),
            (None, "two bodies", None, 1, 5, False),
            (6, "", None, 1, 4, True),
            (6, "", None, 1, 4, True),
            (*rows[9], 0, 0, False),
        ],
    )


def test_preserves_exact_duplicates_and_rare_lines_in_large_host(spark):
    duplicate_rows = [(doc_id, generate_text(0, 60), "a") for doc_id in range(30)]
    unique_rows = [
        (doc_id, generate_text(doc_id, 60) + "\nquoted line" * (doc_id < 35), "a")
        for doc_id in range(30, 100)
    ]
    cleaned_df = remove_frequent_lines(
        create_df(spark, duplicate_rows + unique_rows, SOURCE_DOCS_SCHEMA),
        max_documents=2,
        max_share=0.1,
    )
    assert_rows_equal(
        cleaned_df, [(*row, 0, 0, False) for row in duplicate_rows + unique_rows]
    )


def test_boilerplate_filtering_is_consistent_across_host_sizes(spark):
    template = generate_text(99, 96)
    footer = "follow us for more"
    pages = [
        (f"{template}\n{generate_text(seed, 24)}", generate_text(seed, 24), False)
        for seed in range(12)
    ]
    pages += [
        (f"{generate_text(seed, 60)}\n{footer}", generate_text(seed, 60), True)
        for seed in range(20, 27)
    ]
    host_sizes = {"small": 50, "large": 4000}
    rows = [
        (doc_id, page[0], host)
        for host in host_sizes
        for doc_id, page in enumerate(pages)
    ]
    rows += [
        (seed, generate_text(seed, 12), host)
        for host, size in host_sizes.items()
        for seed in range(100, 100 + size)
    ]
    assert_rows_equal(
        evaluate_quality(create_df(spark, rows, SOURCE_DOCS_SCHEMA))
        .filter("doc_id < 100")
        .select("source", "text", "kept"),
        [(host, text, is_kept) for host in host_sizes for _, text, is_kept in pages],
    )


def test_near_duplicates_lose_footer_but_keep_body_intact(spark, tmp_path):
    intro = generate_text(1, 120, 120)
    body = generate_text(2, 180)
    footer = "follow us for more"
    near_duplicates = [
        f"{intro}\n{body}\nversion {'x' * length}" for length in range(30)
    ]
    near_duplicates += [f"{intro} {'y' * length}\n{body}" for length in (1, 2)]
    rows, expected = [], []
    for first_id, host, size in ((0, "small", 50), (10_000, None, 8000)):
        rows += [
            (first_id + index, f"{text}\n{footer}", host)
            for index, text in enumerate(near_duplicates)
        ]
        rows += [
            (first_id + n, generate_text(n, 12) + f"\n{footer}" * (n < 107), host)
            for n in range(100, 100 + size)
        ]
        expected += [
            (first_id + index, near_duplicates[index]) for index in (0, 30, 31)
        ]
    create_df(spark, rows, SOURCE_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quality_df = line_quality(spark, str(tmp_path))
    assert_rows_equal(quality_df.filter("kept").select("doc_id", "text"), expected)
    assert_matches_sql(quality_df, str(tmp_path), LINE_QUALITY_SQL)


def test_near_duplicates_with_null_or_duplicate_ids_keep_one_text(spark):
    near_duplicates = [
        f"{generate_text(1, 200)}\nversion {'x' * length}" for length in range(10)
    ]
    rows = [
        (doc_id, text, host)
        for doc_id, host in ((None, "a"), (1, "b"))
        for text in near_duplicates
    ] * 2
    retained_df = evaluate_quality(create_df(spark, rows, SOURCE_DOCS_SCHEMA)).filter(
        "kept"
    )
    assert_rows_equal(
        retained_df.select("doc_id", "source", "n_lines_removed"),
        [(None, "a", 0), (1, "b", 0)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(evaluate_quality(create_df(spark, [], SOURCE_DOCS_SCHEMA)), [])


def test_footer_removal_does_not_materialize_texts_without_near_duplicates(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(0)
    # Use synthetic random text so that no codec can compress it much.
    bodies = ["".join(rng.choices(ascii_lowercase + " ", k=40_000)) for _ in range(100)]
    rows = [
        (doc_id, f"{body}\nfollow us for more", "a")
        for doc_id, body in enumerate(bodies)
    ]
    monkeypatch.setattr(
        workspace, "new_folder", lambda spark, purpose: str(tmp_path / uuid.uuid4().hex)
    )
    assert_rows_equal(
        remove_frequent_lines(create_df(spark, rows, SOURCE_DOCS_SCHEMA)).select(
            "doc_id", "text"
        ),
        enumerate(bodies),
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.2 * sum(map(len, bodies))
    )
